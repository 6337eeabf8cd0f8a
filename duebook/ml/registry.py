"""Model registry: one metadata row and one free-form registry entry per trained model."""

import json
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bround, coalesce, col, desc, lead, lit, row_number

from duebook.functions.dates import stamp
from duebook.schemas import FRACTION, MODEL_METADATA, MODEL_REGISTRY
from duebook.sources import Warehouse, materialize

_REPORT_SCHEMA = pa.schema(
    {
        "model_name": pa.string(),
        "outcome": pa.string(),
        "eligible_rows": pa.int64(),
        "training_rows": pa.int64(),
        "feature_count": pa.int32(),
        "accuracy": pa.float64(),
        "auc_roc": pa.float64(),
        "details": pa.string(),
    }
)


def _stored_metrics() -> dict[str, Column]:
    """Round the metrics half-even to four decimal places, returning null on NaN or overflow."""
    return {
        name: bround(name, 4).try_cast(FRACTION) for name in ("accuracy", "auc_roc")
    }


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each model's latest run, with the previous run's AUC and whether the AUC dropped."""
    recency_window = Window.partitionBy("model_name").orderBy(
        desc("trained_at"), desc("run_id")
    )
    # The rank filter is applied in every partition before the shuffle, so long run histories do not cause skew.
    latest_two_runs = (
        runs.distinct()
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= 2)
    )
    return (
        latest_two_runs.withColumns(_stored_metrics())
        .withColumn("previous_auc", lead("auc_roc").over(recency_window))
        .filter(col("age") == 1)
        .withColumn(
            "auc_dropped", coalesce(col("auc_roc") < col("previous_auc"), lit(False))
        )
        .drop("run_id", "age")
    )


def upsert_metadata(warehouse: Warehouse, runs: DataFrame) -> None:
    """Upsert ``runs`` (one row per model) into the metadata table, overwriting every field of matched models."""
    warehouse.table(MODEL_METADATA).upsert(runs)


def upsert_registry(warehouse: Warehouse, runs: DataFrame) -> None:
    """Upsert the model details in ``runs`` into the registry, using the training time as ``updated_at``."""
    warehouse.table(MODEL_REGISTRY).upsert(
        runs.withColumnRenamed("trained_at", "updated_at")
    )


def import_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Upsert each model's latest run into the metadata and registry tables, and return all stored models.

    Runs older than a model's stored run are ignored. The previous AUC comes from the run log, so it is null
    for models that the log did not update.
    """
    existing = warehouse.read(MODEL_METADATA).select(
        "model_name", col("trained_at").alias("stored_at")
    )
    should_upsert = coalesce(col("trained_at") >= col("stored_at"), lit(True))
    updates = materialize(
        get_latest_runs(runs)
        .join(existing, "model_name", "left")
        .filter(should_upsert)
        .drop("stored_at")
    )
    upsert_metadata(warehouse, updates)
    upsert_registry(warehouse, updates)
    return (
        warehouse.read(MODEL_METADATA)
        .join(warehouse.read(MODEL_REGISTRY).drop("updated_at"), "model_name", "left")
        .join(
            updates.select("model_name", "previous_auc", "auc_dropped"),
            "model_name",
            "left",
        )
        .fillna(False, "auc_dropped")
    )
