"""Run the scheduled jobs on a folder of tables, writing to a scratch warehouse and returning their summaries."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import INGEST_TIME, REPORTING_DATE, SCORING_TIME, TRAINING_TIME
from duebook.ml.names import MODELS
from duebook.ml.registry import import_runs
from duebook.operators.rows import union_all
from duebook.plans.morning import unpivot_pages, publish_pages, run_morning_pipeline
from duebook.plans.refresh import refresh_reports
from duebook.plans.scoring import run_scoring
from duebook.plans.verification import run_verification
from duebook.plans.warehouse import build_warehouse, compute_view_totals
from duebook.schemas import (
    INPUT_TABLES,
    MODEL_METADATA,
    MODEL_RUNS,
    OPTIONAL_TABLES,
    PAGES,
)
from duebook.sources import (
    Overlay,
    Source,
    Warehouse,
    materialize,
    open_source,
    scratch_path,
)
from duebook.sources.tables import CopyOnWriteWarehouse


def _new_namespace() -> str:
    return f"duebook_{uuid4().hex[:12]}"


def warehouse_build(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Create nine typed tables and seven views in a new namespace, and return each catalog object's row count."""
    source = open_source(spark, folder)
    return build_warehouse(source, Warehouse.scratch(source), _new_namespace(), as_of)


def verification_report(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run post-load checks: counts, nulls, date range, status distribution, account coverage and oldest debts."""
    return run_verification(open_source(spark, folder), as_of)


def _without_optional_tables(source: Source) -> Source:
    """Exclude the optional tables. No report page uses them, so they need no snapshot."""
    return Overlay(source, dict.fromkeys(OPTIONAL_TABLES))


def report_refresh(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the reporting views and the calendar as one consistent set of snapshots."""
    return refresh_reports(
        _without_optional_tables(open_source(spark, folder)),
        scratch_path(spark, "reports"),
        as_of,
    )
