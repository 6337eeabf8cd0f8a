"""Idempotent upserts and appends for loading a table incrementally, without a full refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from duebook.functions.dates import month_start, stamp
from duebook.operators.rows import union_all
from duebook.schemas import INDICATOR_FIELDS, TEXT, Field
from duebook.sources import Table, materialize


def merge_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    loaded_at: datetime,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and label each row with a ``change_kind``.

    Rows are ``inserted``, ``updated``, ``unchanged`` (identical in both) or ``kept`` (absent from ``incoming``).
    Only inserted and updated rows get the new ``loaded_at``.
    """
    values = struct(*(name for name in incoming.columns if name not in key_cols))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    is_changed = col("change_kind").isin("inserted", "updated")
    return (
        existing.select(*key_cols, values.alias("old"), "loaded_at")
        .join(incoming.select(*key_cols, values.alias("new")), list(key_cols), "full")
        .withColumns({"merged": coalesce(new, old), "change_kind": change_kind})
        .withColumn(
            "loaded_at", when(is_changed, stamp(loaded_at)).otherwise(col("loaded_at"))
        )
        .select(*key_cols, "merged.*", "loaded_at", "change_kind")
    )


def merge_into(table: Table, incoming: DataFrame, loaded_at: datetime) -> DataFrame:
    """Apply :func:`merge_changes` to a table and read it back with ``change_kind``.

    That column is persisted with the table's own columns, so the merge is computed and written only once.
    """
    audited_table = table.with_fields(Field("change_kind", TEXT))
    audited_table.replace(
        merge_changes(table.read(), incoming, table.layout.key, loaded_at)
    )
    return audited_table.read()


def append_new(table: Table, incoming: DataFrame, loaded_at: datetime) -> DataFrame:
    """Append rows whose key is not yet in the table. Return all incoming rows with an ``is_appended`` flag."""
    key_cols = list(table.layout.key)
    existing_keys = table.read().select(*key_cols, lit(False).alias("is_appended"))
    flagged_rows = materialize(
        incoming.join(existing_keys, key_cols, "left").fillna(True, "is_appended")
    )
    new_rows = flagged_rows.filter("is_appended")
    if not new_rows.isEmpty():
        table.append(new_rows.withColumn("loaded_at", stamp(loaded_at)))
    return flagged_rows


def upsert_macro(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the monthly indicators in order of ``loaded_at``, then ``update_id``.

    Nulls never overwrite a value, so each indicator keeps its latest non-null value.
    """
    combined = union_all(
        [
            existing.withColumn("is_update", lit(False)),
            updates.withColumn("is_update", lit(True)),
        ]
    )
    sort_key = struct("is_update", "loaded_at", "update_id")
    value_cols = [field.name for field in INDICATOR_FIELDS] + ["loaded_at"]
    return combined.groupBy("indicator_date").agg(
        *(
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in value_cols
        )
    )


def merge_macro(table: Table, updates: DataFrame) -> None:
    """Apply :func:`upsert_macro` to the indicators table, skipping the write if there are no updates."""
    if not updates.isEmpty():
        table.replace(upsert_macro(table.read(), updates))


def build_current_rate_update(observations: DataFrame, run_at: datetime) -> DataFrame:
    """Build one macro update for the month of ``run_at``, containing only the latest response's rate, if any."""
    latest_rate = observations.agg(
        max_by("bank_rate", struct("fetched_at", "response_id")).alias("bank_rate")
    )
    return latest_rate.withColumns(
        {
            "indicator_date": month_start(lit(run_at.date())),
            "loaded_at": stamp(run_at),
            "update_id": lit(0),
        }
    )
