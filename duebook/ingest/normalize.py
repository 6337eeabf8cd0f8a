"""Deduplicate validated records into staging rows: the latest valid version per id, never a mix of versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.invoices import invoice_status
from duebook.ingest.records import TARGET_LAYOUTS, VERSION_COLUMNS, is_accepted
from duebook.operators.rows import get_latest_per_key


def get_latest_versions(validated: DataFrame, entity: str, as_of: date) -> DataFrame:
    """Return the latest accepted record per id, with its staging and version columns.

    Invoices also get a status, derived from their balance and due date on ``as_of``.
    """
    accepted = validated.filter((col("entity") == entity) & is_accepted()).select(
        f"{entity}.*", *VERSION_COLUMNS
    )
    latest = get_latest_per_key(accepted, TARGET_LAYOUTS[entity].key, VERSION_COLUMNS)
    if entity != "Invoice":
        return latest
    status = invoice_status(col("balance"), col("due_date"), as_of).alias("status")
    return latest.select(
        *latest.drop(*VERSION_COLUMNS).columns, status, *VERSION_COLUMNS
    )


def build_staging_rows(validated: DataFrame, entity: str, as_of: date) -> DataFrame:
    """Build the rows for the entity's staging table, without the load timestamp."""
    return get_latest_versions(validated, entity, as_of).drop(*VERSION_COLUMNS)
