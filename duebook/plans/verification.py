"""Post-load data quality checks for operators to review."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from duebook.ledger import quality, views
from duebook.ml.features import (
    compute_customer_history,
    with_macro_features,
    with_customer_history,
)
from duebook.parallel import parallel_map
from duebook.schemas import CUSTOMERS, INVOICES, MACRO, PAYMENTS
from duebook.sources import Source

log = logging.getLogger(__name__)


def preview_views(
    source: Source, as_of: date, num_rows: int = 5
) -> dict[str, DataFrame]:
    """Return a few rows from the main views: the earliest sales, and arbitrary invoice details and features."""
    invoices = source.read(INVOICES)
    customers = source.read(CUSTOMERS)
    # Compute history only for the customers of the previewed invoices.
    sample_invoices = invoices.limit(num_rows).toArrow()
    customer_filter = col("customer_id").isin(
        sample_invoices["customer_id"].to_pylist()
    )
    history = compute_customer_history(
        invoices.filter(customer_filter),
        source.read(PAYMENTS).filter(customer_filter),
        as_of,
    )
    enriched_df = with_customer_history(
        source.spark.createDataFrame(sample_invoices, invoices.schema), history
    )
    previews = {
        "sales_summary": views.sales_summary(invoices, customers).orderBy(
            "revenue_month", "customer_id"
        ),
        "invoice_detail": views.invoice_detail(invoices, customers, as_of),
        "invoice_features": with_macro_features(enriched_df, source.read(MACRO)),
    }
    return {name: df.limit(num_rows) for name, df in previews.items()}


def run_verification(source: Source, as_of: date) -> DataFrame:
    """Log the previews, and return row counts, nulls, date range, status distribution, coverage and oldest debts."""
    previews = preview_views(source, as_of)
    for name, rows in zip(
        previews, parallel_map(source.spark, lambda df: df.collect(), previews.values())
    ):
        log.info("preview of %s:\n%s", name, "\n".join(map(str, rows)))
    return quality.verification_report(source, as_of)


def freshness_checks(source: Source, today: date) -> DataFrame:
    """Return each daily table's ``fresh``/``stale`` status, row count and last load date in the shared check format."""
    return quality.check_freshness(source, today).select(
        when(col("is_fresh"), "fresh").otherwise("stale").alias("check_group"),
        col("table_name").alias("check_name"),
        col("row_count").alias("count_value"),
        col("last_loaded").cast("date").alias("date_value"),
    )
