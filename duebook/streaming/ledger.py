"""Streaming ledger aggregates and alerts. Final results do not depend on arrival order or batching."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from duebook.functions.dates import month_start
from duebook.functions.invoices import is_overdue, is_outstanding
from duebook.functions.money import coalesce_zero, safe_divide, total, sum_where
from duebook.ledger.views import join_customers
from duebook.ml.anomaly import AnomalyDetector
from duebook.ml.features import NEVER_PAID_DAYS, with_customer_history
from duebook.operators.rows import union_all, deduplicate
from duebook.schemas import POSTINGS, TOTAL
from duebook.streaming.sinks import (
    StreamingAppendTable,
    StreamingSumTable,
    StreamingAggregateTable,
)


def build_cash_stream(payments: DataFrame, folder: str) -> StreamingAggregateTable:
    """Aggregate a payment stream by date and method. A backdated payment updates the totals for its payment date."""
    key = ("payment_date", "payment_method")
    totals = payments.groupBy(*key).agg(
        total("amount").alias("total_received"),
        count("*").alias("payment_count"),
        F.max("amount").alias("largest_payment"),
    )
    return StreamingAggregateTable(totals, key, folder)


def build_sales_stream(
    invoices: DataFrame, customers: DataFrame, folder: str
) -> StreamingSumTable:
    """Aggregate revenue and receivables by country and month from an invoice stream and a customer table.

    Each micro-batch is pre-aggregated by customer and month to remove skew before the customer join.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        monthly_totals = batch_df.groupBy(
            "customer_id", month_start("invoice_date").alias("revenue_month")
        ).agg(
            total("amount").alias("total_revenue"),
            count("*").alias("invoice_count"),
            sum_where(is_outstanding(), "balance").alias("outstanding_ar"),
        )
        return join_customers(monthly_totals, customers).select(
            "country", *monthly_totals.drop("customer_id").columns
        )

    return StreamingSumTable(
        invoices, aggregate_batch, ("country", "revenue_month"), folder
    )


def build_exposure_stream(
    invoices: DataFrame, payments: DataFrame, folder: str
) -> StreamingAggregateTable:
    """Aggregate billed and received totals per customer from the invoice and payment streams.

    Partial aggregation before the shuffle keeps high-volume customers from causing skew.
    The last payment date is stored rather than its age, which would go stale; see :func:`get_exposure_as_of`.
    """
    billed = invoices.select("customer_id", col("amount").alias("billed"), "status")
    received = payments.select(
        "customer_id", col("amount").alias("received"), "payment_date"
    )
    billed_total = coalesce_zero(total("billed"))
    received_total = coalesce_zero(total("received"))
    totals = (
        union_all([billed, received])
        .groupBy("customer_id")
        .agg(
            count("billed").alias("invoice_count"),
            billed_total.alias("billed"),
            count("received").alias("payment_count"),
            received_total.alias("received"),
            (billed_total - received_total).cast(TOTAL).alias("exposure"),
            coalesce_zero(safe_divide(count_if(is_overdue()), count("billed"))).alias(
                "overdue_rate"
            ),
            F.max("payment_date").alias("last_payment"),
        )
    )
    return StreamingAggregateTable(totals, ("customer_id",), folder)


def get_exposure_as_of(exposure: DataFrame, as_of: date) -> DataFrame:
    """Replace ``last_payment`` in the output of :func:`build_exposure_stream` with its age in days on ``as_of``."""
    days_since_payment = coalesce(
        datediff(lit(as_of), "last_payment"), lit(NEVER_PAID_DAYS)
    )
    return exposure.withColumn("days_since_last_payment", days_since_payment).drop(
        "last_payment"
    )


def build_account_activity_stream(
    postings: DataFrame, accounts: DataFrame, folder: str
) -> StreamingAggregateTable:
    """Aggregate deduplicated postings by account and month. Postings recorded after month-end also count as late."""
    key = ("gl_account", "month_start")
    is_late = month_start(col("recorded_at").cast("date")) > col("month_start")
    totals = (
        deduplicate(postings, POSTINGS.key)
        .withColumn("month_start", month_start("posting_date"))
        .groupBy(*key)
        .agg(
            count("*").alias("posting_count"),
            total("amount").alias("net_amount"),
            count_if(is_late).alias("late_postings"),
            coalesce_zero(sum_where(is_late, "amount")).alias("late_amount"),
        )
    )
    enriched_df = totals.join(accounts, "gl_account", "left")
    is_mapped = col("statement").isNotNull().alias("is_mapped")
    return StreamingAggregateTable(
        enriched_df.select(*key, is_mapped, *totals.drop(*key).columns), key, folder
    )


def build_alert_stream(
    invoices: DataFrame, history: DataFrame, detector: AnomalyDetector, folder: str
) -> StreamingAppendTable:
    """Emit an alert for each incoming invoice flagged by a trained detector, using a static customer history."""
    anomalies = detector.flag(with_customer_history(invoices, history)).filter(
        "is_anomaly"
    )
    alerts = anomalies.select(
        "invoice_id",
        "customer_id",
        "amount",
        "anomaly_score",
        "threshold",
        "anomaly_reason",
    )
    return StreamingAppendTable(alerts, folder)
