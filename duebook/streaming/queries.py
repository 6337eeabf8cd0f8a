"""Streaming queries over a folder of tables. Each replays its input in a few batches into a scratch table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import INGEST_DATE, REPORTING_DATE
from duebook.ml.features import compute_customer_history
from duebook.ml.names import DETECTOR
from duebook.parallel import parallel_map
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    INVOICES,
    PAGES,
    PAYMENT_LINKS,
    PAYMENTS,
    POSTINGS,
    Layout,
)
from duebook.sources import Source, materialize, open_source, scratch_path
from duebook.streaming import ledger
from duebook.streaming.feeds import TableReplay, backfill
from duebook.streaming.ingest import StreamingStagingTable
from duebook.streaming.matching import StreamingPaymentMatcher


def _create_replays(source: Source, *layouts: Layout) -> list[TableReplay]:
    return parallel_map(
        source.spark, lambda layout: TableReplay(source, layout), layouts
    )


def stream_invoice_ingest(
    spark: SparkSession, folder: str, as_of: date = INGEST_DATE
) -> DataFrame:
    """Upsert invoices into a staging table from pages that may arrive out of order."""
    pages = TableReplay(open_source(spark, folder), PAGES)
    return backfill(
        StreamingStagingTable(
            pages.stream, "Invoice", as_of, scratch_path(spark, "invoices")
        ),
        [pages],
    )


def stream_cash_received(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cash totals per payment method from the payment stream."""
    payments = TableReplay(open_source(spark, folder), PAYMENTS)
    return backfill(
        ledger.build_cash_stream(payments.stream, scratch_path(spark, "cash")),
        [payments],
    )


def stream_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue and receivables per country from the invoice stream."""
    source = open_source(spark, folder)
    invoices = TableReplay(source, INVOICES)
    sales = ledger.build_sales_stream(
        invoices.stream, source.read(CUSTOMERS), scratch_path(spark, "sales")
    )
    return backfill(sales, [invoices])


def stream_customer_exposure(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each customer's net exposure and history features from the invoice and payment streams."""
    invoices, payments = _create_replays(open_source(spark, folder), INVOICES, PAYMENTS)
    exposure = ledger.build_exposure_stream(
        invoices.stream, payments.stream, scratch_path(spark, "exposure")
    )
    return ledger.get_exposure_as_of(backfill(exposure, [invoices, payments]), as_of)


def stream_payment_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments to their separately streamed lines and compute how many days late each invoice was paid."""
    source = open_source(spark, folder)
    payments, links = _create_replays(source, PAYMENTS, PAYMENT_LINKS)
    matcher = StreamingPaymentMatcher(
        payments.stream,
        links.stream,
        source.read(INVOICES),
        scratch_path(spark, "matches"),
    )
    return backfill(matcher, [payments, links])


def stream_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly account activity and late-posting totals from the deduplicated posting stream."""
    source = open_source(spark, folder)
    postings = TableReplay(source, POSTINGS)
    activity = ledger.build_account_activity_stream(
        postings.stream, source.read(ACCOUNTS), scratch_path(spark, "activity")
    )
    return backfill(activity, [postings])
