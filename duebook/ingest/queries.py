"""Named queries that run ingest steps on a folder of tables. All writes go to a scratch warehouse."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from duebook.defaults import INGEST_DATE, INGEST_TIME
from duebook.functions.dates import month_start
from duebook.functions.money import coalesce_zero, sum_where
from duebook.ingest import extracts, merge
from duebook.ingest.lines import extract_payment_lines
from duebook.ingest.normalize import get_latest_versions, build_staging_rows
from duebook.ingest.records import validate_records, get_record_violations
from duebook.ingest.screening import validate_and_quarantine
from duebook.operators.rows import union_all
from duebook.schemas import (
    INVOICES,
    MACRO,
    MACRO_UPDATES,
    PAGES,
    PAYMENTS,
    QUARANTINE,
    RATE_RESPONSES,
    VIOLATIONS,
)
from duebook.sources import Source, Warehouse, materialize, open_source, rates
from duebook.sources.pages import read_page_files, extract_record_headers

log = logging.getLogger(__name__)


def read_entity_pages(
    spark: SparkSession, folder: str, page_files: str | None = None
) -> DataFrame:
    """Return every landed customer, invoice and payment record, unvalidated, with its position in the extract.

    Pages are read from the page table, or from the JSON files under ``page_files``.
    """
    pages = (
        read_page_files(spark, page_files)
        if page_files
        else open_source(spark, folder).read(PAGES)
    )
    headers = materialize(extract_record_headers(pages))
    if unreadable_count := headers.filter(~col("is_readable")).count():
        log.warning(
            "%d pages are unreadable; quarantined_records lists them", unreadable_count
        )
    return headers.filter(col("record_pos").isNotNull()).drop("is_readable")


def extract_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each paginated extract is complete and, if not, the position to resume from."""
    return extracts.extract_completeness(open_source(spark, folder).read(PAGES))


def _normalize_entity(source: Source, entity: str, as_of: date) -> DataFrame:
    return build_staging_rows(
        validate_and_quarantine(source.read(PAGES), Warehouse.scratch(source), entity),
        entity,
        as_of,
    )


def normalize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize landed customers into typed staging rows, quarantining rejected records."""
    return _normalize_entity(open_source(spark, folder), "Customer", INGEST_DATE)


def normalize_invoices(
    spark: SparkSession, folder: str, as_of: date = INGEST_DATE
) -> DataFrame:
    """Normalize landed invoices into typed staging rows with a status, quarantining rejected records."""
    return _normalize_entity(open_source(spark, folder), "Invoice", as_of)


def normalize_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize landed payments into typed staging rows, quarantining rejected records."""
    return _normalize_entity(open_source(spark, folder), "Payment", INGEST_DATE)


def landed_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed payment lines in the payment links schema used by the settlement reports."""
    source = open_source(spark, folder)
    pages = source.read(PAGES)
    validated = validate_and_quarantine(pages, Warehouse.scratch(source), "Payment")
    return extract_payment_lines(
        pages, get_latest_versions(validated, "Payment", INGEST_DATE)
    )


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages and records that a load would quarantine, each with its rejection reason."""
    source = open_source(spark, folder)
    warehouse = Warehouse.scratch(source)
    validate_and_quarantine(source.read(PAGES), warehouse)
    return warehouse.read(QUARANTINE).drop("content")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each staging constraint in the landed records, and write out the violating records."""
    source = open_source(spark, folder)
    violations = Warehouse.scratch(source).table(VIOLATIONS)
    violations.replace(
        get_record_violations(validate_records(source.read(PAGES))), keep_if_empty=False
    )
    return (
        violations.read()
        .groupBy("entity", "field_path", "rule_name")
        .agg(count("*").alias("violations"))
    )


def invoice_merge(
    spark: SparkSession, folder: str, run_at: datetime = INGEST_TIME
) -> DataFrame:
    """Upsert landed invoices into the staging table and return every row with its change kind."""
    source = open_source(spark, folder)
    invoices = Warehouse.scratch(source, INVOICES).table(INVOICES)
    return merge.merge_into(
        invoices, _normalize_entity(source, "Invoice", run_at.date()), run_at
    )


def payment_append(
    spark: SparkSession, folder: str, run_at: datetime = INGEST_TIME
) -> DataFrame:
    """Append new landed payments and return monthly counts of appended rows and rejected duplicates."""
    source = open_source(spark, folder)
    payments = Warehouse.scratch(source, PAYMENTS).table(PAYMENTS)
    existing = payments.read()
    incoming = merge.append_new(
        payments, _normalize_entity(source, "Payment", run_at.date()), run_at
    )

    state = col("state")
    tagged_dfs = [
        existing.withColumn("state", lit("before")),
        incoming.withColumn(
            "state", when(col("is_appended"), "appended").otherwise("refused")
        ),
        payments.read().withColumn("state", lit("after")),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(month_start("payment_date").alias("payment_month"))
        .agg(
            *(
                count_if(state == name).alias(f"rows_{name}")
                for name in ("before", "appended", "refused", "after")
            ),
            coalesce_zero(sum_where(state == "after", "amount")).alias("amount_after"),
        )
    )


def rate_observations(
    spark: SparkSession, folder: str, series: str = rates.DEFAULT_SERIES
) -> DataFrame:
    """Return the interest rate that each rate feed response reports for its month."""
    return rates.parse_rate_observations(
        open_source(spark, folder).read(RATE_RESPONSES), series
    ).drop("fetched_at")


def macro_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly economic indicators after upserting the pending revisions."""
    source = open_source(spark, folder)
    indicators = Warehouse.scratch(source, MACRO).table(MACRO)
    merge.merge_macro(indicators, source.read(MACRO_UPDATES))
    return indicators.read()
