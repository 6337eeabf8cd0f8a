"""Data quality checks to run on the stored tables before and after a load."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from duebook.functions.invoices import is_outstanding
from duebook.functions.money import coalesce_zero, total, sum_where
from duebook.ledger.views import ar_aging
from duebook.operators.rows import union_all
from duebook.operators.skew import salted_join
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FORECAST,
    INPUT_TABLES,
    INVOICES,
    PAYMENTS,
    PREDICTIONS,
    Layout,
)
from duebook.sources import Source, materialize

log = logging.getLogger(__name__)

# Columns that must be non-null for a row to be usable in reports.
CRITICAL_COLUMNS = {
    CUSTOMERS: ("display_name",),
    INVOICES: ("customer_id", "status"),
    PAYMENTS: ("amount",),
}
# Tables that must have that day's load timestamp after every daily run.
DAILY_TABLES = (INVOICES, PREDICTIONS, FORECAST)

FIELD_RULES = MISSING, TOO_LONG, OUT_OF_RANGE = "missing", "too_long", "out_of_range"
REPEATED_KEY = "repeated_key"


class ConstraintError(ValueError):
    """Raised when rows violate a unique key, not-null or data type constraint."""


def count_rows_and_nulls(df: DataFrame, layout: Layout, *group_cols: str) -> DataFrame:
    """Return the row count and the null count of each critical column, per group."""
    null_counts = (
        count_if(isnull(name)).alias(f"null_{name}")
        for name in CRITICAL_COLUMNS.get(layout, ())
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("rows"), *null_counts)


def row_counts(counts_by_table: Mapping[Layout, DataFrame]) -> DataFrame:
    return union_all(
        counts.select(
            lit(layout.name).alias("table_name"),
            coalesce_zero(F.sum("rows")).alias("row_count"),
        )
        for layout, counts in counts_by_table.items()
    )


def null_checks(counts_by_table: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return the null count of each critical column, labeled ``table.column``."""
    return union_all(
        counts_by_table[layout]
        .agg(*(coalesce_zero(F.sum(f"null_{name}")).alias(name) for name in columns))
        .unpivot([], list(columns), "column", "failures")
        .select(
            concat(lit(f"{layout.name}."), "column").alias("check_name"), "failures"
        )
        for layout, columns in CRITICAL_COLUMNS.items()
    )


def check_freshness(
    source: Source, today: date, layouts: Iterable[Layout] = DAILY_TABLES
) -> DataFrame:
    """Return each table's row count and latest load timestamp, and whether that timestamp falls on ``today``."""
    load_stats = union_all(
        source.read(layout).select(
            lit(layout.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(layout.stamp).alias("last_loaded"),
        )
        for layout in layouts
    )
    return load_stats.withColumn(
        "is_fresh", col("last_loaded").cast("date").eqNullSafe(lit(today))
    )


def invoice_date_range(invoices: DataFrame) -> DataFrame:
    return invoices.agg(
        F.min("invoice_date").alias("earliest"), F.max("invoice_date").alias("latest")
    )


def status_mix(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("status").agg(F.count("*").alias("invoice_count"))


def account_coverage(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("statement").agg(F.count("*").alias("account_count"))


def most_overdue(aging: DataFrame, top_n: int = 5) -> DataFrame:
    return (
        aging.filter(col("due_date").isNotNull())
        .orderBy("due_date", "invoice_id")
        .limit(top_n)
    )


def verification_report(source: Source, as_of: date) -> DataFrame:
    """Return all post-load checks as ``(check_group, check_name, count_value, date_value)``.

    The invoices are scanned twice: once for the most overdue invoices, and once for the counts by status
    and date that feed the remaining checks.
    """
    invoices = source.read(INVOICES)
    top_overdue = most_overdue(ar_aging(invoices, source.read(CUSTOMERS), as_of))
    daily_counts = materialize(
        count_rows_and_nulls(invoices, INVOICES, "status", "invoice_date")
    )
    counts_by_table = {
        layout: count_rows_and_nulls(source.read(layout), layout)
        for layout in INPUT_TABLES
    } | {INVOICES: daily_counts}
    result_cols = ("check_name", "count_value")
    check_groups = {
        "row_count": row_counts(counts_by_table).toDF(*result_cols),
        "nulls": null_checks(counts_by_table).toDF(*result_cols),
        "date_range": invoice_date_range(daily_counts).unpivot(
            [], None, "check_name", "date_value"
        ),
        "status": daily_counts.groupBy("status").agg(F.sum("rows")).toDF(*result_cols),
        "statement": account_coverage(source.read(ACCOUNTS)).toDF(*result_cols),
        "most_overdue": top_overdue.select(
            "invoice_id", "days_past_due", "due_date"
        ).toDF(*result_cols, "date_value"),
    }
    return union_all(
        checks.select(lit(name).alias("check_group"), "*")
        for name, checks in check_groups.items()
    )


def build_violation_conditions(
    df: DataFrame, layout: Layout
) -> dict[tuple[str, str], Column]:
    """Build a violation condition for each applicable rule in ``FIELD_RULES``, keyed by ``(column, rule)``."""
    conditions = {}
    for field in layout.fields:
        value = col(field.name)
        if field.required:
            conditions[field.name, MISSING] = value.isNull()
        if field.max_length:
            conditions[field.name, TOO_LONG] = length(value) > field.max_length
        if df.schema[field.name].dataType != field.type:
            conditions[field.name, OUT_OF_RANGE] = (
                value.isNotNull() & value.try_cast(field.type).isNull()
            )
    return conditions


def count_violations(df: DataFrame, layout: Layout) -> DataFrame:
    """Count violations of the layout's unique key, not-null, length and data type constraints.

    Returns ``(table_name, column_name, rule_name, violations)`` for violated rules only.
    """
    conditions = build_violation_conditions(df, layout)

    def build_result(column: str, rule: str, count: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule_name"),
            count.alias("violations"),
        )

    field_results = [
        build_result(*rule, count_if(condition))
        for rule, condition in conditions.items()
    ]
    duplicate_key_result = build_result(
        ", ".join(layout.key), REPEATED_KEY, F.sum(col("count") - 1)
    )
    results = [df.groupBy(*layout.key).count().agg(array(duplicate_key_result))]
    if field_results:
        results.append(df.agg(array(*field_results)))
    return (
        union_all(result.toDF("findings") for result in results)
        .select(lit(layout.name).alias("table_name"), inline("findings"))
        .filter(col("violations") > 0)
    )


def enforce_constraints(tables: Mapping[Layout, DataFrame]) -> None:
    """Raise :class:`ConstraintError` on constraint violations.

    Length violations only log a warning, since the values can still be stored.
    """
    # Safe to collect: at most one row per declared rule.
    violations = union_all(
        count_violations(df, layout) for layout, df in tables.items()
    ).collect()
    errors = []
    for table, column, rule, count in violations:
        message = f"{table}.{column}: {count} {rule}"
        if rule == TOO_LONG:
            log.warning(message)
        else:
            errors.append(message)
    if errors:
        raise ConstraintError("; ".join(errors))


def find_orphan_references(
    invoices: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize invoices and payments that reference unknown customer ids.

    These rows pass the null checks but are dropped from every report that joins to customers.
    """
    invoice_entries = invoices.select(
        "customer_id", col("invoice_date").alias("day"), "amount", "balance"
    )
    payment_entries = payments.select(
        "customer_id", col("payment_date").alias("day"), col("amount").alias("paid")
    )
    return (
        union_all([invoice_entries, payment_entries])
        .groupBy("customer_id")
        .agg(
            F.count("amount").alias("invoice_count"),
            coalesce_zero(total("amount")).alias("billed"),
            coalesce_zero(sum_where(is_outstanding(), "balance")).alias("outstanding"),
            F.count("paid").alias("payment_count"),
            coalesce_zero(total("paid")).alias("received"),
            F.max("day").alias("last_activity"),
        )
        .join(customers, "customer_id", "left_anti")
    )


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find likely duplicate invoices, which overstate revenue.

    Duplicates share customer, dates and amount. Each is paired only with the smallest invoice id in its
    group, reported as ``original_id``, so n matching invoices produce n - 1 rows.
    """
    keyed = invoices.withColumn(
        "entry", struct("customer_id", "invoice_date", "due_date", "amount")
    )
    duplicate_keys = (
        keyed.groupBy("entry")
        .agg(F.min("invoice_id").alias("original_id"), F.count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    return (
        salted_join(
            keyed.select("entry", "invoice_id", "balance"),
            duplicate_keys,
            "entry",
            row_id="invoice_id",
        )
        .filter(col("invoice_id") != col("original_id"))
        .select("invoice_id", "original_id", "entry.*", "balance", "entries")
    )
