"""Point-in-time customer history, using only data available before each invoice was issued."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    transform,
    unix_date,
    when,
)

from duebook.functions.money import coalesce_zero, safe_divide, total
from duebook.ml.features import NEVER_PAID_DAYS
from duebook.operators.rows import union_all
from duebook.operators.skew import find_hot_keys, salted_join
from duebook.schemas import TOTAL
from duebook.session import estimate_partitions
from duebook.sources import materialize

_DELTA_COLUMNS = ("issued", "owed", "overdue", "lines", "days")
# One delta each for the issue, due and payment dates. Only affects the partition count, not the result.
_TYPICAL_DELTAS_PER_INVOICE = 3


def compute_point_in_time_history(
    invoices: DataFrame, payments: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Compute each invoice's customer history from invoices and their ``payment_lines`` before its issue date.

    Stored balance and status are not read, since they leak the final outcome. To avoid a self-join, each invoice
    emits a few dated deltas, which are accumulated per customer in a single shuffle. Deltas for hot customer
    keys are pre-aggregated by day, so their window size is bounded by the number of days.
    """
    document_keys = invoices.select("customer_id", "invoice_id").union(
        payments.select("customer_id", "payment_id")
    )
    hot_keys = broadcast(
        materialize(
            find_hot_keys(document_keys, "customer_id", "invoice_id").filter(
                col("_slices") > 1
            )
        )
    )
    num_partitions = estimate_partitions(
        invoices.sparkSession,
        _TYPICAL_DELTAS_PER_INVOICE * invoices.count() + payments.count(),
    )
    receipts = (
        payment_lines.groupBy("invoice_id", "payment_date")
        .agg(count("*").alias("lines"), total("applied_amount").alias("applied"))
        .repartition(num_partitions, "invoice_id")
        .groupBy("invoice_id")
        .agg(collect_list(struct("payment_date", "lines", "applied")).alias("receipts"))
    )

    def build_events(join_type: str) -> DataFrame:
        invoice_subset, payment_subset = (
            df.join(hot_keys, "customer_id", join_type) for df in (invoices, payments)
        )
        payment_events = payment_subset.select(
            "customer_id", col("payment_date").alias("day"), lit(True).alias("paid")
        )
        return union_all(
            [
                _build_deltas(
                    invoice_subset.repartition(num_partitions, "invoice_id"), receipts
                ),
                payment_events,
            ]
        )

    non_skewed_history = _accumulate_by_event(build_events("left_anti"), num_partitions)
    return non_skewed_history.unionByName(
        _accumulate_by_day(
            build_events("left_semi"),
            invoices.join(hot_keys, "customer_id", "left_semi"),
        )
    )


def _accumulate_by_event(events: DataFrame, num_partitions: int) -> DataFrame:
    """Compute cumulative history per event. Issue events carry the invoice ID, avoiding a join back to invoices."""
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("day_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history_cols = _history_columns(prior_window)
    is_issue_event = col("issued") > 0
    repeated_ids = explode(array_repeat("invoice_id", col("issued").cast("int")))
    return (
        events.withColumn("invoice_id", when(is_issue_event, col("invoice_id")))
        .repartition(num_partitions, "customer_id")
        .withColumn("day_no", unix_date("day"))
        .withColumns(history_cols)
        .filter(is_issue_event)
        .select(
            repeated_ids.alias("invoice_id"),
            "customer_id",
            col("day").alias("invoice_date"),
            *history_cols
        )
    )


def _accumulate_by_day(events: DataFrame, invoices: DataFrame) -> DataFrame:
    history_cols = _history_columns(
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_history = (
        events.groupBy("customer_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in _DELTA_COLUMNS),
            F.max("paid").alias("paid")
        )
        .withColumns(history_cols)
        .filter(col("issued") > 0)
        .select(
            struct("customer_id", col("day").alias("invoice_date")).alias("issue"),
            *history_cols
        )
    )
    join_keys = ["customer_id", "invoice_date"]
    keyed_invoices = invoices.select(
        "invoice_id", *join_keys, struct(*join_keys).alias("issue")
    )
    return salted_join(
        keyed_invoices, daily_history, "issue", row_id="invoice_id"
    ).drop("issue")


def _history_columns(prior_window: WindowSpec) -> dict[str, Column]:
    invoice_count, balance, overdue_count, line_count, total_days = (
        F.sum(name).over(prior_window) for name in _DELTA_COLUMNS
    )
    days_since_payment = datediff(
        "day", F.max(when(col("paid"), col("day"))).over(prior_window)
    )
    return {
        "prior_invoices": coalesce_zero(invoice_count),
        "prior_balance": coalesce_zero(balance).cast(TOTAL),
        "prior_overdue_rate": coalesce_zero(safe_divide(overdue_count, invoice_count)),
        "prior_avg_days_to_pay": coalesce_zero(safe_divide(total_days, line_count)),
        "days_since_last_payment": coalesce(days_since_payment, lit(NEVER_PAID_DAYS)),
    }


def _build_deltas(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build the customer history deltas for each invoice's issue, due and payment dates.

    All deltas are exploded from the invoice row, so they keep the partitioning of the join with receipts.
    """

    def build_delta(day: Column, **values: Column) -> Column:
        names = (name for name in _DELTA_COLUMNS if name != "overdue")
        return struct(
            day.alias("day"),
            *(values.get(name, lit(None)).alias(name) for name in names)
        )

    def build_payment_delta(receipt: Column) -> Column:
        payment_date = receipt["payment_date"]
        line_count = receipt["lines"]
        total_days = line_count * datediff(payment_date, "invoice_date")
        return build_delta(
            greatest("invoice_date", payment_date),
            owed=-receipt["applied"],
            lines=line_count,
            days=total_days,
        )

    invoice_deltas = array(
        build_delta(
            col("invoice_date"),
            issued=when(isnotnull("invoice_date"), 1),
            owed=col("amount"),
        ),
        build_delta(greatest("invoice_date", "due_date")),
    )
    all_deltas = coalesce(
        concat(invoice_deltas, transform("receipts", build_payment_delta)),
        invoice_deltas,
    )
    invoice_window = Window.partitionBy("invoice_id").orderBy("day")
    is_overdue = (col("due_date") <= col("day")) & (
        F.sum("owed").over(invoice_window) != 0
    )
    return (
        invoices.join(receipts, "invoice_id", "left")
        .select("invoice_id", "customer_id", "due_date", inline(all_deltas))
        .groupBy("invoice_id", "customer_id", "due_date", "day")
        .agg(*(F.sum(name).alias(name) for name in _DELTA_COLUMNS if name != "overdue"))
        .withColumn("is_overdue", coalesce_zero(is_overdue.cast("int")))
        .withColumn(
            "overdue",
            col("is_overdue") - lag("is_overdue", default=0).over(invoice_window),
        )
        # Drop the no-op due date delta of an invoice that is already settled by then.
        .filter(
            isnotnull("issued")
            | isnotnull("owed")
            | isnotnull("lines")
            | (col("overdue") != 0)
        )
        .select("invoice_id", "customer_id", "day", *_DELTA_COLUMNS)
    )
