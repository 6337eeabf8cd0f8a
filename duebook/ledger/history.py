"""Historical receivables aging, reconstructed from invoices and their payment lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from duebook.functions.dates import last_month_end, month_at, month_index, month_number
from duebook.functions.invoices import AGING_BUCKETS, AGING_LIMITS
from duebook.functions.money import coalesce_zero, total, sum_where
from duebook.operators.series import running_total

# Sets of month-ends are encoded as bitmasks. Each bigint covers a five-year block (the "era" column).
MONTHS_PER_BITMASK = 60


def aging_history(
    invoices: DataFrame, payment_lines: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Return month-end aging snapshots from ``start`` to ``as_of``.

    Each snapshot has the invoice count, distinct customer count and open balance per aging bucket.

    An invoice keeps the same balance and bucket for several consecutive months. These intervals are
    aggregated first, and only the aggregates are exploded into months, so the cost does not scale
    with invoices times months.
    """
    first = month_number(start)
    last = month_number(last_month_end(as_of))
    intervals = _encode_month_bitmasks(
        _split_by_aging_bucket(
            _build_balance_intervals(invoices, payment_lines, first, last), first
        ),
        first,
    )

    # Totals group intervals covering the same months; distinct counts need the union of each customer's intervals.
    is_total_row = col("customer_id").isNull()
    group_cols = ["aging_bucket", "era"]
    totals_by_bitmask = (
        intervals.withColumn("spell", col("months"))
        .groupingSets(
            [[*group_cols, "spell"], [*group_cols, "customer_id"]],
            *group_cols,
            "spell",
            "customer_id",
        )
        .agg(
            bit_or("months").alias("months"),
            count("*").alias("invoices"),
            total("owed").alias("owed"),
        )
        .groupBy(*group_cols, "months")
        .agg(
            F.sum(when(is_total_row, col("invoices"))).alias("invoices"),
            count("customer_id").alias("customers"),
            sum_where(is_total_row, "owed").alias("owed"),
        )
    )
    return (
        totals_by_bitmask.withColumn(
            "bit", explode(sequence(lit(0), lit(MONTHS_PER_BITMASK - 1)))
        )
        .filter(bit_get("months", "bit") == 1)
        .groupBy((col("era") + col("bit")).alias("month"), "aging_bucket")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            F.sum("customers").alias("customer_count"),
            total("owed").alias("open_balance"),
        )
        .withColumn("month", last_day(month_at("month")))
        .withColumnRenamed("month", "month_end")
    )


def _build_balance_intervals(
    invoices: DataFrame, payment_lines: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Return each invoice's balance (``owed``) between payments, from month ``since`` to ``until`` inclusive."""
    invoice_window = Window.partitionBy("invoice_id").orderBy("month")
    # At most one row per invoice and month, however many payment lines an invoice has.
    monthly_payments = (
        payment_lines.groupBy("invoice_id", month_index("payment_date").alias("month"))
        .agg(coalesce_zero(total("applied_amount")).alias("applied"))
        .withColumns(
            {
                "paid": running_total("applied", ["invoice_id"], "month"),
                "turn": row_number().over(invoice_window),
                "next_month": lead("month").over(invoice_window),
            }
        )
    )

    def build_interval(
        balance: Column, start_month: Column, exclusive_end_col: str
    ) -> Column:
        return struct(
            balance.alias("owed"),
            greatest(start_month, "issued").alias("since"),
            least(col(exclusive_end_col) - 1, lit(last_month)).alias("until"),
        )

    amount = col("amount")
    before_any_payment = build_interval(
        when(coalesce_zero("turn") <= 1, amount), col("issued"), "month"
    )
    after_payment = build_interval(amount - col("paid"), col("month"), "next_month")
    return (
        invoices.withColumn(
            "issued", greatest(month_index("invoice_date"), lit(first_month))
        )
        .join(monthly_payments, "invoice_id", "left")
        .withColumn("debts", array(before_any_payment, after_payment))
        .select("customer_id", "due_date", inline("debts"))
        .filter((col("owed") > 0) & (col("since") <= col("until")))
    )


def _split_by_aging_bucket(intervals: DataFrame, first_month: int) -> DataFrame:
    """Split balance intervals at aging bucket boundaries. Those without a due date go in the oldest bucket."""
    bucket_exit_months = {
        f"leaves_{i}": coalesce(
            month_index(date_add("due_date", limit + 1)), lit(first_month)
        )
        for i, limit in enumerate(AGING_LIMITS.values())
    }
    boundaries = [col("since"), *map(col, bucket_exit_months), col("until") + 1]
    bucket_intervals = [
        struct(
            lit(bucket).alias("aging_bucket"),
            greatest(boundaries[i], "since").alias("since"),
            least(boundaries[i + 1] - 1, "until").alias("until"),
        )
        for i, bucket in enumerate(AGING_BUCKETS)
    ]
    return (
        intervals.withColumns(bucket_exit_months)
        .withColumn("spells", array(*bucket_intervals))
        .select("customer_id", "owed", inline("spells"))
        .filter(col("since") <= col("until"))
    )


def _encode_month_bitmasks(intervals: DataFrame, first_month: int) -> DataFrame:
    """Return one row per interval and overlapping ``era``, with a bit set in ``months`` for each month covered."""
    since = col("since")
    era = col("era")
    one = lit(1).cast("bigint")
    era_starts = sequence(
        since - (since - first_month) % MONTHS_PER_BITMASK,
        "until",
        lit(MONTHS_PER_BITMASK),
    )
    start_bit = greatest(since - era, lit(0))
    end_bit = least(col("until") - era + 1, lit(MONTHS_PER_BITMASK))
    bitmask = call_function("shiftleft", one, end_bit) - call_function(
        "shiftleft", one, start_bit
    )
    return intervals.withColumn("era", explode(era_starts)).withColumn(
        "months", bitmask
    )
