"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling the ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from duebook.functions.dates import month_at, month_index

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def approx_active_customers(invoices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct customers invoiced per month and over the trailing twelve months.

    The trailing count merges the monthly HyperLogLog sketches, so the invoices are scanned only once.
    """
    # Hash the IDs because the sketch ignores empty strings, which are valid customer IDs.
    monthly = invoices.groupBy(*by, month_index("invoice_date").alias("month")).agg(
        count("*").alias("invoice_count"),
        hll_sketch_agg(xxhash64("customer_id"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    trailing_year = Window.partitionBy(*by).orderBy("month").rangeBetween(-11, 0)
    return monthly.select(
        *by,
        month_at("month").alias("month_start"),
        "invoice_count",
        hll_sketch_estimate("sketch").alias("active_customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_year)).alias(
            "active_customers_12m"
        ),
    )


def approx_overdue_quantiles(
    aging: DataFrame, by: Sequence[str], as_of: date
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days past due and balance for overdue invoices."""
    metrics = {"days": "days_past_due", "balance": "balance"}
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    aggregated = (
        aging.filter(F.col("due_date") < lit(as_of))
        .groupBy(*by)
        .agg(
            count("*").alias("invoice_count"),
            *(
                percentile_approx(col, quantiles, QUANTILE_ACCURACY).alias(name)
                for name, col in metrics.items()
            ),
        )
    )
    estimates = [
        F.col(name)[i].alias(f"{name}_p{percentile}")
        for name in metrics
        for i, percentile in enumerate(PERCENTILES)
    ]
    return aggregated.select(*by, "invoice_count", *estimates)


def frequent_customers(df: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return customers with at least ``1 / inverse_support`` of the rows, along with their row count and the total.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false negatives. A second
    scan counts only those, so the long tail of customers is never shuffled.
    """
    sketch = df.freqItems(["customer_id"], support=0.5 / inverse_support)
    candidates = sketch.select(explode(sketch.columns[0]).alias("customer_id"))
    return (
        df.join(broadcast(candidates), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .filter(F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
    )
