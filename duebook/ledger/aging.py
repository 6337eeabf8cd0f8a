"""Accounts receivable aging and concentration reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from duebook.functions.invoices import (
    AGING_BUCKETS,
    aging_bucket,
    days_past_due,
    is_outstanding,
)
from duebook.functions.money import Ratio, coalesce_zero, safe_divide, total, sum_where
from duebook.ledger.views import join_customers
from duebook.operators.rows import top_n_with_ties

TOP_DEBTORS = 8
BUCKET_COLUMNS = dict(
    zip(
        AGING_BUCKETS,
        ("not_due", "days_1_30", "days_31_60", "days_61_90", "days_over_90"),
    )
)


def aging_summary(invoices: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's outstanding balance by aging bucket and their share of total receivables."""
    bucket = F.col("aging_bucket")
    balances = (
        invoices.filter(is_outstanding())
        .withColumn("aging_bucket", aging_bucket(days_past_due(as_of)))
        .groupBy("customer_id")
        .agg(
            *(
                coalesce_zero(sum_where(bucket == name, "balance")).alias(col)
                for name, col in BUCKET_COLUMNS.items()
            ),
            total("balance").alias("total_balance"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )
    debtors = join_customers(balances, customers)
    share = safe_divide(
        F.col("total_balance"), debtors.agg(total("total_balance")).scalar()
    )
    return debtors.select(
        "customer_id",
        "customer_name",
        *balances.columns[1:],
        share.alias("share_of_ar"),
    )


def top_debtors(aging: DataFrame, top_n: int = TOP_DEBTORS) -> DataFrame:
    """Return the top customer names by balance, including ties, with one row per non-empty aging bucket.

    The buckets are pivoted before ranking and unpivoted afterwards, so the invoices are scanned only once.
    """
    bucket = F.col("aging_bucket")
    balances_by_name = aging.groupBy("customer_name").agg(
        total("balance").alias("name_balance"),
        *(sum_where(bucket == name, "balance").alias(name) for name in AGING_BUCKETS),
    )
    return (
        top_n_with_ties(balances_by_name, [], "name_balance", top_n)
        .unpivot(
            ["customer_name", "name_balance", "rank"],
            list(AGING_BUCKETS),
            "aging_bucket",
            "bucket_balance",
        )
        .filter(F.col("bucket_balance").isNotNull())
        .select(
            "customer_name",
            "aging_bucket",
            "bucket_balance",
            "name_balance",
            F.col("rank").alias("debtor_rank"),
        )
    )


def ar_concentration(
    aging: DataFrame,
    unfiltered: DataFrame,
    group_cols: Sequence[str] = (),
    top_n: int = TOP_DEBTORS,
) -> DataFrame:
    """Return the balance of each group's top customer names as a share of all receivables in ``unfiltered``."""
    balances_by_name = aging.groupBy(*group_cols, "customer_name").agg(
        total("balance").alias("name_balance")
    )
    share = Ratio(F.col("top_balance"), F.col("total_ar"))
    return (
        top_n_with_ties(balances_by_name, group_cols, "name_balance", top_n)
        .groupBy(*group_cols)
        .agg(count("*").alias("top_names"), total("name_balance").alias("top_balance"))
        .filter(F.col("top_names") > 0)
        .withColumn("total_ar", unfiltered.agg(total("balance")).scalar())
        .withColumns({"top_share": share.value, "top_percent": share.percent()})
    )
