"""Warehouse views used by reports and models.

The customer table grows with the business, so no join here forces a broadcast; Spark chooses one when the
table is small enough. Otherwise both sides are shuffled directly from their scans, and adaptive query execution
splits partitions skewed by customers with many invoices. Per-customer views aggregate before joining.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from duebook.functions.dates import month_start
from duebook.functions.invoices import (
    AGING_BUCKETS,
    aging_bucket,
    days_past_due,
    is_outstanding,
)
from duebook.functions.money import total


def join_customers(
    df: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``customer_name`` and ``country``. By default, rows with no matching customer are dropped."""
    customer_lookup = customers.select(
        "customer_id", col("display_name").alias("customer_name"), "country"
    )
    return df.join(customer_lookup, "customer_id", how)


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    return df.join(customers, "customer_id", "left_semi")


def invoice_detail(invoices: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return the invoices of known customers with aging columns. Settled invoices are Current regardless of age."""
    days = days_past_due(as_of)
    bucket = when(col("balance") == 0, AGING_BUCKETS[0]).otherwise(aging_bucket(days))
    return join_customers(invoices, customers).select(
        "invoice_id",
        "customer_id",
        "customer_name",
        "country",
        "invoice_date",
        "due_date",
        "amount",
        "balance",
        "status",
        days.alias("days_past_due"),
        bucket.alias("aging_bucket"),
    )


def ar_aging(invoices: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Filter :func:`invoice_detail` to outstanding invoices, ignoring the stored status."""
    return (
        invoice_detail(invoices, customers, as_of)
        .filter(is_outstanding())
        .drop("status")
    )


def sales_summary(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate billed revenue and invoice count per known customer and month."""
    monthly = invoices.groupBy(
        "customer_id", month_start("invoice_date").alias("revenue_month")
    ).agg(total("amount").alias("total_revenue"), count("*").alias("invoice_count"))
    return join_customers(monthly, customers).select(
        "customer_id",
        "customer_name",
        "country",
        "revenue_month",
        "total_revenue",
        "invoice_count",
    )


def cash_received(payments: DataFrame) -> DataFrame:
    """Aggregate cash received and payment count per month and payment method, across all payments."""
    return payments.groupBy(
        month_start("payment_date").alias("payment_month"), "payment_method"
    ).agg(total("amount").alias("total_received"), count("*").alias("payment_count"))
