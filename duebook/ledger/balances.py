"""Customer balances, invoice statuses and account statements, recomputed from invoices and payments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from duebook.functions.invoices import invoice_status, is_outstanding
from duebook.functions.money import coalesce_zero, safe_divide, total
from duebook.ledger.views import filter_known_customers
from duebook.operators.running import RunningAggregator, apply_running_per_key
from duebook.schemas import TOTAL

INVOICE, PAYMENT = "invoice", "payment"


def customer_balances(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Recompute each customer's ``balance`` from their unpaid invoices.

    ``stated_balance`` holds the source value, and ``correction`` is ``balance - stated_balance``.
    """
    outstanding = (
        invoices.filter(is_outstanding())
        .groupBy("customer_id")
        .agg(total("balance").alias("balance"), count("*").alias("unpaid_invoices"))
    )
    return (
        customers.withColumnRenamed("balance", "stated_balance")
        .join(outstanding, "customer_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("balance", "unpaid_invoices")}
        )
        .withColumn("correction", (col("balance") - col("stated_balance")).cast(TOTAL))
    )


def status_restatement(invoices: DataFrame, as_of: date) -> DataFrame:
    """Summarize invoices by stored status and the status recomputed for ``as_of``."""
    transitions = invoices.groupBy(
        col("status").alias("stored_status"),
        invoice_status(col("balance"), col("due_date"), as_of).alias("new_status"),
    ).agg(count("*").alias("invoice_count"), total("balance").alias("total_balance"))
    stored_status_count = F.sum("invoice_count").over(
        Window.partitionBy("stored_status")
    )
    return transitions.withColumn(
        "share_of_stored", safe_divide(col("invoice_count"), stored_status_count)
    )


def account_entries(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Union invoices and payments as ``(entry_type, entry_id, customer_id, entry_date, amount)``."""
    invoice_entries = invoices.select(
        lit(INVOICE), "invoice_id", "customer_id", "invoice_date", "amount"
    )
    payment_entries = payments.select(
        lit(PAYMENT), "payment_id", "customer_id", "payment_date", "amount"
    )
    return invoice_entries.union(payment_entries).toDF(
        "entry_type", "entry_id", "customer_id", "entry_date", "amount"
    )


def customer_statement(
    invoices: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each known customer's invoices and payments with a running balance.

    Entries are numbered in date order, with invoices before payments on the same day.
    """
    amount = col("amount")
    entries = account_entries(invoices, payments).withColumn(
        "amount", when(col("entry_type") == INVOICE, amount).otherwise(-amount)
    )

    def add_running_balance(df: DataFrame, running_agg: RunningAggregator) -> DataFrame:
        return running_agg(
            filter_known_customers(df, customers),
            by=["customer_id"],
            order=["entry_date", "entry_type", "entry_id"],
            sums={"entry_no": lit(1), "running_balance": amount},
        )

    return apply_running_per_key(
        entries, "customer_id", "entry_id", add_running_balance
    ).select(
        "entry_type",
        "entry_id",
        "customer_id",
        "entry_no",
        "entry_date",
        amount.alias("signed_amount"),
        col("running_balance").cast(TOTAL),
    )
