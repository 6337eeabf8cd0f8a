"""Match payments to invoices, using either the payment lines or oldest-first (FIFO) allocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, least, struct, when

from duebook.functions.money import coalesce_zero, safe_divide, total
from duebook.ledger.balances import INVOICE, PAYMENT, account_entries
from duebook.operators.running import RunningAggregator, apply_running_per_key
from duebook.schemas import MONEY, TOTAL


def filter_invoice_links(links: DataFrame) -> DataFrame:
    """Return payment lines linked to an invoice. IDs are not unique across transaction types, so filter on type."""
    return links.filter(
        (col("txn_type") == "Invoice") & col("txn_id").isNotNull()
    ).select(
        "payment_id",
        "line_num",
        col("txn_id").alias("invoice_id"),
        col("amount").alias("applied_amount"),
    )


def invoice_lines(links: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the deduplicated invoice-linked lines of known payments, with the payment date."""
    return (
        filter_invoice_links(links)
        .distinct()
        .join(payments.select("payment_id", "payment_date"), "payment_id")
    )


def days_to_pay(
    invoices: DataFrame, lines: DataFrame, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute the simple and amount-weighted average days to pay over each group's :func:`invoice_lines`."""
    weight = when(col("applied_amount") > 0, col("applied_amount"))
    # Pre-aggregate to one row per invoice and day, so an invoice with many lines cannot skew the join.
    daily = lines.groupBy("invoice_id", "payment_date").agg(
        count("*").alias("lines"), total(weight).alias("weight")
    )
    days = datediff("payment_date", "invoice_date")
    per_invoice = (
        daily.join(invoices, "invoice_id")
        .groupBy("invoice_id", *by)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(days * col("lines")).alias("days"),
            F.sum("weight").alias("weight"),
            F.sum(days * col("weight")).alias("weighted_days"),
            F.sum(when(col("payment_date") > col("due_date"), col("lines"))).alias(
                "late"
            ),
        )
    )
    return per_invoice.groupBy(*by).agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("invoice_count"),
        safe_divide(F.sum("days"), F.sum("lines")).alias("avg_days_to_pay"),
        safe_divide(F.sum("weighted_days"), F.sum("weight")).alias(
            "weighted_days_to_pay"
        ),
        coalesce_zero(F.sum("late")).alias("late_lines"),
    )


def invoice_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Report invoices whose balance differs from amount minus applied payments, and lines with no matching invoice."""
    applied_totals = lines.groupBy("invoice_id").agg(
        count("*").alias("line_count"), total("applied_amount").alias("applied")
    )
    difference = col("difference")
    finding = (
        when(col("amount").isNull(), "unknown_invoice")
        .when(difference > 0, "unexplained_reduction")
        .when(difference < 0, "unposted_payment")
    )
    return (
        invoices.join(applied_totals, "invoice_id", "full")
        .withColumns({name: coalesce_zero(name) for name in ("line_count", "applied")})
        .withColumn(
            "difference", (col("amount") - col("applied") - col("balance")).cast(TOTAL)
        )
        .select(
            "invoice_id",
            finding.alias("finding"),
            "amount",
            "balance",
            "line_count",
            "applied",
            "difference",
        )
        .filter(col("finding").isNotNull())
    )


def oldest_first_allocation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each customer's payments to their unpaid invoices in FIFO order, returning one row per allocation.

    Running totals map each invoice to an interval between 0 and the customer's total billed, and each
    payment to an interval between 0 and the total paid. An allocation is the overlap of an invoice and a
    payment. Every overlap begins at the start of one of its intervals, so scanning the starts in order
    while forward-filling the latest invoice and payment finds them all without a range join.
    """
    entries = account_entries(invoices, payments).filter(
        (col("amount") > 0) & (col("customer_id") != "")
    )
    return apply_running_per_key(
        entries, "customer_id", "entry_id", _match_overlapping_intervals
    )


def _match_overlapping_intervals(
    entries: DataFrame, running: RunningAggregator
) -> DataFrame:
    amount = col("amount")
    entry_type = col("entry_type")
    intervals = running(
        entries,
        by=["customer_id", "entry_type"],
        order=["entry_date", "entry_id"],
        sums={"end": amount},
    ).withColumn("end", col("end").cast(TOTAL))

    # Interval ends increase monotonically, so a running max gives the latest entry of each type.
    entry_struct = struct("end", "entry_id", "entry_date")
    forward_filled = running(
        intervals.withColumn("start", col("end") - amount).drop("amount"),
        by=["customer_id"],
        order=["start", "entry_type"],
        maxima={
            kind: when(entry_type == kind, entry_struct) for kind in (INVOICE, PAYMENT)
        },
    )

    invoice = col(INVOICE)
    payment = col(PAYMENT)
    start = col("start")
    return forward_filled.filter(
        (invoice["end"] > start) & (payment["end"] > start)
    ).select(
        invoice["entry_id"].alias("invoice_id"),
        payment["entry_id"].alias("payment_id"),
        "customer_id",
        (least(invoice["end"], payment["end"]) - start)
        .cast(MONEY)
        .alias("applied_amount"),
        datediff(payment["entry_date"], invoice["entry_date"]).alias("days_to_pay"),
        (invoice["end"] <= payment["end"]).alias("settles_invoice"),
    )
