"""Invoice status and aging expressions, derived from the balance and due date as of a given date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when

PAID, OPEN, OVERDUE = "Paid", "Open", "Overdue"

# Aging buckets and their inclusive upper bounds in days past due; the last bucket is open-ended.
AGING_LIMITS = {"Current": 0, "1-30 Days": 30, "31-60 Days": 60, "61-90 Days": 90}
AGING_BUCKETS = (*AGING_LIMITS, "90+ Days")


def invoice_status(balance: Column, due_date: Column, as_of: date) -> Column:
    """Return Paid if the balance is exactly 0, Overdue if the due date has passed, and Open otherwise."""
    return when(balance == 0, PAID).when(due_date < lit(as_of), OVERDUE).otherwise(OPEN)


def days_past_due(as_of: date | Column) -> Column:
    """Return the signed number of days from ``due_date`` to ``as_of``, or null if there is no due date."""
    return datediff(lit(as_of), "due_date")


def aging_bucket(days: Column) -> Column:
    """Map days past due to an aging bucket. Invoices without a due date fall into the oldest bucket."""
    buckets = [when(days <= limit, name) for name, limit in AGING_LIMITS.items()]
    return coalesce(*buckets, lit(AGING_BUCKETS[-1]))


def is_outstanding() -> Column:
    """Match invoices with a positive balance. Credit balances are not receivables."""
    return col("balance") > 0


def is_overdue() -> Column:
    return col("status") == OVERDUE


def is_unsettled() -> Column:
    return col("status").isin(OPEN, OVERDUE)


def can_be_at_risk() -> Column:
    """Match invoices with an unsettled status or a non-zero balance. This filters out most of a ledger."""
    return is_unsettled() | (col("balance") != 0)
