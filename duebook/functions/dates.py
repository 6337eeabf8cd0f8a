"""Calendar arithmetic. A month is represented by its first day."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, lit, trunc, when, year


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return the number of months since January 1970, for month arithmetic and window range frames."""
    return (year(day) - 1970) * 12 + F.month(day) - 1


def month_number(day: date) -> int:
    """Return the :func:`month_index` of a Python date."""
    return (day.year - 1970) * 12 + day.month - 1


def month_number_to_date(month: int) -> date:
    """Return the first day of the month with the given :func:`month_number`."""
    return date(1970 + month // 12, month % 12 + 1, 1)


def subtract_months(day: date, num_months: int) -> date:
    """Subtract months from a date, clamping to the end of the target month. A month end maps to a month end."""
    month_end = month_number_to_date(month_number(day) - num_months + 1) - timedelta(
        days=1
    )
    return (
        month_end
        if day == last_month_end(day)
        else month_end.replace(day=min(day.day, month_end.day))
    )


def month_at(index: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return add_months(lit(date(1970, 1, 1)), index)


def months_after(as_of: date, num_months: int) -> Column:
    """Return an array of the first ``num_months`` months that start after ``as_of``."""
    current_month = month_start(lit(as_of))
    return array(
        *(add_months(current_month, offset + 1) for offset in range(num_months))
    )


def last_month_end(as_of: date) -> date:
    """Return the latest month end on or before ``as_of``."""
    return (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)


def stamp(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by the session or system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept '2024-7'."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
