"""Gap filling, rolling totals and running totals for time series.

These windows run on rows that were already aggregated to days or months, so a group's size is bounded
by the date range regardless of the number of underlying fact rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from duebook.functions.money import coalesce_zero
from duebook.schemas import TOTAL


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a null-filled row for each value of the integer ``period_col`` that is missing from a group.

    Each group spans ``first`` to ``last``, which must enclose its periods and default to its min and max.
    Each row is exploded to fill the gap that follows it, which avoids a join to a calendar table.
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    period = col(period_col)
    start = (
        period
        if first is None
        else when(lag(period).over(window).isNull(), first).otherwise(period)
    )
    stop = coalesce(lead(period).over(window) - 1, period if last is None else last)
    value_cols = [name for name in df.columns if name not in (*by, period_col)]
    return (
        df.withColumns({"_start": start, "_stop": stop})
        .withColumn("_filled", explode(sequence("_start", "_stop")))
        .select(
            *by,
            col("_filled").alias(period_col),
            *(
                when(col("_filled") == period, col(name)).alias(name)
                for name in value_cols
            ),
        )
    )


def rolling_total(
    amount_col: str, by: Sequence[str], period_col: str, first: int, last: int
) -> Column:
    """Sum a monetary column per group over period offsets ``first`` to ``last`` from the current row.

    Returns null if the frame has no non-null values. Spark recomputes a sliding frame for every row; the
    difference of two expanding frames costs the same for a year of days as for a single day.
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    through_end = window.rangeBetween(Window.unboundedPreceding, last)
    before_start = window.rangeBetween(Window.unboundedPreceding, first - 1)
    has_values = count(amount_col).over(through_end) > count(amount_col).over(
        before_start
    )
    return when(
        has_values,
        F.sum(amount_col).over(through_end)
        - coalesce_zero(F.sum(amount_col).over(before_start)),
    ).cast(TOTAL)


def running_total(
    amount_col: str, by: Sequence[Column | str], period_col: str
) -> Column:
    """Sum a monetary column from the group's first period through the current one."""
    window = Window.partitionBy(*by).orderBy(period_col)
    return (
        F.sum(amount_col)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(TOTAL)
    )
