"""Time intelligence measures for each period in a date range, which may start and end on any day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from duebook.functions.dates import (
    month_number_to_date,
    last_month_end,
    month_number,
    subtract_months,
)
from duebook.functions.invoices import is_outstanding
from duebook.functions.money import sum_where
from duebook.operators.rows import union_all
from duebook.reports.periods import Timeline

DateRange = tuple[date, date]

_ONE_DAY = timedelta(days=1)
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def get_lookback_range(date_range: DateRange) -> DateRange:
    """Extend the date range to cover the 12-month lookback that the measures need."""
    return month_number_to_date(month_number(date_range[0]) - 12), date_range[1]


def compute_time_measures(
    detail_df: DataFrame, group_cols: Sequence[str], grain: str, date_range: DateRange
) -> DataFrame:
    """Compute all :class:`Timeline` measures per group and ``period_start``.

    Periods made up of full months use a monthly timeline. Only the first and last periods can contain a partial
    month. These are aggregated directly from the invoices to avoid generating a row per group per day.
    """
    first_period, last_period = (
        _clip_period(day, grain, date_range) for day in date_range
    )
    partial_periods = [
        period
        for period in dict.fromkeys((first_period, last_period))
        if grain != "day" and _has_partial_month(period)
    ]
    aligned_range = (
        (
            first_period[1] + _ONE_DAY
            if first_period in partial_periods
            else date_range[0]
        ),
        last_period[0] - _ONE_DAY if last_period in partial_periods else date_range[1],
    )
    result_dfs = []
    if partial_periods:
        partial_df = detail_df.groupBy(*group_cols).agg(
            array(*(_period_sums(period, grain) for period in partial_periods)).alias(
                "periods"
            )
        )
        result_dfs.append(partial_df.select(*group_cols, inline("periods")))
    if aligned_range[0] <= aligned_range[1] or not partial_periods:
        timeline = Timeline.of(
            detail_df,
            group_cols,
            "day" if grain == "day" else "month",
            get_lookback_range(aligned_range),
        )
        measures = (
            timeline.with_to_date()
            .with_prior("month")
            .with_prior("quarter")
            .with_prior_year()
            .with_trailing()
        )
        result_dfs.append(measures.periods(grain, dates=aligned_range).drop("grain"))
    return union_all(result_dfs)


def _has_partial_month(date_range: DateRange) -> bool:
    return date_range[0].day > 1 or date_range[1] != last_month_end(date_range[1])


def _get_period_bounds(day: date, grain: str, periods_back: int = 0) -> DateRange:
    """Return the bounds of the month, quarter or year containing ``day``, shifted back by ``periods_back``."""
    months = _MONTHS_PER_GRAIN[grain]
    start_month = (month_number(day) // months - periods_back) * months
    return (
        month_number_to_date(start_month),
        month_number_to_date(start_month + months) - _ONE_DAY,
    )


def _clip_period(day: date, grain: str, date_range: DateRange) -> DateRange:
    start_date, end_date = (
        _get_period_bounds(day, grain) if grain in _MONTHS_PER_GRAIN else date_range
    )
    return max(start_date, date_range[0]), min(end_date, date_range[1])


def _period_sums(date_range: DateRange, grain: str) -> Column:
    start_date, end_date = date_range

    def sum_revenue(start: date, end: date) -> Column:
        return sum_where(col("invoice_date").between(start, end), "amount")

    def sum_outstanding_ar(start: date, end: date) -> Column:
        return sum_where(
            col("invoice_date").between(start, end) & is_outstanding(), "balance"
        )

    def sum_trailing_revenue(months: int) -> Column:
        return sum_revenue(subtract_months(end_date, months) + _ONE_DAY, end_date)

    aggs = {
        "revenue": sum_revenue(*date_range),
        "outstanding_ar": sum_outstanding_ar(*date_range),
        "rolling_12m": sum_trailing_revenue(12),
    }
    aggs |= {
        f"average_{months}m": sum_trailing_revenue(months).cast("double") / months
        for months in (3, 6)
    }
    for metric, sum_fn in {"revenue": sum_revenue, "ar": sum_outstanding_ar}.items():
        aggs |= {
            f"{metric}_{period[0]}td": sum_fn(
                _get_period_bounds(end_date, period)[0], end_date
            )
            for period in _MONTHS_PER_GRAIN
        }
        aggs |= {
            f"prior_{period}_{metric}": sum_fn(
                *_get_period_bounds(start_date, period, 1)
            )
            for period in ("month", "quarter")
        }
        aggs[f"prior_year_{metric}"] = sum_fn(
            subtract_months(start_date - _ONE_DAY, 12) + _ONE_DAY,
            subtract_months(end_date, 12),
        )
    aggs["period_start"] = lit(
        _get_period_bounds(start_date, grain)[0] if grain in _MONTHS_PER_GRAIN else None
    ).cast("date")
    return struct(*(expr.alias(name) for name, expr in aggs.items()))
