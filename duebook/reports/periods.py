"""Period-to-date, prior-period and trailing measures for revenue and receivables.

Receivables here are the current balances of the invoices issued in a period. For point-in-time balances,
see ``ledger.history.aging_history``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    date_from_unix_date,
    explode,
    floor,
    last_day,
    lit,
    max_by,
    min_by,
    trunc,
    unix_date,
    when,
)

from duebook.functions.dates import month_at, month_index
from duebook.functions.invoices import is_outstanding
from duebook.functions.money import (
    Ratio,
    null_safe_subtract,
    coalesce_zero,
    safe_divide,
    total,
    sum_where,
)
from duebook.operators.series import fill_gaps, running_total, rolling_total

GRAINS = ("day", "month", "quarter", "year", "all")

# Maps each timeline amount column to the short name used in derived measure names.
AMOUNTS = {"revenue": "revenue", "outstanding_ar": "ar"}

# Days are indexed as if every month had this many. The same day n months earlier is then at a fixed
# offset, as a range window frame requires.
MONTH_SLOTS = 31


@dataclass(frozen=True, eq=False)
class Timeline:
    """A gap-filled daily or monthly time series of ``revenue`` and ``outstanding_ar`` per group.

    The invoices are aggregated once. The ``with_`` methods then add measures as window functions over that
    small series, and :meth:`periods` rolls them up to any grain::

        Timeline.of(detail, ["country"], "month", span).with_prior_year().periods("quarter", "year")
    """

    rows: DataFrame
    by: Sequence[str]
    unit: str
    # For each measure, the aggregate expression that rolls it up to a coarser grain.
    rollups: dict[str, Column]

    @classmethod
    def of(
        cls,
        detail: DataFrame,
        by: Sequence[str],
        unit: str,
        span: tuple[date, date] | None = None,
    ) -> Self:
        """Build a timeline at ``day`` or ``month`` grain over ``span``, defaulting to each group's own date range."""
        if unit not in ("day", "month"):
            raise ValueError(f"a timeline steps by day or month, not by {unit}")
        date_to_step, step_to_date = (
            (unix_date, date_from_unix_date)
            if unit == "day"
            else (month_index, month_at)
        )
        if span:
            detail = detail.filter(col("invoice_date").between(*span))
        series = detail.groupBy(*by, date_to_step("invoice_date").alias("_step")).agg(
            total("amount").alias("revenue"),
            sum_where(is_outstanding(), "balance").alias("outstanding_ar"),
        )
        filled = fill_gaps(
            series, by, "_step", *(date_to_step(lit(day)) for day in span or ())
        )

        month = col("_month")
        df = (
            filled.withColumn("_date", step_to_date("_step"))
            .withColumn(
                "_month", month_index("_date") if unit == "day" else col("_step")
            )
            .withColumns(
                {
                    "_quarter": floor(month / 3),
                    "_year": floor(month / 12),
                    "_slot": month * MONTH_SLOTS + F.day("_date"),
                }
            )
        )
        return cls(
            df, by, unit, {amount_col: total(amount_col) for amount_col in AMOUNTS}
        )

    def with_to_date(self) -> Self:
        """Add ``revenue_mtd``, ``_qtd`` and ``_ytd`` and their ``ar`` equivalents, as of each period's last day."""
        measures = {
            f"{short_name}_{suffix}": running_total(
                amount_col, [*self.by, period_col], "_step"
            )
            for amount_col, short_name in AMOUNTS.items()
            for suffix, period_col in {
                "mtd": "_month",
                "qtd": "_quarter",
                "ytd": "_year",
            }.items()
        }
        return self._with(measures, _on_last_day)

    def with_prior(self, period: str) -> Self:
        """Add ``prior_<period>_revenue`` and ``_ar`` for the full ``month`` or ``quarter`` before a period's first day."""
        measures = {
            f"prior_{period}_{short_name}": rolling_total(
                amount_col, self.by, f"_{period}", -1, -1
            )
            for amount_col, short_name in AMOUNTS.items()
        }
        return self._with(measures, _on_first_day)

    def with_prior_year(self) -> Self:
        """Add ``prior_year_revenue`` and ``_ar`` for the same dates one year earlier.

        At day grain, 29 February is compared with the 28th. At coarser grains, every prior-year day is
        counted exactly once, including the leap day.
        """
        output_names = {
            amount_col: f"prior_year_{short_name}"
            for amount_col, short_name in AMOUNTS.items()
        }
        if self.unit == "month":
            return self._with(
                {
                    name: rolling_total(amount_col, self.by, "_month", -12, -12)
                    for amount_col, name in output_names.items()
                },
                total,
            )

        def sum_prior_year(
            amount_col: str, start_offset: int, end_offset: int
        ) -> Column:
            return rolling_total(
                amount_col,
                self.by,
                "_slot",
                start_offset - 12 * MONTH_SLOTS,
                end_offset - 12 * MONTH_SLOTS,
            )

        is_february_end = _is_month_end() & (F.month("_date") == 2)
        is_leap_day = is_february_end & (F.day("_date") == 29)
        columns, rollups = {}, {}
        for amount_col, name in output_names.items():
            same_day_total = sum_prior_year(amount_col, 0, 0)
            columns[name] = when(
                is_leap_day, sum_prior_year(amount_col, -1, -1)
            ).otherwise(same_day_total)
            columns[f"_{name}"] = when(
                is_february_end & ~is_leap_day, sum_prior_year(amount_col, 0, 1)
            ).otherwise(same_day_total)
            rollups[name] = total(
                when(col("grain") == "day", col(name)).otherwise(col(f"_{name}"))
            )
        return replace(
            self, rows=self.rows.withColumns(columns), rollups=self.rollups | rollups
        )

    def with_trailing(self) -> Self:
        """Add ``average_3m``, ``average_6m`` and ``rolling_12m`` of revenue, ending on each period's last day.

        Averages always divide by 3 or 6, even with less history. Windows ending at month end cover whole
        months; all others start just after the same day of an earlier month.
        """

        def sum_trailing_revenue(months: int) -> Column:
            whole_months_total = rolling_total(
                "revenue", self.by, "_month", 1 - months, 0
            )
            if self.unit == "month":
                return whole_months_total
            day_aligned_total = rolling_total(
                "revenue", self.by, "_slot", 1 - months * MONTH_SLOTS, 0
            )
            return when(_is_month_end(), whole_months_total).otherwise(
                day_aligned_total
            )

        measures = {
            f"average_{months}m": sum_trailing_revenue(months).cast("double") / months
            for months in (3, 6)
        }
        return self._with(
            measures | {"rolling_12m": sum_trailing_revenue(12)}, _on_last_day
        )

    def periods(
        self, *grains: str, dates: tuple[date, date] | None = None
    ) -> DataFrame:
        """Return one row per group, ``grain`` and ``period_start``, with all measures added so far.

        The ``dates`` filter is applied after the window functions so that measures still include earlier
        days. The grain ``all`` is a single period with a null start.
        """
        if not grains or not set(grains) <= set(GRAINS[GRAINS.index(self.unit) :]):
            raise ValueError(
                f"cannot read a timeline of {self.unit}s at the grains {grains}"
            )
        df = self.rows.filter(col("_date").between(*dates)) if dates else self.rows
        period_starts = create_map(
            *(
                part
                for grain in grains
                for part in (lit(grain), period_start("_date", grain))
            )
        )
        exploded = df.select("*", explode(period_starts).alias("grain", "period_start"))
        keys = [*self.by, "grain", "period_start"]
        if grains == (self.unit,):
            return exploded.select(*keys, *self.rollups)
        return exploded.groupBy(*keys).agg(
            *(rollup.alias(name) for name, rollup in self.rollups.items())
        )

    def _with(
        self, measures: dict[str, Column], rollup: Callable[[str], Column]
    ) -> Self:
        rollups = self.rollups | {name: rollup(name) for name in measures}
        return replace(self, rows=self.rows.withColumns(measures), rollups=rollups)


def _on_first_day(measure: str) -> Column:
    return min_by(measure, "_date")


def _on_last_day(measure: str) -> Column:
    return max_by(measure, "_date")


def _is_month_end() -> Column:
    return col("_date") == last_day("_date")


def period_start(date_col: str, grain: str) -> Column:
    """Truncate ``date_col`` to the first day of its period."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain}; choose from {', '.join(GRAINS)}")
    if grain == "all":
        return lit(None).cast("date")
    return col(date_col) if grain == "day" else trunc(date_col, grain)


def revenue_change(period: str) -> Ratio:
    """Return revenue growth over the prior ``month``, ``quarter`` or ``year``. The numerator is the variance."""
    prior_revenue = col(f"prior_{period}_revenue")
    return Ratio(null_safe_subtract(col("revenue"), prior_revenue), prior_revenue)


def growth_flag(variance: Column) -> Column:
    return (
        when(variance > 0, "Growing").when(variance < 0, "Declining").otherwise("Flat")
    )


def trend_arrow(variance: Column) -> Column:
    return when(variance > 0, "▲").when(variance < 0, "▼").otherwise("—")


def ar_turnover() -> Column:
    """Return revenue divided by the mean of the period's and the prior month's receivables (not annualized)."""
    return safe_divide(
        col("revenue") * 2,
        coalesce_zero("outstanding_ar") + coalesce_zero("prior_month_ar"),
    )
