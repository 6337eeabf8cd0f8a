"""User-selected filters for report pages."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class ReportFilter:
    """Filter on a date range (inclusive), invoice statuses, risk tiers and a scenario; None selects all.

    A measure's own predicate overrides the filter on that column instead of narrowing it, so the count
    of open invoices stays meaningful while Overdue is selected. Measures therefore apply the filter
    through conditional aggregation rather than reading pre-filtered rows.
    """

    dates: tuple[date, date] | None = None
    statuses: Sequence[str] | None = None
    tiers: Sequence[str] | None = None
    scenario: str | None = None

    def with_status(self, status: str) -> Self:
        return replace(self, statuses=(status,))

    def with_tier(self, tier: str) -> Self:
        return replace(self, tiers=(tier,))

    def at_any_date(self) -> Self:
        return replace(self, dates=None)

    def keeps_date(self, column: str) -> Column:
        return lit(True) if self.dates is None else col(column).between(*self.dates)

    def keeps_invoice(self) -> Column:
        """Return the predicate for invoice rows. The ``risk_tier`` column is required only if tiers are selected."""
        return (
            self.keeps_date("invoice_date")
            & _matches_selection("status", self.statuses)
            & _matches_selection("risk_tier", self.tiers)
        )

    def keeps_forecast(self) -> Column:
        scenarios = None if self.scenario is None else [self.scenario]
        return self.keeps_date("forecast_month") & _matches_selection(
            "scenario", scenarios
        )


def _matches_selection(column: str, selected_values: Sequence[str] | None) -> Column:
    return (
        lit(True)
        if selected_values is None
        else col(column).isin(list(selected_values))
    )


NO_FILTER = ReportFilter()
