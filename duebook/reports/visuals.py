"""Registry mapping each report visual's name to a function of the report model and the user's filters."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.ledger.accounts import BALANCE_SHEET, PROFIT_AND_LOSS, account_rollup
from duebook.ledger.aging import ar_concentration, top_debtors
from duebook.ledger.quality import status_mix
from duebook.ml.names import BASE
from duebook.ml.risk import count_risk_tiers
from duebook.reports import forecasts, pages
from duebook.reports.filters import ReportFilter
from duebook.reports.model import ReportModel


def _actual_vs_forecast(model: ReportModel, filters: ReportFilter) -> DataFrame:
    return forecasts.actual_vs_forecast(
        model.sliced(filters).detail, model.forecast_within(filters)
    )


def _collections_priority(model: ReportModel, filters: ReportFilter) -> DataFrame:
    return pages.prioritize_collections(model.sliced(filters).aging, model.predictions)


def _scenario_page(model: ReportModel, filters: ReportFilter) -> DataFrame:
    return forecasts.build_scenario_page(
        model.forecast_within(filters), filters.scenario or BASE
    )


def _forecast_band(model: ReportModel, filters: ReportFilter) -> DataFrame:
    return forecasts.forecast_band(
        model.forecast_within(filters), filters.scenario or BASE
    )


VISUALS: dict[str, Callable[[ReportModel, ReportFilter], DataFrame]] = {
    "overview": pages.financial_overview,
    "actual_vs_forecast": _actual_vs_forecast,
    "status_mix": lambda model, filters: status_mix(model.sliced(filters).detail),
    "top_debtors": lambda model, filters: top_debtors(model.sliced(filters).aging),
    "concentration": lambda model, filters: ar_concentration(
        model.sliced(filters).aging, model.aging
    ),
    "call_list": _collections_priority,
    "collections_cards": pages.collections_cards,
    "risk_tiers": lambda model, filters: count_risk_tiers(
        model.sliced(filters).predictions
    ),
    "risk_by_month": pages.risk_insights,
    "statement_ratios": lambda model, filters: pages.statement_ratios(
        model.invoices_for(filters), filters=filters
    ),
    "pl_matrix": lambda model, _: account_rollup(
        model.accounts, (PROFIT_AND_LOSS,)
    ).drop("statement"),
    "bs_matrix": lambda model, _: account_rollup(model.accounts, (BALANCE_SHEET,)).drop(
        "statement"
    ),
    "scenarios": _scenario_page,
    "scenario_lines": lambda model, filters: forecasts.scenario_lines(
        model.forecast_within(filters)
    ),
    "forecast_band": _forecast_band,
    "outlook": lambda model, filters: forecasts.summarize_forecast(
        model.forecast_within(filters), model.as_of
    ),
    "totals": pages.sliced_totals,
}
