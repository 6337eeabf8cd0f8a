"""Any of the sixty report measures, for any grouping, time grain and filter."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    year,
)

from duebook.functions.invoices import is_outstanding
from duebook.functions.money import total
from duebook.ledger.aging import ar_concentration
from duebook.ledger.settlement import days_to_pay
from duebook.operators.rows import join_groups, union_all
from duebook.reports import insights, kpis, periods
from duebook.reports.calendar import calendar
from duebook.reports.filters import NO_FILTER, ReportFilter
from duebook.reports.forecasts import summarize_forecast
from duebook.reports.model import ReportModel
from duebook.reports.periods import period_start
from duebook.reports.time_measures import get_lookback_range, compute_time_measures
from duebook.sources import materialize

INVOICE_MEASURES = (
    "total_revenue",
    "outstanding_ar",
    "collection_rate",
    "active_customers",
    "overdue_amount",
    "paid_invoices",
    "open_invoices",
    "overdue_invoices",
    "overdue_rate",
    "dso",
    "gross_margin",
    "collection_efficiency",
    "average_invoice_value",
    "revenue_per_customer",
    "collection_rate_insight",
    "portfolio_health_insight",
    "gross_margin_insight",
    "dso_insight",
    "collection_efficiency_insight",
)
RISK_MEASURES = (
    "high_invoices",
    "medium_invoices",
    "value_at_risk",
    "daily_financing_cost",
    "value_at_risk_share",
    "high_risk_customers",
    "risk_count_insight",
    "risk_value_insight",
    "collections_insight",
)
TIME_MEASURES = (
    "revenue_mtd",
    "revenue_qtd",
    "revenue_ytd",
    "ar_mtd",
    "ar_qtd",
    "ar_ytd",
    "prior_month_revenue",
    "prior_quarter_revenue",
    "prior_year_revenue",
    "prior_month_ar",
    "prior_year_ar",
    "month_variance",
    "month_variance_ratio",
    "quarter_variance",
    "quarter_variance_ratio",
    "year_variance",
    "year_variance_ratio",
    "average_3m",
    "average_6m",
    "rolling_12m",
    "growth_flag",
    "trend_arrow",
    "ar_turnover",
    "revenue_trend_insight",
)
FORECAST_MEASURES = (
    "next_month_forecast",
    "forecast_insight",
    "scenario_spread_insight",
)
MODEL_MEASURES = ("model_auc", "model_auc_insight")

# What the risk measures read of an invoice and its prediction, and what all measures do.
_RISK_INPUT_COLUMNS = (
    "invoice_date",
    "balance",
    "status",
    "risk_tier",
    "scored_customer_id",
    "implicit_cost_at_current_rate",
)
_MEASURE_INPUT_COLUMNS = (
    "invoice_id",
    "customer_id",
    "customer_name",
    "due_date",
    "amount",
    *_RISK_INPUT_COLUMNS,
)


@dataclass(frozen=True, eq=False)
class _Request:
    """What was asked for. ``invoices`` has the predictions beside it only if they select or group invoices."""

    model: ReportModel
    invoices: DataFrame
    predicted: DataFrame
    by: list[str]
    grain: str
    filters: ReportFilter
    span: tuple[date, date]

    def keys(self, but: str | None = None) -> list[str]:
        """The grouping of invoices, less a column on which a measure has its own condition."""
        return [
            name for name in (*self.by, "period_start") if name not in ("scenario", but)
        ]

    def in_periods(self, rows: DataFrame, day: str) -> DataFrame:
        """The rows within the selected dates, each with the start of its period."""
        return rows.filter(self.filters.keeps_date(day)).withColumn(
            "period_start", period_start(day, self.grain)
        )

    def selected_invoices(self) -> DataFrame:
        dated = self.in_periods(self.invoices, "invoice_date")
        return dated.filter(
            self.filters.keeps_invoice() & col("invoice_date").isNotNull()
        )


def _invoice_inputs(request: _Request) -> Iterator[DataFrame]:
    invoices = request.in_periods(request.invoices, "invoice_date")
    totals = kpis.invoice_totals(request.filters)
    if "status" in request.by:
        own_status = {name: totals.pop(name) for name in kpis.STATUS_TOTALS}
        yield kpis.totals_by(invoices, request.keys(but="status"), own_status)
    yield kpis.totals_by(invoices, request.keys(), totals)


def _risk_inputs(request: _Request) -> Iterator[DataFrame]:
    predicted = request.in_periods(request.predicted, "invoice_date")
    yield kpis.totals_by(
        predicted, request.keys(but="risk_tier"), kpis.risk_totals(request.filters)
    )


def _time_inputs(request: _Request) -> Iterator[DataFrame]:
    invoices = request.invoices.filter(request.filters.at_any_date().keeps_invoice())
    measured = compute_time_measures(
        invoices, request.keys(but="period_start"), request.grain, request.span
    )
    yield measured.withColumn("ar_turnover", periods.ar_turnover()).drop(
        "outstanding_ar"
    )


def _concentration_inputs(request: _Request) -> Iterator[DataFrame]:
    yield ar_concentration(
        request.selected_invoices().filter(is_outstanding()),
        request.model.aging,
        request.keys(),
    )


def _forecast_inputs(request: _Request) -> Iterator[DataFrame]:
    forecast = request.in_periods(request.model.forecast, "forecast_month")
    yield summarize_forecast(
        forecast,
        request.model.as_of,
        [key for key in request.keys() if key in forecast.columns],
    )


def _scenario_inputs(request: _Request) -> Iterator[DataFrame]:
    forecast = request.in_periods(
        request.model.forecast.filter(request.filters.keeps_forecast()),
        "forecast_month",
    )
    keys = [key for key in (*request.by, "period_start") if key in forecast.columns]
    yield forecast.groupBy(*keys).agg(
        total("forecast_revenue").alias("forecast_revenue")
    )


def _model_inputs(request: _Request) -> Iterator[DataFrame]:
    yield kpis.model_auc(request.model.metadata)


def _settlement_inputs(request: _Request) -> Iterator[DataFrame]:
    if request.model.lines is None:
        yield request.invoices.sparkSession.range(1).select(
            lit(0.0).alias("avg_days_to_pay")
        )
    else:
        paid = days_to_pay(
            request.selected_invoices(), request.model.lines, request.keys()
        )
        yield paid.select(*request.keys(), "avg_days_to_pay")


def _liquidity_inputs(request: _Request) -> Iterator[DataFrame]:
    if request.model.liquidity is None:
        yield request.invoices.sparkSession.range(1).select(
            lit(None).cast("double").alias("current_ratio")
        )
    else:
        months = request.in_periods(request.model.liquidity, "month_start")
        yield months.groupBy("period_start").agg(
            max_by("current_ratio", "month_start").alias("current_ratio")
        )


_INPUT_BUILDERS: dict[tuple[str, ...], Callable[[_Request], Iterator[DataFrame]]] = {
    INVOICE_MEASURES + RISK_MEASURES: _invoice_inputs,
    RISK_MEASURES: _risk_inputs,
    TIME_MEASURES: _time_inputs,
    ("concentration_insight",): _concentration_inputs,
    FORECAST_MEASURES: _forecast_inputs,
    MODEL_MEASURES: _model_inputs,
    ("avg_days_to_pay",): _settlement_inputs,
    ("current_ratio",): _liquidity_inputs,
}
MEASURES = tuple(dict.fromkeys(name for family in _INPUT_BUILDERS for name in family))
# Not among the sixty, but the one figure that differs from scenario to scenario.
_INPUT_BUILDERS[("forecast_revenue",)] = _scenario_inputs
# Each of these would join all invoices to their customers anew, so several of them share a stored join.
_FULL_SCAN_BUILDERS = {_invoice_inputs, _risk_inputs, _time_inputs, _settlement_inputs}

# Measures that are expressions over other columns of the result. They are applied after the joins, so
# that a period without invoices still gets its verdicts.
_EXPRESSIONS = {
    "month_variance": lambda: periods.revenue_change("month").numerator,
    "month_variance_ratio": lambda: periods.revenue_change("month").value,
    "quarter_variance": lambda: periods.revenue_change("quarter").numerator,
    "quarter_variance_ratio": lambda: periods.revenue_change("quarter").value,
    "year_variance": lambda: periods.revenue_change("year").numerator,
    "year_variance_ratio": lambda: periods.revenue_change("year").value,
    "growth_flag": lambda: periods.growth_flag(
        periods.revenue_change("month").numerator
    ),
    "trend_arrow": lambda: periods.trend_arrow(
        periods.revenue_change("month").numerator
    ),
    "collection_rate_insight": lambda: insights.collection_rate_insight().caption,
    "portfolio_health_insight": lambda: insights.portfolio_health_insight().caption,
    "gross_margin_insight": lambda: insights.gross_margin_insight().caption,
    "dso_insight": lambda: insights.dso_insight().caption,
    "collection_efficiency_insight": lambda: insights.collection_efficiency_insight().caption,
    "risk_value_insight": lambda: insights.risk_value_insight().caption,
    "revenue_trend_insight": lambda: insights.revenue_trend_insight().caption,
    "model_auc_insight": lambda: insights.model_auc_insight().caption,
    "risk_count_insight": insights.risk_count_caption,
    "collections_insight": insights.collections_caption,
    "concentration_insight": insights.concentration_caption,
    "forecast_insight": insights.forecast_caption,
    "scenario_spread_insight": insights.scenario_spread_caption,
}


def evaluate_measures(
    model: ReportModel,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    grain: str = "all",
    filters: ReportFilter = NO_FILTER,
) -> DataFrame:
    """One row per ``by`` group and ``period_start``, with a column per measure or for ``forecast_revenue``.

    The periods cover the selected dates, or else every year that any of the tables reaches. ``by`` names columns
    of the invoice detail or the predictions, or ``scenario``, and ``grain`` is one of ``periods.GRAINS``. A group
    appears if it has an invoice that a measure of those periods could count.

    A measure's own status, tier or scenario replaces that of the filter and of the group alike. A table that
    lacks a grouping column, as the forecast lacks customers, gives every group the same value. Without the
    model's optional tables, ``avg_days_to_pay`` is 0 and ``current_ratio`` is null. Each family of measures is
    one aggregate over its own table, and only the families asked for are computed.
    """
    if unknown := sorted(set(measures).difference(*_INPUT_BUILDERS)):
        raise ValueError(f"unknown measures: {', '.join(unknown)}")

    def stored(
        rows: DataFrame, columns: Sequence[str] = _MEASURE_INPUT_COLUMNS
    ) -> DataFrame:
        return materialize(
            rows.select([name for name in rows.columns if name in (*columns, *by)])
        )

    asked = [
        inputs
        for family, inputs in _INPUT_BUILDERS.items()
        if set(family) & set(measures)
    ]
    in_reach = (
        col("invoice_date").between(*get_lookback_range(filters.dates))
        if filters.dates
        else lit(True)
    )
    invoices = model.detail.filter(in_reach)
    dated = model
    if filters.tiers is not None or set(by) - {*invoices.columns, "scenario"}:
        # Every family then reads this join, so it is done once.
        invoices = stored(model.scored.filter(in_reach))
        predicted = invoices.filter(isnotnull("risk_tier"))
    else:
        if len(_FULL_SCAN_BUILDERS.intersection(asked)) > 1:
            invoices = stored(invoices)
            dated = replace(model, detail=invoices)
        predicted = dated.scored.filter(in_reach & isnotnull("risk_tier"))
        if by and _risk_inputs in asked:
            # Both the groups and the risk measures read them.
            predicted = stored(predicted, _RISK_INPUT_COLUMNS)
    request = _Request(
        model,
        invoices,
        predicted,
        list(by),
        grain,
        filters,
        filters.dates or _get_year_range(dated),
    )

    result = _build_dimension_grid(request, with_predictions=_risk_inputs in asked)
    for inputs in asked:
        for part in inputs(request):
            result = join_groups(
                result,
                part,
                [key for key in (*by, "period_start") if key in part.columns],
            )
    ratios = (
        ratio
        for ratio in (*kpis.INVOICE_RATIOS, kpis.value_at_risk_share)
        if ratio.__name__ in measures
    )
    columns = [
        _EXPRESSIONS[name]().alias(name) if name in _EXPRESSIONS else name
        for name in measures
    ]
    return kpis.with_ratios(result, *ratios).select(*by, "period_start", *columns)


def _get_year_range(model: ReportModel) -> tuple[date, date]:
    dated = {
        "invoice_date": model.detail,
        "forecast_month": model.forecast,
        "month_start": model.liquidity,
    }
    years = union_all(
        rows.select(year(day).alias("year"))
        for day, rows in dated.items()
        if rows is not None
    )
    first, last = years.agg(F.min("year"), F.max("year")).first()
    return date(first or model.as_of.year, 1, 1), date(last or model.as_of.year, 12, 31)


def _build_dimension_grid(request: _Request, with_predictions: bool) -> DataFrame:
    """Each group with each selected period and scenario, so that measures also show where nothing was invoiced."""
    days = calendar(request.invoices.sparkSession, *request.span, request.model.as_of)
    axes = [request.in_periods(days, "calendar_date").select("period_start").distinct()]
    if "scenario" in request.by:
        axes.append(
            request.model.forecast.filter(request.filters.keeps_forecast())
            .select("scenario")
            .distinct()
        )
    if groups := request.keys(but="period_start"):
        tables = (
            [request.invoices, request.predicted]
            if with_predictions
            else [request.invoices]
        )
        axes.append(union_all(rows.select(*groups) for rows in tables).distinct())
    grid = axes.pop()
    for axis in axes:
        listed = axis.agg(collect_list(struct(*axis.columns))).scalar()
        grid = grid.withColumn("axis", listed).select(*grid.columns, inline("axis"))
    return grid
