"""KPI cards and tables for the report pages."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping,
    lit,
    struct,
    when,
)

from duebook.functions.dates import month_start
from duebook.functions.invoices import OPEN, can_be_at_risk, is_outstanding
from duebook.functions.money import format_currency, coalesce_zero, total, sum_where
from duebook.functions.risk import HIGH
from duebook.ledger.views import filter_known_customers, join_customers
from duebook.ml.names import BASE
from duebook.operators.rows import join_groups, union_all
from duebook.operators.running import running_in_slices
from duebook.reports import insights, kpis
from duebook.reports.filters import NO_FILTER, ReportFilter
from duebook.reports.forecasts import summarize_forecast
from duebook.reports.model import ReportModel, with_scored_customer


def financial_overview(
    model: ReportModel, filters: ReportFilter = NO_FILTER
) -> DataFrame:
    """Return one row of headline KPIs: revenue, receivables, risk, next month's forecast and model quality."""
    invoice_kpis = kpis.invoice_kpis(model.invoices_for(filters), filters=filters)
    cards = kpis.with_risk(invoice_kpis, model.predicted, filters=filters).select(
        "total_revenue",
        "outstanding_ar",
        "collection_rate",
        "active_customers",
        col("high_invoices").alias("high_risk_invoices"),
        "value_at_risk",
    )
    forecast_summary = summarize_forecast(model.forecast_within(filters), model.as_of)
    for card in (
        forecast_summary.select("next_month_forecast"),
        kpis.model_auc(model.metadata),
    ):
        cards = join_groups(cards, card, by=[])
    return cards.withColumn("model_band", insights.model_auc_insight().verdict)


def statement_ratios(
    detail: DataFrame, by: Sequence[str] = (), filters: ReportFilter = NO_FILTER
) -> DataFrame:
    """Compute days sales outstanding, margin proxy and collection efficiency, each with a traffic-light rating."""
    return kpis.invoice_kpis(detail, by, filters).select(
        *by,
        "dso",
        "gross_margin",
        "collection_efficiency",
        insights.dso_insight().verdict.alias("dso_band"),
        insights.gross_margin_insight().verdict.alias("margin_band"),
        insights.collection_efficiency_insight().verdict.alias("efficiency_band"),
    )


def compute_receivables_kpis(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the core measures by country and month, including all subtotals.

    Invoices are pre-aggregated to one row per customer, both by month and overall. Each customer has one
    country, so counting those rows gives an exact distinct customer count at every grouping level.
    """
    sum_cols = ["total_revenue", "outstanding_ar", "overdue_amount"]
    totals = kpis.invoice_totals()
    per_customer = (
        invoices.withColumn("month_start", month_start("invoice_date"))
        .groupingSets(
            [["customer_id", "month_start"], ["customer_id"]],
            "customer_id",
            "month_start",
        )
        .agg(*(totals[name].alias(name) for name in (*sum_cols, "invoice_count")))
    )
    by_country = col("by_country")
    by_month = col("month_start").isNotNull()
    level = (
        when(by_country & by_month, "country_month")
        .when(by_country, "country")
        .when(by_month, "month")
    )
    return (
        join_customers(per_customer, customers)
        .groupingSets(
            [["country", "month_start"], ["month_start"]], "country", "month_start"
        )
        .agg(
            (grouping("country") == 0).alias("by_country"),
            *(total(name).alias(name) for name in sum_cols),
            F.sum("invoice_count").alias("invoice_count"),
            count("*").alias("active_customers"),
        )
        .select(
            level.otherwise("all").alias("grouping_level"),
            "country",
            "month_start",
            *sum_cols,
            "invoice_count",
            "active_customers",
            kpis.collection_rate().value.alias("collection_rate"),
            kpis.average_invoice_value().value.alias("average_invoice_value"),
            kpis.revenue_per_customer().value.alias("revenue_per_customer"),
        )
    )


def build_customer_scorecard(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Return status counts, overdue rate, collection rate and traffic-light ratings for each known customer."""
    return filter_known_customers(
        kpis.invoice_kpis(invoices, ["customer_id"]), customers
    ).select(
        "customer_id",
        "invoice_count",
        "paid_invoices",
        "open_invoices",
        "overdue_invoices",
        "overdue_rate",
        kpis.overdue_rate().percent().alias("overdue_percent"),
        "collection_rate",
        insights.portfolio_health_insight().verdict.alias("health_band"),
        insights.collection_rate_insight().verdict.alias("collection_band"),
    )


def compute_risk_exposure(
    invoices: DataFrame, customers: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute risk tier counts, financing cost and value at risk per country.

    Invoices of unknown customers are also scored and are grouped under a null country. They are not part of
    the reported receivables, so their balances are excluded from value at risk.
    """
    is_known_customer = col("customer_name").isNotNull()
    customer_balances = invoices.groupBy("customer_id").agg(
        sum_where(is_outstanding(), "balance").alias("debt")
    )
    by_country = join_customers(customer_balances, customers, "left").groupBy("country")
    receivables = by_country.agg(
        sum_where(is_known_customer, "debt").alias("outstanding_ar")
    )
    predicted = predictions.join(
        invoices.filter(can_be_at_risk()).select("invoice_id", "balance"),
        "invoice_id",
        "left",
    )
    enriched = join_customers(predicted, customers, "left").withColumn(
        "balance", when(is_known_customer, col("balance"))
    )
    return kpis.with_risk(
        receivables, with_scored_customer(enriched), ["country"]
    ).select(
        "country",
        *(
            coalesce_zero(name).alias(name)
            for name in ("high_invoices", "medium_invoices", "low_invoices")
        ),
        "high_risk_customers",
        "daily_financing_cost",
        "value_at_risk",
        "value_at_risk_share",
    )


def risk_insights(model: ReportModel, filters: ReportFilter = NO_FILTER) -> DataFrame:
    """Return the high-risk count and value at risk per invoice month, with a severity and a caption."""
    invoices, predicted = (
        df.withColumn("month_start", month_start("invoice_date")).filter(
            filters.keeps_date("invoice_date")
        )
        for df in map(model.invoices_for, (filters, filters.with_tier(HIGH)))
    )
    by = ["month_start"]
    return kpis.with_risk(
        kpis.invoice_kpis(invoices, by, filters), predicted, by, filters
    ).select(
        "month_start",
        "high_invoices",
        "value_at_risk",
        insights.risk_value_insight().verdict.alias("severity"),
        format_currency("value_at_risk").alias("value_text"),
        insights.risk_count_caption().alias("caption"),
    )


def collections_cards(
    model: ReportModel, filters: ReportFilter = NO_FILTER
) -> DataFrame:
    """Return one row of KPIs for the collections call list: high-risk exposure and its daily financing cost."""
    invoice_kpis = kpis.invoice_kpis(model.invoices_for(filters), filters=filters)
    return kpis.with_risk(invoice_kpis, model.predicted, filters=filters).select(
        "high_invoices",
        "high_risk_customers",
        "value_at_risk",
        "value_at_risk_share",
        "daily_financing_cost",
        insights.collections_caption().alias("caption"),
    )


def build_measure_breakdown(model: ReportModel) -> DataFrame:
    """Compute the main measures by status, by risk tier, by both, and by scenario.

    A measure defined for a specific status, tier or scenario takes its value from the matching row. All groups
    come from a single aggregation, and the overrides are applied to its small result.
    """
    invoice_totals = kpis.invoice_totals()
    risk_totals = kpis.risk_totals()
    level = when(grouping("status") == 1, "tier").when(
        grouping("risk_tier") == 1, "status"
    )
    totals = (
        {"grouping_level": level.otherwise("status_tier")}
        | invoice_totals
        | risk_totals
    )
    grouped = model.scored.groupingSets(
        [["status"], ["risk_tier"], ["status", "risk_tier"]], "status", "risk_tier"
    )

    all_statuses_window, all_tiers_window = (
        Window.partitionBy("grouping_level", key) for key in ("risk_tier", "status")
    )
    overridden = grouped.agg(
        *(expr.alias(name) for name, expr in totals.items())
    ).withColumns(
        {name: F.max(name).over(all_statuses_window) for name in kpis.STATUS_TOTALS}
        | {name: F.max(name).over(all_tiers_window) for name in risk_totals}
    )
    base_total = model.forecast.agg(
        sum_where(col("scenario") == BASE, "forecast_revenue")
    ).scalar()
    scenarios = (
        model.forecast.groupBy("scenario")
        .agg(total("forecast_revenue").alias("forecast_revenue"))
        .withColumns({"grouping_level": lit("scenario"), "base_total": base_total})
    )
    return union_all(
        [kpis.with_ratios(overridden, kpis.overdue_rate), scenarios]
    ).select(
        "grouping_level",
        "status",
        "risk_tier",
        "scenario",
        "total_revenue",
        "paid_invoices",
        "open_invoices",
        "overdue_invoices",
        "overdue_rate",
        "high_invoices",
        "high_risk_customers",
        "daily_financing_cost",
        "value_at_risk",
        "forecast_revenue",
        "base_total",
    )


def prioritize_collections(aging: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank all unpaid invoices by descending overdue probability, with unscored invoices last."""
    output_cols = [
        "customer_name",
        "balance",
        "overdue_probability",
        "risk_tier",
        "top_risk_factor",
    ]
    call_list = aging.join(predictions, "invoice_id", "left").select(
        "invoice_id", *output_cols
    )
    order = [desc_nulls_last("overdue_probability"), "invoice_id"]
    ranked = running_in_slices(
        call_list, by=[], order=order, sums={"priority_rank": lit(1)}
    )
    return ranked.select("invoice_id", "priority_rank", *output_cols)


def sliced_totals(model: ReportModel, filters: ReportFilter) -> DataFrame:
    """Return the row count and total for each filtered table, and for two measures that override the filter."""
    is_selected = filters.keeps_invoice()
    high_risk_filter = filters.with_tier(HIGH)
    invoice_items = {
        "invoice_detail": (is_selected, "amount"),
        "ar_aging": (is_selected & is_outstanding(), "balance"),
        "open_invoices": (filters.with_status(OPEN).keeps_invoice(), "balance"),
    }
    risk_items = {"high_risk": (high_risk_filter.keeps_invoice(), "balance")}
    if filters.tiers is None:
        totals = [
            _item_totals(model.detail, invoice_items),
            _item_totals(model.invoices_for(high_risk_filter), risk_items),
        ]
    else:
        totals = [_item_totals(model.invoices_for(filters), invoice_items | risk_items)]
    filtered_model = model.sliced(filters)
    totals.append(
        _item_totals(
            filtered_model.sales, {"sales_summary": (lit(True), "total_revenue")}
        )
    )
    totals.append(
        _item_totals(
            filtered_model.cash, {"cash_received": (lit(True), "total_received")}
        )
    )
    return union_all(totals)


def _item_totals(df: DataFrame, items: dict[str, tuple[Column, str]]) -> DataFrame:
    totals = [
        struct(
            count_if(condition).alias("row_count"),
            sum_where(condition, amount_col).alias("total"),
        ).alias(name)
        for name, (condition, amount_col) in items.items()
    ]
    filtered = df.filter(
        reduce(operator.or_, (condition for condition, _ in items.values()))
    )
    return (
        filtered.agg(*totals)
        .unpivot([], None, "item_name", "item")
        .select("item_name", "item.*")
    )
