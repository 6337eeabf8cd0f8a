"""Test report measures on a ledger small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from duebook.defaults import CALENDAR_DATE_RANGE
from duebook.ledger import views
from duebook.ledger.queries import invoice_detail
from duebook.ledger.settlement import invoice_lines
from duebook.reports import forecasts, insights, pages, periods
from duebook.reports.filters import ReportFilter
from duebook.reports.measures import MEASURES, evaluate_measures
from duebook.reports.model import ReportModel
from duebook.reports.periods import Timeline
from duebook.reports.time_measures import get_lookback_range, compute_time_measures
from duebook.reports.visuals import VISUALS
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FORECAST,
    INVOICES,
    MODEL_METADATA,
    PAYMENT_LINKS,
    PAYMENTS,
    PREDICTIONS,
)
from tests.helpers import assert_same_table, make_df, collect_tuples
from tests.ledgers import (
    make_account,
    make_customer,
    make_invoice,
    make_payment_link,
    payment,
)

AS_OF = date(2026, 3, 31)
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2026, month, 1) for month in range(1, 6))


@pytest.fixture(scope="module")
def customers(spark):
    return make_df(
        spark,
        CUSTOMERS,
        [make_customer("1", "Acme", "Ruria"), make_customer("2", "Bolt", None)],
    )


@pytest.fixture(scope="module")
def invoices(spark):
    rows = [
        make_invoice("paid", "1", "2026-01-10", "2026-02-09", 600, 0, "Paid"),
        make_invoice("high", "1", "2026-01-20", "2026-02-19", 300, 200, "Overdue"),
        make_invoice("medium", "2", "2026-03-05", "2026-04-04", 100, 100, "Open"),
        make_invoice("unscored", "2", "2026-03-06", None, 200, 50, "Open"),
        make_invoice("orphan", "9", "2026-03-07", "2026-03-08", 999, 999, "Overdue"),
    ]
    return make_df(spark, INVOICES, rows)


@pytest.fixture(scope="module")
def model(spark, invoices, customers):
    scores = [
        ("high", "1", "0.9", "High", "0.03"),
        ("medium", "2", "0.4", "Medium", "0.01"),
        ("orphan", "9", "0.7", "High", "0.14"),
    ]
    predictions = [
        dict(
            zip(
                PREDICTIONS.columns,
                (
                    invoice_id,
                    customer_id,
                    Decimal(p),
                    tier,
                    "Time of year",
                    0,
                    Decimal(cost),
                ),
            )
        )
        for invoice_id, customer_id, p, tier, cost in scores
    ]
    forecast = [
        dict(
            zip(
                FORECAST.columns,
                (
                    month,
                    *map(Decimal, (base + delta, base + delta - 5, base + delta + 5)),
                    name,
                ),
            )
        )
        for month, base in {MARCH: 100, APRIL: 200, MAY: 300}.items()
        for name, delta in {"Base": 0, "Stress": -20, "Upside": 10}.items()
    ]
    payments = make_df(
        spark,
        PAYMENTS,
        [payment("p1", "1", "2026-02-01", 600), payment("p2", "1", "2026-03-01", 100)],
    )
    links = make_df(
        spark,
        PAYMENT_LINKS,
        [
            make_payment_link("p1", 1, "paid", 600),
            make_payment_link("p2", 1, "high", 100),
        ],
    )
    return ReportModel(
        AS_OF,
        views.invoice_detail(invoices, customers, AS_OF),
        views.sales_summary(invoices, customers),
        views.cash_received(payments),
        make_df(spark, PREDICTIONS, predictions),
        make_df(spark, FORECAST, forecast),
        make_df(
            spark,
            MODEL_METADATA,
            [{"model_name": "overdue_classifier", "auc_roc": Decimal("0.7")}],
        ),
        make_df(
            spark,
            ACCOUNTS,
            [make_account("1", "P&L", "Income", "Sales", subsection="Goods")],
        ),
        lines=invoice_lines(links, payments),
        liquidity=spark.createDataFrame(
            [(FEBRUARY, 1.5), (MARCH, 2.0)], "month_start date, current_ratio double"
        ),
    )


def test_all_measures_for_first_quarter(model):
    (actual,) = evaluate_measures(
        model, grain="quarter", filters=ReportFilter(dates=(JANUARY, AS_OF))
    ).collect()
    expected = {
        "period_start": JANUARY,
        "total_revenue": 1200,
        "outstanding_ar": 350,
        "collection_rate": 850 / 1200,
        "active_customers": 2,
        "overdue_amount": 200,
        "paid_invoices": 1,
        "open_invoices": 2,
        "overdue_invoices": 1,
        "overdue_rate": 0.25,
        "dso": 350 * 365 / 1200,
        "gross_margin": 1000 / 1200,
        "collection_efficiency": 0.25,
        "average_invoice_value": 300,
        "revenue_per_customer": 600,
        "high_invoices": 1,
        "medium_invoices": 1,
        "value_at_risk": 200,
        "daily_financing_cost": Decimal("0.03"),
        "value_at_risk_share": 200 / 350,
        "high_risk_customers": 1,
        "revenue_mtd": 300,
        "revenue_qtd": 1200,
        "revenue_ytd": 1200,
        "ar_mtd": 150,
        "ar_qtd": 350,
        "ar_ytd": 350,
        **{f"prior_{period}_revenue": None for period in ("month", "quarter", "year")},
        **{f"prior_{period}_ar": None for period in ("month", "year")},
        **{f"{period}_variance": 1200 for period in ("month", "quarter", "year")},
        **{f"{period}_variance_ratio": None for period in ("month", "quarter", "year")},
        "average_3m": 400,
        "average_6m": 200,
        "rolling_12m": 1200,
        "growth_flag": "Growing",
        "trend_arrow": "▲",
        "ar_turnover": 1200 / 175,
        "next_month_forecast": None,
        "model_auc": 0.7,
        "avg_days_to_pay": (22 + 40) / 2,
        "current_ratio": 2.0,
        "collection_rate_insight": "The collection rate needs watching.",
        "portfolio_health_insight": "With 25% of invoices overdue, the portfolio calls for action.",
        "gross_margin_insight": "The margin after overdue amounts is on target.",
        "dso_insight": "The time to collect calls for action.",
        "collection_efficiency_insight": "The share of paid invoices calls for action.",
        "risk_count_insight": "High-risk invoices: 1, worth $200.",
        "risk_value_insight": "The share of receivables at high risk calls for action.",
        "collections_insight": "Call about the first 1 to recover $200.",
        "revenue_trend_insight": "Revenue is stable against the month before.",
        "concentration_insight": "The top 2 debtors hold 100% of all receivables.",
        "forecast_insight": "The Base scenario expects $100 of revenue.",
        "scenario_spread_insight": "Upside less Stress comes to $30.",
        "model_auc_insight": "The quality of the risk model needs watching.",
    }
    assert len(MEASURES) == 60
    assert actual.asDict() == expected


def test_measure_condition_overrides_filter_on_same_column(model):
    names = [
        "total_revenue",
        "paid_invoices",
        "overdue_amount",
        "high_invoices",
        "medium_invoices",
    ]

    def evaluate(**filter_kwargs):
        return tuple(
            evaluate_measures(
                model, names, filters=ReportFilter(**filter_kwargs)
            ).first()
        )[1:]

    assert evaluate() == (1200, 1, 200, 2, 1)
    assert evaluate(statuses=["Open"]) == (300, 1, 200, None, 1)
    assert evaluate(tiers=["Medium"]) == (100, None, None, 2, 1)


def test_measure_condition_overrides_grouping_on_same_column(model):
    def evaluate(group_cols, *names):
        return collect_tuples(
            evaluate_measures(model, names, group_cols), *group_cols, *names
        )

    assert evaluate(["status"], "total_revenue", "paid_invoices", "overdue_rate") == [
        ("Open", 300, 1, 0.5),
        ("Overdue", 300, 1, 1),
        ("Paid", 600, 1, 1),
    ]
    assert evaluate(["risk_tier"], "total_revenue", "high_invoices") == [
        (None, 800, 2),
        ("High", 300, 2),
        ("Medium", 100, 2),
    ]
    assert evaluate(
        ["scenario", "country"],
        "total_revenue",
        "forecast_revenue",
        "next_month_forecast",
    ) == [
        (scenario, country, revenue, forecast_revenue, 200)
        for scenario, forecast_revenue in {
            "Base": 600,
            "Stress": 540,
            "Upside": 630,
        }.items()
        for country, revenue in {None: 300, "Ruria": 900}.items()
    ]


@pytest.mark.parametrize(
    ("grain", "first", "last"),
    [
        ("month", "2024-02-29", "2025-05-30"),
        ("quarter", "2025-02-10", "2025-02-28"),
        ("year", "2023-03-01", "2024-02-28"),
        ("all", "2024-01-15", "2026-06-29"),
    ],
)
def test_partial_periods_match_daily_timeline(spark, awkward, grain, first, last):
    detail_df = invoice_detail(spark, awkward)
    dates = (date.fromisoformat(first), date.fromisoformat(last))
    daily = Timeline.of(detail_df, ["country"], "day", get_lookback_range(dates))
    daily = (
        daily.with_to_date()
        .with_prior("month")
        .with_prior("quarter")
        .with_prior_year()
        .with_trailing()
    )
    expected = daily.periods(grain, dates=dates).drop("grain")
    assert_same_table(
        compute_time_measures(detail_df, ["country"], grain, dates).select(
            expected.columns
        ),
        expected,
    )


def test_time_measures_use_data_outside_date_filter(model):
    names = [
        "total_revenue",
        "revenue_ytd",
        "prior_month_revenue",
        "next_month_forecast",
    ]
    date_filter = ReportFilter(dates=(date(2026, 1, 15), date(2026, 4, 2)))
    actual = evaluate_measures(
        model, names, by=["country"], grain="month", filters=date_filter
    )
    assert collect_tuples(actual) == [
        (None, JANUARY, None, None, None, None),
        (None, FEBRUARY, None, None, None, None),
        (None, MARCH, 300, 300, None, None),
        (None, APRIL, None, 300, 300, 200),
        ("Ruria", JANUARY, 300, 900, None, None),
        ("Ruria", FEBRUARY, None, 900, 900, None),
        ("Ruria", MARCH, None, 900, None, None),
        ("Ruria", APRIL, None, 900, None, 200),
    ]


def test_allows_missing_optional_tables_and_rejects_unknown_measure_or_grain(model):
    minimal_model = replace(model, lines=None, liquidity=None)
    assert collect_tuples(
        evaluate_measures(minimal_model, ["avg_days_to_pay", "current_ratio"])
    ) == [(None, 0.0, None)]
    with pytest.raises(ValueError, match="profit"):
        evaluate_measures(model, ["dso", "profit"])
    with pytest.raises(ValueError, match="week"):
        evaluate_measures(model, ["dso"], grain="week")


def test_timeline_includes_empty_months(model):
    monthly_df = (
        Timeline.of(model.detail, [], "month")
        .with_prior("month")
        .with_trailing()
        .periods("month")
    )
    change = periods.revenue_change("month")
    trend = insights.revenue_trend_insight()
    actual = monthly_df.select(
        "period_start", change.numerator, change.value, "average_3m", *trend
    )
    assert collect_tuples(actual) == [
        (
            JANUARY,
            900,
            None,
            300,
            "stable",
            "Revenue is stable against the month before.",
        ),
        (
            FEBRUARY,
            -900,
            -1,
            300,
            "declining",
            "Revenue is declining by 100.0% against the month before.",
        ),
        (
            MARCH,
            300,
            None,
            400,
            "stable",
            "Revenue is stable against the month before.",
        ),
    ]


def test_daily_and_monthly_timelines_match_at_monthly_and_coarser_grains(
    spark, awkward
):
    def compute_periods(unit):
        timeline = Timeline.of(
            invoice_detail(spark, awkward), ["country"], unit, CALENDAR_DATE_RANGE
        )
        timeline = (
            timeline.with_to_date()
            .with_prior("month")
            .with_prior("quarter")
            .with_prior_year()
            .with_trailing()
        )
        return timeline.periods("month", "quarter", "year", "all")

    assert_same_table(compute_periods("day"), compute_periods("month"))


def test_filter_propagates_to_related_tables(model):
    filtered = model.sliced(
        ReportFilter(
            (date(2026, 1, 15), APRIL), ["Overdue", "Open"], ["High"], "Stress"
        )
    )
    assert (
        collect_tuples(filtered.detail, "invoice_id")
        == collect_tuples(filtered.predictions, "invoice_id")
        == [("high",)]
    )
    assert collect_tuples(filtered.sales, "revenue_month", "total_revenue") == [
        (MARCH, 300)
    ]
    assert collect_tuples(filtered.cash, "payment_month") == [(FEBRUARY,), (MARCH,)]
    assert collect_tuples(filtered.forecast, "forecast_revenue") == [(80,), (180,)]
    assert collect_tuples(
        model.sliced(ReportFilter(tiers=["High"])).predictions, "invoice_id"
    ) == [("high",), ("orphan",)]


EXPECTED_VISUALS = {
    "overview": [(1200, 350, 850 / 1200, 2, 2, 200, 200, 0.7, "watch")],
    "actual_vs_forecast": [
        (JANUARY, 900, None),
        (MARCH, 300, 100),
        (APRIL, None, 200),
        (MAY, None, 300),
    ],
    "status_mix": [("Open", 2), ("Overdue", 1), ("Paid", 1)],
    "top_debtors": [
        ("Acme", "31-60 Days", 200, 200, 1),
        ("Bolt", "90+ Days", 50, 150, 2),
        ("Bolt", "Current", 100, 150, 2),
    ],
    "concentration": [(2, 350, 350, 1.0, 100)],
    "call_list": [
        ("high", 1, "Acme", 200, Decimal("0.9"), "High", "Time of year"),
        ("medium", 2, "Bolt", 100, Decimal("0.4"), "Medium", "Time of year"),
        ("unscored", 3, "Bolt", 50, None, None, None),
    ],
    "collections_cards": [
        (
            2,
            2,
            200,
            200 / 350,
            Decimal("0.17"),
            "Call about the first 2 to recover $200.",
        )
    ],
    "risk_tiers": [(2, 1, 0)],
    "risk_by_month": [
        (JANUARY, 1, 200, "bad", "$200", "High-risk invoices: 1, worth $200."),
        (MARCH, None, None, "good", "", "No invoice is at high risk."),
    ],
    "statement_ratios": [(350 * 365 / 1200, 1000 / 1200, 0.25, "bad", "good", "bad")],
    "scenarios": [
        (MARCH, 100, 80, 110, 75, 85),
        (APRIL, 200, 180, 210, 175, 185),
        (MAY, 300, 280, 310, 275, 285),
    ],
    "scenario_lines": [
        (month, name, base + delta)
        for month, base in {MARCH: 100, APRIL: 200, MAY: 300}.items()
        for name, delta in {"Base": 0, "Stress": -20, "Upside": 10}.items()
    ],
    "pl_matrix": [
        (0, None, None, None, 1),
        (1, "Income", None, None, 1),
        (2, "Income", "Goods", None, 1),
        (3, "Income", "Goods", "Sales", 1),
    ],
    "bs_matrix": [],
    "forecast_band": [
        (MARCH, 80, 75, 85),
        (APRIL, 180, 175, 185),
        (MAY, 280, 275, 285),
    ],
    "outlook": [(200, 600, 90, "$600", "$90")],
    "totals": [
        ("ar_aging", 3, 350),
        ("cash_received", 2, 700),
        ("high_risk", 1, 200),
        ("invoice_detail", 4, 1200),
        ("open_invoices", 2, 150),
        ("sales_summary", 2, 1200),
    ],
}


@pytest.mark.parametrize("name", VISUALS)
def test_visual_with_stress_scenario_selected(model, name):
    assert (
        collect_tuples(VISUALS[name](model, ReportFilter(scenario="Stress")))
        == EXPECTED_VISUALS[name]
    )


def test_unknown_customers_count_in_risk_tiers_but_not_value_at_risk(
    invoices, customers, model
):
    assert collect_tuples(
        pages.compute_risk_exposure(invoices, customers, model.predictions)
    ) == [
        (None, 1, 1, 0, 1, Decimal("0.14"), None, None),
        ("Ruria", 1, 0, 0, 1, Decimal("0.03"), 200, 1.0),
    ]


def test_value_at_risk_share_excludes_unknown_customer_balances(
    invoices, customers, model
):
    exposure_df = pages.compute_risk_exposure(
        invoices, customers, model.predictions.replace("Medium", "High")
    )
    assert collect_tuples(exposure_df, "country", "value_at_risk_share") == [
        (None, 100 / 150),
        ("Ruria", 1),
    ]


def test_next_month_forecast_sums_all_rows_in_month(model):
    duplicated_df = model.forecast.union(model.forecast)
    assert (
        forecasts.summarize_forecast(duplicated_df, AS_OF).first().next_month_forecast
        == 400
    )
