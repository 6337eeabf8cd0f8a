from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from duebook.defaults import BACKTEST_CUTOFF, REPORTING_DATE
from duebook.ml import economy, forecast, queries
from duebook.schemas import CUSTOMERS, INVOICES, MACRO
from tests import ledgers
from tests.helpers import assert_same_table, make_df, run_sql, collect_tuples
from tests.ledgers import make_customer, make_indicators, make_invoice

SEASONAL_FACTORS = np.array(
    [0.8, 0.85, 1.0, 1.05, 1.1, 1.1, 0.9, 0.8, 1.05, 1.15, 1.25, 0.95]
)
SERIES_SCHEMA = """
    name string, month_start date, revenue decimal(28, 2), bank_rate double, cpi double, sector_index double
"""


def month(offset: int) -> date:
    """Return the month start `offset` months after January 2022. Offset 53 is the reporting month."""
    return date(2022 + offset // 12, offset % 12 + 1, 1)


def create_series_df(spark, **revenues):
    """Build monthly revenue series ending in the reporting month, with a high bank rate every fifth month."""
    rows = [
        (
            name,
            month(offset),
            Decimal(f"{amount:.2f}"),
            0.06 if offset % 5 == 0 else 0.03,
            150.0,
            100.0,
        )
        for name, amounts in revenues.items()
        for offset, amount in enumerate(amounts, start=54 - len(amounts))
    ]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def apply_seasonality(trend: np.ndarray) -> np.ndarray:
    return trend * np.resize(SEASONAL_FACTORS, len(trend))


def test_fit_recovers_changepoint_and_seasonality_with_missing_months(spark):
    trend = 1000 + 5.0 * np.arange(54) + 20.0 * (np.arange(54) - 26).clip(0)
    series_df = create_series_df(spark, sales=apply_seasonality(trend)).where(
        ~col("month_start").isin(month(7), month(8))
    )
    fit = forecast.get_fitted_trend(
        forecast.fit_trends(series_df, REPORTING_DATE)
    ).toPandas()
    observed_months = np.delete(np.arange(54), [7, 8])
    assert fit.trend.to_numpy() == pytest.approx(trend[observed_months], rel=0.01)
    assert fit.seasonal_factor.to_numpy() == pytest.approx(
        SEASONAL_FACTORS[observed_months % 12], abs=0.01
    )


def test_backtest_beats_naive_baseline_with_expected_interval_coverage(spark):
    rng = np.random.default_rng(1)
    true_revenue = apply_seasonality(1000 + 10.0 * np.arange(54))
    noisy_df = create_series_df(
        spark, **{f"s{n}": true_revenue + rng.normal(0, 60, 54) for n in range(60)}
    )
    results = forecast.backtest(noisy_df, BACKTEST_CUTOFF, ["name"]).toPandas()
    assert len(results) == 60 * 12
    assert results.absolute_error.mean() < 0.6 * float(
        (results.naive_forecast - results.actual_revenue).abs().mean()
    )
    assert 0.7 < results.within_band.mean() < 0.9


def test_backtest_has_no_leakage_from_future_months_or_other_series(spark):
    rng = np.random.default_rng(2)
    target_revenue = rng.random(54) * 1000
    single_series_df = create_series_df(spark, own=target_revenue)
    multi_series_df = create_series_df(
        spark,
        other=rng.random(54),
        own=np.append(target_revenue[:42], target_revenue[42:] * 9),
        short=rng.random(20),
    )

    def collect_target_forecast(df):
        backtest_df = forecast.backtest(df, BACKTEST_CUTOFF, ["name"])
        return collect_tuples(
            backtest_df.where("name = 'own'"), "forecast_revenue", "upper_bound"
        )

    assert collect_target_forecast(single_series_df) == collect_target_forecast(
        multi_series_df
    )


def test_edge_case_series_produce_finite_forecasts_within_bounds(spark):
    edge_cases = {
        "flat": [7] * 30,
        "zero": [0] * 12,
        "credit": [-5] * 8,
        "spike": [0] * 20 + [1e9],
        "six": [9, 1, 8, 2, 7, 3],
    }
    models = forecast.fit_trends(
        create_series_df(spark, five=[1] * 5, **edge_cases),
        REPORTING_DATE,
        ["name"],
        gaps_are_zero=True,
    )
    rows = forecast.forecast_trend(models, REPORTING_DATE, ["name"]).collect()
    assert {(row.name, row.history_months) for row in rows} == {
        (name, len(amounts)) for name, amounts in edge_cases.items()
    }
    assert all(
        0 <= row.lower_bound <= row.forecast_revenue <= row.upper_bound for row in rows
    )
    assert {row.forecast_revenue for row in rows if row.name == "flat"} == {7}


def test_negative_forecast_is_clamped_to_zero_and_interval_is_shifted(spark):
    assert collect_tuples(
        spark.range(1)
        .withColumns(forecast.prediction_interval(lit(-20.0), lit(10.0)))
        .drop("id")
    ) == [(0, 0, 10)]


def test_macro_model_learns_bank_rate_effect_on_revenue(spark):
    revenue = apply_seasonality(1000 + 5.0 * np.arange(54)) - 100.0 * (
        np.arange(54) % 5 == 0
    )
    models = forecast.fit_forecasters(
        create_series_df(spark, sales=revenue), REPORTING_DATE
    )
    macro = make_df(spark, MACRO, [make_indicators("2026-06-01", bank_rate="0.04")])
    rows = forecast.forecast_scenarios(
        models, economy.build_macro_scenarios(macro, REPORTING_DATE)
    ).collect()
    adjustments = {row.scenario: row.adjustment for row in rows}
    assert adjustments["Stress"] - adjustments["Base"] == pytest.approx(-100, abs=15)
    assert adjustments["Upside"] == adjustments["Base"]


def test_country_forecast_treats_missing_months_as_zero_revenue(spark, tmp_path):
    invoices = [
        make_invoice(str(offset), dated=month(offset), amount=1000)
        for offset in range(0, 54, 5)
    ]
    data_dir = ledgers.write(
        tmp_path, {CUSTOMERS: [make_customer("1", country="Ruria")], INVOICES: invoices}
    )
    base_forecast = (
        queries.country_revenue_forecast(spark, data_dir)
        .where("scenario = 'Base'")
        .toPandas()
    )
    assert float(base_forecast.forecast_revenue.sum()) == pytest.approx(
        1000 * 12 / 5, rel=0.4
    )


def test_level_shift_widens_prediction_interval(spark):
    steady_revenue = 1000 + np.random.default_rng(3).normal(0, 20, 54)
    series_df = create_series_df(
        spark,
        steady=steady_revenue,
        jumped=steady_revenue + 300 * (np.arange(54) >= 46),
    )
    widths = dict(
        collect_tuples(
            forecast.fit_trends(series_df, REPORTING_DATE, ["name"]),
            "name",
            "trend_model.jump_width",
        )
    )
    assert widths["jumped"] > 50 > widths["steady"]


def test_customers_with_sufficient_history_get_twelve_month_forecast(
    spark, on_every_ledger
):
    eligible_customers_sql = """
        SELECT
            customer_id,
            CAST(date_diff('month', min(revenue_month), DATE '2026-07-01') AS INTEGER) AS history_months,
            CAST(12 AS BIGINT) AS count
        FROM {{ledger/sales_summary}} WHERE revenue_month < DATE '2026-07-01' GROUP BY customer_id HAVING count(*) >= 6
    """

    def check(data_dir):
        valid_forecasts = queries.customer_revenue_forecast(spark, data_dir).where(
            "lower_bound >= 0 AND forecast_revenue BETWEEN lower_bound AND upper_bound"
        )
        assert_same_table(
            valid_forecasts.groupBy("customer_id", "history_months").count(),
            run_sql(data_dir, eligible_customers_sql),
        )

    on_every_ledger(check)


@pytest.mark.parametrize(
    "query",
    [queries.forecast_backtest],
)
def test_empty_history_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
