"""Reports on a forecast table, which has one row per month and scenario and may have additional key columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when

from duebook.functions.dates import month_start
from duebook.functions.money import (
    null_safe_subtract,
    format_currency,
    total,
    sum_where,
)
from duebook.ml.names import BASE, SCENARIOS
from duebook.operators.rows import union_all


def _scenario_columns() -> list[Column]:
    return [
        sum_where(col("scenario") == name, "forecast_revenue").alias(
            f"{name.lower()}_revenue"
        )
        for name in SCENARIOS
    ]


def _band_columns(scenario: str) -> list[Column]:
    return [
        sum_where(col("scenario") == scenario, bound).alias(bound)
        for bound in ("lower_bound", "upper_bound")
    ]


def pivot_scenarios(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot forecast revenue to one row per month and one column per scenario."""
    return forecast.groupBy(*by, "forecast_month").agg(*_scenario_columns())


def scenario_lines(forecast: DataFrame) -> DataFrame:
    """Sum forecast revenue by month and scenario, including custom scenarios."""
    return forecast.groupBy("forecast_month", "scenario").agg(
        total("forecast_revenue").alias("forecast_revenue")
    )


def forecast_band(
    forecast: DataFrame, scenario: str = BASE, by: Sequence[str] = ()
) -> DataFrame:
    """Return one scenario's monthly forecast with its lower and upper bounds."""
    grouped = forecast.filter(col("scenario") == scenario).groupBy(
        *by, "forecast_month"
    )
    return grouped.agg(
        total("forecast_revenue").alias("forecast_revenue"), *_band_columns(scenario)
    )


def build_scenario_page(
    forecast: DataFrame, selected_scenario: str = BASE, by: Sequence[str] = ()
) -> DataFrame:
    """Return monthly revenue pivoted by scenario, with the bounds of the selected scenario."""
    return forecast.groupBy(*by, "forecast_month").agg(
        *_scenario_columns(), *_band_columns(selected_scenario)
    )


def summarize_forecast(
    forecast: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Return Base revenue for the first month after ``as_of``, the Base total, and Upside minus Stress."""
    month = col("forecast_month")
    return (
        pivot_scenarios(forecast, by)
        .groupBy(*by)
        .agg(
            min_by("base_revenue", when(month > lit(as_of), month)).alias(
                "next_month_forecast"
            ),
            total("base_revenue").alias("base_total"),
            null_safe_subtract(total("upside_revenue"), total("stress_revenue")).alias(
                "scenario_spread"
            ),
        )
        .withColumns(
            {
                "base_total_text": format_currency("base_total"),
                "spread_text": format_currency("scenario_spread"),
            }
        )
    )


def actual_vs_forecast(
    detail: DataFrame, forecast: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return billed revenue and the Base forecast by month. Each is null in months where it has no data."""
    actual = detail.select(
        *by, month_start("invoice_date").alias("month_start"), "amount"
    )
    base_forecast = forecast.filter(col("scenario") == BASE).select(
        *by, col("forecast_month").alias("month_start"), "forecast_revenue"
    )
    return (
        union_all([actual, base_forecast])
        .groupBy(*by, "month_start")
        .agg(
            total("amount").alias("actual_revenue"),
            total("forecast_revenue").alias("base_forecast"),
        )
    )
