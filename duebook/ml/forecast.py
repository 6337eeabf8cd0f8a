"""Revenue forecasts, company-wide or grouped by ``group_cols``.

A fitted forecaster is a DataFrame with one row per series: its monthly ``history``, its ``trend_model``
and, optionally, its ``macro_model``. Row size is bounded by the number of months.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from duebook.functions.dates import (
    last_month_end,
    month_at,
    month_index,
    month_number,
    month_start,
    months_after,
)
from duebook.functions.money import clip_at_zero, coalesce_zero, total
from duebook.ml import trend
from duebook.ml.adjustment import adjustment_at, fit_adjustment
from duebook.ml.economy import HORIZON_MONTHS, INDICATORS, with_indicators
from duebook.ml.names import FORECASTER
from duebook.ml.store import ModelStore, TrainingReport
from duebook.operators.rows import join_groups
from duebook.operators.series import fill_gaps
from duebook.schemas import MONEY
from duebook.sources import materialize

log = logging.getLogger(__name__)

MIN_HISTORY_MONTHS = 6


def aggregate_monthly_revenue(
    invoices: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum billed ``revenue`` per group and ``month_start``. Gaps are not filled."""
    grouped = invoices.groupBy(
        *group_cols, month_start("invoice_date").alias("month_start")
    )
    return grouped.agg(total("amount").alias("revenue"))


def build_revenue_series(
    invoices: DataFrame, macro: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join :func:`aggregate_monthly_revenue` with each month's indicators, leaving missing ones null."""
    return with_indicators(
        aggregate_monthly_revenue(invoices, group_cols), macro, col("month_start")
    )


def is_complete_month(as_of: date) -> Column:
    """Return whether the month has ended. Models exclude partial months, which would look like a revenue drop."""
    return col("month_start") <= lit(last_month_end(as_of))


def fill_missing_months(
    monthly: DataFrame, as_of: date, group_cols: Sequence[str]
) -> DataFrame:
    """Keep groups with enough billed months, and zero-fill revenue for missing months after each group's first."""
    eligible = (
        monthly.filter(is_complete_month(as_of))
        .withColumn("months", count("*").over(Window.partitionBy(*group_cols)))
        .filter(col("months") >= MIN_HISTORY_MONTHS)
        .select(*group_cols, month_index("month_start").alias("month"), "revenue")
    )
    filled = fill_gaps(
        eligible, group_cols, "month", last=lit(month_number(last_month_end(as_of)))
    )
    return filled.select(
        *group_cols,
        month_at("month").alias("month_start"),
        coalesce_zero("revenue").alias("revenue"),
    )


def fit_trends(
    series: DataFrame,
    as_of: date,
    group_cols: Sequence[str] = (),
    gaps_are_zero: bool = False,
) -> DataFrame:
    """Fit one trend model for each series that has enough complete months."""
    observation = struct(
        month_index("month_start").alias("month"),
        *(name for name in series.columns if name not in group_cols),
    )
    zero_fill_end = month_number(last_month_end(as_of)) if gaps_are_zero else None
    return (
        series.filter(is_complete_month(as_of))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(observation)).alias("history"))
        .filter(size("history") >= MIN_HISTORY_MONTHS)
        .withColumn(
            "trend_model",
            trend.fit_trend(
                col("history.month"), col("history.revenue"), zero_fill_end
            ),
        )
    )


def fit_forecasters(
    series: DataFrame, as_of: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`fit_trends`, then fit a macro model to each trend's residuals, using months with all indicators."""
    macro_model = fit_adjustment(
        col("trend_model.residuals"), [col(f"history.{name}") for name in INDICATORS]
    )
    return fit_trends(series, as_of, group_cols).withColumn("macro_model", macro_model)


def _indicator_columns(struct_col: Column) -> list[Column]:
    return [struct_col[name].cast("double") for name in INDICATORS]


def get_fitted_trend(models: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the fitted trend, seasonal factor, 80% prediction interval and residual for each historical month."""
    model = col("trend_model")
    month = col("month")
    fitted = col("fitted")
    half_width = trend.half_width_at(model, month)
    return (
        models.select(*group_cols, model, inline("history"))
        .withColumns(
            {
                "trend": trend.trend_at(model, month),
                "seasonal_factor": trend.season_at(model, month),
            }
        )
        .withColumn("fitted", col("trend") * col("seasonal_factor"))
        .select(
            *group_cols,
            "month_start",
            "revenue",
            "trend",
            "seasonal_factor",
            fitted,
            (fitted - half_width).alias("lower_bound"),
            (fitted + half_width).alias("upper_bound"),
            (col("revenue").cast("double") - fitted).alias("residual"),
        )
    )


def get_fitted_adjustments(
    models: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the trend residual and fitted adjustment for each month the macro model was trained on."""
    observation = col("month")
    return (
        models.select("*", posexplode("history").alias("place", "month"))
        .select(
            *group_cols,
            *(f"month.{name}" for name in ("month_start", "revenue", *INDICATORS)),
            col("trend_model.residuals")[col("place")].alias("residual"),
            adjustment_at(col("macro_model"), _indicator_columns(observation)).alias(
                "adjustment"
            ),
            "macro_model.r_squared",
        )
        .dropna(subset=[*INDICATORS, "r_squared"])
    )


def prediction_interval(
    point_forecast: Column, half_width: Column
) -> dict[str, Column]:
    """Return the forecast and its lower and upper bounds, floored at 0."""
    forecast = clip_at_zero(point_forecast)
    return {
        "forecast_revenue": forecast,
        "lower_bound": clip_at_zero(forecast - half_width),
        "upper_bound": forecast + half_width,
    }


def _cast_to_money(amounts: dict[str, Column]) -> list[Column]:
    return [amount.cast(MONEY).alias(name) for name, amount in amounts.items()]


def forecast_scenarios(
    models: DataFrame, scenarios: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Forecast each series for every month and scenario from ``economy.build_macro_scenarios``.

    Tree models do not extrapolate or enforce economic constraints, so Stress is not always below Upside.
    """
    model = col("trend_model")
    scenario = col("case")
    month = month_index(scenario["forecast_month"])
    # Small enough for one array: three rows per month of the horizon.
    scenario_array = scenarios.agg(collect_list(struct(*scenarios.columns))).scalar()
    components = (
        models.withColumn("cases", scenario_array)
        .withColumn("case", explode("cases"))
        .select(
            *group_cols,
            "case.forecast_month",
            "case.scenario",
            trend.prediction_at(model, month).alias("trend_value"),
            trend.half_width_at(model, month).alias("half_width"),
            adjustment_at(col("macro_model"), _indicator_columns(scenario)).alias(
                "adjustment"
            ),
        )
    )
    return components.select(
        "*",
        *_cast_to_money(
            prediction_interval(
                col("trend_value") + col("adjustment"), col("half_width")
            )
        ),
    )


def _expand_forecast_horizon(
    models: DataFrame, as_of: date, group_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return one row per model and ``forecast_month``, plus the :func:`prediction_interval` expressions."""
    model = col("trend_model")
    month = month_index("forecast_month")
    horizon_df = models.select(
        *group_cols,
        model,
        explode(months_after(as_of, HORIZON_MONTHS)).alias("forecast_month"),
    )
    return horizon_df, prediction_interval(
        trend.prediction_at(model, month), trend.half_width_at(model, month)
    )


def forecast_trend(
    models: DataFrame, as_of: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Forecast the next twelve months of each series using only trend and seasonality."""
    horizon_df, forecast_cols = _expand_forecast_horizon(models, as_of, group_cols)
    history_months = col("trend_model.months").alias("history_months")
    return horizon_df.select(
        *group_cols, "forecast_month", history_months, *_cast_to_money(forecast_cols)
    )


def backtest(
    series: DataFrame, cutoff: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Forecast the year after ``cutoff`` from earlier months, and compare with actuals and a seasonal naive baseline."""
    horizon_df, forecast_cols = _expand_forecast_horizon(
        fit_trends(series, cutoff, group_cols), cutoff, group_cols
    )
    join_keys = [*group_cols, "month_start"]
    comparison = horizon_df.withColumns(forecast_cols).withColumnRenamed(
        "forecast_month", "month_start"
    )
    for name, lag_months in {"actual_revenue": 0, "naive_forecast": 12}.items():
        lagged = series.select(
            *group_cols, add_months("month_start", lag_months), "revenue"
        ).toDF(*join_keys, name)
        comparison = join_groups(comparison, lagged, join_keys).withColumn(
            name, coalesce_zero(name)
        )
    actual = col("actual_revenue").cast("double")
    return comparison.select(
        *join_keys,
        "actual_revenue",
        "naive_forecast",
        *forecast_cols,
        F.abs(col("forecast_revenue") - actual).alias("absolute_error"),
        actual.between(col("lower_bound"), col("upper_bound")).alias("within_band"),
    )


def save_forecaster(models: DataFrame, store: ModelStore) -> DataFrame:
    """Save the models as a new version and return them reloaded from storage."""
    with store.versions(FORECASTER).next() as path:
        models.write.parquet(path)
    return store.spark.read.schema(models.schema).parquet(path)


def load_forecaster(store: ModelStore) -> DataFrame:
    return store.spark.read.parquet(store.folder(FORECASTER))


def train_forecaster(
    series: DataFrame, as_of: date, store: ModelStore
) -> TrainingReport:
    """Fit and save the company forecaster on :func:`build_revenue_series` output, unless the history is too short."""
    series = materialize(series.filter(is_complete_month(as_of)))
    num_months = series.count()
    if num_months < MIN_HISTORY_MONTHS:
        log.warning("skipped the forecaster: only %d months of revenue", num_months)
        return TrainingReport(FORECASTER, num_months, len(INDICATORS))

    (r_squared,) = (
        save_forecaster(fit_forecasters(series, as_of), store)
        .select("macro_model.r_squared")
        .first()
    )
    if r_squared is None:
        log.warning(
            "too few months have all indicators; forecasts will follow the trend alone"
        )
    details = {"months_trained": num_months, "macro_adjustment": r_squared is not None}
    return TrainingReport(
        FORECASTER,
        num_months,
        len(INDICATORS),
        num_months,
        r_squared or 0.0,
        0.0,
        details,
    )
