"""Feature, training and prediction queries over a folder of tables.

Training queries always fit their model, and save it to the ``models`` folder if one is given. Inference queries
load the model from that folder and fail if it is missing. Only when no folder is given do they fall back to
the model this application saved for the same input files, training it first if none exists.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.defaults import BACKTEST_CUTOFF, REPORTING_DATE
from duebook.functions.invoices import is_unsettled
from duebook.functions.risk import top_features_by_attribution
from duebook.ledger.settlement import invoice_lines
from duebook.ledger.views import filter_known_customers, join_customers
from duebook.ml import economy, features, forecast, hindsight, registry, risk
from duebook.ml.names import CLASSIFIER, DETECTOR
from duebook.ml.training import (
    load_anomaly_features,
    load_invoice_features,
    load_revenue_series,
)
from duebook.operators.rows import union_all
from duebook.schemas import (
    CUSTOMERS,
    FORECAST,
    INVOICES,
    MACRO,
    MODEL_RUNS,
    PAYMENT_LINKS,
    PAYMENTS,
    PREDICTIONS,
)
from duebook.sources import (
    Source,
    Warehouse,
    materialize,
    open_source,
    read_tables,
    scratch_path,
)

log = logging.getLogger(__name__)


def customer_history(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the per-customer payment history used by the models."""
    history = features.compute_customer_history(
        *read_tables(spark, folder, INVOICES, PAYMENTS), as_of
    )
    return features.with_bigint_count(history, "invoice_count")


def point_in_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice's customer history before its issue date, without target leakage or look-ahead bias."""
    invoices, payments, links = read_tables(
        spark, folder, INVOICES, PAYMENTS, PAYMENT_LINKS
    )
    return hindsight.compute_point_in_time_history(
        invoices, payments, invoice_lines(links, payments)
    )


def invoice_features(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each invoice with its payment terms, calendar features, customer history and macro indicators."""
    return features.with_bigint_count(
        load_invoice_features(open_source(spark, folder), as_of),
        "customer_invoice_count",
    )


def feature_validation(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE, strict: bool = False
) -> DataFrame:
    """Profile risk feature null counts and ranges in the training and scoring sets. ``strict`` raises on nulls."""
    features_df = load_invoice_features(open_source(spark, folder), as_of)
    training_filter = features.is_resolved(as_of)
    scoring_filter = is_unsettled()
    if strict:
        features.require_complete(features_df.filter(training_filter | scoring_filter))
    return features.feature_profile(
        features_df, training=training_filter, scoring=scoring_filter
    )


def anomaly_feature_matrix(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the anomaly detector's five numeric features for every recent invoice."""
    recent = load_anomaly_features(open_source(spark, folder), as_of).filter(
        features.is_recent(as_of)
    )
    return recent.select("invoice_id", *features.anomaly_inputs(recent))


def revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecaster's input: monthly revenue with each month's macro indicators."""
    return load_revenue_series(open_source(spark, folder))


def macro_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice months whose macro features silently default to 0, with the affected invoice counts."""
    return economy.find_macro_coverage_gaps(
        *read_tables(spark, folder, INVOICES, MACRO)
    )


def macro_scenarios(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build Base, Stress and Upside assumptions for the next twelve months from the latest known indicators."""
    return economy.build_macro_scenarios(open_source(spark, folder).read(MACRO), as_of)


def _load_company_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.aggregate_monthly_revenue(
        filter_known_customers(*read_tables(spark, folder, INVOICES, CUSTOMERS))
    )


def country_revenue_forecast(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast revenue under all three scenarios, with separate trend and macro models for each country."""
    invoices, customers, macro = read_tables(spark, folder, INVOICES, CUSTOMERS, MACRO)
    group_cols = ["country"]
    monthly = forecast.fill_missing_months(
        forecast.aggregate_monthly_revenue(
            join_customers(invoices, customers), group_cols
        ),
        as_of,
        group_cols,
    )
    models = forecast.fit_forecasters(
        economy.with_indicators(monthly, macro, col("month_start")), as_of, group_cols
    )
    return forecast.forecast_scenarios(
        models, economy.build_macro_scenarios(macro, as_of), group_cols
    )


def customer_revenue_forecast(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast the next twelve months of revenue with one trend and seasonality model per customer."""
    invoices, customers = read_tables(spark, folder, INVOICES, CUSTOMERS)
    group_cols = ["customer_id"]
    series = filter_known_customers(
        forecast.aggregate_monthly_revenue(invoices, group_cols), customers
    )
    return forecast.forecast_trend(
        forecast.fit_trends(series, as_of, group_cols, gaps_are_zero=True),
        as_of,
        group_cols,
    )


def forecast_backtest(
    spark: SparkSession, folder: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest the revenue forecast on the year after ``cutoff`` against a same-month-last-year baseline."""
    return forecast.backtest(materialize(_load_company_revenue(spark, folder)), cutoff)


def model_metadata_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the training run log into one current record per model, and flag whether its AUC dropped."""
    source = open_source(spark, folder)
    metadata = registry.import_runs(Warehouse.scratch(source), source.read(MODEL_RUNS))
    return metadata.withColumn(
        "training_rows",
        col("training_rows").cast(MODEL_RUNS.field("training_rows").type),
    )
