"""Invoice feature engineering, shared by training and scoring to prevent training-serving skew."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    lit,
    month,
    nanvl,
    quarter,
    struct,
    unix_date,
    when,
)

from duebook.functions.dates import month_start
from duebook.functions.invoices import OVERDUE, PAID, is_overdue
from duebook.functions.money import coalesce_zero, safe_divide, total
from duebook.ml.economy import INDICATORS, with_indicators
from duebook.operators.skew import salted_join

log = logging.getLogger(__name__)

# Input features for the classifier and the anomaly detector. Saved models depend on this order.
RISK_FEATURES = (
    "amount",
    "payment_terms_days",
    "customer_avg_days_to_pay",
    "customer_historical_overdue_rate",
    "customer_invoice_count",
    "invoice_month",
    "invoice_quarter",
    "bank_rate",
    "cpi",
    "sector_index",
    "customer_current_balance",
    "days_since_last_payment",
)
ANOMALY_FEATURES = (
    "amount",
    "payment_terms_days",
    "customer_avg_days_to_pay",
    "customer_historical_overdue_rate",
    "invoice_month",
)

NEVER_PAID_DAYS = 999
# An invoice older than this has had time to be paid, so its status is treated as final.
RESOLVED_AFTER_DAYS = 90
RECENT_DAYS = 600


class FeatureError(ValueError):
    """Raised when a required feature column or value is missing."""


def compute_customer_history(
    invoices: DataFrame, payments: DataFrame, as_of: date, over_pairs: bool = True
) -> DataFrame:
    """Compute payment history metrics for each customer with invoices.

    Payments have no invoice key, so the metrics are defined over the cross join of a customer's invoices
    and payments. That join is never executed: the mean date difference equals the difference between
    the two mean dates, and the count and balance are the invoice totals times the number of payments.
    ``over_pairs=False`` omits that multiplier.
    """

    def sum_epoch_days(column: str) -> Column:
        return F.sum(unix_date(column)).cast("decimal(19, 0)")

    invoice_stats = invoices.groupBy("customer_id").agg(
        F.count("*").alias("invoices"),
        count_if(is_overdue()).alias("overdue"),
        sum_epoch_days("invoice_date").alias("invoice_days"),
        total("balance").alias("balance"),
    )
    payment_stats = payments.groupBy("customer_id").agg(
        F.count("*").alias("payments"),
        sum_epoch_days("payment_date").alias("payment_days"),
        F.max("payment_date").alias("last_payment"),
    )
    invoice_count = col("invoices").cast("decimal(19, 0)")
    payment_count = col("payments")
    total_pairwise_days = (
        col("payment_days") * invoice_count - col("invoice_days") * payment_count
    )
    multiplier = coalesce(payment_count, lit(1)) if over_pairs else lit(1)
    return invoice_stats.join(payment_stats, "customer_id", "left").select(
        "customer_id",
        coalesce_zero(
            safe_divide(total_pairwise_days, invoice_count * payment_count)
        ).alias("avg_days_to_pay"),
        safe_divide(col("overdue"), invoice_count).alias("overdue_rate"),
        # Billions of invoices times billions of payments would overflow a bigint.
        (invoice_count * multiplier).cast("decimal(38, 0)").alias("invoice_count"),
        (col("balance") * multiplier).cast("decimal(38, 2)").alias("current_balance"),
        coalesce(datediff(lit(as_of), "last_payment"), lit(NEVER_PAID_DAYS)).alias(
            "days_since_last_payment"
        ),
    )


def with_bigint_count(df: DataFrame, count_col: str) -> DataFrame:
    """Cast the exact pair count to bigint for downstream consumers. The result is null only on overflow."""
    return df.withColumn(count_col, col(count_col).try_cast("bigint"))


def with_customer_history(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Add payment terms, calendar features and :func:`compute_customer_history` to batch or streaming invoices."""
    return salted_join(
        invoices, history, "customer_id", row_id="invoice_id", how="left"
    ).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "amount",
        "balance",
        "status",
        datediff("due_date", "invoice_date").alias("payment_terms_days"),
        month("invoice_date").alias("invoice_month"),
        quarter("invoice_date").alias("invoice_quarter"),
        coalesce_zero("avg_days_to_pay").alias("customer_avg_days_to_pay"),
        coalesce_zero("overdue_rate").alias("customer_historical_overdue_rate"),
        coalesce_zero("invoice_count").alias("customer_invoice_count"),
        coalesce_zero("current_balance").alias("customer_current_balance"),
        coalesce("days_since_last_payment", lit(NEVER_PAID_DAYS)).alias(
            "days_since_last_payment"
        ),
    )


def invoice_features(
    invoices: DataFrame,
    payments: DataFrame,
    macro: DataFrame,
    as_of: date,
    for_models: bool = False,
) -> DataFrame:
    """Enrich each invoice with customer history and monthly macro indicators. Missing indicators default to 0.

    The overdue rate includes the invoice's own status, so it leaks the classifier's label.

    Models require doubles. ``for_models`` casts the decimal totals and indicators once per customer and month,
    which avoids casting them per invoice in every later pass.
    """
    history = compute_customer_history(invoices, payments, as_of)
    if for_models:
        history = history.withColumns(
            cast_features(history, ("invoice_count", "current_balance"))
        )
        macro = macro.withColumns(cast_features(macro, INDICATORS))
    return with_macro_features(with_customer_history(invoices, history), macro)


def with_macro_features(invoices: DataFrame, macro: DataFrame) -> DataFrame:
    enriched = with_indicators(invoices, macro, month_start("invoice_date"))
    return enriched.withColumns(
        {
            name: coalesce_zero(name).cast(macro.schema[name].dataType)
            for name in INDICATORS
        }
    )


def is_resolved(as_of: date) -> Column:
    """Return whether the invoice is Paid or Overdue and old enough to use for training."""
    cutoff = as_of - timedelta(days=RESOLVED_AFTER_DAYS)
    return col("status").isin(PAID, OVERDUE) & (col("invoice_date") < lit(cutoff))


def is_recent(as_of: date, lookback_days: int = RECENT_DAYS) -> Column:
    """Return whether the invoice is dated on or after ``as_of`` minus ``lookback_days``, with no upper bound."""
    return col("invoice_date") >= lit(as_of - timedelta(days=lookback_days))


def has_payment_terms() -> Column:
    return col("due_date").isNotNull()


def label() -> Column:
    return is_overdue().cast("int").alias("label")


def cast_features(features: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return expressions that cast the named columns to double. NaN and non-numeric values become null."""
    if missing := [name for name in names if name not in features.columns]:
        raise FeatureError(f"missing feature columns: {', '.join(missing)}")
    return {name: nanvl(col(name).try_cast("double"), lit(None)) for name in names}


def anomaly_inputs(features: DataFrame) -> list[Column]:
    """Return the detector's five inputs. It must score every invoice, so missing values are imputed with 0."""
    return [
        coalesce_zero(value).alias(name)
        for name, value in cast_features(features, ANOMALY_FEATURES).items()
    ]


def feature_profile(
    features: DataFrame, names: Sequence[str] = RISK_FEATURES, **sets: Column
) -> DataFrame:
    """Compute each feature's null count, minimum and maximum for each named subset of rows in a single pass."""

    def build_profile(set_name: str, feature_no: int, name: str) -> Column:
        in_set = col(f"in_{set_name}")
        value = col(name)
        return struct(
            lit(set_name).alias("set_name"),
            lit(name).alias("feature_name"),
            lit(feature_no).alias("feature_no"),
            count_if(in_set).alias("rows_checked"),
            count_if(in_set & value.isNull()).alias("null_values"),
            F.min(when(in_set, value)).alias("min_value"),
            F.max(when(in_set, value)).alias("max_value"),
        )

    profiles = [
        build_profile(set_name, *feature)
        for set_name in sets
        for feature in enumerate(names, start=1)
    ]
    set_flags = {f"in_{set_name}": condition for set_name, condition in sets.items()}
    numeric_features = features.withColumns(set_flags | cast_features(features, names))
    feature_stats = numeric_features.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )
    return feature_stats.withColumn("passed", col("null_values") == 0)


def require_complete(features: DataFrame, names: Sequence[str] = RISK_FEATURES) -> None:
    """Raise a :class:`FeatureError` with per-feature null counts if any feature contains nulls."""
    _raise_on_nulls(
        features.agg(*_null_counts(features, names, lit(True))).first().asDict()
    )


def prepare_classifier_input(features: DataFrame, purpose: str) -> DataFrame:
    """Filter out invoices without payment terms, and raise if any remaining row has a null feature."""
    excluded_count_expr = count_if(~has_payment_terms()).alias("set_aside")
    counts = (
        features.agg(
            excluded_count_expr,
            *_null_counts(features, RISK_FEATURES, has_payment_terms()),
        )
        .first()
        .asDict()
    )
    if excluded_count := counts.pop("set_aside"):
        log.warning(
            "set aside %d invoices without payment terms from %s",
            excluded_count,
            purpose,
        )
    _raise_on_nulls(counts)
    return features.filter(has_payment_terms())


def _null_counts(
    features: DataFrame, names: Sequence[str], condition: Column
) -> list[Column]:
    return [
        count_if(condition & value.isNull()).alias(name)
        for name, value in cast_features(features, names).items()
    ]


def _raise_on_nulls(null_counts: dict[str, int]) -> None:
    if null_features := [
        f"{name} ({count})" for name, count in null_counts.items() if count
    ]:
        raise FeatureError(f"null feature values: {', '.join(null_features)}")
