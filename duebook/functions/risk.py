"""Business rules that map model scores to risk tiers, estimates and explanations for the collections team."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    create_map,
    floor,
    initcap,
    lit,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
)

from duebook.schemas import MONEY

LOW, MEDIUM, HIGH = "Low", "Medium", "High"

# Overdue probability thresholds for the Medium and High tiers, and the expected delay at probability 1.
MEDIUM_FROM, HIGH_FROM = 0.30, 0.60
MAX_DELAY_DAYS = 60

# Feature display names for the call list. The wording is neutral because a feature can also lower the risk.
FEATURE_DISPLAY_NAMES = {
    "amount": "Size of the invoice",
    "payment_terms_days": "Length of the payment terms",
    "customer_avg_days_to_pay": "How long this customer takes to pay",
    "customer_historical_overdue_rate": "How often this customer has been overdue",
    "customer_invoice_count": "Volume of past business with this customer",
    "invoice_month": "Time of year",
    "invoice_quarter": "Time of year",
    "bank_rate": "Interest rate when the invoice was issued",
    "cpi": "Price level when the invoice was issued",
    "sector_index": "State of the sector when the invoice was issued",
    "customer_current_balance": "What this customer owes in total",
    "days_since_last_payment": "Time since this customer last paid",
}


def risk_tier(probability: Column) -> Column:
    return (
        when(probability < MEDIUM_FROM, LOW)
        .when(probability < HIGH_FROM, MEDIUM)
        .when(probability <= 1, HIGH)
    )


def estimated_delay_days(probability: Column) -> Column:
    """Estimate the delay in whole days, proportional to the probability; 0 at or below the Medium threshold."""
    delay = floor(probability * MAX_DELAY_DAYS).cast("int")
    return when(probability > MEDIUM_FROM, delay).otherwise(0)


def daily_financing_cost(balance: Column, annual_rate: Column) -> Column:
    """Return one day's interest on the balance, rounded to cents with banker's rounding."""
    return bround(balance * annual_rate / 365, 2).cast(MONEY)


def top_features_by_attribution(
    attributions: Column, feature_names: Sequence[str], top_n: int
) -> Column:
    """Return an array of the top feature names by absolute attribution; ties go to the later feature."""
    weighted_features = [
        struct(
            F.abs(attributions[i]).alias("weight"),
            lit(i).alias("at"),
            lit(name).alias("feature"),
        )
        for i, name in enumerate(feature_names)
    ]
    return F.slice(sort_array(array(*weighted_features), asc=False), 1, top_n)[
        "feature"
    ]


def feature_display_name(feature: Column) -> Column:
    """Look up a feature's display name, falling back to the feature name in title case."""
    display_names = create_map(
        *(lit(text) for entry in FEATURE_DISPLAY_NAMES.items() for text in entry)
    )
    return coalesce(
        try_element_at(display_names, feature), initcap(translate(feature, "_", " "))
    )


def anomaly_reason(
    amount_threshold: int = 20_000,
    overdue_threshold: float = 0.5,
    terms_threshold: int = 60,
) -> Column:
    """Return the first matching reason code for a row of invoice features, or null unless ``is_anomaly``."""
    reason = (
        when(col("amount") > amount_threshold, "large_amount")
        .when(
            col("customer_historical_overdue_rate") > overdue_threshold,
            "overdue_history",
        )
        .when(col("payment_terms_days") > terms_threshold, "long_terms")
        .otherwise("general_outlier")
    )
    return when(col("is_anomaly"), reason)
