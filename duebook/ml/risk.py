"""Risk scoring for unsettled invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from duebook.functions import risk
from duebook.functions.invoices import is_unsettled
from duebook.ml.classifier import OverdueClassifier
from duebook.ml.economy import current_rate
from duebook.ml.features import RISK_FEATURES, prepare_classifier_input


def explain_unpaid_invoices(
    features: DataFrame, classifier: OverdueClassifier
) -> DataFrame:
    """Return the overdue probability and feature attributions for each Open or Overdue invoice with payment terms."""
    return classifier.explain(
        prepare_classifier_input(features.filter(is_unsettled()), "scoring")
    )


def compute_risk_scores(predictions: DataFrame, macro: DataFrame) -> DataFrame:
    """Compute risk tier, expected delay, daily financing cost and top risk factor, using the unrounded probability."""
    probability = col("overdue_probability")
    scores = predictions.select(
        "invoice_id",
        "customer_id",
        probability,
        risk.risk_tier(probability).alias("risk_tier"),
        risk.estimated_delay_days(probability).alias("estimated_delay_days"),
        risk.daily_financing_cost(col("balance"), current_rate(macro)).alias(
            "implicit_cost_at_current_rate"
        ),
        risk.top_features_by_attribution(col("attributions"), RISK_FEATURES, 1)[
            0
        ].alias("top_feature"),
    )
    return scores.withColumn(
        "top_risk_factor", risk.feature_display_name(col("top_feature"))
    )


def count_risk_tiers(predictions: DataFrame) -> DataFrame:
    """Return one row with the High, Medium and Low tier counts, including zeros."""
    tiers = (risk.HIGH, risk.MEDIUM, risk.LOW)
    return predictions.agg(
        *(count_if(col("risk_tier") == tier).alias(tier) for tier in tiers)
    )
