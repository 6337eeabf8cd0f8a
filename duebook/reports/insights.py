"""Column expressions that derive traffic-light ratings and one-sentence captions from measures."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, lit, nanvl, when

from duebook.functions.money import Ratio, format_currency, coalesce_zero
from duebook.reports import kpis
from duebook.reports.periods import revenue_change

GOOD, WATCH, BAD = "good", "watch", "bad"

# Thresholds as (good, watch) pairs. An undefined measure is treated as 0.
COLLECTION_RATE_THRESHOLDS = ("0.85", "0.70")
COLLECTION_EFFICIENCY_THRESHOLDS = ("0.85", "0.70")
GROSS_MARGIN_THRESHOLDS = ("0.50", "0.35")
MODEL_AUC_THRESHOLDS = (0.80, 0.65)
DSO_THRESHOLDS = ("45", "60")
OVERDUE_RATE_THRESHOLDS = ("0.10", "0.20")
VALUE_AT_RISK_SHARE_THRESHOLDS = ("0.10", "0.20")
# Maximum relative month-over-month change for revenue to count as stable.
STABLE_REVENUE_TOLERANCE = "0.05"


class Insight(NamedTuple):
    verdict: Column
    caption: Column


def _concat_text(*parts: Column | str) -> Column:
    return concat_ws("", *(lit(part).cast("string") for part in parts))


def _traffic_light_insight(
    is_good: Column, is_acceptable: Column, subject: Column | str
) -> Insight:
    verdict = when(is_good, GOOD).when(is_acceptable, WATCH).otherwise(BAD)
    advice = (
        when(is_good, "is on target")
        .when(is_acceptable, "needs watching")
        .otherwise("calls for action")
    )
    return Insight(verdict, _concat_text(subject, " ", advice, "."))


def _higher_is_better_insight(
    measure: Ratio, thresholds: tuple[str, str], subject: str
) -> Insight:
    return _traffic_light_insight(*map(measure.at_least, thresholds), subject)


def collection_rate_insight() -> Insight:
    return _higher_is_better_insight(
        kpis.collection_rate(), COLLECTION_RATE_THRESHOLDS, "The collection rate"
    )


def collection_efficiency_insight() -> Insight:
    return _higher_is_better_insight(
        kpis.collection_efficiency(),
        COLLECTION_EFFICIENCY_THRESHOLDS,
        "The share of paid invoices",
    )


def gross_margin_insight() -> Insight:
    return _higher_is_better_insight(
        kpis.gross_margin(), GROSS_MARGIN_THRESHOLDS, "The margin after overdue amounts"
    )


def dso_insight() -> Insight:
    return _traffic_light_insight(
        *(~kpis.dso().above(threshold) for threshold in DSO_THRESHOLDS),
        "The time to collect",
    )


def portfolio_health_insight() -> Insight:
    rate = kpis.overdue_rate()
    subject = _concat_text(
        "With ", coalesce_zero(rate.percent()), "% of invoices overdue, the portfolio"
    )
    return _traffic_light_insight(
        *(~rate.above(threshold) for threshold in OVERDUE_RATE_THRESHOLDS), subject
    )


def risk_value_insight() -> Insight:
    return _traffic_light_insight(
        *map(kpis.value_at_risk_share().below, VALUE_AT_RISK_SHARE_THRESHOLDS),
        "The share of receivables at high risk",
    )


def model_auc_insight() -> Insight:
    # Spark treats NaN as greater than any number, so it would otherwise be rated good.
    auc = nanvl("model_auc", lit(0.0))
    return _traffic_light_insight(
        *(auc >= threshold for threshold in MODEL_AUC_THRESHOLDS),
        "The quality of the risk model",
    )


def revenue_trend_insight() -> Insight:
    """The verdict is ``growing``, ``declining`` or ``stable``, against the month before."""
    change = revenue_change("month")
    is_growing = change.above(STABLE_REVENUE_TOLERANCE)
    is_declining = change.below(f"-{STABLE_REVENUE_TOLERANCE}")
    verdict = (
        when(is_growing, "growing").when(is_declining, "declining").otherwise("stable")
    )
    change_text = when(
        is_growing | is_declining,
        format_string(" by %.1f%%", F.abs(change.value) * 100),
    )
    return Insight(
        verdict,
        _concat_text("Revenue is ", verdict, change_text, " against the month before."),
    )


def risk_count_caption() -> Column:
    caption = _concat_text(
        "High-risk invoices: ",
        col("high_invoices"),
        ", worth ",
        _format_money("value_at_risk"),
        ".",
    )
    return when(col("high_invoices") > 0, caption).otherwise(
        "No invoice is at high risk."
    )


def collections_caption() -> Column:
    caption = _concat_text(
        "Call about the first ",
        col("high_invoices"),
        " to recover ",
        _format_money("value_at_risk"),
        ".",
    )
    return when(col("high_invoices") > 0, caption).otherwise("No call is urgent.")


def concentration_caption() -> Column:
    caption = _concat_text(
        "The top ",
        col("top_names"),
        " debtors hold ",
        col("top_percent"),
        "% of all receivables.",
    )
    return when(col("top_names") > 0, caption).otherwise("Nothing is owed.")


def forecast_caption() -> Column:
    return _forecast_caption("The Base scenario expects ", "base_total", " of revenue.")


def scenario_spread_caption() -> Column:
    return _forecast_caption("Upside less Stress comes to ", "scenario_spread", ".")


def _forecast_caption(prefix: str, amount_col: str, suffix: str) -> Column:
    return when(col(amount_col).isNull(), "There is no forecast.").otherwise(
        _concat_text(prefix, _format_money(amount_col), suffix)
    )


def _format_money(amount_col: str) -> Column:
    return format_currency(coalesce_zero(amount_col))
