from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, lit

from duebook.functions import dates, risk
from duebook.functions.draws import deterministic_uniform
from duebook.functions.invoices import aging_bucket, invoice_status
from duebook.functions.money import Ratio, null_safe_subtract, format_currency


@pytest.fixture
def values(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def money_literal(value):
    return lit(None if value is None else str(value)).cast("decimal(18, 2)")


def test_invoice_status_depends_on_balance_and_due_date(values):
    today = date(2026, 6, 30)
    yesterday = date(2026, 6, 29)
    cases = [(0, yesterday), (10, today), (10, yesterday), (-5, yesterday), (10, None)]
    statuses = values(
        *(
            invoice_status(money_literal(balance), lit(due_date), today)
            for balance, due_date in cases
        )
    )
    assert statuses == ["Paid", "Open", "Overdue", "Overdue", "Open"]


def test_aging_bucket_upper_bounds_are_inclusive(values):
    buckets = values(
        *(aging_bucket(lit(days)) for days in (0, 1, 30, 31, 60, 61, 90, 91, None))
    )
    assert (
        buckets
        == ["Current"]
        + ["1-30 Days"] * 2
        + ["31-60 Days"] * 2
        + ["61-90 Days"] * 2
        + ["90+ Days"] * 2
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(values):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        "",
    ]
    assert (
        values(*(dates.parse_date(lit(text)) for text in date_strings))
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_last_month_end_is_on_or_before_given_date():
    assert dates.last_month_end(date(2026, 6, 30)) == date(2026, 6, 30)
    assert dates.last_month_end(date(2026, 6, 29)) == date(2026, 5, 31)
    assert dates.last_month_end(date(2026, 1, 1)) == date(2025, 12, 31)


def test_month_index_round_trips_before_and_after_epoch(values):
    input_dates = [date(1969, 12, 31), date(1970, 1, 1), date(2026, 6, 15)]
    assert values(*(dates.month_index(lit(day)) for day in input_dates)) == [
        dates.month_number(day) for day in input_dates
    ]
    assert values(
        *(dates.month_at(dates.month_index(lit(day))) for day in input_dates)
    ) == [d.replace(day=1) for d in input_dates]


def test_timestamp_literals_ignore_session_time_zone(values, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert values(dates.stamp(datetime(2026, 7, 15, 5))) == [datetime(2026, 7, 15, 5)]


def test_null_safe_subtract_treats_null_as_zero_unless_both_are_null(values):
    pairs = [(5, 3), (5, None), (None, 3), (None, None)]
    assert values(
        *(
            null_safe_subtract(money_literal(left), money_literal(right))
            for left, right in pairs
        )
    ) == [2, 5, -3, None]


def test_format_currency_rounds_half_away_from_zero(values):
    amounts = ["1234566.50", "-59.50", "-0.49", 0, None]
    assert values(*(format_currency(money_literal(amount)) for amount in amounts)) == [
        "$1,234,567",
        "-$60",
        "$0",
        "$0",
        "",
    ]


def test_ratios_are_compared_exactly(values):
    assert 0.07 / 1.4 > 0.05
    ratio = Ratio(money_literal("0.07"), money_literal("1.40"))
    assert values(ratio.at_least("0.05"), ratio.above("0.05"), ratio.below("0.05")) == [
        True,
        False,
        False,
    ]


def test_ratio_handles_negative_zero_and_null_operands(values):
    ratio = Ratio(money_literal(-9), money_literal(-10))
    assert values(ratio.value, ratio.at_least("0.85")) == [0.9, True]
    for undefined_ratio in (
        Ratio(money_literal(1), money_literal(0)),
        Ratio(money_literal(None), money_literal(5)),
        Ratio(money_literal(1), money_literal(None)),
    ):
        actual = values(
            undefined_ratio.value,
            undefined_ratio.percent(),
            undefined_ratio.at_least("0.1"),
            undefined_ratio.above("-0.1"),
        )
        assert actual == [None, None, False, True]


def test_ratio_percent_rounds_half_up(values):
    assert values(
        *(Ratio(lit(numerator), lit(200)).percent() for numerator in (29, 57, 1, 200))
    ) == [15, 29, 1, 100]


def test_risk_tier_and_estimated_delay_at_thresholds(values):
    probabilities = [lit(p) for p in (0.29, 0.30, 0.31, 0.60, 1.0)]
    assert values(*map(risk.risk_tier, probabilities)) == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
    ]
    assert values(*map(risk.estimated_delay_days, probabilities)) == [0, 0, 18, 36, 60]
    assert values(risk.risk_tier(lit(float("nan"))), risk.risk_tier(lit(None))) == [
        None,
        None,
    ]


def test_daily_financing_cost_rounds_half_to_even(values):
    costs = values(
        *(
            risk.daily_financing_cost(money_literal(b), lit(Decimal("0.05")))
            for b in (7300, "36.50", "109.50")
        )
    )
    assert costs == [Decimal("1.00"), Decimal("0.00"), Decimal("0.02")]


def test_top_features_rank_by_absolute_attribution_then_descending_index(values):
    top_features = risk.top_features_by_attribution(
        lit([0.2, -0.9, 0.5, -0.5]), ["a", "b", "c", "d"], 3
    )
    assert values(top_features) == [["b", "d", "c"]]


def test_month_and_quarter_share_display_name_and_unknown_features_use_title_case(
    values,
):
    month_label, quarter_label, fallback_label = values(
        *(
            risk.feature_display_name(lit(n))
            for n in ("invoice_month", "invoice_quarter", "a_b")
        )
    )
    assert month_label == quarter_label and fallback_label == "A B"
    assert len(set(risk.FEATURE_DISPLAY_NAMES.values())) == 11


def test_anomaly_reason_uses_first_strictly_exceeded_threshold(spark):
    rows = [
        (True, 20_001, 0.9, 90),
        (True, 20_000, 0.51, 90),
        (True, 20_000, 0.5, 61),
        (True, 20_000, 0.5, 60),
        (True, 1, 0.0, None),
        (False, 20_001, 0.9, 90),
    ]
    schema = "is_anomaly boolean, amount int, customer_historical_overdue_rate double, payment_terms_days int"
    reasons = [
        reason
        for (reason,) in spark.createDataFrame(rows, schema)
        .select(risk.anomaly_reason())
        .collect()
    ]
    assert reasons == [
        "large_amount",
        "overdue_history",
        "long_terms",
        "general_outlier",
        "general_outlier",
        None,
    ]


def test_samples_are_uniform_and_independent_across_seeds(spark):
    samples = spark.range(50_000).select(
        deterministic_uniform("id").alias("a"),
        deterministic_uniform("id", seed=1).alias("b"),
    )
    min_value, max_value, mean, correlation = samples.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= min_value and max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.02
