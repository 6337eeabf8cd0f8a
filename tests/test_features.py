from datetime import timedelta
from decimal import Decimal

import pytest

from duebook.defaults import REPORTING_DATE
from duebook.ml import features, queries
from duebook.ml.features import FeatureError
from duebook.schemas import INVOICES, MACRO, PAYMENTS
from tests.helpers import make_df, collect_tuples
from tests.ledgers import make_invoice, payment


def test_customer_history_aggregates_invoice_payment_pairs_unless_disabled(spark):
    invoices = make_df(
        spark,
        INVOICES,
        [
            make_invoice("a", dated="2026-01-01", balance=100),
            make_invoice("b", dated="2026-01-11"),
        ],
    )
    payments = make_df(
        spark,
        PAYMENTS,
        [payment(day, dated=f"2026-01-{day}") for day in ("06", "16", "26")],
    )
    assert collect_tuples(
        features.compute_customer_history(invoices, payments, REPORTING_DATE)
    ) == [("1", 10, 0, 6, 300, 155)]
    history_without_fanout = features.compute_customer_history(
        invoices, payments, REPORTING_DATE, over_pairs=False
    )
    assert collect_tuples(history_without_fanout) == [("1", 10, 0, 2, 100, 155)]


def test_overflowing_pair_count_is_null_as_bigint_but_preserved_as_feature(spark):
    history = features.compute_customer_history(
        make_df(spark, INVOICES, []), make_df(spark, PAYMENTS, []), REPORTING_DATE
    )
    counts = spark.createDataFrame(
        [(Decimal(2**63 - 1),), (Decimal(10**20),)],
        history.select("invoice_count").schema,
    )
    assert collect_tuples(features.with_bigint_count(counts, "invoice_count")) == [
        (None,),
        (2**63 - 1,),
    ]
    assert collect_tuples(
        counts.withColumns(features.cast_features(counts, counts.columns))
    )[-1] == (1e20,)


def test_features_without_payments_or_indicators(spark):
    tables = (
        make_df(spark, INVOICES, [make_invoice("a")]),
        make_df(spark, PAYMENTS, []),
        make_df(spark, MACRO, []),
    )
    actual = collect_tuples(
        features.invoice_features(*tables, REPORTING_DATE), *features.RISK_FEATURES
    )
    assert actual == [(100, None, 0, 0, 1, 1, 1, 0, 0, 0, 0, 999)]


def test_resolved_and_recent_invoice_age_boundaries(spark):
    ages = (90, 91, 600, 601)
    invoices = make_df(
        spark,
        INVOICES,
        [
            make_invoice(str(age), dated=REPORTING_DATE - timedelta(days=age))
            for age in ages
        ],
    )
    result_df = invoices.select(
        "invoice_id",
        features.is_resolved(REPORTING_DATE),
        features.is_recent(REPORTING_DATE),
    )
    assert collect_tuples(result_df) == [
        ("600", True, True),
        ("601", True, False),
        ("90", False, True),
        ("91", True, True),
    ]


def test_missing_feature_error_reports_column_name(spark, awkward):
    incomplete_df = queries.invoice_features(spark, awkward).drop("invoice_month")
    for feature_fn in (
        features.anomaly_inputs,
        features.require_complete,
        features.feature_profile,
    ):
        with pytest.raises(
            FeatureError, match="missing feature columns: invoice_month"
        ):
            feature_fn(incomplete_df)


def test_strict_validation_reports_columns_with_nulls(spark, awkward):
    with pytest.raises(
        FeatureError, match=r"null feature values: payment_terms_days \(\d+\)$"
    ):
        queries.feature_validation(spark, awkward, strict=True)


def test_non_numeric_values_are_rejected_for_classifier_and_zero_filled_for_anomaly_detector(
    spark,
):
    df = spark.createDataFrame(
        [("many", float("nan"), 1.0, "0.5", 3)], features.ANOMALY_FEATURES
    )
    assert collect_tuples(df.select(*features.anomaly_inputs(df))) == [
        (0, 0, 1, 0.5, 3)
    ]
    with pytest.raises(FeatureError, match=r"amount \(1\), payment_terms_days \(1\)"):
        features.require_complete(df, features.ANOMALY_FEATURES)
