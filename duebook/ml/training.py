"""Train the three models from one set of tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.ledger.views import filter_known_customers
from duebook.ml import forecast
from duebook.ml.anomaly import train_detector
from duebook.ml.classifier import Boosting, train_classifier, training_examples
from duebook.ml.features import (
    ANOMALY_FEATURES,
    compute_customer_history,
    invoice_features,
    with_customer_history,
)
from duebook.ml.names import CLASSIFIER, DETECTOR, FORECASTER, MODELS
from duebook.ml.store import ModelStore, TrainingReport
from duebook.parallel import parallel_map
from duebook.schemas import CUSTOMERS, INVOICES, MACRO, PAYMENTS
from duebook.sources import Source, materialize


def load_invoice_features(
    source: Source, as_of: date, for_models: bool = False
) -> DataFrame:
    return invoice_features(
        source.read(INVOICES),
        source.read(PAYMENTS),
        source.read(MACRO),
        as_of,
        for_models,
    )


def load_anomaly_features(source: Source, as_of: date) -> DataFrame:
    """Load the subset of :func:`load_invoice_features` used by the detector, which needs no macro indicators."""
    invoices = source.read(INVOICES)
    enriched = with_customer_history(
        invoices, compute_customer_history(invoices, source.read(PAYMENTS), as_of)
    )
    return enriched.select("invoice_id", "invoice_date", *ANOMALY_FEATURES)


def load_revenue_series(source: Source) -> DataFrame:
    """Load the company's monthly revenue from known customers, with each month's indicators."""
    invoices = filter_known_customers(source.read(INVOICES), source.read(CUSTOMERS))
    return forecast.build_revenue_series(invoices, source.read(MACRO))


def train_models(
    source: Source,
    store: ModelStore,
    as_of: date,
    model_names: Sequence[str] = MODELS,
    boosting: Boosting = Boosting(),
) -> list[TrainingReport]:
    """Fit and save the named models in parallel. The invoice features are computed once."""
    features = None
    if CLASSIFIER in model_names:
        features = materialize(
            load_invoice_features(source, as_of, for_models=True).drop(
                "customer_id", "balance"
            )
        )
    elif DETECTOR in model_names:
        features = materialize(load_anomaly_features(source, as_of))
    trainers = {
        CLASSIFIER: lambda: train_classifier(
            training_examples(features, as_of, boosting.seed), store, boosting
        ),
        FORECASTER: lambda: forecast.train_forecaster(
            load_revenue_series(source), as_of, store
        ),
        DETECTOR: lambda: train_detector(features, store)[0],
    }
    return parallel_map(source.spark, lambda name: trainers[name](), model_names)
