"""Daily batch scoring job."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from duebook.functions.dates import stamp
from duebook.functions.invoices import is_unsettled
from duebook.functions.risk import HIGH
from duebook.ml import risk
from duebook.ml.anomaly import AnomalyDetector
from duebook.ml.classifier import OverdueClassifier
from duebook.ml.economy import build_macro_scenarios
from duebook.ml.features import is_recent
from duebook.ml.forecast import load_forecaster, forecast_scenarios
from duebook.ml.names import DETECTOR, FORECASTER
from duebook.ml.outputs import publish_output
from duebook.ml.store import ModelStore
from duebook.ml.training import load_invoice_features
from duebook.operators.rows import union_all
from duebook.schemas import ANOMALY_FLAGS, FORECAST, MACRO, PREDICTIONS, Layout
from duebook.sources import Source, Warehouse, materialize

log = logging.getLogger(__name__)


def run_scoring(
    source: Source, warehouse: Warehouse, store: ModelStore, run_at: datetime
) -> DataFrame:
    """Overwrite the predictions, forecast and anomaly flags in order; return one summary row per table.

    Models are loaded, never retrained. A missing classifier fails the job before anything is written. A
    step with no model or no input rows is skipped and leaves its table unchanged; an error aborts the
    remaining steps. Rows that violate a table's constraints are quarantined instead of published.
    """
    as_of, macro = run_at.date(), source.read(MACRO)
    classifier = OverdueClassifier.load(store)
    features = materialize(
        load_invoice_features(source, as_of, for_models=True).filter(
            is_unsettled() | is_recent(as_of)
        )
    )
    written_counts = dict.fromkeys((PREDICTIONS, FORECAST, ANOMALY_FLAGS), 0)

    def write_output(layout: Layout, df: DataFrame) -> None:
        written_counts[layout] = publish_output(
            warehouse, layout, df.withColumn(layout.stamp, stamp(run_at))
        )
        log.info("wrote %d rows to %s", written_counts[layout], layout.name)

    write_output(
        PREDICTIONS,
        risk.compute_risk_scores(
            risk.explain_unpaid_invoices(features, classifier), macro
        ),
    )
    log.info(
        "risk tiers: %s",
        risk.count_risk_tiers(warehouse.read(PREDICTIONS)).first().asDict(),
    )
    if _is_available(store, FORECASTER):
        write_output(
            FORECAST,
            forecast_scenarios(
                load_forecaster(store), build_macro_scenarios(macro, as_of)
            ),
        )
    if _is_available(store, DETECTOR):
        write_output(
            ANOMALY_FLAGS,
            AnomalyDetector.load(store).flag(features.filter(is_recent(as_of))),
        )
    return _summarize_outputs(warehouse, written_counts)


def _is_available(store: ModelStore, model_name: str) -> bool:
    available = store.has(model_name)
    if not available:
        log.warning("no %s is saved, so its step is skipped", model_name)
    return available


def _summarize_outputs(
    warehouse: Warehouse, written_counts: dict[Layout, int]
) -> DataFrame:
    alert_counts = {
        PREDICTIONS: count_if(col("risk_tier") == HIGH),
        FORECAST: lit(None).cast("bigint"),
        ANOMALY_FLAGS: count_if("is_anomaly"),
    }
    return union_all(
        warehouse.read(layout).select(
            lit(layout.name).alias("table_name"),
            lit(step).alias("step_no"),
            lit("WRITTEN" if written_count else "SKIPPED").alias("outcome"),
            count("*").alias("row_count"),
            F.max(layout.stamp).alias("stamped_at"),
            alert_counts[layout].alias("alert_rows"),
        )
        for step, (layout, written_count) in enumerate(written_counts.items(), start=1)
    )
