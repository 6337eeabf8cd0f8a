"""Tests for the scheduled jobs on the edge-case ledger, including their failure modes."""

import json
from datetime import datetime

import pytest

from duebook.defaults import REPORTING_DATE
from duebook.ledger import accounts
from duebook.ledger import queries as ledger
from duebook.ledger.quality import ConstraintError
from duebook.ml import queries as ml
from duebook.ml.names import CLASSIFIER
from duebook.ml.registry import import_runs
from duebook.plans import queries as jobs
from duebook.plans.refresh import load_published_model, refresh_reports
from duebook.plans.verification import preview_views
from duebook.plans.warehouse import build_warehouse, publish_namespace
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    INPUT_TABLES,
    INVOICES,
    MODEL_METADATA,
)
from duebook.sources import Export, Warehouse
from tests import ledgers
from tests.helpers import (
    assert_same_table,
    collect_by_key,
    make_df,
    run_sql,
    collect_tuples,
)
from tests.ledgers import make_customer, forecast, make_invoice


@pytest.fixture(scope="module")
def source(spark, awkward):
    return Export(spark, awkward)


@pytest.fixture
def warehouse(source):
    return Warehouse.scratch(source, *INPUT_TABLES)


def count(data_dir: str, condition: str) -> int:
    return run_sql(data_dir, f"FROM stg_invoices WHERE {condition}").num_rows


def test_sql_views_match_dataframe_functions_after_rebuild(
    spark, source, awkward, empty
):
    warehouse = Warehouse.scratch(source)
    other_warehouse = Warehouse.scratch(source, CUSTOMERS)
    publish_namespace(other_warehouse, "neighbour", REPORTING_DATE)
    build_warehouse(Export(spark, empty), warehouse, "company", REPORTING_DATE)
    build_warehouse(source, warehouse, "company", REPORTING_DATE)
    expected = {
        "vw_invoice_detail": ledger.invoice_detail(spark, awkward),
        "vw_ar_aging": ledger.ar_aging(spark, awkward),
        "vw_sales_summary": ledger.sales_summary(spark, awkward),
        "vw_cash_received": ledger.cash_received(spark, awkward),
        "vw_pl_structure": accounts.pl_structure(source.read(ACCOUNTS)),
        "vw_bs_structure": accounts.bs_structure(source.read(ACCOUNTS)),
        "vw_ml_invoice_features": ml.invoice_features(spark, awkward),
    }
    for view, expected_df in expected.items():
        assert_same_table(spark.table(f"company.{view}"), expected_df)
    assert_same_table(spark.table("neighbour.stg_customers"), source.read(CUSTOMERS))


def test_build_rejects_duplicate_keys_invalid_namespace_and_conflicting_tables(
    spark, source, tmp_path
):
    source_with_duplicates = Export(
        spark, ledgers.write(tmp_path, {INVOICES: [make_invoice("a")] * 2})
    )
    warehouse = Warehouse.scratch(source)
    with pytest.raises(ConstraintError, match="repeated_key"):
        build_warehouse(source_with_duplicates, warehouse, "refused", REPORTING_DATE)
    with pytest.raises(ValueError, match="namespace"):
        build_warehouse(source, warehouse, "two words", REPORTING_DATE)
    assert not warehouse.has(CUSTOMERS)

    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable("taken.stg_customers")
    with pytest.raises(ValueError, match="taken.stg_customers"):
        publish_namespace(warehouse, "taken", REPORTING_DATE)
    assert spark.table("taken.stg_customers").count() == 3


def test_failed_refresh_preserves_last_published_snapshots(
    spark, awkward, warehouse, tmp_path
):
    reports_dir = str(tmp_path)
    metadata = make_df(
        spark,
        MODEL_METADATA,
        [{"model_name": CLASSIFIER, "trained_at": datetime(2026, 6, 28)}],
    )
    warehouse.table(MODEL_METADATA).replace(metadata)
    summary = collect_by_key(
        refresh_reports(warehouse, reports_dir, REPORTING_DATE), "snapshot_name"
    )
    assert summary[MODEL_METADATA.name].row_count == 1

    warehouse.table(CUSTOMERS).append(make_df(spark, CUSTOMERS, [make_customer("1")]))
    with pytest.raises(ConstraintError, match="invoice_detail.invoice_id"):
        refresh_reports(warehouse, reports_dir, REPORTING_DATE)
    model = load_published_model(spark, reports_dir, REPORTING_DATE)
    assert_same_table(model.detail, ledger.invoice_detail(spark, awkward))
    assert_same_table(model.metadata, metadata)
    assert model.predictions.isEmpty()


def test_previews_return_five_rows_with_earliest_sales_first(spark, source, awkward):
    previews = preview_views(source, REPORTING_DATE)
    assert [len(df.collect()) for df in previews.values()] == [5, 5, 5]
    earliest_sales = collect_tuples(
        ledger.sales_summary(spark, awkward), "revenue_month", "customer_id"
    )[:5]
    assert (
        collect_tuples(previews["sales_summary"], "revenue_month", "customer_id")
        == earliest_sales
    )
