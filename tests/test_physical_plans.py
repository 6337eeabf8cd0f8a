"""Test the physical plan properties that determine whether a query scales."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, month, when

from duebook.defaults import REPORTING_DATE
from duebook.ingest.records import validate_records
from duebook.ledger import queries as ledger
from duebook.ledger import views
from duebook.ml import queries as ml
from duebook.plans.verification import run_verification, preview_views
from duebook.plans.warehouse import publish_namespace
from duebook.reports import queries as reports
from duebook.schemas import CUSTOMERS, INVOICES, MACRO, PAGES, PAYMENTS
from duebook.sources import Export, Warehouse

RELATIONAL_QUERIES = [
    ledger.aging_history,
    ledger.aging_summary,
    ledger.ar_concentration,
    ledger.balance_sheet,
    ledger.cash_flow_statement,
    ledger.days_to_pay,
    ledger.invoice_reconciliation,
    ledger.sales_summary,
    reports.receivables_kpis,
    reports.revenue_moving_averages,
    reports.revenue_year_over_year,
    ml.customer_history,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("query", RELATIONAL_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, like_a_cluster, plan_of, small, query
):
    assert not re.findall(
        r"Python|Pandas|Cartesian|Broadcast", plan_of(query(spark, small))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of, small):
    plan = plan_of(ledger.top_debtors(spark, small), "formatted")
    assert "GreaterThan(balance,0.00)" in plan
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<customer_id:string,due_date:date,balance:decimal(18,2)>",
        "struct<customer_id:string,display_name:string>",
    ]


def test_ranking_uses_partial_window_group_limit(spark, plan_of, small):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(ledger.top_debtors(spark, small))
    )


def test_pages_are_parsed_once_and_never_shuffled(spark, plan_of, small):
    plan = plan_of(validate_records(Export(spark, small).read(PAGES)))
    assert plan.count("regexp_replace(body") == 1 and "Exchange" not in plan


def test_time_measures_scan_invoices_once(spark, plan_of, small):
    assert plan_of(reports.revenue_year_over_year(spark, small)).count("FileScan") == 2


def test_verification_minimizes_ledger_scans(spark, plan_of, small):
    source = Export(spark, small)
    # Only one of the two scans appears in the plan; the other is already aggregated and materialized.
    assert (
        plan_of(run_verification(source, REPORTING_DATE), "formatted").count(
            "stg_invoices.parquet"
        )
        == 1
    )
    preview_plan = plan_of(
        preview_views(source, REPORTING_DATE)["invoice_features"], "formatted"
    )
    scans = re.findall(r"stg_\w+.parquet\]\n(.*)", preview_plan)
    assert len(scans) == 2 and all(
        re.search(r"(In|EqualTo)\(customer_id", filters) for filters in scans
    )


def test_model_is_fitted_once_for_all_output_columns(spark, plan_of, small):
    assert (
        plan_of(ml.customer_revenue_forecast(spark, small)).count("trend_models(") == 1
    )


def test_skewed_customer_joins_use_aqe_skew_handling(spark, configure, plan_of, medium):
    source = Export(spark, medium)
    warehouse = Warehouse.scratch(source, CUSTOMERS, PAYMENTS, MACRO)
    skewed_key = when(month("invoice_date") <= 9, "58").otherwise(col("customer_id"))
    warehouse.table(INVOICES).replace(
        source.read(INVOICES).withColumn("customer_id", skewed_key).repartition(8)
    )
    publish_namespace(warehouse, "skewed", REPORTING_DATE)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    detail_df = views.invoice_detail(
        warehouse.read(INVOICES), warehouse.read(CUSTOMERS), REPORTING_DATE
    )
    for df in (detail_df, spark.table("skewed.vw_ml_invoice_features")):
        df.toArrow()
        assert "SortMergeJoin(skew=true) [customer_id" in plan_of(df)
