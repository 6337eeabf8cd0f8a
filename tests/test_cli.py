import json
import os
from datetime import date

import pytest

from duebook.cli import main
from duebook.ledger.queries import days_to_pay, top_debtors
from duebook.schemas import CUSTOMERS, INVOICES
from duebook.sources import Export, Warehouse
from tests.helpers import assert_same_table, run_sql, collect_tuples


def run_cli(command: str) -> int:
    return main(command.split())


def test_build_refresh_and_report_end_to_end(spark, awkward, tmp_path, capsys):
    relative_path = os.path.relpath(tmp_path)
    warehouse_args = f"--warehouse {relative_path}/warehouse --as-of 2026-06-30"
    reports_args = f"--reports {relative_path}/reports"
    assert (
        run_cli(f"build --source {awkward} {warehouse_args} --namespace from_the_shell")
        == 0
    )
    assert "vw_ar_aging" in capsys.readouterr().out
    assert_same_table(
        spark.table("from_the_shell.stg_invoices"),
        Export(spark, awkward).read(INVOICES),
    )
    assert run_cli(f"refresh {warehouse_args} {reports_args}") == 0
    assert (
        run_cli(
            f"refresh {warehouse_args} {reports_args} --calendar 2030-01-01 2030-12-31"
        )
        == 0
    )
    assert "2030-12-31" in capsys.readouterr().out
    assert run_cli(f"superseded {relative_path}/reports") == 0
    assert "reports/00000001-" in capsys.readouterr().out

    assert (
        run_cli(
            f"report top_debtors {reports_args} --as-of 2026-06-30 --output {tmp_path}/debtors"
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/debtors"), top_debtors(spark, awkward)
    )

    assert (
        run_cli(
            f"measure total_revenue {reports_args} --as-of 2026-06-30 --statuses Paid"
        )
        == 0
    )
    paid_revenue = run_sql(
        awkward,
        "SELECT sum(amount) FROM {{ledger/invoice_detail}} WHERE status = 'Paid'",
    )
    assert str(paid_revenue[0][0]) in capsys.readouterr().out


def test_built_warehouse_supports_query_merge_and_verification(
    spark, awkward, tmp_path
):
    warehouse_args = f"--warehouse {tmp_path}/warehouse"
    assert (
        run_cli(
            f"build --source {awkward} {warehouse_args} --namespace merged_into --as-of 2026-06-30"
        )
        == 0
    )
    assert (
        run_cli(
            f"query days_to_pay --source {tmp_path}/warehouse --output {tmp_path}/days"
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/days"), days_to_pay(spark, awkward)
    )

    assert (
        run_cli(f"merge --source {awkward} {warehouse_args} --run-at 2026-07-15T05:00")
        == 0
    )
    assert (
        run_cli(
            f"verify {warehouse_args} --as-of 2026-07-15 --output {tmp_path}/checks"
        )
        == 0
    )
    checks = spark.read.parquet(f"{tmp_path}/checks").filter(
        "check_group IN ('fresh', 'stale')"
    )
    assert collect_tuples(checks, "check_group", "check_name") == [
        ("fresh", "stg_invoices"),
        ("stale", "ml_invoice_predictions"),
        ("stale", "ml_revenue_forecast"),
    ]
    assert (
        run_cli(
            f"freshness {warehouse_args} --as-of 2026-07-15 --output {tmp_path}/fresh"
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/fresh"))[1] == (
        "ml_revenue_forecast",
        0,
        None,
        False,
        0,
        36,
        0,
    )


def test_ingest_from_json_files(spark, awkward, tmp_path):
    (tmp_path / "pages" / "Customer").mkdir(parents=True)
    (tmp_path / "pages" / "Customer" / "1.json").write_text(
        json.dumps({"QueryResponse": {"Customer": [{"Id": 5}]}})
    )
    path_args = f"--source {awkward} --page-files {tmp_path}/pages --warehouse {tmp_path}/warehouse"
    assert run_cli(f"ingest {path_args} --run-at 2026-07-15T05:00") == 0
    assert collect_tuples(
        Warehouse(spark, f"{tmp_path}/warehouse").read(CUSTOMERS), "customer_id"
    ) == [("5",)]


def test_failed_job_returns_exit_code_one_and_logs_error(
    spark, awkward, tmp_path, caplog
):
    warehouse = Warehouse.scratch(Export(spark, awkward), INVOICES)
    assert (
        run_cli(
            f"score --warehouse {warehouse.root} --models {tmp_path} --run-at 2026-06-30T05:00"
        )
        == 1
    )
    assert "no overdue_classifier is saved" in caplog.text


def test_refresh_of_missing_warehouse_fails_without_publishing(spark, tmp_path):
    assert (
        run_cli(
            f"refresh --warehouse {tmp_path}/typo --reports {tmp_path}/reports --as-of 2026-06-30"
        )
        == 1
    )
    assert not (tmp_path / "reports").exists()


def test_query_uses_requested_date(spark, awkward, tmp_path):
    assert (
        run_cli(
            f"query top_debtors --source {awkward} --on 2025-09-15 --output {tmp_path}/debtors"
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/debtors"),
        top_debtors(spark, awkward, date(2025, 9, 15)),
    )


def test_existing_output_directory_is_not_overwritten(spark, awkward, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    assert run_cli(f"query status_mix --source {awkward} --output {tmp_path}") == 1
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        run_cli("query nothing --source anywhere")
