import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from duebook.schemas import INVOICES, PAGES, PAYMENTS, RATE_RESPONSES
from duebook.sources import Versions, Warehouse, materialize, open_source
from duebook.sources.pages import read_page_files, extract_record_headers
from duebook.sources.rates import parse_rate_observations
from duebook.sources.scratch import get_scratch_root
from duebook.sources.versions import find_superseded_versions
from tests.helpers import make_df, collect_tuples
from tests.ledgers import make_page, payment


@pytest.fixture
def table(spark, tmp_path):
    payments_table = Warehouse(spark, str(tmp_path)).table(PAYMENTS)
    assert payments_table.read().isEmpty()
    assert (
        payments_table.replace(make_df(spark, PAYMENTS, [payment("a"), payment("b")]))
        == 2
    )
    return payments_table


def collect_payment_ids(df) -> list[str]:
    return [payment_id for (payment_id,) in collect_tuples(df, "payment_id")]


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, PAYMENTS, [payment("c")]))
    assert (collect_payment_ids(snapshot_df), collect_payment_ids(table.read())) == (
        ["a", "b"],
        ["c"],
    )


def test_replace_with_empty_input_keeps_existing_rows(spark, table):
    assert table.replace(make_df(spark, PAYMENTS, [])) == 0
    assert collect_payment_ids(table.read()) == ["a", "b"]
    table.clear()
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged_and_needs_no_cleanup(spark, table):
    failing_df = table.read().withColumn(
        "payment_method", raise_error(col("payment_id"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert collect_payment_ids(table.read()) == ["a", "b"]
    table.replace(make_df(spark, PAYMENTS, [payment("c")]))
    assert collect_payment_ids(table.read()) == ["c"]


def test_append_and_upsert(spark, table):
    table.append(make_df(spark, PAYMENTS, [payment("c", method="Card")]))
    table.upsert(
        make_df(spark, PAYMENTS, [payment("c", amount=1), payment("d", amount=2)])
    )
    actual = collect_tuples(table.read(), "payment_id", "amount", "payment_method")
    assert actual == [
        ("a", 100, None),
        ("b", 100, None),
        ("c", 1, None),
        ("d", 2, None),
    ]


def test_interrupted_append_adds_no_rows(spark, table, monkeypatch):
    def fail_publish(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Versions, "publish", fail_publish)
        table.append(make_df(spark, PAYMENTS, [payment("c")]))
    assert collect_payment_ids(table.read()) == ["a", "b"]
    table.append(make_df(spark, PAYMENTS, [payment("c")]))
    assert collect_payment_ids(table.read()) == ["a", "b", "c"]
    assert not any(
        version in path
        for version in table.versions.superseded()
        for path in table.read().inputFiles()
    )


def test_version_pinned_by_catalog_is_not_superseded(spark, table):
    first_version = table.versions.current()
    table.versions.pin("elsewhere.payments", first_version)
    table.replace(make_df(spark, PAYMENTS, [payment("c")]))
    assert table.versions.superseded() == []
    table.versions.pin("elsewhere.payments", table.versions.current())
    assert table.versions.superseded() == [first_version]


def test_open_source_reads_warehouse_and_raises_for_missing_table(
    spark, table, tmp_path
):
    Warehouse(spark, str(tmp_path)).table(INVOICES).clear()
    source = open_source(spark, str(tmp_path))
    assert collect_payment_ids(source.read(PAYMENTS)) == ["a", "b"]
    with pytest.raises(FileNotFoundError, match=PAGES.name):
        source.read(PAGES)


def test_latest_published_version_is_current(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    assert versions.current() is None
    for _ in range(11):
        with versions.next() as latest_version:
            pass
    with pytest.raises(RuntimeError), versions.next():
        raise RuntimeError
    assert versions.current() == latest_version


def test_only_versions_older_than_current_are_superseded(spark, table, tmp_path):
    first_version = table.versions.current()
    abandoned_draft = table.versions.draft()
    Path(abandoned_draft).mkdir()
    assert find_superseded_versions(spark, str(tmp_path)) == []
    table.replace(make_df(spark, PAYMENTS, [payment("c")]))
    for retained_path in (table.versions.draft(), f"{table.versions.path}/0-notes"):
        Path(retained_path).mkdir()
    assert find_superseded_versions(spark, str(tmp_path)) == [
        first_version,
        abandoned_draft,
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_materialize_deletes_only_its_own_replaced_results(table):
    source_df = table.read()
    first_df = materialize(source_df, replacing=source_df)
    second_df = materialize(first_df, replacing=first_df)
    assert (
        collect_payment_ids(second_df) == collect_payment_ids(source_df) == ["a", "b"]
    )
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in first_df.inputFiles()
    )


def make_unconfigured_session(master: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_scratch_root(make_unconfigured_session("local[2]"))).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_unconfigured_session("yarn"))


def test_reads_pages_from_json_files(spark, tmp_path):
    body = json.dumps(
        {"QueryResponse": {"Invoice": [{"Id": 7}, {"Id": "é"}], "startPosition": 3}},
        indent=2,
    )
    (tmp_path / "Invoice").mkdir()
    (tmp_path / "Invoice" / "whole.json").write_text(body)
    # Synthetic test data: a truncated download.
    (tmp_path / "Invoice" / "from-5.json").write_text(body[:-9])
    pages = read_page_files(spark, str(tmp_path), page_size=2)
    assert pages.dtypes == make_df(spark, PAGES, []).dtypes
    assert collect_tuples(pages, "start_position") == [(3,), (5,)]
    actual = collect_tuples(
        extract_record_headers(pages), "source_position", "record_id", "is_readable"
    )
    assert actual == [(None, None, False), (3, "7", True), (4, "é", True)]


def test_duplicate_json_key_keeps_last_value(spark):
    pages = make_df(
        spark,
        PAGES,
        [
            make_page(
                1, "Payment", '{"QueryResponse": {"Payment": [{"Id": "1", "Id": "2"}]}}'
            )
        ],
    )
    assert collect_tuples(extract_record_headers(pages), "record_id") == [("2",)]


def test_body_must_be_single_valid_json_value(spark):
    # Synthetic test data: slightly malformed JSON bodies.
    valid_body = '{"QueryResponse": {"Payment": [{"Id": 1}]}, "observations": [{"OVERNIGHT": {"v": "3.26"}}]}'
    suffixes = [',"x":1', "}]junk", "]junk", ',"x"]', ",1", " {}", ',"']
    edits = [
        ('"Id"', "'Id'"),
        (": 1", ": 01"),
        (": 1", ": NaN"),
        (": 1", ": 1."),
        ('"Id"', "7"),
        ("3.26", "3\n"),
    ]
    bodies = [
        f" {valid_body}\n",
        *(valid_body + suffix for suffix in suffixes),
        *(valid_body.replace(*edit) for edit in edits),
    ]
    pages = make_df(
        spark,
        PAGES,
        [make_page(page_id, "Payment", body) for page_id, body in enumerate(bodies)],
    )
    assert collect_tuples(
        extract_record_headers(pages).filter("is_readable"), "page_id", "record_id"
    ) == [(0, "1")]

    responses = pages.withColumns(
        {"response_id": col("page_id"), "http_status": lit(200)}
    )
    assert collect_tuples(
        parse_rate_observations(responses).dropna(), "response_id", "bank_rate"
    ) == [(0, Decimal("0.0326"))]


def test_parser_preserves_numeric_precision_and_isolates_schema_mismatches(spark):
    digits = "1234567890" * 4
    memo = json.dumps('1, 2] "3", \\' * 20_000)
    records = f'{{"Memo": {memo}, "Memo": 2, "Id": {digits}}}, [1], {{"CustomerRef": [{{"value": 1}}], "Id": -0.10}}'
    pages = make_df(
        spark,
        PAGES,
        [
            make_page(
                1,
                "Payment",
                f'{{"QueryResponse": {{"Invoice": 5, "Payment": [{records}]}}}}',
            )
        ],
    )
    actual = collect_tuples(
        extract_record_headers(pages), "record_pos", "record_id", "customer_ref"
    )
    assert actual == [(1, digits, None), (2, None, None), (3, "-0.10", None)]


def test_json_encoded_string_is_not_parsed_as_object(spark):
    record = json.dumps({"Id": "inner"})
    body = json.dumps(
        {
            "QueryResponse": {
                "Payment": [record, f" {record}", {"Id": record}, {"Id": 0.5}]
            }
        },
        indent=1,
    )
    # Synthetic test data: a double-encoded body, and one with an invalid escape sequence in an array.
    bodies = [
        body,
        json.dumps(body),
        r'{"QueryResponse": {"Payment": ["\x", {"Id": 1}]}}',
    ]
    pages = make_df(
        spark,
        PAGES,
        [make_page(page_id, "Payment", text) for page_id, text in enumerate(bodies)],
    )
    actual = collect_tuples(
        extract_record_headers(pages).filter("is_readable"),
        "page_id",
        "record_pos",
        "record_id",
    )
    assert actual == [(0, 1, None), (0, 2, None), (0, 3, record), (0, 4, "0.5")]


def test_rate_series_is_configurable(spark):
    body = json.dumps(
        {"observations": [{"OVERNIGHT": {"v": "3.26"}, "PRIME.CA": {"v": "5.455"}}]}
    )
    response = {
        "response_id": 1,
        "fetched_at": datetime(2026, 7, 31, 23),
        "http_status": 200,
        "body": body,
    }
    rates = parse_rate_observations(
        make_df(spark, RATE_RESPONSES, [response]), "PRIME.CA"
    )
    assert collect_tuples(rates, "bank_rate") == [(Decimal("0.0546"),)]
