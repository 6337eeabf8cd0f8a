from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, expr, lit, month, struct, to_json

from duebook.defaults import INGEST_DATE, INGEST_TIME
from duebook.ingest import merge
from duebook.ingest.extracts import extract_completeness
from duebook.ingest.normalize import build_staging_rows
from duebook.ingest.records import validate_records
from duebook.ingest.screening import validate_and_quarantine
from duebook.plain_sql import load_statement
from duebook.schemas import INVOICES, MACRO, MACRO_UPDATES, PAGES, PAYMENTS, QUARANTINE
from duebook.sources import Export, Warehouse
from tests import ledgers
from tests.helpers import assert_same_table, make_df, run_sql, collect_tuples
from tests.ledgers import make_invoice, make_page, payment


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def normalize_pages(spark, entity, *pages):
    return build_staging_rows(
        validate_records(make_df(spark, PAGES, list(pages))), entity, INGEST_DATE
    )


def test_staged_invoices_round_trip_through_json_pages(spark, awkward):
    invoices = Export(spark, awkward).read(INVOICES).drop("status", "loaded_at")
    record = expr(
        "named_struct('Id', invoice_id, 'CustomerRef', named_struct('value', customer_id), 'TxnDate', invoice_date,"
        " 'DueDate', due_date, 'TotalAmt', amount, 'Balance', balance)"
    )
    pages = (
        invoices.groupBy(month("invoice_date").alias("page_id"))
        .agg(struct(collect_list(record).alias("Invoice")).alias("QueryResponse"))
        .select("page_id", to_json(struct("QueryResponse")).alias("body"))
        .withColumns({"entity": lit("Invoice"), "fetched_at": lit(0)})
    )
    assert_same_table(
        build_staging_rows(validate_records(pages), "Invoice", INGEST_DATE).drop(
            "status"
        ),
        invoices,
    )


def test_amounts_are_parsed_with_full_decimal_precision(spark):
    amounts = {
        "fits": "9999999999999999.99",
        "over": "9999999999999999.995",
        "half": "-0.005",
        "power": "1.5e2",
    }
    records = ", ".join(
        f'{{"Id": "{name}", "Balance": {amount}}}' for name, amount in amounts.items()
    )
    customers = normalize_pages(
        spark,
        "Customer",
        make_page(1, "Customer", f'{{"QueryResponse": {{"Customer": [{records}]}}}}'),
    )
    actual = collect_tuples(customers, "customer_id", "balance")
    assert actual == [
        ("fits", Decimal("9999999999999999.99")),
        ("half", Decimal("-0.01")),
        ("power", 150),
    ]


def test_creation_date_uses_source_utc_offset(spark):
    records = [
        {"Id": "1"},
        {"Id": "2", "MetaData": {"CreateTime": "2024-03-05T19:00:00-07:00"}},
    ]
    assert collect_tuples(
        normalize_pages(spark, "Customer", make_page(1, "Customer", records))
    ) == [
        ("1", "", None, None, None, 0, None),
        ("2", "", None, None, None, 0, date(2024, 3, 5)),
    ]


def test_deduplication_keeps_latest_valid_record_without_merging_older_fields(spark):
    old_record = {
        "Id": "1",
        "TxnDate": "2026-07-01",
        "TotalAmt": 1,
        "PaymentMethodRef": {"name": "Card"},
    }
    new_record = {"Id": "1", "TxnDate": "2026-07-02", "TotalAmt": 2}
    invalid_record = {"Id": "1", "TotalAmt": 3}
    payments = normalize_pages(
        spark,
        "Payment",
        make_page(9, "Payment", [old_record]),
        make_page(1, "Payment", [new_record, invalid_record], minute=1),
    )
    assert collect_tuples(payments, "amount", "payment_method") == [(2, None)]


def test_quarantine_stores_only_current_load_rejects_with_raw_payload(spark, warehouse):
    # Synthetic data: a truncated response body and a record with two validation errors.
    invalid_pages = [
        make_page(1, "Invoice", '{"QueryRes'),
        make_page(2, "Invoice", [{"TxnDate": "soon"}]),
    ]
    validate_and_quarantine(make_df(spark, PAGES, invalid_pages * 2), warehouse)
    assert collect_tuples(warehouse.read(QUARANTINE)) == [
        (1, None, "Invoice", "unreadable_page", '{"QueryRes'),
        (2, 1, "Invoice", "Id missing, TxnDate bad_date", '{"TxnDate":"soon"}'),
    ]
    validate_and_quarantine(
        make_df(spark, PAGES, [make_page(3, "Invoice", [])]), warehouse
    )
    assert warehouse.read(QUARANTINE).isEmpty()


def test_extract_completeness_detects_missing_pages_across_blocks(spark, tmp_path):
    def make_extract_pages(extract_id, missing_page):
        return [
            make_page(
                extract_id * 100 + n,
                "Invoice",
                [{}] * (2 if n < 20 else 1),
                extract_id,
                start=1 + 2 * n,
                size=2,
            )
            for n in range(21)
            if n != missing_page
        ]

    data_dir = ledgers.write(
        tmp_path,
        {
            PAGES: make_extract_pages(1, missing_page=None)
            + make_extract_pages(2, missing_page=13)
            + make_extract_pages(3, missing_page=0)
        },
    )
    result_df = extract_completeness(Export(spark, data_dir).read(PAGES), block_pages=3)
    assert collect_tuples(result_df, "extract_id", "resume_position") == [
        (1, None),
        (2, 27),
        (3, 1),
    ]
    assert_same_table(
        result_df, run_sql(data_dir, load_statement("ingest/extract_completeness"))
    )


def test_invoice_upsert_is_idempotent(spark, warehouse):
    table = warehouse.table(INVOICES)
    table.replace(
        make_df(
            spark,
            INVOICES,
            [
                make_invoice("kept"),
                make_invoice("unchanged"),
                make_invoice("updated", due="2026-02-01"),
            ],
        )
    )
    incoming_df = make_df(
        spark,
        INVOICES,
        [make_invoice("inserted"), make_invoice("unchanged"), make_invoice("updated")],
    ).drop("loaded_at")

    merged_df = merge.merge_into(table, incoming_df, INGEST_TIME)
    assert all(
        row.invoice_id == row.change_kind and row.due_date is None
        for row in merged_df.collect()
    )
    first_merge_df = table.read()
    merge.merge_into(table, incoming_df, datetime(2027, 1, 1))
    assert first_merge_df.columns == INVOICES.columns
    assert_same_table(table.read(), first_merge_df)


def test_append_new_skips_existing_keys_and_writes_nothing_on_rerun(spark, warehouse):
    table = warehouse.table(PAYMENTS)
    table.replace(make_df(spark, PAYMENTS, [payment("old", amount=1)]))
    incoming_df = make_df(
        spark, PAYMENTS, [payment("old", amount=2), payment("new", amount=3)]
    ).drop("loaded_at")

    merge.append_new(table, incoming_df, INGEST_TIME)
    files = table.read().inputFiles()
    assert collect_tuples(
        merge.append_new(table, incoming_df, INGEST_TIME), "is_appended"
    ) == [(False,), (False,)]
    assert sorted(table.read().inputFiles()) == sorted(files)
    assert collect_tuples(table.read(), "payment_id", "amount") == [
        ("new", 3),
        ("old", 1),
    ]


def test_macro_merge_is_idempotent_and_skips_empty_updates(spark, awkward):
    source = Export(spark, awkward)
    table = Warehouse.scratch(source, MACRO).table(MACRO)
    updates = source.read(MACRO_UPDATES)
    merge.merge_macro(table, updates)
    first_merge_df = table.read()
    version = table.versions.current()

    merge.merge_macro(table, updates.filter("update_id < 0"))
    assert table.versions.current() == version
    merge.merge_macro(table, updates)
    assert_same_table(table.read(), first_merge_df)
