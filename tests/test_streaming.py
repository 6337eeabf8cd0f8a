"""Test stream restarts, crash recovery and out-of-order data. Full ledgers are replayed in test_plain_sql."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook.defaults import INGEST_DATE
from duebook.operators import skew
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    INVOICES,
    PAGES,
    PAYMENT_LINKS,
    PAYMENTS,
    POSTINGS,
)
from duebook.sources import Table, Warehouse, materialize
from duebook.streaming import ledger, matching
from duebook.streaming.feeds import read_feed
from duebook.streaming.ingest import StreamingStagingTable
from duebook.streaming.matching import (
    RECEIVED_PAYMENTS,
    MATCHES,
    PENDING_LINES,
    StreamingPaymentMatcher,
)
from duebook.streaming.sinks import Changelog
from tests.helpers import make_df, largest_partition_share, collect_tuples
from tests.ledgers import (
    make_account,
    make_arrow_table,
    make_customer,
    make_invoice,
    make_payment_link,
    make_page,
    payment,
    make_posting,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates a stream for a table layout and a function to send rows to it."""

    def open_feed(layout):
        input_dir = tmp_path / layout.name
        file_counter = count()

        def send_rows(*rows):
            batch_dir = input_dir / str(next(file_counter))
            batch_dir.mkdir(parents=True)
            pq.write_table(
                make_arrow_table(layout, list(rows)), batch_dir / "rows.parquet"
            )

        return read_feed(spark, str(input_dir), layout), send_rows

    return open_feed


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that runs a stream and fails it after a table write, before Spark commits the batch."""

    def run(method_name: str, stream, target_layout=None) -> None:
        original_write = getattr(Table, method_name)

        def write_and_crash(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if target_layout in (None, table.layout):
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, method_name, write_and_crash)
            stream.catch_up()

    return run


def test_cash_stream_does_not_double_count_batch_after_crash(
    feed, crash_after, tmp_path
):
    payments, send_payments = feed(PAYMENTS)
    output_dir = str(tmp_path / "cash")
    send_payments(
        payment("a", dated="2026-06-01", amount=10),
        payment("b", dated="2019-01-01", amount=1),
    )
    ledger.build_cash_stream(payments, output_dir).catch_up()
    send_payments(payment("c", dated="2019-01-01", amount=5))
    crash_after("append", ledger.build_cash_stream(payments, output_dir))

    restarted = ledger.build_cash_stream(payments, output_dir)
    restarted.catch_up()
    assert collect_tuples(restarted.read()) == [
        (date(2019, 1, 1), None, 6, 2, 5),
        (date(2026, 6, 1), None, 10, 1, 10),
    ]


def test_sales_stream_does_not_double_count_batch_after_crash(
    spark, feed, crash_after, tmp_path
):
    invoices, send_invoices = feed(INVOICES)
    sales = ledger.build_sales_stream(
        invoices,
        make_df(spark, CUSTOMERS, [make_customer("1")]),
        str(tmp_path / "sales"),
    )
    send_invoices(make_invoice("a", amount=10))
    crash_after("replace", sales)
    send_invoices(make_invoice("b", amount=5), make_invoice("c", "unknown"))
    sales.catch_up()
    assert collect_tuples(sales.read()) == [(None, date(2026, 1, 1), 15, 2, None)]


def test_staging_ignores_stale_pages_and_quarantines_malformed_pages(feed, tmp_path):
    def make_invoice_page(page_id, amount):
        return make_page(
            page_id,
            "Invoice",
            [{"Id": "1", "TxnDate": "2026-07-01", "TotalAmt": amount}],
            minute=amount,
        )

    pages, send_pages = feed(PAGES)
    invoices = StreamingStagingTable(
        pages, "Invoice", INGEST_DATE, str(tmp_path / "invoices")
    )
    # Synthetic test data: a truncated JSON body.
    malformed_page = make_page(3, "Invoice", '{"QueryResponse": {"Invo')
    for batch in (
        [make_invoice_page(1, 20), malformed_page],
        [make_invoice_page(2, 10), malformed_page],
    ):
        send_pages(*batch)
        invoices.catch_up()
    assert collect_tuples(invoices.read(), "invoice_id", "amount", "page_id") == [
        ("1", 20, 1)
    ]
    assert collect_tuples(invoices.quarantine.read(), "page_id", "reason") == [
        (3, "unreadable_page")
    ]


def test_payment_line_matches_once_regardless_of_arrival_order(spark, feed, tmp_path):
    (payments, send_payments), (links, send_links) = feed(PAYMENTS), feed(PAYMENT_LINKS)
    invoices = make_df(spark, INVOICES, [make_invoice("i", due="2026-01-29")])
    matcher = StreamingPaymentMatcher(
        payments, links, invoices, str(tmp_path / "matches")
    )

    send_payments(payment("early"))
    send_links(make_payment_link("late", 1, "i", 5))
    matcher.catch_up()
    assert matcher.read().isEmpty()

    send_payments(payment("late"))
    send_links(
        make_payment_link("late", 1, "i", 5), make_payment_link("early", 1, "i", None)
    )
    matcher.catch_up()
    assert collect_tuples(
        matcher.read(), "payment_id", "applied_amount", "days_late"
    ) == [("early", None, 3), ("late", 5, 3)]


def test_matches_are_written_exactly_once_regardless_of_crash_point(
    spark, feed, crash_after, tmp_path
):
    (payments, send_payments), (links, send_links) = feed(PAYMENTS), feed(PAYMENT_LINKS)
    matcher = StreamingPaymentMatcher(
        payments,
        links,
        make_df(spark, INVOICES, [make_invoice("i")]),
        str(tmp_path / "matches"),
    )
    send_payments(payment("first"))
    send_links(
        make_payment_link("first", 1, "i", 1), make_payment_link("second", 1, "i", 2)
    )
    for method_name, layout in (
        ("append", RECEIVED_PAYMENTS),
        ("append", MATCHES),
        ("replace", PENDING_LINES),
    ):
        crash_after(method_name, matcher, target_layout=layout)
    send_payments(payment("second"))
    matcher.catch_up()
    assert collect_tuples(matcher.read(), "payment_id", "applied_amount") == [
        ("first", 1),
        ("second", 2),
    ]


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_matching_distributes_hot_key_and_uses_broadcast_join_when_possible(
    spark, feed, like_a_cluster, tmp_path, monkeypatch, capsys, fits_broadcast
):
    (payments, send_payments), (links, send_links), materialized_dfs = (
        feed(PAYMENTS),
        feed(PAYMENT_LINKS),
        [],
    )
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    if not fits_broadcast:
        monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    keys = [str(i if i % 2 else 0) for i in range(6000)]
    invoices = materialize(
        make_df(spark, INVOICES, [make_invoice(key) for key in set(keys)])
    )
    send_payments(*map(payment, set(keys)))
    send_links(
        *(
            make_payment_link(key, line_number, key, 1)
            for line_number, key in enumerate(keys)
        )
    )

    matcher = StreamingPaymentMatcher(
        payments, links, invoices, str(tmp_path / "matches")
    )
    matcher.catch_up()

    *_, referenced_invoices, lines = materialized_dfs
    assert matcher.read().count() == len(keys)
    assert largest_partition_share(lines) < 0.3
    referenced_invoices.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == fits_broadcast


def test_batch_too_large_to_broadcast_materializes_lines_once(
    spark, feed, tmp_path, monkeypatch
):
    (payments, send_payments), (links, send_links), materialized_dfs = (
        feed(PAYMENTS),
        feed(PAYMENT_LINKS),
        [],
    )
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    keys = [str(i) for i in range(500)]
    lines = [make_payment_link(key, 1, key, 1) for key in keys]
    invoices = make_df(spark, INVOICES, [make_invoice(key) for key in keys * 2])
    matcher = StreamingPaymentMatcher(
        payments, links, invoices, str(tmp_path / "matches")
    )

    send_payments(*map(payment, keys[:300]))
    send_links(*lines, *lines[:1] * 400, make_payment_link("0", 2, "unknown", 1))
    matcher.catch_up()
    assert sum(df.count() for df in materialized_dfs) < 1.2 * len(keys)

    send_payments(*map(payment, keys[200:] * 2))
    send_links(*lines[:400])
    matcher.catch_up()
    assert collect_tuples(matcher.read(), "payment_id", "invoice_id") == sorted(
        zip(keys, keys)
    )


def test_postings_are_deduplicated_across_restarts(spark, feed, tmp_path):
    postings, send_postings = feed(POSTINGS)
    accounts = make_df(spark, ACCOUNTS, [make_account("10", "P&L", "Income", "Sales")])
    activity = ledger.build_account_activity_stream(
        postings, accounts, str(tmp_path / "activity")
    )
    for new_id in (2, 3):
        send_postings(
            *[make_posting(1, "10", "2026-05-31", 100)] * 25_000,
            make_posting(new_id, "10", "2026-05-01", new_id),
        )
        activity.catch_up()
    assert collect_tuples(activity.read()) == [
        ("10", date(2026, 5, 1), True, 3, 105, 3, 105)
    ]


def test_compaction_drops_only_superseded_rows(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(PAYMENTS)
    changelog = Changelog(table, ["amount"], compact_every=3)
    for batch_id, (key, amount) in enumerate([("a", 2), ("b", 1), ("a", 1)]):
        changelog.upsert(
            make_df(spark, PAYMENTS, [payment(key, amount=amount)]), batch_id
        )
    assert collect_tuples(table.read(), "payment_id", "amount") == [("a", 2), ("b", 1)]
