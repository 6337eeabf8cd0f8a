"""Test queries on small tables against manually calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from duebook.ingest import queries as ingest
from duebook.ledger import queries as ledger
from duebook.ml import queries as ml
from duebook.reports import queries as reports
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    INVOICES,
    MACRO,
    MACRO_UPDATES,
    PAGES,
    PAYMENT_LINKS,
    PAYMENTS,
    POSTINGS,
    STORED_FORECAST,
    STORED_PREDICTIONS,
)
from duebook.streaming import queries as streaming
from tests import ledgers
from tests.helpers import collect_tuples
from tests.ledgers import (
    DEFAULT_LOADED_AT,
    make_account,
    make_customer,
    forecast,
    make_indicators,
    make_invoice,
    make_payment_link,
    make_page,
    payment,
    make_posting,
    make_prediction,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in range(1, 5))
REVISED_AT = datetime(2026, 7, 2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    operating, financing = (
        {"cash_flow_category": name} for name in ("Operating", "Financing")
    )
    multi_link_line = {
        "Amount": 30,
        "LinkedTxn": [
            {"TxnId": "a", "TxnType": "Invoice"},
            {"TxnId": 5, "TxnType": "Credit"},
        ],
    }
    raw_payment = {
        "Id": "p",
        "TxnDate": "2026-07-01",
        "Line": [multi_link_line, {"Amount": 2.5}],
    }
    tables = {
        CUSTOMERS: [make_customer("1", balance=100), make_customer("2", balance=7)],
        INVOICES: [
            make_invoice("a", "1", "2026-01-10", "2026-02-09", 100, 0, "Paid"),
            make_invoice("b", "1", "2026-01-10", "2026-02-09", 100, 100, "Overdue"),
            make_invoice("c", "1", "2026-02-15", None, 50, 10, "Overdue"),
            make_invoice("d", "1", "2026-04-01", "2026-05-01", 80, -5, "Open"),
        ],
        PAYMENTS: [
            payment("p", "1", "2026-02-01", 60),
            payment("q", "1", "2026-02-15", 70),
            payment("r", "3"),
        ],
        PAYMENT_LINKS: [
            *[make_payment_link("p", 1, "a", 60)] * 2,
            make_payment_link("q", 1, "a", 40),
            make_payment_link("q", 2, "b", 25),
            make_payment_link("q", 3, "z", 5),
        ],
        ACCOUNTS: [
            make_account("1", "P&L", "Income", "Sales") | operating,
            make_account("2", "P&L", "Income", "Sales", "Negative", "Returns")
            | operating
            | {"display_order": 0},
            make_account("3", "Balance Sheet", "Current Assets", "Stock", working=True)
            | operating,
            make_account("4", "Balance Sheet", "Current Liabilities", "Loan")
            | financing,
        ],
        POSTINGS: [
            *[make_posting(1, "1", "2025-01-31", 200)] * 2,
            make_posting(2, "3", "2025-01-05", 90),
            make_posting(3, "1", "2026-01-02", 500),
            make_posting(4, "2", "2026-01-03", 20),
            make_posting(5, "3", "2026-01-04", 30),
            make_posting(6, "4", "2026-02-01", 40),
            make_posting(7, "1", "2026-02-02", 10),
            make_posting(8, "9", "2025-03-09", 3),
            make_posting(9, "9", "2026-02-09", 4),
            make_posting(10, None, "2026-01-01", -1),
        ],
        MACRO: [
            make_indicators(JANUARY, bank_rate="0.03", cpi=150, sector_index=99),
            make_indicators(FEBRUARY, cpi=151),
        ],
        MACRO_UPDATES: [
            make_indicators(JANUARY, REVISED_AT, 2, cpi=153),
            make_indicators(JANUARY, REVISED_AT, 1, cpi=152, bank_rate="0.04"),
            make_indicators(MARCH, REVISED_AT, 3),
        ],
        PAGES: [
            make_page(1, "Payment", [raw_payment]),
            make_page(
                2,
                "Invoice",
                [
                    {"Id": "x", "TxnDate": "2026-02-30", "Balance": 1e20},
                    {"Id": "x"},
                    {"Id": "y" * 51},
                ],
            ),
        ],
        STORED_PREDICTIONS: [
            *[make_prediction("b")] * 3,
            make_prediction("a", "2", "0.9", cost=10**8, at=datetime(2026, 6, 1)),
            make_prediction("gone", None, "0.2", "Low"),
        ],
        STORED_FORECAST: [
            forecast("2026-07-01"),
            forecast("2026-06-01", "Stress", 80, lower=None),
        ],
    }
    return ledgers.write(tmp_path_factory.mktemp("by-hand"), tables)


def test_profit_and_loss(spark, folder):
    monthly_rows = collect_tuples(ledger.profit_and_loss(spark, folder))
    assert len(monthly_rows) == 14
    assert monthly_rows[-2:] == [
        (JANUARY, "Income", "Sales", 480, 480, 200, 280),
        (FEBRUARY, "Income", "Sales", 10, 490, 0, 10),
    ]


def test_balance_sheet(spark, folder):
    assert collect_tuples(
        ledger.balance_sheet(spark, folder)
        .filter("month_start = '2026-01-01'")
        .drop("month_start")
    ) == [
        ("Current Assets", None, 30, 120, 90),
        ("Current Assets", "3", 30, 120, 90),
        ("Current Liabilities", None, 0, 0, 0),
        ("Current Liabilities", "4", 0, 0, 0),
    ]


def test_cash_flow_statement(spark, folder):
    assert collect_tuples(ledger.cash_flow_statement(spark, folder))[-12:] == [
        (JANUARY, None, None, 450, 450, 110),
        (JANUARY, "Financing", None, 0, 0, 0),
        (JANUARY, "Financing", "Loan", 0, 0, 0),
        (JANUARY, "Operating", None, 450, 450, 110),
        (JANUARY, "Operating", "Sales", 480, 480, 200),
        (JANUARY, "Operating", "Stock", -30, -30, -90),
        (FEBRUARY, None, None, 50, 500, 0),
        (FEBRUARY, "Financing", None, 40, 40, 0),
        (FEBRUARY, "Financing", "Loan", 40, 40, 0),
        (FEBRUARY, "Operating", None, 10, 460, 0),
        (FEBRUARY, "Operating", "Sales", 10, 490, 0),
        (FEBRUARY, "Operating", "Stock", 0, -30, 0),
    ]


def test_current_ratio(spark, folder):
    monthly_rows = collect_tuples(ledger.current_ratio(spark, folder))
    assert monthly_rows[-2:] == [
        (JANUARY, 120, 0, None, 120),
        (FEBRUARY, 120, 40, 3, 120),
    ]


def test_unmapped_postings(spark, folder):
    assert collect_tuples(ledger.unmapped_postings(spark, folder)) == [
        (None, 1, -1, JANUARY, JANUARY),
        ("9", 2, 7, date(2025, 3, 1), FEBRUARY),
    ]


def test_statement_structure(spark, folder):
    result_df = ledger.statement_structure(spark, folder)
    assert collect_tuples(
        result_df, "statement", "line_no", "gl_account", "is_working_capital"
    ) == [
        ("Balance Sheet", 1, "3", True),
        ("Balance Sheet", 2, "4", False),
        ("P&L", 1, "2", None),
        ("P&L", 2, "1", None),
    ]


def test_statement_account_rollup(spark, folder):
    assert collect_tuples(
        ledger.statement_account_rollup(spark, folder)
        .filter("statement = 'P&L'")
        .drop("statement")
    ) == [
        (0, None, None, None, 2),
        (1, "Income", None, None, 2),
        (2, "Income", None, None, 1),
        (2, "Income", "Returns", None, 1),
        (3, "Income", None, "Sales", 1),
        (3, "Income", "Returns", "Sales", 1),
    ]


def test_invoice_reconciliation(spark, folder):
    assert collect_tuples(ledger.invoice_reconciliation(spark, folder)) == [
        ("b", "unposted_payment", 100, 100, 1, 25, -25),
        ("c", "unexplained_reduction", 50, 10, 0, 0, 40),
        ("d", "unexplained_reduction", 80, -5, 0, 0, 85),
        ("z", "unknown_invoice", None, None, 1, 5, None),
    ]


def test_customer_balances(spark, folder):
    assert collect_tuples(ledger.customer_balances(spark, folder)) == [
        ("1", 100, 110, 2, 10),
        ("2", 7, 0, 0, -7),
    ]


def test_duplicate_invoices(spark, folder):
    actual = collect_tuples(ledger.duplicate_invoices(spark, folder))
    assert actual == [("b", "a", "1", date(2026, 1, 10), date(2026, 2, 9), 100, 100, 2)]


def test_aging_history(spark, folder):
    assert collect_tuples(
        ledger.aging_history(spark, folder).filter("month_end < '2026-04-01'")
    ) == [
        (date(2026, 1, 31), "Current", 2, 1, 200),
        (date(2026, 2, 28), "1-30 Days", 1, 1, 75),
        (date(2026, 2, 28), "90+ Days", 1, 1, 50),
        (date(2026, 3, 31), "31-60 Days", 1, 1, 75),
        (date(2026, 3, 31), "90+ Days", 1, 1, 50),
    ]


def test_point_in_time_history(spark, folder):
    assert collect_tuples(
        ml.point_in_time_history(spark, folder).drop("customer_id", "invoice_date")
    ) == [
        ("a", 0, 0, 0, 0, 999),
        ("b", 0, 0, 0, 0, 999),
        ("c", 2, 140, 1, 22, 14),
        ("d", 3, 125, 1 / 3, (22 + 36 + 36) / 3, 45),
    ]


def test_constraint_violations(spark, folder):
    assert collect_tuples(ingest.constraint_violations(spark, folder)) == [
        ("Invoice", "Balance", "out_of_range", 1),
        ("Invoice", "Id", "repeated_key", 1),
        ("Invoice", "Id", "too_long", 1),
        ("Invoice", "TxnDate", "bad_date", 1),
        ("Invoice", "TxnDate", "missing", 2),
    ]


def test_payment_line_keeps_both_links_without_duplicating_amount(spark, folder):
    assert collect_tuples(ingest.landed_payment_lines(spark, folder)) == [
        ("p", 1, "Invoice", "a", 30),
        ("p", 2, "Credit", "5", None),
        ("p", 3, None, None, Decimal("2.5")),
    ]


def test_report_calendar(spark, folder):
    calendar_df = reports.report_calendar(spark, folder, as_of=FEBRUARY)
    assert calendar_df.count() == 6 * 365 + 1
    assert collect_tuples(
        calendar_df.filter("calendar_date = '2026-01-10'").drop("calendar_date")
    ) == [
        (2026, 1, "Q1 2026", 1, "January", "Jan", "Jan 2026", 202601, 2, 6, "Saturday")
        + (True, False, False, True, True, False, 200)
    ]


def test_macro_upsert(spark, folder):
    result_df = ingest.macro_upsert(spark, folder)
    assert collect_tuples(
        result_df, "indicator_date", "bank_rate", "cpi", "sector_index", "loaded_at"
    ) == [
        (JANUARY, Decimal("0.04"), 153, 99, REVISED_AT),
        (FEBRUARY, None, 151, None, DEFAULT_LOADED_AT),
        (MARCH, None, None, None, REVISED_AT),
    ]


def test_macro_coverage(spark, folder):
    assert collect_tuples(ml.macro_coverage(spark, folder)) == [
        (FEBRUARY, True, "bank_rate,sector_index", 1, 1),
        (APRIL, False, "bank_rate,cpi,sector_index", 1, 1),
    ]


def test_stream_customer_exposure(spark, folder):
    assert collect_tuples(streaming.stream_customer_exposure(spark, folder)) == [
        ("1", 4, 330, 2, 130, 200, 0.5, 135),
        ("3", 0, 0, 1, 100, -100, 0, 149),
    ]
