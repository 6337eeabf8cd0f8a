"""Builders for small test ledgers. All names, IDs and corrupted pages are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.defaults import REPORTING_DATE
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMER_PARENTS,
    CUSTOMERS,
    INPUT_TABLES,
    INVOICES,
    MACRO,
    MACRO_UPDATES,
    MODEL_RUNS,
    PAGES,
    PAYMENT_LINKS,
    PAYMENTS,
    POSTINGS,
    RATE_RESPONSES,
    STORED_FORECAST,
    STORED_PREDICTIONS,
    Layout,
)

SOURCE_TABLES = (
    *INPUT_TABLES,
    PAGES,
    PAYMENT_LINKS,
    CUSTOMER_PARENTS,
    POSTINGS,
    MACRO_UPDATES,
    RATE_RESPONSES,
    MODEL_RUNS,
    STORED_PREDICTIONS,
    STORED_FORECAST,
)
DEFAULT_LOADED_AT = datetime(2026, 6, 30, 5, 10)
DEFAULT_FETCHED_AT = datetime(2026, 7, 1)


def make_arrow_table(layout: Layout, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(layout.schema))


def write(folder: Path, tables: dict[Layout, list[dict]]) -> str:
    """Write every source table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for layout in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(layout, tables.get(layout, [])),
            folder / f"{layout.name}.parquet",
        )
    return str(folder)


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_customer(customer_id, name=None, country=None, balance=0) -> dict:
    return {
        "customer_id": customer_id,
        "display_name": f"Customer {customer_id}" if name is None else name,
        "country": country,
        "balance": money(balance),
        "loaded_at": DEFAULT_LOADED_AT,
    }


def make_invoice(
    invoice_id,
    customer_id="1",
    dated="2026-01-10",
    due=None,
    amount=100,
    balance=0,
    status="Paid",
) -> dict:
    return {
        "invoice_id": invoice_id,
        "customer_id": customer_id,
        "invoice_date": day(dated),
        "due_date": day(due),
        "amount": money(amount),
        "balance": money(balance),
        "status": status,
        "loaded_at": DEFAULT_LOADED_AT,
    }


def payment(
    payment_id, customer_id="1", dated="2026-02-01", amount=100, method=None
) -> dict:
    return {
        "payment_id": payment_id,
        "customer_id": customer_id,
        "payment_date": day(dated),
        "amount": money(amount),
        "payment_method": method,
        "loaded_at": DEFAULT_LOADED_AT,
    }


def make_payment_link(payment_id, line_num, txn_id, amount, txn_type="Invoice") -> dict:
    return dict(
        zip(
            PAYMENT_LINKS.columns,
            (payment_id, line_num, txn_type, txn_id, money(amount)),
        )
    )


def make_indicators(
    dated, loaded_at=DEFAULT_LOADED_AT, update_id=None, **values
) -> dict:
    decimal_values = {name: money(value) for name, value in values.items()}
    return {
        "update_id": update_id,
        "indicator_date": day(dated),
        "loaded_at": loaded_at,
        **decimal_values,
    }


def make_account(
    gl_account,
    statement,
    section,
    line_item,
    sign="Positive",
    subsection=None,
    working=False,
) -> dict:
    values = (
        gl_account,
        line_item,
        line_item,
        statement,
        section,
        subsection,
        1,
        sign,
        working,
        False,
        "N/A",
        True,
        False,
    )
    return dict(zip(ACCOUNTS.columns, values))


def make_posting(
    posting_id, gl_account, dated, amount, recorded_at=DEFAULT_LOADED_AT
) -> dict:
    return dict(
        zip(
            POSTINGS.columns,
            (posting_id, gl_account, day(dated), money(amount), recorded_at),
        )
    )


def make_prediction(
    invoice_id,
    customer_id="1",
    probability="0.7",
    tier="High",
    cost=1,
    factor=None,
    at=DEFAULT_LOADED_AT,
) -> dict:
    values = (
        invoice_id,
        customer_id,
        money(probability),
        tier,
        factor,
        0,
        money(cost),
        at,
    )
    return dict(zip(STORED_PREDICTIONS.columns, values))


def forecast(
    month, scenario="Base", revenue=100, lower=90, upper=110, at=DEFAULT_LOADED_AT
) -> dict:
    return dict(
        zip(
            STORED_FORECAST.columns,
            (day(month), *map(money, (revenue, lower, upper)), scenario, at),
        )
    )


def make_page(
    page_id, entity, content, extract_id=1, start=1, size=1000, minute=0
) -> dict:
    """Build a page row. ``content`` is either a list of records to serialize or the raw response body."""
    body = (
        json.dumps({"QueryResponse": {entity: content}})
        if isinstance(content, list)
        else content
    )
    fetched_at = DEFAULT_FETCHED_AT + timedelta(minutes=minute)
    return dict(
        zip(PAGES.columns, (page_id, extract_id, entity, start, size, fetched_at, body))
    )


def make_edge_case_ledger() -> dict[Layout, list[dict]]:
    """Build a ledger covering the edge cases the schemas allow, skewed so one customer has a third of the rows."""
    rng = random.Random(11)
    invoices = _edge_case_invoices(rng)
    payments = _edge_case_payments(rng)
    return {
        CUSTOMERS: _edge_case_customers(),
        INVOICES: invoices,
        PAYMENTS: payments,
        PAYMENT_LINKS: _edge_case_links(rng, invoices, payments),
        CUSTOMER_PARENTS: _edge_case_parents(),
        ACCOUNTS: _edge_case_accounts(),
        POSTINGS: _edge_case_postings(rng),
        MACRO: _edge_case_indicators(),
        MACRO_UPDATES: _edge_case_updates(),
        RATE_RESPONSES: _edge_case_responses(),
        MODEL_RUNS: _edge_case_runs(),
        PAGES: _edge_case_pages(),
        STORED_PREDICTIONS: _edge_case_predictions(rng, invoices),
        STORED_FORECAST: _edge_case_forecast(),
    }


def _edge_case_customers() -> list[dict]:
    names = ["Acme", "Acme", "acme", "Acme ", "", "", "Café", "Café", "x" * 200]
    countries = [None, "", "Ruria", "ruria", "Ruria", "Elbon"]
    rows = [
        make_customer(str(n), name, countries[n % 6], n - 3)
        for n, name in enumerate(names + [None] * 21, 1)
    ]
    return [
        *rows,
        make_customer("", "No id", "Elbon"),
        make_customer("idle", "Acme", "Nowhere"),
    ]


def _random_customer_id(rng: random.Random) -> str:
    return (
        "1"
        if rng.random() < 1 / 3
        else rng.choice([*map(str, range(2, 16)), "", "unknown"])
    )


def _random_date(rng: random.Random) -> date:
    return date(2023, 1, 1) + timedelta(days=rng.randrange(1320))


def _edge_case_invoices(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(360):
        invoice_date = _random_date(rng)
        amount = rng.choice([0, -40, 50, 100, 100, 250, "99.99", "1234.50", 30000])
        term_days = rng.choice([None, -3, 0, 30, 30, 30, 45, 90])
        due_date = (
            None if term_days is None else invoice_date + timedelta(days=term_days)
        )
        status = rng.choice(
            ["Paid", "Paid", "Paid", "Open", "Overdue", "Overdue", "overdue"]
        )
        rows.append(
            make_invoice(
                str(i),
                _random_customer_id(rng),
                invoice_date,
                due_date,
                amount,
                rng.choice([0, amount, -5]),
                status,
            )
        )

    for days_overdue in (-1, 0, 1, 30, 31, 60, 61, 90, 91):
        due_date = REPORTING_DATE - timedelta(days=days_overdue)
        rows.append(
            make_invoice(
                f"age{days_overdue}",
                "16",
                "2026-01-05",
                due_date,
                10,
                "36.50",
                "Overdue",
            )
        )
    boundary_dates = [
        "2021-12-31",
        "2022-01-01",
        "2023-02-28",
        "2024-02-28",
        "2024-02-29",
        "2027-12-31",
        "2028-01-01",
    ]
    rows += [
        make_invoice(date_str, "17", date_str, date_str, 70 + i, 7 + i, "Open")
        for i, date_str in enumerate(boundary_dates)
    ]
    # Equal balances create a tie for eighth place in the debtor ranking.
    rows += [
        make_invoice(
            f"tie{n}", str(n), "2025-07-31", "2025-08-30", 10**6, 10**6, "Overdue"
        )
        for n in range(18, 28)
    ]
    rows += [
        make_invoice("plus", "28", amount=5, balance=5),
        make_invoice("minus", "28", amount=-5),
    ]
    return rows + [make_invoice(f"twin{n}", "29") for n in range(3)]


def _edge_case_payments(rng: random.Random) -> list[dict]:
    methods = [None, "", "Wire", "wire", "Wire ", "Card"]
    amounts = [0, -20, 50, 100, 100, 250, "0.01", 30000]
    rows = [
        payment(
            str(i),
            _random_customer_id(rng),
            _random_date(rng),
            rng.choice(amounts),
            rng.choice(methods),
        )
        for i in range(260)
    ]
    return [*rows, payment("stray", "pays only"), payment("early", "17", "2021-11-02")]


def _edge_case_links(
    rng: random.Random, invoices: list[dict], payments: list[dict]
) -> list[dict]:
    txn_ids = (
        [row["invoice_id"] for row in invoices] + ["7"] * 100 + ["missing", None] * 9
    )
    txn_types = ["Invoice"] * 9 + ["invoice", "CreditMemo", None]
    rows = [
        make_payment_link(
            payment_id,
            line_num,
            rng.choice(txn_ids),
            rng.choice([None, -30, 0, 50, 100, 250]),
            rng.choice(txn_types),
        )
        for payment_id in [row["payment_id"] for row in payments] + ["no such payment"]
        for line_num in range(1, rng.randrange(1, 5))
    ]
    return [*rows, *rows[::7], make_payment_link("early", 9, "2021-12-31", 20)]


def _edge_case_parents() -> list[dict]:
    chain = {str(n): str(n + 1) for n in range(12, 28)} | {
        "28": "outside",
        "outside": "top",
        "below": "12",
    }
    cycles = {
        "2": "2",
        "3": "4",
        "4": "ghost",
        "ghost": "3",
        "5": "3",
        "unknown": "5",
        "8": "2",
        "": "9",
    }
    return [
        {"customer_id": child, "parent_id": parent}
        for child, parent in (chain | cycles).items()
    ]


def _edge_case_accounts() -> list[dict]:
    accounts = [
        make_account("10", "P&L", "Income", "Sales"),
        make_account("9", "P&L", "Income", "Sales", "Negative", ""),
        make_account("11", "P&L", "Costs", "Rent", "Negative", "Fixed"),
        make_account("12", "P&L", "Costs", "Never used"),
        make_account("13", "p&l", "Costs", "Wrong case"),
        make_account("20", "Balance Sheet", "Current Assets", "Cash", working=True),
        make_account("21", "Balance Sheet", "Current Assets", "Allowance", "Negative"),
        make_account(
            "22", "Balance Sheet", "Current Liabilities", "Payables", working=True
        ),
        make_account("23", "Balance Sheet", "Equity", "Never used"),
    ]
    cash_flow_categories = [
        "Operating",
        "Operating",
        "operating",
        "Investing",
        "Operating",
    ] + ["Financing"] * 4
    return [
        row | {"cash_flow_category": category, "is_non_cash": row["gl_account"] == "22"}
        for row, category in zip(accounts, cash_flow_categories)
    ]


def _edge_case_predictions(rng: random.Random, invoices: list[dict]) -> list[dict]:
    rows = [
        make_prediction(
            row["invoice_id"],
            rng.choice([row["customer_id"]] * 8 + [None, "other", "c" * 51]),
            rng.choice([None, "0.1", "0.45", "0.7", "0.7", "1"]),
            rng.choice(
                ["High"] * 3 + ["Medium", "Low", "high", "", None, "Extremely high"]
            ),
            rng.choice([None, -2, "0.03", "0.03", "99999999.99", 10**8]),
            rng.choice([None, "", "Time of year", "\U0001f600" * 200, "y" * 201]),
            rng.choice(
                [DEFAULT_LOADED_AT, DEFAULT_LOADED_AT, datetime(2026, 6, 29, 23, 59)]
            ),
        )
        for row in [*invoices[::2], make_invoice("no such invoice")]
    ]
    return rows + rows[::3] + rows[::9]


def _edge_case_forecast() -> list[dict]:
    rows = [
        forecast("2026-06-01", at=datetime(2026, 5, 31)),
        forecast("2026-07-01", revenue=150, lower=None),
        forecast("2026-07-01", "Stress", None),
        forecast("2026-07-15", "Upside", 170),
        forecast("2027-06-01", "base", 5),
        forecast("2027-06-01", "A scenario with a long name", 6),
    ]
    return rows + rows[:2]


def _edge_case_postings(rng: random.Random) -> list[dict]:
    accounts = ["9", "10", "10", "11", "13", "20", "21", "22", "unmapped", None]
    rows = [make_posting(0, None, "2022-09-30", 1)]
    for posting_id in range(1, 120):
        posting_date = _random_date(rng)
        recorded_at = datetime.fromordinal(
            posting_date.toordinal() + rng.choice([-40, 0, 2, 70])
        )
        rows.append(
            make_posting(
                posting_id,
                rng.choice(accounts),
                posting_date,
                rng.randrange(-50, 200),
                recorded_at,
            )
        )
    return rows + rows[::5]


def _edge_case_indicators() -> list[dict]:
    rows = [
        make_indicators(
            date(2023 + month // 12, month % 12 + 1, 1),
            bank_rate=f"0.0{300 + month * 5}",
            cpi=None if month % 7 == 0 else 140 + month,
            sector_index=None if month % 14 == 0 else 95 + month % 9,
        )
        for month in range(40)
        if month % 11 != 3
    ]
    recent_rows = [
        make_indicators("2026-05-15", cpi=190),
        make_indicators("2026-06-01", bank_rate="0.05"),
        make_indicators("2026-07-01"),
    ]
    return rows + recent_rows


def _edge_case_updates() -> list[dict]:
    older = datetime(2020, 1, 1)
    newer = datetime(2026, 7, 2)
    rows = [
        make_indicators("2026-06-01", newer, 2, cpi=151),
        make_indicators("2026-06-01", newer, 1, cpi=152, usd_cad="1.3"),
        make_indicators("2026-06-01", older, 9, bank_rate="0.01"),
        make_indicators("2023-02-01", older, 3),
        make_indicators("2026-09-01", newer, 4, gdp_growth="-0.002"),
    ]
    return rows + rows[:2]


def _edge_case_responses() -> list[dict]:
    def make_body(*values) -> str:
        return json.dumps(
            {"observations": [{"OVERNIGHT": {"v": value}} for value in values]}
        )

    other_series = json.dumps(
        {"observations": [{"OVERNIGHT": {"v": "1"}}, {"PRIME": {"v": "2"}}]}
    )
    invalid_bodies = [
        None,
        "",
        "<html>",
        make_body("3.1")[:-2],
        make_body("3.1") + " trailing",
        other_series,
    ]
    rate_bodies = [
        make_body("1", value)
        for value in ("", "n/a", "NaN", "1000", "999.99", "-0.125", 2.5, "3.265")
    ]
    responses = [(503, make_body("9")), (None, make_body("9"))] + [
        (200, body) for body in (*invalid_bodies, make_body(), *rate_bodies)
    ]
    rows = [
        dict(zip(RATE_RESPONSES.columns, (i, DEFAULT_FETCHED_AT, *response)))
        for i, response in enumerate(responses)
    ]
    return rows + rows[-2:]


def _edge_case_runs() -> list[dict]:
    older = datetime(2026, 6, 21)
    newer = datetime(2026, 6, 28)
    runs = [
        (7, "overdue_classifier", older, 0.5, 0.9, 10, 12, "1", '{"note": "old"}'),
        (2, "overdue_classifier", newer, 0.8125, 0.81, 11, 12, "1", None),
        (
            3,
            "overdue_classifier",
            newer,
            0.03125,
            0.8,
            None,
            12,
            None,
            '{ "spaced" : 1 }',
        ),
        (4, "Overdue_Classifier", newer, 12.0, float("nan"), 5, None, "0", None),
        (5, "anomaly_detector", older, 0.05, 0.7, 9, 5, "1", "{}"),
        (6, "anomaly_detector", newer, float("inf"), None, 9, 5, "1", None),
    ]
    return [dict(zip(MODEL_RUNS.columns, run)) for run in runs + runs[2:4]]


def _edge_case_pages() -> list[dict]:
    base_record = {
        "TxnDate": "2026-07-01",
        "TotalAmt": 10,
        "CustomerRef": {"value": "1"},
    }
    invoices = [
        {
            **base_record,
            "Id": 900,
            "Balance": 1.005,
            "DueDate": "2026-07-15",
            "CustomerRef": {"value": 2},
        },
        {**base_record, "Id": "901", "Balance": -5, "DueDate": "2026-07-14"},
        {**base_record, "Id": "901", "TxnDate": "2026-02-30", "TotalAmt": 10**16},
        {
            "Id": "902",
            "TxnDate": "2026-07-02",
            "DueDate": "",
            "Balance": None,
            "CustomerRef": "not an object",
        },
        {**base_record, "Id": "903", "Balance": 0.004},
        {**base_record, "Id": "903", "Balance": 4},
        {**base_record, "Id": ""},
        {**base_record, "Id": "9" * 51},
        {**base_record, "Id": "904", "TotalAmt": True},
        *(
            {**base_record, "Id": "905", "TxnDate": text}
            for text in ("", "2026-7-1", "07/01/2026", "2026-07-01T00:00:00")
        ),
        {**base_record, "Id": None},
        {
            "Id": "twin0",
            "TxnDate": "2026-01-10",
            "TotalAmt": 100,
            "CustomerRef": {"value": "29"},
        },
        {**base_record, "Id": "twin1"},
        None,
        17,
    ]
    customers = [
        {"Id": "1"},
        {
            "Id": "2",
            "DisplayName": "\U0001f600" * 200,
            "MetaData": {"CreateTime": "2024-03-05T19:00:00-07:00"},
        },
        {"Id": "3", "BillAddr": {"City": "y" * 101}},
        {
            "Id": "4",
            "MetaData": {"CreateTime": ""},
            "PrimaryEmailAddr": {"Address": " a@b.example "},
        },
        {"Id": "5", "MetaData": {"CreateTime": "yesterday"}},
    ]
    lines = [
        {"Amount": 4.5, "LinkedTxn": [{"TxnId": 7, "TxnType": "Invoice"}]},
        {"Amount": "?", "LinkedTxn": []},
        {},
    ]
    lines.insert(
        1,
        {
            "Amount": 9,
            "LinkedTxn": [{"TxnId": "8", "TxnType": "Invoice"}, {"TxnId": "9"}],
        },
    )
    payments = [
        {**base_record, "Id": "0", "Line": lines * 2},
        {**base_record, "Id": "0", "PaymentMethodRef": {"value": "2"}, "Line": lines},
        {
            **base_record,
            "Id": "new",
            "TxnDate": "2031-01-01",
            "PaymentMethodRef": {"name": "Card"},
        },
        {"Id": "undated"},
    ]
    high_precision_body = '{"QueryResponse": {"Payment": [\n{"Id": "big", "TxnDate": "2026-07-01", "TotalAmt": 1234567890123.45}]}}'
    valid_body = make_page(0, "Invoice", [{**base_record, "Id": "lost"}])["body"]
    duplicate_records = [{**base_record, "Id": "paged"}] * 2
    rows = [
        make_page(1, "Invoice", invoices, minute=5),
        make_page(2, "Invoice", [{**base_record, "Id": "903", "Balance": 9}], minute=1),
        make_page(3, "Customer", customers),
        make_page(4, "Payment", payments, size=3),
        make_page(5, "Payment", high_precision_body, start=4, size=3),
        make_page(6, "invoice", [{**base_record, "Id": "wrong entity"}]),
        make_page(7, "Payment", valid_body, extract_id=2),
        make_page(8, "Customer", '{"QueryResponse": {}}', extract_id=2, size=0),
        *(
            make_page(10 + i, "Invoice", body, extract_id=2)
            for i, body in enumerate(
                [
                    None,
                    "",
                    valid_body[:-1],
                    valid_body + "}",
                    f"[{valid_body}]",
                    '{"Fault": {}}',
                ]
            )
        ),
        *(
            make_page(
                20 + i,
                "Invoice",
                duplicate_records,
                extract_id=3,
                start=start,
                size=size,
            )
            for i, (start, size) in enumerate(
                [(1, 2), (3, 1), (4, 2), (5, 2), (6, 2), (8, 1), (11, 2), (13, 5)]
            )
        ),
    ]
    return rows + rows[:3]
