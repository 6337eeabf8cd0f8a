from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

from duebook.defaults import REPORTING_DATE
from duebook.ledger import history, quality, queries, settlement, sketches
from duebook.plain_sql import load_statement
from duebook.schemas import INVOICES, PAYMENT_LINKS, PAYMENTS
from duebook.sources import read_tables
from tests import ledgers
from tests.helpers import assert_same_table, make_df, run_sql, collect_tuples
from tests.ledgers import payment


def test_oldest_first_allocation_matches_fifo_reference(spark, like_a_cluster, awkward):
    tables = ledgers.make_edge_case_ledger()
    unpaid_by_customer = defaultdict(deque)
    expected = []
    for row in sorted(
        tables[INVOICES], key=lambda row: (row["invoice_date"], row["invoice_id"])
    ):
        if row["amount"] > 0 and row["customer_id"]:
            unpaid_by_customer[row["customer_id"]].append(row)
    for row in sorted(
        tables[PAYMENTS], key=lambda row: (row["payment_date"], row["payment_id"])
    ):
        unapplied = row["amount"]
        queue = unpaid_by_customer[row["customer_id"]]
        while unapplied > 0 and queue:
            applied = min(unapplied, queue[0]["amount"])
            unapplied -= applied
            queue[0]["amount"] -= applied
            expected.append(
                (
                    queue[0]["invoice_id"],
                    row["payment_id"],
                    applied,
                    queue[0]["amount"] == 0,
                )
            )
            if queue[0]["amount"] == 0:
                queue.popleft()

    result_df = queries.oldest_first_allocation(spark, awkward)
    assert collect_tuples(
        result_df, "invoice_id", "payment_id", "applied_amount", "settles_invoice"
    ) == sorted(expected)


def test_customer_statement_carries_running_balance_across_partitions(
    spark, like_a_cluster, awkward
):
    expected = run_sql(awkward, load_statement("ledger/customer_statement"))
    assert_same_table(queries.customer_statement(spark, awkward), expected)


def test_aging_history_is_consistent_across_multiple_time_buckets(spark, awkward):
    invoices, links, payments = read_tables(
        spark, awkward, INVOICES, PAYMENT_LINKS, PAYMENTS
    )
    lines = settlement.invoice_lines(links, payments)
    short_history_df, long_history_df = (
        history.aging_history(invoices, lines, start, REPORTING_DATE)
        for start in (date(2022, 1, 1), date(2014, 8, 1))
    )
    assert_same_table(
        long_history_df.filter("month_end >= '2022-01-31'"), short_history_df
    )


def test_view_totals_reconcile_with_ledger(spark, awkward):
    def sum_column(query, column):
        return query(spark, awkward).agg(F.sum(column)).first()[0]

    total_billed = sum(
        row["amount"] for row in ledgers.make_edge_case_ledger()[INVOICES]
    )
    assert (
        sum_column(queries.sales_summary, "total_revenue")
        + sum_column(queries.orphan_references, "billed")
        == total_billed
    )
    assert sum_column(queries.aging_summary, "total_balance") == sum_column(
        queries.ar_aging, "balance"
    )
    assert sum_column(queries.aging_summary, "share_of_ar") == pytest.approx(1)


def test_top_debtors_includes_ties_beyond_top_eight(spark, awkward):
    assert (
        queries.top_debtors(spark, awkward).select("customer_name").distinct().count()
        == 10
    )


def test_counts_every_constraint_violation_type(spark):
    payments = make_df(
        spark,
        PAYMENTS,
        [payment("a"), payment("a", customer_id=None), payment("b", method="m" * 51)],
    )
    amount_with_overflow = when(col("payment_id") == "b", 1e17).otherwise(1.0)
    assert collect_tuples(
        quality.count_violations(
            payments.withColumn("amount", amount_with_overflow), PAYMENTS
        ).drop("table_name")
    ) == [
        ("amount", "out_of_range", 1),
        ("customer_id", "missing", 1),
        ("payment_id", "repeated_key", 1),
        ("payment_method", "too_long", 1),
    ]


def test_length_violation_warns_and_duplicate_key_raises(spark, caplog):
    quality.enforce_constraints(
        {PAYMENTS: make_df(spark, PAYMENTS, [payment("a", method="m" * 51)])}
    )
    assert "stg_payments.payment_method: 1 too_long" in caplog.text
    with pytest.raises(
        quality.ConstraintError, match="stg_payments.payment_id: 2 repeated_key"
    ):
        quality.enforce_constraints(
            {PAYMENTS: make_df(spark, PAYMENTS, [payment("a")] * 3)}
        )


def test_approx_active_customers_matches_exact_counts_within_tolerance(
    spark, on_every_ledger
):
    exact_counts_sql = """
        WITH sales AS {{ledger/sales_summary}}
        SELECT m.*, sum(invoice_count) FILTER (s.revenue_month = m.revenue_month),
            count(*) FILTER (s.revenue_month = m.revenue_month), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT country, revenue_month FROM sales) m JOIN sales s
            ON s.country IS NOT DISTINCT FROM m.country
            AND date_diff('month', s.revenue_month, m.revenue_month) BETWEEN 0 AND 11
        GROUP BY ALL
    """

    def check(data_dir):
        expected = {
            row[:2]: row[2:]
            for row in zip(*run_sql(data_dir, exact_counts_sql).to_pydict().values())
        }
        actual = {
            row[:2]: row[2:]
            for row in queries.approx_active_customers(spark, data_dir).collect()
        }
        assert actual.keys() == expected.keys()
        for key, (invoice_count, *customer_counts) in expected.items():
            assert actual[key][0] == invoice_count
            assert actual[key][1:] == pytest.approx(customer_counts, rel=0.05, abs=2)

    on_every_ledger(check)


def test_approx_active_customers_is_accurate_at_high_cardinality(spark):
    month = add_months(lit(date(2025, 1, 1)), (col("id") % 2).cast("int"))
    detail = spark.range(400_000).select(
        col("id").cast("string").alias("customer_id"), month.alias("invoice_date")
    )
    actual = collect_tuples(
        sketches.approx_active_customers(detail, []), "active_customers_12m"
    )
    assert [count for (count,) in actual] == pytest.approx([200_000, 400_000], rel=0.03)


def test_approx_overdue_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium
):
    rows_by_country = defaultdict(list)
    for row in run_sql(
        medium, "FROM {{ledger/ar_aging}} WHERE days_past_due > 0"
    ).to_pylist():
        rows_by_country[row["country"]].append(row)
    estimates = queries.approx_overdue_quantiles(spark, medium).collect()
    assert {row.country: row.invoice_count for row in estimates} == {
        key: len(rows) for key, rows in rows_by_country.items()
    }
    for row in estimates:
        for name, column in {"days": "days_past_due", "balance": "balance"}.items():
            sorted_values = sorted(
                invoice[column] for invoice in rows_by_country[row.country]
            )
            for percentile in sketches.PERCENTILES:
                estimate = row[f"{name}_p{percentile}"]
                target_rank = percentile / 100 * len(sorted_values)
                assert estimate in sorted_values
                assert (
                    bisect_left(sorted_values, estimate) - 1
                    <= target_rank
                    <= bisect_right(sorted_values, estimate) + 2
                )


def test_approx_frequent_customers_matches_exact_counts(spark, medium):
    expected = []
    for table in ("stg_invoices", "stg_payments"):
        counts = Counter(run_sql(medium, f"FROM {table}")["customer_id"].to_pylist())
        total_rows = counts.total()
        expected += [
            (table, customer_id, count, total_rows)
            for customer_id, count in counts.items()
            if count * 500 >= total_rows
        ]
    assert collect_tuples(queries.approx_frequent_customers(spark, medium)) == sorted(
        expected
    )
