"""Entry points for running ledger reports on a folder of tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, year

from duebook.defaults import CALENDAR_DATE_RANGE, INGEST_DATE, REPORTING_DATE
from duebook.ledger import (
    accounts,
    aging,
    balances,
    families,
    history,
    quality,
    settlement,
    sketches,
    statements,
    views,
)
from duebook.operators.rows import union_all
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMER_PARENTS,
    CUSTOMERS,
    INVOICES,
    MACRO,
    PAYMENT_LINKS,
    PAYMENTS,
    POSTINGS,
    Layout,
)
from duebook.sources import Warehouse, materialize, open_source, read_tables

log = logging.getLogger(__name__)


def invoice_detail(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each invoice with its customer, status and age. All report measures build on this view."""
    return views.invoice_detail(*read_tables(spark, folder, INVOICES, CUSTOMERS), as_of)


def ar_aging(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each unpaid invoice with its customer and aging bucket."""
    return views.ar_aging(*read_tables(spark, folder, INVOICES, CUSTOMERS), as_of)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed revenue and invoice count per customer and month."""
    return views.sales_summary(*read_tables(spark, folder, INVOICES, CUSTOMERS))


def cash_received(spark: SparkSession, folder: str) -> DataFrame:
    """Return cash received per month and payment method."""
    return views.cash_received(open_source(spark, folder).read(PAYMENTS))


def aging_summary(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's outstanding balance split across the five aging buckets."""
    return aging.aging_summary(*read_tables(spark, folder, INVOICES, CUSTOMERS), as_of)


def top_debtors(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top eight customer names by outstanding balance, split by aging bucket."""
    return aging.top_debtors(ar_aging(spark, folder, as_of))


def ar_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight debtors' share of total receivables, per invoice year and overall (null year)."""
    unpaid = ar_aging(spark, folder)
    years = explode(array(year("invoice_date"), lit(None)))
    return aging.ar_concentration(
        unpaid.withColumn("invoice_year", years), unpaid, ["invoice_year"]
    )


def _read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.invoice_lines(
        *read_tables(spark, folder, PAYMENT_LINKS, PAYMENTS)
    )


def aging_history(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return a receivables aging snapshot for every past month-end in the reporting calendar."""
    invoices = views.filter_known_customers(
        *read_tables(spark, folder, INVOICES, CUSTOMERS)
    )
    return history.aging_history(
        invoices, _read_invoice_lines(spark, folder), CALENDAR_DATE_RANGE[0], as_of
    )


def customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Write a scratch copy of the customers with recomputed balances, and return the balance corrections."""
    source = open_source(spark, folder)
    restated = materialize(
        balances.customer_balances(source.read(CUSTOMERS), source.read(INVOICES))
    )
    customers = restated.select(CUSTOMERS.columns)
    Warehouse.scratch(source).table(
        Layout.of(CUSTOMERS.name, CUSTOMERS.key, customers.schema)
    ).replace(customers)
    return restated.select(
        "customer_id", "stated_balance", "balance", "unpaid_invoices", "correction"
    )


def status_restatement(
    spark: SparkSession, folder: str, as_of: date = INGEST_DATE
) -> DataFrame:
    """Compare stored invoice statuses with the statuses recomputed for ``as_of``."""
    return balances.status_restatement(open_source(spark, folder).read(INVOICES), as_of)


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's invoices and payments, numbered in date order, with a running balance."""
    return balances.customer_statement(
        *read_tables(spark, folder, INVOICES, PAYMENTS, CUSTOMERS)
    )


def days_to_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual days from invoice to payment per customer, based on linked payment lines."""
    return settlement.days_to_pay(
        open_source(spark, folder).read(INVOICES), _read_invoice_lines(spark, folder)
    )


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoice balances that do not reconcile with applied payments, and payments to unknown invoices."""
    return settlement.invoice_reconciliation(
        open_source(spark, folder).read(INVOICES), _read_invoice_lines(spark, folder)
    )


def oldest_first_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each customer's payments to their oldest invoices first (FIFO)."""
    return settlement.oldest_first_allocation(
        *read_tables(spark, folder, INVOICES, PAYMENTS)
    )


def statement_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit-and-loss and balance sheet accounts, numbered in display order."""
    return accounts.statement_structure(open_source(spark, folder).read(ACCOUNTS))


def statement_account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count profit-and-loss and balance sheet accounts by section, subsection and name, with subtotals."""
    return accounts.account_rollup(open_source(spark, folder).read(ACCOUNTS))


def _load_movements_and_accounts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the monthly account movements and the chart of accounts, warning about any unmapped postings."""
    postings, chart_of_accounts = read_tables(spark, folder, POSTINGS, ACCOUNTS)
    movements = materialize(statements.account_movements(postings))
    unmapped = statements.unmapped_postings(movements, chart_of_accounts)
    count, amount = unmapped.agg(F.sum("posting_count"), F.sum("net_amount")).first()
    if count:
        log.warning(
            "%d postings worth %s have no mapped account; unmapped_postings lists them",
            count,
            amount,
        )
    return movements, chart_of_accounts


def profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly profit-and-loss statement, with year-to-date totals and prior-year variance."""
    return statements.profit_and_loss(*_load_movements_and_accounts(spark, folder))


def balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly closing balances per balance sheet account and section, compared with the prior year."""
    return statements.balance_sheet(*_load_movements_and_accounts(spark, folder))


def cash_flow_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly cash flow statement by activity and line, with year-to-date and prior-year amounts."""
    return statements.cash_flow_statement(*_load_movements_and_accounts(spark, folder))


def current_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ratio (current assets / current liabilities) and working capital at each month-end."""
    postings, chart_of_accounts = read_tables(spark, folder, POSTINGS, ACCOUNTS)
    return statements.current_ratio(
        statements.account_movements(postings), chart_of_accounts
    )


def unmapped_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize postings to accounts missing from the chart of accounts."""
    postings, chart_of_accounts = read_tables(spark, folder, POSTINGS, ACCOUNTS)
    return statements.unmapped_postings(
        statements.account_movements(postings), chart_of_accounts
    )


def customer_family_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up outstanding balances through the customer hierarchy."""
    return families.customer_family_balances(
        *read_tables(spark, folder, CUSTOMERS, CUSTOMER_PARENTS, INVOICES)
    )


def debtor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return total exposure per group of customers connected by shared names or parent links."""
    return families.debtor_groups(
        *read_tables(spark, folder, CUSTOMERS, CUSTOMER_PARENTS, INVOICES)
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invoices and payments that reference unknown customers, per customer id."""
    return quality.find_orphan_references(
        *read_tables(spark, folder, INVOICES, PAYMENTS, CUSTOMERS)
    )


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate invoices entered under different ids."""
    return quality.duplicate_invoices(open_source(spark, folder).read(INVOICES))


def status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count invoices by stored status."""
    return quality.status_mix(open_source(spark, folder).read(INVOICES))


def staging_freshness(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each staging table's latest load timestamp and whether it falls on the reporting date."""
    return quality.check_freshness(
        open_source(spark, folder), as_of, (CUSTOMERS, INVOICES, PAYMENTS, MACRO)
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customers per country for each month and its trailing year."""
    return sketches.approx_active_customers(invoice_detail(spark, folder), ["country"])


def approx_overdue_quantiles(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate age and size quantiles of overdue invoices per country."""
    return sketches.approx_overdue_quantiles(
        ar_aging(spark, folder, as_of), ["country"], as_of
    )


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers that account for at least 0.2% of all invoices or of all payments."""
    source = open_source(spark, folder)
    return union_all(
        sketches.frequent_customers(source.read(layout)).select(
            lit(layout.name).alias("table_name"), "*"
        )
        for layout in (INVOICES, PAYMENTS)
    )
