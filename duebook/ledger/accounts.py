"""Derive the profit-and-loss and balance sheet structures from the chart of accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, col, count, grouping_id, row_number, when

PROFIT_AND_LOSS = "P&L"
BALANCE_SHEET = "Balance Sheet"

_STRUCTURE_COLUMNS = [
    "account_name",
    "fs_line_item",
    "section",
    "subsection",
    "display_order",
    "sign",
]
_KPI_FLAGS = ["is_kpi_numerator", "is_kpi_denominator"]


def filter_accounts_by_statement(accounts: DataFrame, *statements: str) -> DataFrame:
    return accounts.filter(col("statement").isin(*statements))


def pl_structure(accounts: DataFrame) -> DataFrame:
    """Return the profit-and-loss accounts in display order."""
    structure = filter_accounts_by_statement(accounts, PROFIT_AND_LOSS).select(
        "gl_account", *_STRUCTURE_COLUMNS, *_KPI_FLAGS
    )
    return structure.orderBy("display_order", "gl_account")


def bs_structure(accounts: DataFrame) -> DataFrame:
    """Return the balance sheet accounts in display order."""
    structure = filter_accounts_by_statement(accounts, BALANCE_SHEET).select(
        "gl_account", *_STRUCTURE_COLUMNS, "is_working_capital", *_KPI_FLAGS
    )
    return structure.orderBy("display_order", "gl_account")


def statement_structure(accounts: DataFrame) -> DataFrame:
    """Return both statements' accounts with line numbers. Working capital applies to the balance sheet only."""
    line_no = row_number().over(
        Window.partitionBy("statement").orderBy("display_order", "gl_account")
    )
    is_working_capital = when(
        col("statement") == BALANCE_SHEET, col("is_working_capital")
    )
    return filter_accounts_by_statement(
        accounts, PROFIT_AND_LOSS, BALANCE_SHEET
    ).select(
        "gl_account",
        "statement",
        line_no.alias("line_no"),
        *_STRUCTURE_COLUMNS,
        is_working_capital.alias("is_working_capital"),
        *_KPI_FLAGS,
    )


def account_rollup(
    accounts: DataFrame, statements: tuple[str, ...] = (PROFIT_AND_LOSS, BALANCE_SHEET)
) -> DataFrame:
    """Count accounts by statement, section, subsection and name, with subtotals.

    ``depth`` (0 to 3) distinguishes a subtotal row from a group whose subsection is null in the data.
    """
    levels = ["section", "subsection", "account_name"]
    grouping_sets = [["statement", *levels[:depth]] for depth in range(len(levels) + 1)]
    return (
        filter_accounts_by_statement(accounts, *statements)
        .groupingSets(grouping_sets, "statement", *levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("account_count"),
        )
        .select("statement", "depth", *levels, "account_count")
    )
