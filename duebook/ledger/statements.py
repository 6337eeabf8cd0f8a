"""Monthly financial statements built from general ledger postings.

Postings are aggregated to one row per account and month in a single pass. Every downstream DataFrame is
bounded by the number of accounts times the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    grouping,
    lag,
    sequence,
    when,
)

from duebook.functions.dates import month_at, month_index
from duebook.functions.money import coalesce_zero, safe_divide, total, sum_where
from duebook.ledger.accounts import (
    BALANCE_SHEET,
    PROFIT_AND_LOSS,
    filter_accounts_by_statement,
)
from duebook.operators.rows import union_all
from duebook.operators.series import fill_gaps, running_total
from duebook.schemas import TOTAL

CURRENT_ASSETS = "Current Assets"
CURRENT_LIABILITIES = "Current Liabilities"
CASH_ACTIVITIES = ("Operating", "Investing", "Financing")


def account_movements(postings: DataFrame) -> DataFrame:
    """Deduplicate postings and compute the net amount and posting count per account and month index."""
    return (
        postings.select(
            "posting_id",
            "gl_account",
            month_index("posting_date").alias("month"),
            "amount",
        )
        .distinct()
        .groupBy("gl_account", "month")
        .agg(total("amount").alias("net_amount"), count("*").alias("posting_count"))
    )


def unmapped_postings(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarise postings to null or unknown accounts, which are excluded from all statements."""
    return (
        movements.join(accounts, "gl_account", "left_anti")
        .groupBy("gl_account")
        .agg(
            F.sum("posting_count").alias("posting_count"),
            total("net_amount").alias("net_amount"),
            month_at(F.min("month")).alias("first_month"),
            month_at(F.max("month")).alias("last_month"),
        )
    )


def profit_and_loss(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the monthly amount per line item, with year-to-date and prior-year (same month) amounts."""
    line_keys = ["section", "fs_line_item"]
    return (
        _densify_monthly_movements(
            movements, filter_accounts_by_statement(accounts, PROFIT_AND_LOSS)
        )
        .groupBy("month", *line_keys)
        .agg(total("movement").alias("amount"))
        .select(
            month_at("month").alias("month_start"),
            *line_keys,
            "amount",
            running_total(
                "amount", [*line_keys, floor(col("month") / 12)], "month"
            ).alias("ytd_amount"),
            _prior_year_value("amount", line_keys).alias("prior_year_amount"),
        )
        .withColumn("variance", (col("amount") - col("prior_year_amount")).cast(TOTAL))
    )


def balance_sheet(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the monthly movement and closing balance per account. Section subtotals have a null account."""
    line_keys = ["section", "gl_account"]
    return (
        _densify_monthly_movements(
            movements, filter_accounts_by_statement(accounts, BALANCE_SHEET)
        )
        .groupingSets(
            [["month", *line_keys], ["month", "section"]], "month", *line_keys
        )
        .agg(total("movement").alias("movement"))
        .withColumn("closing_balance", running_total("movement", line_keys, "month"))
        .select(
            month_at("month").alias("month_start"),
            *line_keys,
            "movement",
            "closing_balance",
            _prior_year_value("closing_balance", line_keys).alias("prior_year_balance"),
        )
    )


def cash_flow_statement(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the monthly cash flow per line item, with year-to-date and prior-year (same month) amounts.

    A null line item marks an activity subtotal, and a null activity marks the net cash flow. An increase in
    an asset is a cash outflow.
    """
    line_keys = ["cash_flow_category", "fs_line_item"]
    affects_cash = col("cash_flow_category").isin(*CASH_ACTIVITIES) & ~col(
        "is_non_cash"
    )
    is_asset = (col("statement") == BALANCE_SHEET) & col("section").endswith("Assets")
    # Add an all-null placeholder account so the net row is emitted even if no account affects cash.
    placeholder = accounts.sparkSession.range(1).drop("id")
    cash_flow_accounts = union_all(
        [
            filter_accounts_by_statement(
                accounts, PROFIT_AND_LOSS, BALANCE_SHEET
            ).filter(affects_cash),
            placeholder,
        ]
    )
    return (
        _densify_monthly_movements(movements, cash_flow_accounts)
        .groupingSets(
            [["month", *line_keys[:depth]] for depth in range(len(line_keys) + 1)],
            "month",
            *line_keys,
        )
        .agg(
            total(when(is_asset, -col("movement")).otherwise(col("movement"))).alias(
                "cash_flow"
            ),
            (grouping("cash_flow_category") == 1).alias("is_net"),
        )
        .filter(col("is_net") | col("cash_flow_category").isNotNull())
        .select(
            month_at("month").alias("month_start"),
            *line_keys,
            "cash_flow",
            running_total(
                "cash_flow", [*line_keys, floor(col("month") / 12)], "month"
            ).alias("ytd_cash_flow"),
            _prior_year_value("cash_flow", line_keys).alias("prior_year_cash_flow"),
        )
    )


def current_ratio(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the month-end current ratio (current assets / current liabilities) and working capital."""
    is_asset, is_liability = (
        col("section") == name for name in (CURRENT_ASSETS, CURRENT_LIABILITIES)
    )
    conditions = {
        "assets": is_asset,
        "liabilities": is_liability,
        "working_assets": is_asset & col("is_working_capital"),
        "working_liabilities": is_liability & col("is_working_capital"),
    }
    monthly = (
        movements.join(
            filter_accounts_by_statement(accounts, BALANCE_SHEET), "gl_account", "left"
        )
        .withColumn("movement", _signed_amount())
        .groupBy("month")
        .agg(
            *(
                sum_where(condition, "movement").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    closing_balances = fill_gaps(monthly, [], "month").withColumns(
        {name: coalesce_zero(running_total(name, [], "month")) for name in conditions}
    )
    return closing_balances.select(
        month_at("month").alias("month_start"),
        col("assets").alias("current_assets"),
        col("liabilities").alias("current_liabilities"),
        safe_divide(col("assets"), col("liabilities")).alias("current_ratio"),
        (col("working_assets") - col("working_liabilities"))
        .cast(TOTAL)
        .alias("working_capital"),
    )


def _densify_monthly_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's signed ``movement`` for every month from the first posting to the last."""
    months = movements.agg(sequence(F.min("month"), F.max("month"))).scalar()
    return (
        accounts.withColumn("months", months)
        .withColumn("month", explode("months"))
        .join(movements, ["gl_account", "month"], "left")
        .withColumn("movement", coalesce_zero(_signed_amount()))
    )


def _signed_amount() -> Column:
    amount = col("net_amount")
    return when(col("sign") == "Negative", -amount).otherwise(amount)


def _prior_year_value(value_col: str, line_keys: Sequence[str]) -> Column:
    return coalesce_zero(
        lag(value_col, 12).over(Window.partitionBy(*line_keys).orderBy("month"))
    )
