"""Extract the line items of landed payments, which link each amount to the transactions it was applied to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from duebook.schemas import MONEY
from duebook.sources.pages import explode_page_records

LINES_SCHEMA = "struct<Line: array<struct<Amount: string, LinkedTxn: array<struct<TxnId: string, TxnType: string>>>>>"


def extract_payment_lines(pages: DataFrame, current_payments: DataFrame) -> DataFrame:
    """Build rows for the payment links table from the loaded version of each payment.

    ``current_payments`` is the result of ``normalize.get_latest_versions``. Each linked transaction produces a row,
    numbered by ``line_num`` within the payment. The source API does not specify how a line's amount is split among
    its links, so the first link gets the full amount and the others get null. Lines with no links or an unparseable
    amount are kept with nulls.
    """
    join_keys = ["page_id", "record_pos"]
    lines = (
        explode_page_records(pages, {"Payment": LINES_SCHEMA})
        .select(
            *join_keys,
            posexplode(flatten(transform("Payment.Line", _extract_links))).alias(
                "index", "link"
            )
        )
        .select(*join_keys, (col("index") + 1).alias("line_num"), "link.*")
    )
    return (
        current_payments.select(*join_keys, "payment_id")
        .join(lines.distinct(), join_keys)
        .drop(*join_keys)
    )


def _extract_links(line: Column) -> Column:
    def build_link(position: Column) -> Column:
        txn = get(line["LinkedTxn"], position)
        amount = when(position == 0, line["Amount"].try_cast(MONEY))
        return struct(
            txn["TxnType"].alias("txn_type"),
            txn["TxnId"].alias("txn_id"),
            amount.alias("amount"),
        )

    return transform(
        sequence(lit(0), greatest(array_size(line["LinkedTxn"]) - 1, lit(0))),
        build_link,
    )
