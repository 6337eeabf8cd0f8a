"""Streaming matching of payment lines to payments and invoices. Lines and payments may arrive in either order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    datediff,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from duebook.ledger.settlement import filter_invoice_links
from duebook.operators.rows import union_all
from duebook.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    replicate_per_salt,
    with_salt,
)
from duebook.schemas import DAY, INT, MONEY, PAYMENT_LINKS, TEXT, Field, Layout
from duebook.session import estimate_partitions
from duebook.sources import Warehouse, materialize
from duebook.streaming.sinks import COMPACTION_INTERVAL, StreamingTable

_PAYMENT_ID = Field("payment_id", TEXT)
_PAYMENT_DATE = Field("payment_date", DAY)
_LINE = (_PAYMENT_ID, Field("line_num", INT), Field("invoice_id", TEXT))
_APPLIED = Field("applied_amount", MONEY)

RECEIVED_PAYMENTS = Layout("payments", ("payment_id",), (_PAYMENT_ID, _PAYMENT_DATE))
PENDING_LINES = Layout("waiting", PAYMENT_LINKS.key, (*_LINE, _APPLIED))
MATCHES = Layout(
    "matches",
    PAYMENT_LINKS.key,
    (
        *_LINE,
        Field("customer_id", TEXT),
        _PAYMENT_DATE,
        _APPLIED,
        Field("days_late", INT),
    ),
)


class StreamingPaymentMatcher(StreamingTable):
    """Joins each line to its payment and invoice, writing it exactly once when the line and payment have both arrived.

    A stream-stream join would keep every row in executor state and send all lines of a payment to one task.
    Instead, received payments, pending lines and matches are stored in tables. Each micro-batch scans their key
    columns for its own keys and only shuffles the tables if it has too many keys to broadcast. Every write is
    atomic and idempotent, so a batch can be replayed after a failure at any point.
    """

    def __init__(
        self, payments: DataFrame, links: DataFrame, invoices: DataFrame, folder: str
    ):
        super().__init__(folder)
        self._arrivals = union_all(
            [payments.select(RECEIVED_PAYMENTS.columns), filter_invoice_links(links)]
        )
        self._invoices = invoices.select("invoice_id", "customer_id", "due_date")
        self._state = Warehouse(invoices.sparkSession, folder)

    def read(self) -> DataFrame:
        return self._state.read(MATCHES)

    def _writer(self) -> DataStreamWriter:
        return self._arrivals.writeStream.foreachBatch(self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_table, pending_table, matches_table = map(
            self._state.table, (RECEIVED_PAYMENTS, PENDING_LINES, MATCHES)
        )
        is_line = col("invoice_id").isNotNull()
        has_payment = col("payment_date").isNotNull()
        payments_table.append(batch_df.filter(~is_line))

        candidate_lines = pending_table.read().union(
            batch_df.filter(is_line).select(PENDING_LINES.columns)
        )
        can_broadcast = fits_broadcast(
            candidate_lines.select("payment_id"), octet_length("payment_id")
        )
        match_lines = (
            _match_lines_by_broadcast if can_broadcast else _match_lines_by_shuffle
        )
        lines = materialize(
            match_lines(
                candidate_lines,
                matches_table.read(),
                payments_table.read(),
                self._invoices,
            )
        )

        matches_table.append(
            lines.filter(has_payment).withColumn(
                "days_late", datediff("payment_date", "due_date")
            )
        )
        pending_table.replace(lines.filter(~has_payment), keep_if_empty=False)
        if (batch_id + 1) % COMPACTION_INTERVAL == 0:
            for table in (payments_table, matches_table):
                table.replace(table.read())


def _match_lines_by_broadcast(
    offered: DataFrame, matches: DataFrame, payments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Deduplicate the unmatched lines, left join them to payments and inner join them to invoices."""
    offered = materialize(offered.distinct())
    payment_ids, invoice_ids = (
        _select_join_keys(offered, key) for key in ("payment_id", "invoice_id")
    )
    existing_matches = matches.join(payment_ids, "payment_id", "left_semi")
    lines_with_payments = _join_on_keys(
        offered.join(existing_matches, list(MATCHES.key), "left_anti"),
        payments,
        payment_ids,
        "left",
    )
    return _join_on_keys(lines_with_payments, invoices, invoice_ids, "inner")


def _match_lines_by_shuffle(
    offered: DataFrame, matches: DataFrame, payments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Match lines like :func:`_match_lines_by_broadcast` when there are too many keys to broadcast.

    At that size, pre-filtering a table costs as much as joining it. Each table is shuffled once and the lines twice.
    The shuffle by payment ID is also used to drop duplicates and previously matched lines.
    """
    num_partitions = estimate_partitions(
        offered.sparkSession,
        sum(df.count() for df in (offered, matches, payments, invoices)),
    )
    # Give each row a unique ID so that a heavily duplicated line also makes its payment a hot key.
    indexed_lines = offered.withColumn("line", monotonically_increasing_id())
    hot_keys = {
        key: broadcast(materialize(find_hot_keys(indexed_lines, key, "line")))
        for key in ("payment_id", "invoice_id")
    }

    def salt_and_repartition(lines: DataFrame, key: str) -> DataFrame:
        salted_df = with_salt(
            lines.withColumn("line", xxhash64(*MATCHES.key)), hot_keys[key], key, "line"
        )
        return salted_df.drop("line").repartition(num_partitions, key, "_salt")

    def join_salted(
        lines: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        replicated_df = (
            replicate_per_salt(lookup_df, hot_keys[key], key)
            .repartition(num_partitions, key, "_salt")
            .distinct()
        )
        return lines.join(replicated_df, [key, "_salt"], how).drop("_salt")

    non_skewed_lines, skewed_lines = (
        offered.join(hot_keys["payment_id"], "payment_id", how)
        for how in ("left_anti", "left_semi")
    )
    existing_matches = matches.select(*MATCHES.key, lit(True).alias("written")).dropna()
    unmatched_lines = (
        salt_and_repartition(
            union_all([non_skewed_lines, skewed_lines.distinct(), existing_matches]),
            "payment_id",
        )
        .distinct()
        .withColumn(
            "written",
            F.max("written").over(
                Window.partitionBy("payment_id", "_salt", "line_num")
            ),
        )
        .filter(isnull("written"))
        .drop("written")
    )
    lines_with_payments = join_salted(unmatched_lines, payments, "payment_id", "left")
    return join_salted(
        salt_and_repartition(lines_with_payments, "invoice_id"),
        invoices,
        "invoice_id",
        "inner",
    )


def _select_join_keys(lines: DataFrame, key: str) -> DataFrame:
    return broadcast_if_small(lines.select(key), octet_length(key))


def _join_on_keys(
    lines: DataFrame, lookup_df: DataFrame, join_keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``lookup_df`` to ``join_keys`` and join it to ``lines`` with a skew-aware lookup join."""
    (key,) = join_keys.columns
    filtered_df = materialize(lookup_df.join(join_keys, key, "left_semi").distinct())
    hashed_lines = lines.withColumn("line", xxhash64(*MATCHES.key))
    return lookup_join(
        hashed_lines,
        filtered_df,
        key,
        "line",
        how,
        octet_length(concat_ws("", *filtered_df)),
    ).drop("line")
