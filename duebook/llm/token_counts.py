"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is journaled as signed deltas that retract a document's previous count and add its new one.
Totals are additive, so a batch updates them from its own deltas without recounting the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from duebook.llm.tables import DOC_ID, drop_null_ids, select_texts
from duebook.llm.vocabularies import TokenizerFile
from duebook.operators.rows import get_latest_per_key
from duebook.schemas import BIGINT, TEXT, Field, Layout
from duebook.sources import files, materialize
from duebook.sources.tables import create_empty_df

TOTALS = Layout(
    "totals",
    ("source", "lang", "tokenizer"),
    (
        Field("source", TEXT),
        Field("lang", TEXT),
        Field("tokenizer", TEXT),
        Field("documents", BIGINT),
        Field("tokens", BIGINT),
    ),
)
ENTRIES = Layout("entries", ("doc_id", *TOTALS.key), (DOC_ID, *TOTALS.fields))


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer, tokens)`` for each document. A null or empty text has 0 tokens."""

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = tokenizer.counter()
        for texts in batches:
            yield pa.array((count(text.as_py()) for text in texts), pa.int64())

    return select_texts(documents, "source", "lang").select(
        "doc_id",
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer"),
        count_tokens_udf("text").alias("tokens"),
    )


@dataclass(frozen=True)
class TokenLedger:
    """Token count journal and totals stored under ``path``. Concurrent writers are not supported.

    Each batch writes to its own folder, then creates an empty commit marker that references it. Commits are atomic
    and idempotent: readers cannot see a batch until its marker exists, and a committed batch id is never reapplied.
    """

    spark: SparkSession
    path: str

    def batches(self) -> dict[str, str]:
        """Return a mapping from committed batch id to folder, oldest first."""
        markers = (
            name.split("-", 2)
            for name in files.list_names(self.spark, f"{self.path}/_commits")
        )
        return {
            unquote(batch_id): f"{self.path}/{version}-{attempt_id}"
            for version, attempt_id, batch_id in markers
        }

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` by source, language and tokenizer. Null is a valid grouping key."""
        return self._read(TOTALS, list(self.batches().values())[-1:])

    def journal(self) -> DataFrame:
        """Return the signed deltas from all committed batches, which sum to the totals."""
        return self._read(ENTRIES, list(self.batches().values()))

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it was already committed.

        ``counts``, as returned by :func:`count_tokens`, is upserted by document and tokenizer, and may change a
        document's source or language. For duplicate keys, the row with the largest count is kept. ``deleted``
        holds the ``doc_id`` values to delete across all tokenizers; unknown ids are ignored. Deletes are applied
        before upserts.
        """
        committed = self.batches()
        if batch_id in committed:
            return False
        folder_name = f"{len(committed) + 1:08d}-{uuid4().hex[:8]}"
        folder = f"{self.path}/{folder_name}"
        empty_df = create_empty_df(self.spark, ENTRIES)
        entries = self._entries(
            empty_df if counts is None else counts,
            empty_df if deleted is None else deleted,
        )
        entries.write.parquet(f"{folder}/{ENTRIES.name}")
        deltas = self._read(ENTRIES, [folder]).select(TOTALS.columns)
        _sum_deltas(self.totals().union(deltas), TOTALS).write.parquet(
            f"{folder}/{TOTALS.name}"
        )
        files.touch(
            self.spark, f"{self.path}/_commits/{folder_name}-{quote(batch_id, safe='')}"
        )
        return True

    def _entries(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        conformed = (
            drop_null_ids(counts)
            .withColumn("documents", lit(1))
            .to(ENTRIES.schema)
            .fillna({"tokens": 0})
        )
        upserts = materialize(
            get_latest_per_key(
                conformed, ["doc_id", "tokenizer"], ["tokens", "source", "lang"]
            )
        )
        journal = self.journal()
        keys_match = (journal["doc_id"] == upserts["doc_id"]) & journal[
            "tokenizer"
        ].eqNullSafe(upserts["tokenizer"])
        superseded = journal.join(upserts, keys_match, "left_semi").join(
            deleted, "doc_id", "left_anti"
        )
        retracted = superseded.union(journal.join(deleted, "doc_id", "left_semi"))
        reversals = retracted.withColumns(
            {"documents": -col("documents"), "tokens": -col("tokens")}
        )
        return _sum_deltas(upserts.unionByName(reversals), ENTRIES)

    def _read(self, layout: Layout, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, layout)
        return self.spark.read.schema(layout.schema).parquet(
            *(f"{folder}/{layout.name}" for folder in folders)
        )


def _sum_deltas(deltas: DataFrame, layout: Layout) -> DataFrame:
    """Sum deltas by key, dropping keys whose document and token counts both net to zero."""
    sums = deltas.groupBy(*layout.key).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.filter((col("documents") != 0) | (col("tokens") != 0))
