"""Streaming table sinks that recover from a restart without losing or duplicating rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duebook.operators.rows import get_latest_per_key
from duebook.schemas import Layout
from duebook.sources import Table, files
from duebook.sources.tables import create_empty_df

COMPACTION_INTERVAL = 50


class Changelog:
    """A merge-on-read table: upserts are appended, and reads return the latest row per key by ``version``.

    Writes are therefore idempotent, and their cost scales with the batch size rather than the table size.
    Compaction removes superseded rows every ``compact_every`` batches.
    """

    def __init__(
        self,
        table: Table,
        version: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.table = table
        self.version = version
        self.compact_every = compact_every

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self.table.append(rows)
        if (batch_id + 1) % self.compact_every == 0:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        return get_latest_per_key(
            self.table.read(), self.table.layout.key, self.version
        )


class StreamingTable(ABC):
    """Base class for a table maintained by a streaming query. Data and checkpoint are stored under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        return (
            self._writer()
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class StreamingAggregateTable(StreamingTable):
    """An update-mode sink for a streaming aggregation. Each micro-batch upserts only the groups it changed."""

    def __init__(self, totals: DataFrame, key: tuple[str, ...], folder: str):
        super().__init__(folder)
        self._totals = totals
        layout = Layout.of("totals", key, _with_batch_id(totals, 0).schema)
        self._rows = Changelog(
            Table(totals.sparkSession, f"{folder}/rows", layout), version=["batch_id"]
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop("batch_id")

    def _writer(self) -> DataStreamWriter:
        return self._totals.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._rows.upsert(_with_batch_id(updates_df, batch_id), batch_id)


class StreamingSumTable(StreamingTable):
    """A small table of running totals, updated by each micro-batch.

    ``aggregate_batch`` receives each batch as a static DataFrame, so unlike a streaming aggregation it can
    pre-aggregate rows before a join. The whole table is replaced atomically along with the latest batch ID,
    which is used to detect and skip a batch replayed after a failure.
    """

    def __init__(
        self,
        rows: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        key: tuple[str, ...],
        folder: str,
    ):
        super().__init__(folder)
        self._rows = rows
        self._summarize = aggregate_batch
        layout = Layout.of("sums", key, _with_batch_id(aggregate_batch(rows), 0).schema)
        self._table = Table(rows.sparkSession, f"{folder}/rows", layout)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.read().filter(col("batch_id") >= batch_id).isEmpty():
            return
        key = self._table.layout.key
        subtotals = self._summarize(batch_df).unionByName(self.read())
        totals = subtotals.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in subtotals.columns if name not in key)
        )
        self._table.replace(_with_batch_id(totals, batch_id))


class StreamingAppendTable(StreamingTable):
    """An append-only table. Spark's file sink commits each micro-batch exactly once."""

    def __init__(self, rows: DataFrame, folder: str):
        super().__init__(folder)
        self._rows = rows

    def read(self) -> DataFrame:
        spark = self._rows.sparkSession
        schema = self._rows.schema
        if "rows" not in files.list_names(spark, self.folder):
            return create_empty_df(spark, Layout.of("rows", (), schema))
        return spark.read.schema(schema).parquet(f"{self.folder}/rows")

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
