"""Parquet file streaming sources and utilities for replaying a stored table as a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand

from duebook.functions.draws import SEED
from duebook.schemas import Layout
from duebook.sources import Source, files, scratch_path
from duebook.streaming.sinks import StreamingTable

NUM_REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from subdirectories of ``input_dir``, reading any backlog in size-limited micro-batches."""
    return (
        spark.readStream.schema(layout.schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(f"{input_dir}/*")
    )


class TableReplay:
    """Splits a stored table into random batches and feeds them to a stream one at a time."""

    def __init__(
        self, source: Source, layout: Layout, num_batches: int = NUM_REPLAY_BATCHES
    ):
        self.spark = source.spark
        folder = scratch_path(self.spark, f"feed-{layout.name}")
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        batched_df = source.read(layout).withColumn(
            "delivery", floor(rand(SEED) * num_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(self._waiting)
        self.stream = read_feed(self.spark, self._inbox, layout)

    def deliver(self) -> bool:
        """Move the next batch into the stream's input directory. Return False if no batches remain."""
        pending = [
            name
            for name in files.list_names(self.spark, self._waiting)
            if name.startswith("delivery=")
        ]
        if pending:
            files.move(
                self.spark,
                f"{self._waiting}/{pending[0]}",
                f"{self._inbox}/{pending[0].replace('=', '-')}",
            )
        return bool(pending)


def backfill(table: StreamingTable, replays: Sequence[TableReplay]) -> DataFrame:
    """Replay all batches into a streaming table and return its contents. The query restarts between batches."""
    while any([replay.deliver() for replay in replays]):
        table.catch_up()
    return table.read()
