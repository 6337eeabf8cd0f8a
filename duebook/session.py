"""SparkSession setup for the CLI. Library functions work with any session."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression doubles plan construction time for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One customer can account for a third of all invoices, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so use RocksDB to let state grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A task needs about 200 MB to sort this many narrow rows twice.
ROWS_PER_TASK = 400_000


def build_session(
    name: str = "duebook", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and keeps per-task memory bounded as the row count grows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
