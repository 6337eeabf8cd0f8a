"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from duebook.sources import files

_root_lock = threading.Lock()
# Paths written by this process. Only these are eligible for deletion.
_written_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, removed at exit. On a cluster the
    setting is required, since executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    with _root_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return f"{configured_dir or sc.getCheckpointDir()}/duebook-{sc.applicationId}"


def _create_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="duebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write the DataFrame to the scratch directory and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint()``, but Parquet allows downstream column pruning and
    gives the optimizer accurate size statistics for choosing a join strategy.

    In a loop, pass the previous result as ``replacing``. If this function created it, its files are deleted
    after the write so that disk usage does not grow with each iteration.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    if replacing is not None and replacing in _written_paths:
        files.remove(spark, _written_paths.pop(replacing))
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _written_paths[materialized_df] = path
    return materialized_df
