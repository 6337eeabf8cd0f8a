"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def compute_listing_digest(spark: SparkSession, uris: Iterable[str]) -> str:
    """Hash the files' URIs, sizes and modification times."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        fs, hadoop_path = _resolve(spark, unquote(uri))
        status = fs.getFileStatus(hadoop_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()[:32]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, source_path = _resolve(spark, path)
    _, target_path = _resolve(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {destination}")


def remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
