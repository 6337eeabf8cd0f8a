"""Atomic commits for versioned directories."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from duebook.sources import files

_VERSION_PATTERN = re.compile(r"\d{8}-[0-9a-f]{8}(-added)?")
_APPEND_SUFFIX = "-added"


@dataclass(frozen=True)
class Versions:
    """A directory of numbered versions, each either an overwrite or an append.

    ``mode("overwrite")`` deletes before writing, so a failure loses the existing data. Instead, writers stage
    data in a new subdirectory and commit by creating an empty marker file, which is atomic even on object
    stores. No files are deleted, so running queries are unaffected; :meth:`superseded` lists the versions
    eligible for cleanup. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        published = self._published()
        return f"{self.path}/{published[-1]}" if published else None

    def content(self, as_of_version: str | None = None) -> list[str]:
        """Return the paths of the last overwrite and subsequent appends, up to ``as_of_version`` if given."""
        names = [
            name
            for name in self._published()
            if as_of_version is None or name <= as_of_version
        ]
        start = max(
            (
                index
                for index, name in enumerate(names)
                if not name.endswith(_APPEND_SUFFIX)
            ),
            default=0,
        )
        return [f"{self.path}/{name}" for name in names[start:]]

    def draft(self, adding: bool = False) -> str:
        """Return a unique staging path for the next version, not visible to readers until published."""
        current_path = self.current()
        next_version = _get_version_number(current_path) + 1 if current_path else 1
        return f"{self.path}/{next_version:08d}-{uuid4().hex[:8]}{_APPEND_SUFFIX if adding else ''}"

    def publish(self, staging_path: str) -> None:
        files.touch(
            self.spark, f"{self.path}/_published/{get_version_name(staging_path)}"
        )

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield a staging path and publish it if the block exits without an exception."""
        staging_path = self.draft()
        yield staging_path
        self.publish(staging_path)

    def pin(self, reader: str, version_path: str) -> None:
        """Pin a long-lived reader, such as a catalog table, to the given version."""
        if self.pins().get(reader) != get_version_name(version_path):
            files.touch(
                self.spark,
                f"{self.path}/_pinned/{reader}@{get_version_name(version_path)}",
            )

    def pins(self) -> dict[str, str]:
        """Return the latest pinned version for each long-lived reader."""
        return dict(
            name.split("@")
            for name in files.list_names(self.spark, f"{self.path}/_pinned")
        )

    def superseded(self) -> list[str]:
        """Return old versions and abandoned staging paths that are not in the current or any pinned snapshot."""
        current_path = self.current()
        live_paths = {
            path
            for version in (None, *self.pins().values())
            for path in self.content(version)
        }
        paths = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]
        return [
            path
            for path in paths
            if current_path
            and path not in live_paths
            and _get_version_number(path) <= _get_version_number(current_path)
        ]

    def _published(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/_published")


def get_version_name(version_path: str) -> str:
    return version_path.rpartition("/")[2]


def _get_version_number(version_path: str) -> int:
    return int(get_version_name(version_path).partition("-")[0])


def find_superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the superseded version paths in a warehouse, model directory or report snapshot directory."""
    paths = [root, *(f"{root}/{name}" for name in files.list_names(spark, root))]
    return [
        version_path
        for path in paths
        for version_path in Versions(spark, path).superseded()
    ]
