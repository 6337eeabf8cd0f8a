"""Parquet tables: read-only exports, and the warehouse that jobs write to."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.parallel import parallel_map
from duebook.schemas import INPUT_TABLES, INVOICES, MODEL_TABLES, Field, Layout
from duebook.sources import files
from duebook.sources.scratch import scratch_path
from duebook.sources.versions import Versions, get_version_name


class Source(Protocol):
    """Interface for reading a job's input tables."""

    spark: SparkSession

    def has(self, layout: Layout) -> bool: ...

    def read(self, layout: Layout) -> DataFrame: ...


@dataclass(frozen=True)
class Export:
    """A read-only source that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def has(self, layout: Layout) -> bool:
        return f"{layout.name}.parquet" in files.list_names(self.spark, self.folder)

    def read(self, layout: Layout) -> DataFrame:
        return self.spark.read.schema(layout.schema).parquet(
            f"{self.folder}/{layout.name}.parquet"
        )


@dataclass(frozen=True, eq=False)
class Overlay:
    """A source that overrides selected tables of another source. Mapping a table to None hides it."""

    source: Source
    tables: Mapping[Layout, DataFrame | None]

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def has(self, layout: Layout) -> bool:
        return (
            self.tables[layout] is not None
            if layout in self.tables
            else self.source.has(layout)
        )

    def read(self, layout: Layout) -> DataFrame:
        if layout not in self.tables:
            return self.source.read(layout)
        return (
            self.tables[layout]
            if self.has(layout)
            else create_empty_df(self.spark, layout)
        )


def open_source(spark: SparkSession, path: str) -> Source:
    """Open a directory as a :class:`Warehouse` or an :class:`Export`, depending on its contents."""
    warehouse = _StrictWarehouse(spark, path)
    return warehouse if warehouse.has(INVOICES) else Export(spark, path)


def read_tables(spark: SparkSession, path: str, *layouts: Layout) -> list[DataFrame]:
    """Read tables from a directory and return them in the requested order."""
    source = open_source(spark, path)
    return [source.read(layout) for layout in layouts]


def create_empty_df(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.type).alias(field.name) for field in layout.fields)
    )


class Table:
    """A versioned table with atomic writes. Before the first write, reads return ``initial_df`` or no rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        initial_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.versions = Versions(spark, path)
        self._initial = initial_df

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid if the table is later overwritten."""
        if paths := self.versions.content():
            return self._read(*paths)
        return (
            create_empty_df(self.spark, self.layout)
            if self._initial is None
            else self._conform(self._initial)
        )

    def with_fields(self, *fields: Field) -> "Table":
        """Return this table with extra columns that are not visible to readers using the base layout."""
        null_cols = {field.name: lit(None) for field in fields}
        initial_df = (
            None if self._initial is None else self._initial.withColumns(null_cols)
        )
        return Table(
            self.spark,
            self.versions.path,
            replace(self.layout, fields=self.layout.fields + fields),
            initial_df,
        )

    def replace(self, rows: DataFrame, *, keep_if_empty: bool = True) -> int:
        """Atomically overwrite the table and return the number of rows written.

        Empty input usually indicates an upstream failure, so by default it leaves the table unchanged.
        """
        staging_path = self.versions.draft()
        self._write(rows, staging_path)
        row_count = self._read(staging_path).count()
        if row_count or not keep_if_empty:
            self._publish(staging_path)
        return row_count

    def clear(self) -> None:
        self.replace(create_empty_df(self.spark, self.layout), keep_if_empty=False)

    def append(self, rows: DataFrame) -> None:
        """Atomically append rows without rewriting existing data."""
        if self._initial is not None:
            self._store_first_version()
        staging_path = self.versions.draft(adding=True)
        self._write(rows, staging_path)
        self._publish(staging_path)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key: replace matching rows, insert new ones and leave the rest unchanged."""
        unchanged_df = self.read().join(rows, list(self.layout.key), "left_anti")
        self.replace(unchanged_df.unionByName(self._conform(rows)))

    def expose(self, table_name: str) -> None:
        """Register an external catalog table that tracks this table's latest published version."""
        self._store_first_version()
        catalog = self.spark.catalog
        if self.is_taken(table_name):
            if catalog.getTable(table_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table_name} is not an external table, so dropping it would delete its data"
                )
            self.spark.sql(f"DROP TABLE {table_name}")
        if not catalog.tableExists(table_name):
            catalog.createTable(
                table_name,
                self._location(),
                "parquet",
                self.layout.schema,
                description=self._home(),
            )
        self._point(table_name)

    def is_taken(self, table_name: str) -> bool:
        """Return whether the catalog name is already registered to a different table."""
        catalog = self.spark.catalog
        return (
            catalog.tableExists(table_name)
            and catalog.getTable(table_name).description != self._home()
        )

    def _store_first_version(self) -> None:
        if self.versions.current() is None:
            self.replace(self.read(), keep_if_empty=False)

    def _publish(self, staging_path: str) -> None:
        self.versions.publish(staging_path)
        for table_name in self.versions.pins():
            if self.spark.catalog.tableExists(table_name) and not self.is_taken(
                table_name
            ):
                self._point(table_name)

    def _point(self, table_name: str) -> None:
        """Update the catalog location, then the pin, so the referenced files are always protected from cleanup."""
        self.spark.sql(
            f"ALTER TABLE {table_name} SET LOCATION :location",
            {"location": self._location()},
        )
        self.versions.pin(table_name, self.versions.current())

    def _home(self) -> str:
        # Qualify the path because the catalog resolves relative paths against its own directory.
        return files.qualify_path(self.spark, self.versions.path)

    def _location(self) -> str:
        names = [get_version_name(path) for path in self.versions.content()]
        return (
            f"{self._home()}/{names[0]}"
            if len(names) == 1
            else f"{self._home()}/{{{','.join(names)}}}"
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.type) for field in self.layout.fields)
        )

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.layout.schema).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        self._conform(rows).write.parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """A single company's tables, each stored in a subdirectory of ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse. Fail fast on a wrong path, which would otherwise read as empty tables."""
        warehouse = cls(spark, root)
        if not warehouse.has(INVOICES):
            raise FileNotFoundError(f"no invoices were ever loaded into {root}")
        return warehouse

    @classmethod
    def scratch(cls, source: Source, *layouts: Layout) -> Self:
        """Create a temporary warehouse with copies of the given tables, for running a job without side effects."""
        warehouse = cls(source.spark, scratch_path(source.spark, "warehouse"))
        warehouse.load(source, layouts)
        return warehouse

    def table(self, layout: Layout) -> Table:
        return Table(self.spark, f"{self.root}/{layout.name}", layout)

    def has(self, layout: Layout) -> bool:
        return self.table(layout).versions.current() is not None

    def read(self, layout: Layout) -> DataFrame:
        return self.table(layout).read()

    def load(self, source: Source, layouts: Iterable[Layout]) -> None:
        """Overwrite the given tables with their contents in ``source``, even if empty."""

        def copy_table(layout: Layout) -> int:
            return self.table(layout).replace(source.read(layout), keep_if_empty=False)

        parallel_map(self.spark, copy_table, layouts)


@dataclass(frozen=True)
class CopyOnWriteWarehouse(Warehouse):
    """A warehouse that reads each table in ``copied`` from ``source`` until its first write.

    This avoids copying existing rows that a full refresh would immediately overwrite.
    """

    source: Source
    copied: tuple[Layout, ...]

    @classmethod
    def scratch(cls, source: Source, *layouts: Layout) -> Self:
        return cls(
            source.spark,
            scratch_path(source.spark, "warehouse"),
            _pin_tables(source, layouts),
            layouts,
        )

    def table(self, layout: Layout) -> Table:
        initial_df = self.source.read(layout) if layout in self.copied else None
        return Table(self.spark, f"{self.root}/{layout.name}", layout, initial_df)

    def has(self, layout: Layout) -> bool:
        return layout in self.copied or super().has(layout)


def _pin_tables(source: Source, layouts: Iterable[Layout]) -> Source:
    """Return a source with the given tables pinned to their current snapshots, unaffected by later loads."""
    return Overlay(source, {layout: source.read(layout) for layout in layouts})


class _StrictWarehouse(Warehouse):
    """A warehouse that raises on a missing table instead of silently returning no rows.

    Input and model tables are exempt and still read as empty.
    """

    def read(self, layout: Layout) -> DataFrame:
        if layout not in (*INPUT_TABLES, *MODEL_TABLES) and not self.has(layout):
            raise FileNotFoundError(
                f"the warehouse {self.root} has no table {layout.name}"
            )
        return super().read(layout)
