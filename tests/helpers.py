"""Test helpers for building and comparing DataFrames."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from duebook.plain_sql import expand_includes
from duebook.schemas import Layout
from tests import ledgers


def make_df(spark: SparkSession, layout: Layout, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(ledgers.make_arrow_table(layout, rows), layout.schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("partition", spark_partition_id())
        .toArrow()["partition"]
        .to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for layout in ledgers.SOURCE_TABLES:
            connection.read_parquet(
                str(Path(folder) / f"{layout.name}.parquet")
            ).create_view(layout.name)
        return pa.table(connection.sql(expand_includes(sql)))


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
