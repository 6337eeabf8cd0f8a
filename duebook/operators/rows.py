"""Union, deduplication, ranking and join helpers."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, rank, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows that share ``key_cols`` are identical.

    In batch mode Spark drops duplicates within each partition before the shuffle. In streaming mode it does
    not, and a heavily duplicated row would overload one task, so each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order``, with all its columns.

    Partial aggregation reduces every partition before the shuffle, so a key with many versions
    or duplicates shuffles only one row per partition.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").select(*df.columns)


def top_n_with_ties(
    df: DataFrame, by: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``value_col``, including ties, with a ``rank`` column.

    Spark turns the rank filter into a per-partition limit ahead of the shuffle (WindowGroupLimit),
    so only the top rows of each partition reach the window.
    """
    ranked_df = df.withColumn(
        "rank", rank().over(Window.partitionBy(*by).orderBy(desc(value_col)))
    )
    return ranked_df.filter(col("rank") <= n)


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join ``left`` to ``right`` on the ``by`` columns. ``right`` must have at most one row per group.

    The join is null-safe. Without grouping columns ``right`` is a single row, which is
    attached as a scalar subquery.
    """
    right_values = struct(*(name for name in right.columns if name not in by)).alias(
        "_added"
    )
    if by:
        lookup_df = right.select(
            *(col(name).alias(f"_{name}") for name in by), right_values
        )
        joined_df = left.join(
            lookup_df, [col(name).eqNullSafe(col(f"_{name}")) for name in by], "left"
        )
    else:
        joined_df = left.withColumn("_added", right.select(right_values).scalar())
    return joined_df.select(*left.columns, "_added.*")
