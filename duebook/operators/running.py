"""Running sums and maxima over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    row_number,
    spark_partition_id,
    struct,
)

from duebook.operators.rows import join_groups
from duebook.operators.skew import find_hot_keys
from duebook.session import estimate_partitions, get_shuffle_partitions
from duebook.sources import materialize

# Either running_in_window or running_in_slices. They take the same arguments and give the same result.
RunningAggregator = Callable[..., DataFrame]


def running_in_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running sums and maxima within each ``by`` group, including the current row.

    Each group is sorted in a single task, so use this only for groups that are known to be small.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: agg.over(window)
            for name, agg in _build_aggregates(sums or {}, maxima or {}).items()
        }
    )


def running_in_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Compute :func:`running_in_window` for groups of any size. ``order`` must be unique within a group.

    Rows are range-partitioned by group and order into slices of similar size. Each slice runs its own
    window, and the result is combined with the group's aggregates from preceding slices. ``partitions``
    sets the number of slices and defaults to the session's shuffle partition count.
    """
    sums, maxima = sums or {}, maxima or {}
    slice_keys = [*by, "_slice"]
    ranged_df = (
        rows.repartitionByRange(partitions, *by, *order)
        if partitions
        else rows.repartitionByRange(*by, *order)
    )
    # Range boundaries come from a sample, so materialize the slices before reading them twice.
    sliced_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))

    slice_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    merge_aggs = _build_aggregates(
        {name: col(name) for name in sums}, {name: col(name) for name in maxima}
    )
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *(agg.alias(name) for name, agg in _build_aggregates(sums, maxima).items())
        )
        .withColumns(
            {name: agg.over(preceding_window) for name, agg in merge_aggs.items()}
        )
        .withColumn("_place", row_number().over(slice_window))
        .filter(col("_place") > 1)
        .select(*slice_keys, struct(*merge_aggs).alias("_carried"))
    )

    # Hash partitioning would put several slices in one task and leave others idle.
    partitioned_df = sliced_df.repartitionById(
        partitions or get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    # Safe to broadcast: only one group can span each boundary, so there are fewer offset rows than slices.
    joined_df = join_groups(
        running_in_window(partitioned_df, slice_keys, order, sums, maxima),
        broadcast(offsets_df),
        slice_keys,
    )
    offset = col("_carried")
    return joined_df.select(
        *rows.columns,
        *(
            coalesce(offset[name] + col(name), offset[name], name).alias(name)
            for name in sums
        ),
        *(greatest(offset[name], name).alias(name) for name in maxima),
    )


def apply_running_per_key(
    rows: DataFrame,
    key: str,
    row_id: str,
    transform: Callable[[DataFrame, RunningAggregator], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with the running aggregator that suits each key. It must treat keys independently.

    Slicing costs a second shuffle and a write, so it is used only for hot keys. All other keys are
    shuffled once, however many windows ``transform`` runs over them. Both sets of rows are counted first
    and partitioned proportionally, since every window sorts all rows in its partition.
    """
    hot_keys = broadcast(materialize(find_hot_keys(rows, key, row_id)))
    counts = (
        rows.join(hot_keys, key, "left")
        .agg(count_if(isnull("_slices")), F.count("_slices"))
        .first()
    )
    num_partitions, num_slices = (
        estimate_partitions(rows.sparkSession, count) for count in counts
    )
    non_skewed_df = transform(
        rows.join(hot_keys, key, "left_anti").repartition(num_partitions, key),
        running_in_window,
    )
    slice_aggregator = partial(running_in_slices, partitions=num_slices)
    return non_skewed_df.unionByName(
        transform(rows.join(hot_keys, key, "left_semi"), slice_aggregator)
    )


def _build_aggregates(
    sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> dict[str, Column]:
    return {name: F.sum(value) for name, value in sums.items()} | {
        name: F.max(value) for name, value in maxima.items()
    }
