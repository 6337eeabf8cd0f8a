"""Compare the generic operators with brute-force results on data spread across many partitions."""

import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from duebook import session
from duebook.operators.components import connected_components
from duebook.operators.hierarchy import roll_up
from duebook.operators.rows import join_groups, get_latest_per_key, top_n_with_ties
from duebook.operators.running import apply_running_per_key, running_in_slices
from duebook.operators.sampling import bounded_sample
from duebook.operators.series import fill_gaps, rolling_total
from duebook.operators.skew import salted_join
from tests.helpers import assert_same_table, largest_partition_share, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and some keys and values are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, -1).when(row_id % 101 > 0, row_id % 397)
    return spark.range(20_000).select(
        "id", key.alias("key"), when(row_id % 7 > 0, F.hash("id") % 50).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(like_a_cluster, skewed, how):
    lookup_df = (
        skewed.filter("key < 300").groupBy("key").agg(F.sum("value").alias("sum"))
    )
    salted_df = salted_join(skewed, lookup_df, "key", "id", how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert_same_table(salted_df, plain_df)
    assert (
        largest_partition_share(salted_df) < 0.25
        and largest_partition_share(plain_df) > 0.5
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(like_a_cluster, skewed, by):
    value = col("value")
    actual = running_in_slices(
        skewed, by, ["id"], sums={"place": lit(1), "sum": value}, maxima={"peak": value}
    )
    window = Window.partitionBy(*by).orderBy("id")
    aggregates = {"place": count("*"), "sum": F.sum(value), "peak": F.max(value)}
    assert_same_table(
        actual,
        skewed.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        ),
    )
    assert largest_partition_share(actual) < 0.3


def test_hot_and_regular_keys_cover_each_row_exactly_once(like_a_cluster, skewed):
    def add_row_number(df, running_fn):
        return running_fn(df, ["key"], ["id"], sums={"place": lit(1)})

    actual = apply_running_per_key(skewed, "key", "id", add_row_number).select(
        "id", "place"
    )
    row_number = count("*").over(Window.partitionBy("key").orderBy("id"))
    assert_same_table(actual, skewed.select("id", row_number.alias("place")))
    assert largest_partition_share(actual) < 0.15


def test_task_retries_do_not_change_results(like_a_cluster, configure, skewed):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})

    def fail_first_attempt(batches):
        context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if (
                batch_index == 1
                and context.partitionId() == 0
                and context.attemptNumber() == 0
            ):
                raise RuntimeError("executor lost")
            # Row order is not guaranteed to be the same when a task is retried.
            yield batch[::-1] if context.attemptNumber() else batch

    def add_cumsum(df, running_fn):
        return running_fn(df, ["key"], ["id"], sums={"sum": col("value")})

    flaky_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    assert_same_table(
        apply_running_per_key(flaky_df, "key", "id", add_cumsum),
        apply_running_per_key(skewed, "key", "id", add_cumsum),
    )


def test_roll_up_handles_deep_chains_high_fan_out_and_cycles(spark, like_a_cluster):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 40)} | {0: None}
    parents |= {node: 7 for node in range(40, 140)}
    parents |= {node: node + 1 for node in range(140, 160)} | {160: 140, 161: 161}
    parents |= {node: rng.randrange(130, node) for node in range(162, 260)}

    expected, subtrees = {}, defaultdict(list)
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected[node] = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        for ancestor in path:
            subtrees[ancestor].append(node)

    rows = [(node, parent, Decimal(node)) for node, parent in parents.items()]
    actual = roll_up(
        spark.createDataFrame(rows, "node int, parent int, amount decimal(18, 2)")
    )
    assert collect_tuples(actual) == sorted(
        (n, *expected[n], len(subtrees[n]), sum(subtrees[n])) for n in parents
    )


def test_connected_components_span_multiple_batches(spark, like_a_cluster, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    nodes = random.Random(1).sample(range(1000), 160)
    chain = nodes[:40]
    star = nodes[40:100]
    ring = nodes[100:120]
    pairs = nodes[120:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        *zip(pairs[::2], pairs[1::2]),
        *zip(pairs[1::2], pairs[::2]),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        members[component].append(node)
    expected = [chain, star, ring, *zip(pairs[::2], pairs[1::2])]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


def test_get_latest_per_key_returns_entire_row(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 1, "x")]
    df = spark.createDataFrame(versions, "k string, at int, v string")
    assert collect_tuples(get_latest_per_key(df, ["k"], ["at"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]


def test_top_n_keeps_ties_at_cutoff(spark):
    df = spark.createDataFrame([(9,), (7,), (7,), (7,), (1,)], "value int")
    assert collect_tuples(top_n_with_ties(df, [], "value", 2)) == [(7, 2)] * 3 + [
        (9, 1)
    ]


def test_join_groups_is_null_safe(spark):
    left = spark.createDataFrame([(None,), ("a",), ("b",)], "k string")
    right = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    assert collect_tuples(join_groups(left, right, ["k"])) == [
        (None, 1),
        ("a", 2),
        ("b", None),
    ]
    assert collect_tuples(join_groups(left, right.agg(F.sum("v").alias("v")), [])) == [
        (None, 3),
        ("a", 3),
        ("b", 3),
    ]


def test_rolling_total_distinguishes_empty_window_from_zero_sum(spark):
    rows = [("a", 2, Decimal(5)), ("a", 3, Decimal(-5))]
    series_df = spark.createDataFrame(rows, "k string, step int, v decimal(18, 2)")
    filled_df = fill_gaps(series_df, ["k"], "step", lit(1), lit(5))
    actual = filled_df.select("step", rolling_total("v", ["k"], "step", -1, 0))
    assert collect_tuples(actual) == [(1, None), (2, 5), (3, 0), (4, -5), (5, None)]


def test_bounded_sample_fills_up_to_limit_regardless_of_partitioning(spark):
    kind = when(col("id") < 40, "rare").when(col("id") % 2 == 0, "common")
    df = spark.range(20_000).withColumn("kind", kind)
    sample_df = bounded_sample(df, "id", 500, per_class="kind")
    class_counts = dict(collect_tuples(sample_df.groupBy("kind").count()))
    assert class_counts["rare"] == 40 and all(
        480 <= class_counts[name] <= 500 for name in ("common", None)
    )
    assert collect_tuples(
        bounded_sample(df.repartition(3), "id", 500, per_class="kind")
    ) == collect_tuples(sample_df)


def test_running_sum_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500, raising=False)
    row_id = col("id")
    df = spark.range(30_000).withColumn(
        "key", when(row_id < 15_000, -1).otherwise(row_id % 5000)
    )

    def add_row_number(subset_df, running_fn):
        return running_fn(subset_df, by=["key"], order=["id"], sums={"place": lit(1)})

    actual = apply_running_per_key(df, "key", "id", add_row_number)
    assert largest_partition_share(actual) * 30_000 < 1000
    assert actual.agg(F.sum("place")).first()[0] == sum(range(15_001)) + 5000 * (
        1 + 2 + 3
    )
