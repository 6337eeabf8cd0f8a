"""Skew-resistant lookup joins that avoid sending all rows of a hot key to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from duebook.functions.draws import deterministic_uniform
from duebook.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects partitioning, never the result.
SKEW_SAMPLE_FRACTION = 0.02
SKEW_SAMPLE_SEED = 7
# Caps the broadcast list of hot keys. A key beyond the cap accounts for less than one in this many rows.
MAX_HOT_KEYS = 4096
SALT_BUCKETS_PER_PARTITION = 4
MOST_BROADCAST_BYTES = 32 << 20


def fits_broadcast(df: DataFrame, payload_bytes: Column | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast. This runs an action, so materialize it first.

    ``payload_bytes`` is the size of a row's strings and arrays, if it has any.
    """
    row_bytes = lit(8 * (len(df.columns) + 3)) + (
        0 if payload_bytes is None else payload_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MOST_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`; otherwise a join will shuffle it."""
    return broadcast(df) if fits_broadcast(df, payload_bytes) else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    payload_bytes: Column | None = None,
) -> DataFrame:
    """Inner or left join to a materialized lookup, using a broadcast if it fits and :func:`salted_join` if not."""
    if fits_broadcast(lookup, payload_bytes):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, row_id, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts`` to ``lookup`` on ``key``, salting hot keys by ``row_id``.

    Adaptive query execution splits a skewed join only when both sides come straight from a shuffle.
    A lookup that was just aggregated by the join key does not, so one task would receive all rows of
    the hottest key. This salts the hot keys and replicates their lookup rows once per
    salt value; all other keys are left as they are.
    """
    if facts.isStreaming:
        # A stream cannot be counted in advance, and its micro-batches are bounded anyway.
        return facts.join(lookup, key, how)

    hot_keys = broadcast(find_hot_keys(facts, key, row_id))
    return (
        with_salt(facts, hot_keys, key, row_id)
        .join(replicate_per_salt(lookup, hot_keys, key), [key, "_salt"], how)
        .drop("_salt")
    )


def with_salt(
    facts: DataFrame, hot_keys: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Add ``_salt``: a hash bucket of ``row_id`` for keys from :func:`find_hot_keys`, and 0 for all others."""
    salt = pmod(F.hash(row_id), coalesce("_slices", lit(1)))
    return facts.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_slices")


def replicate_per_salt(lookup: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each lookup row for every ``_salt`` value that :func:`with_salt` can assign to its key."""
    salts = sequence(lit(0), coalesce("_slices", lit(1)) - 1)
    return (
        lookup.join(hot_keys, key, "left")
        .withColumn("_salt", explode(salts))
        .drop("_slices")
    )


def find_hot_keys(facts: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` most frequent keys, each with a proportional salt bucket count in ``_slices``."""
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        facts.sparkSession
    )
    return (
        facts.filter(
            deterministic_uniform(row_id, seed=SKEW_SAMPLE_SEED) < SKEW_SAMPLE_FRACTION
        )
        .groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(min(num_buckets, MAX_HOT_KEYS))
        .agg(
            collect_list(struct(key, "count")).alias("keys"),
            F.sum("count").alias("rows"),
        )
        .select(inline("keys"), "rows")
        .select(key, ceil(col("count") / col("rows") * num_buckets).alias("_slices"))
    )
