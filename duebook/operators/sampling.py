"""Deterministic, size-bounded sampling for model training."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, floor, lit, log2, when

from duebook.functions.draws import deterministic_uniform

SAMPLE_SEED = 11
# Histogram resolution: a capped sample falls short of its limit by up to about one in this many rows.
BINS_PER_HALVING = 64
MAX_BINS = 1_000_000


def bounded_sample(
    df: DataFrame, key: str, limit: int | Mapping, per_class: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows, overall or per class, by key hash. Smaller classes are kept in full.

    The threshold comes from a log-scale histogram of the hash values, which reads only the key and class
    columns. The sample itself is then a plain filter, with no sort or shuffle.
    Pass a mapping as ``limit`` to set a separate limit for each class.
    """
    label = col(per_class) if per_class else lit(True)
    hash_bin = floor(
        -log2(1 - deterministic_uniform(key, seed=SAMPLE_SEED)) * BINS_PER_HALVING
    )
    histogram = df.groupBy(label.alias("label"), hash_bin.alias("rarity")).count()
    bins = histogram.orderBy(desc("rarity")).take(MAX_BINS)
    if len(bins) == MAX_BINS:
        raise ValueError(f"{per_class} has too many values to be a class")

    cumulative_counts, thresholds = Counter(), {}
    for value, bin_id, count in bins:
        cumulative_counts[value] += count
        if cumulative_counts[value] > (
            limit[value] if isinstance(limit, Mapping) else limit
        ):
            thresholds.setdefault(value, bin_id)
    if not thresholds:
        return df
    threshold = coalesce(
        *(
            when(label.eqNullSafe(value), bin_id)
            for value, bin_id in thresholds.items()
        ),
        lit(-1),
    )
    return df.filter(hash_bin > threshold)
