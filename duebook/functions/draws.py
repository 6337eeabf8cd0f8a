"""Deterministic pseudo-random numbers that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def deterministic_uniform(*key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the key columns and the seed.

    ``rand`` depends on a row's position in its partition, which changes with the file layout and when a
    lost task is recomputed. A hash of the key does not.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)
