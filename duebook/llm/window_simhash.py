"""SimHash fingerprints and Hamming blocks for sliding word windows, computed with Spark code generation.

A window's 64 vote counters are bit-sliced: plane k is a single long that holds bit k of every counter.
Adding a word therefore takes a few bitwise operations instead of 64 additions, and needs no aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

BLOCKS = 4
BLOCK_BITS = 16
# Short words are common enough to make unrelated windows look similar, so they are hashed with the next word.
SHORT_WORD_MAX_BYTES = 4
# The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is fifty times slower.
WORDS_PER_METHOD = 16


def fingerprint_windows(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Return one row per window of the ``words`` array, with its ``start``, ``size`` and ``fingerprint``.

    ``sizes`` must be ascending odd numbers. Windows of every size start at each multiple of ``stride``. Each
    fingerprint bit is the majority vote of that bit across the window's word hashes. Counters are shared across
    sizes: a larger window extends the counts of the smaller one.
    """

    def hash_word(word: Column, i: Column) -> Column:
        return xxhash64(
            word, when(octet_length(word) <= SHORT_WORD_MAX_BYTES, get("words", i + 1))
        )

    last_start = greatest(F.size("hashes") - sizes[0], lit(0))
    windows = df.withColumn("hashes", transform("words", hash_word)).withColumn(
        "start", explode(sequence(lit(0), last_start, lit(stride)))
    )
    for size in range(1, sizes[-1] + 1, 2):
        if size > 1 and size % WORDS_PER_METHOD == 1:
            # This no-op explode splits the generated code, because Spark starts a new method at every generator.
            windows = windows.withColumn("plane0", explode(array("plane0")))
        planes = _add_pair_to_bit_planes(size) if size > 1 else {"plane0": _hash_at(0)}
        windows = windows.withColumns(
            planes | {"one": _hash_at(size), "other": _hash_at(size + 1)}
        )
        if size in sizes:
            windows = windows.withColumn(f"majority{size}", _majority_bits(size))

    fingerprints = posexplode(array(*(f"majority{size}" for size in sizes))).alias(
        "rung", "fingerprint"
    )
    return (
        windows.select(*df.columns, "start", fingerprints)
        .select(
            *df.columns,
            "start",
            lit(list(sizes))[col("rung")].alias("size"),
            "fingerprint",
        )
        .filter(col("start") + col("size") <= F.size("words"))
    )


def explode_blocks(windows: DataFrame) -> DataFrame:
    """Return one row per fingerprint ``block``, a key that packs the window size, block index and block bits."""
    size_tag = col("size").cast("long") * BLOCKS
    blocks = [
        shiftleft(size_tag + block_index, BLOCK_BITS).bitwiseOR(
            shiftrightunsigned("fingerprint", block_index * BLOCK_BITS).bitwiseAND(
                (1 << BLOCK_BITS) - 1
            )
        )
        for block_index in range(BLOCKS)
    ]
    return windows.withColumn("block", explode(array(*blocks)))


def get_block_error_masks(radius: int) -> list[int]:
    """Return the possible XOR masks for the closest block of two fingerprints within Hamming distance ``radius``.

    If every block differed in more than ``radius // BLOCKS`` bits, the total distance would exceed
    ``radius`` (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
    """
    return [
        mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]


def explode_probe_blocks(windows: DataFrame, radius: int) -> DataFrame:
    """Generate ``block`` join keys that match :func:`explode_blocks` for every fingerprint within ``radius`` bits."""
    probes = explode_blocks(windows).withColumn(
        "flips", explode(lit(get_block_error_masks(radius)))
    )
    return probes.withColumn("block", col("block").bitwiseXOR(col("flips"))).drop(
        "flips"
    )


def _hash_at(offset: int) -> Column:
    return expr(f"coalesce(get(hashes, start + {offset}), 0L)")


def _add_pair_to_bit_planes(size: int) -> dict[str, Column]:
    """Return the bit planes after adding the hashes ``one`` and ``other``, extending the window to ``size`` words."""
    planes = ["plane0 ^ one ^ other"]
    carry = "((one & other) | (plane0 & (one ^ other)))"
    for bit in range(1, (size - 2).bit_length()):
        planes.append(f"plane{bit} ^ {carry}")
        carry = f"(plane{bit} & {carry})"
    return {
        f"plane{bit}": expr(plane)
        for bit, plane in enumerate([*planes, carry][: size.bit_length()])
    }


def _majority_bits(size: int) -> Column:
    """Return a bitmask of the counters that exceed half of ``size``, comparing from the least significant plane."""
    threshold, mask_expr = size // 2 + 1, "-1L"
    for bit in range(size.bit_length()):
        mask_expr = f"({mask_expr} {'&' if threshold >> bit & 1 else '|'} plane{bit})"
    return expr(mask_expr)
