"""Near-duplicate detection using SimHash (Charikar, 2002) and deletion-variant signatures.

Fingerprints are split into d // 2 + 1 segments, so any two within Hamming distance d have a segment that differs in
at most one bit. Masking each bit of each segment in turn gives 64 signatures, and such a pair shares at least one.
Candidates are joined on signature and verified against the exact distance, so there are no false negatives.

Fingerprints are deduplicated before the search. Skewed signatures are salted into cells, which are compared pairwise
in separate tasks. Each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
)

from duebook.functions.draws import deterministic_uniform
from duebook.llm.tables import select_texts, exclude_documents
from duebook.operators.components import connected_components, label_local_components
from duebook.operators.skew import lookup_join
from duebook.sources import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 1 << 15
# Fingerprints sampled per cell to detect skewed signatures. Affects only the partitioning, never the result.
PROBES_PER_CELL = 16
COMPARISON_BATCH_SIZE = 1 << 20
# Above this many pairs between two lists, sorting first is cheaper than a brute-force comparison.
MOST_DIRECT_COMPARISONS = 1 << 16
SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle forms one shingle; one without words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each document, using :func:`simhash`."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return select_texts(documents).select(
        "doc_id", simhash_udf(col("text").cast("binary")).alias("fingerprint")
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, labelling each connected component with its smallest id.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts
    have the fingerprint 0 and are matched like any other.
    """
    fingerprints_df = materialize(compute_fingerprints(documents, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    duplicates_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("n") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ids_df = materialize(
        duplicates_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    labels_df = materialize(
        lookup_join(duplicates_df, min_ids_df, "component", "fingerprint").select(
            "fingerprint", "leader"
        )
    )
    return lookup_join(
        fingerprints_df, labels_df, "fingerprint", "doc_id", "left"
    ).select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, removing any duplicate rows for that id."""
    duplicates_df = materialize(
        group_near_duplicates(documents, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("component_id")).alias("leads"),
            count("*").alias("n"),
        )
        .filter(~col("leads") | (col("n") > 1))
    )
    unique_df = exclude_documents(documents, duplicates_df)
    repeated_ids_df = duplicates_df.filter("leads")
    if repeated_ids_df.isEmpty():
        return unique_df
    return unique_df.unionByName(
        documents.join(repeated_ids_df, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` giving the same connected components as all fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    cells_df = materialize(_partition_into_cells(distinct_df, max_distance, cell_size))
    intra_cell_df = cells_df.select(
        col("members").alias("left"), col("members").alias("right")
    )

    # Replicate each cell once per cell pair, so a skewed signature's comparisons are spread across the cluster.
    replicated_df = cells_df.filter(col("cells") > 1).withColumn(
        "other", explode(sequence(lit(0), col("cells") - 1))
    )
    pair_key = [
        least("cell", "other").alias("low"),
        greatest("cell", "other").alias("high"),
    ]
    left_df = replicated_df.filter(col("cell") < col("other")).select(
        "signature", *pair_key, col("members").alias("left")
    )
    right_df = replicated_df.filter(col("cell") > col("other")).select(
        "signature", *pair_key, col("members").alias("right")
    )
    cross_cell_df = left_df.join(right_df, ["signature", "low", "high"]).select(
        "left", "right"
    )
    return intra_cell_df.union(cross_cell_df).mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )


def _build_signatures(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """For each bit, emit the rest of its segment tagged with the bit position. Two segments leave room for the tag."""
    n_segments = max(max_distance // 2 + 1, 2)
    variants = [
        f"shiftleft(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1 ^ 1 << bit - low}L, 6) | {bit}"
        for low, high in pairwise(BITS * i // n_segments for i in range(n_segments + 1))
        for bit in range(low, high)
    ]
    return distinct_df.select(
        "fingerprint", explode(array(*map(expr, variants))).alias("signature")
    )


def _partition_into_cells(
    distinct_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Hash-partition the ``members`` of each shared signature into ``cells`` lists of about ``cell_size``."""
    sample_fraction = min(PROBES_PER_CELL / cell_size, 1.0)
    skewed_df = materialize(
        _build_signatures(
            distinct_df.filter(deterministic_uniform("fingerprint") < sample_fraction),
            max_distance,
        )
        .groupBy("signature")
        .agg(
            ceil(count("*") / (sample_fraction * cell_size)).cast("int").alias("cells")
        )
        .filter(col("cells") > 1)
    )
    return (
        lookup_join(
            _build_signatures(distinct_df, max_distance),
            skewed_df,
            "signature",
            "fingerprint",
            "left",
        )
        .fillna({"cells": 1})
        .withColumn("cell", pmod(F.hash("fingerprint"), col("cells")))
        # Map-side aggregation does not reduce the shuffle size for collect_list, so repartition first.
        .repartition("signature", "cell")
        .groupBy("signature", "cell", "cells")
        .agg(collect_list("fingerprint").alias("members"))
        .filter((size("members") > 1) | (col("cells") > 1))
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for batch in batches:
        for edges in _find_close_pairs(batch["left"], batch["right"], max_distance):
            edge_buffer.append(_spanning_forest(edges))
            n_buffered += edge_buffer[-1].shape[1]
            if n_buffered > COMPARISON_BATCH_SIZE:
                yield pa.record_batch(
                    list(_spanning_forest(np.hstack(edge_buffer))), ["a", "b"]
                )
                edge_buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.record_batch(
            list(_spanning_forest(np.hstack(edge_buffer))), ["a", "b"]
        )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within ``max_distance`` between each row's left and right lists."""
    left_hashes, right_hashes = (
        side.flatten().to_numpy().view(np.uint64) for side in (left, right)
    )
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)
    )
    use_banding = left_sizes * right_sizes > MOST_DIRECT_COMPARISONS
    ranges = np.cumsum(right_sizes) - right_sizes, np.where(use_banding, 0, right_sizes)
    yield from _compare_ranges(
        left_hashes,
        right_hashes,
        *(np.repeat(arr, left_sizes) for arr in ranges),
        max_distance,
    )
    for row in np.flatnonzero(use_banding):
        yield from _compare_by_bands(
            *(side[row].values.to_numpy().view(np.uint64) for side in (left, right)),
            max_distance,
        )


def _compare_by_bands(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare only fingerprints that share a band. With billions of documents, most signature matches are by chance.

    With the bits interleaved into ``max_distance + 1`` bands, any pair within the distance agrees on a whole band.
    """
    for band in range(max_distance + 1):
        mask = np.uint64(sum(1 << bit for bit in range(band, BITS, max_distance + 1)))
        sorted_right = right[np.argsort(right & mask)]
        starts, ends = (
            np.searchsorted(sorted_right & mask, left & mask, side)
            for side in ("left", "right")
        )
        yield from _compare_ranges(
            left, sorted_right, starts, ends - starts, max_distance
        )


def _compare_ranges(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Compare each fingerprint in ``left`` with its range of ``right`` and yield the pairs within ``max_distance``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths) // COMPARISON_BATCH_SIZE)) + 1
    )
    for left_batch, start, length in zip(
        *(np.split(arr, split_points) for arr in (left, starts, lengths))
    ):
        indices = np.arange(length.sum()) + np.repeat(
            start + length - np.cumsum(length), length
        )
        lhs = np.repeat(left_batch, length)
        rhs = right[indices]
        matches = np.flatnonzero(
            (np.bitwise_count(lhs ^ rhs) <= max_distance) & (lhs != rhs)
        )
        yield np.stack([lhs[matches], rhs[matches]]).view(np.int64)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[label_local_components(*endpoints.reshape(2, -1), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]
