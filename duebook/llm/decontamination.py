"""Detect benchmark contamination in training documents, using only DataFrame functions.

Documents are scanned with sliding windows about as long as the benchmark items. A window whose SimHash is within a
small Hamming distance of an item's window becomes a candidate, which is verified against the item's weighted shingles.
An edit can flip any number of SimHash bits, so candidates are also generated around an item's anchors: a set of
shingles of which every sufficiently similar passage must contain at least one. Case, punctuation and whitespace are
ignored. The corpus is joined against broadcast indexes and never shuffled; only candidate excerpts are.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    stack,
    struct,
    when,
    xxhash64,
)

from duebook.llm.tables import select_texts, exclude_documents
from duebook.llm.text import shingles, terms
from duebook.llm.window_simhash import (
    BLOCKS,
    get_block_error_masks,
    fingerprint_windows,
    explode_blocks,
    explode_probe_blocks,
)
from duebook.operators.rows import union_all
from duebook.operators.skew import broadcast_if_small
from duebook.sources import materialize

# Items of similar length share a window size. Odd sizes avoid ties in the SimHash majority vote.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63, 95, 127)
MAX_STRIDE = 4
# Each half of an item is also indexed if it fits a window of at least this size.
MIN_HALF_WORDS = 11
# Excerpts are padded on both sides by this fraction of the item length, to allow for inserted words.
MARGIN_RATIO = 0.1
# Weights are stored as integer multiples of this unit, so their sums do not depend on row order.
WEIGHT_UNIT = 1e-6


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and limits for matching passages to benchmark items.

    ``radius`` is the maximum Hamming distance between fingerprints. ``min_similarity`` is the fraction of an item's
    shingle weight that the passage must contain, with shingles weighted by inverse item frequency.
    ``index_rows`` limits the size of one broadcast index; a larger benchmark is searched in multiple passes.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    index_rows: int = 2_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, similarity)`` for each item's best match in each document containing it.

    Every passage that reaches ``min_similarity`` within the item's length plus margins is found, regardless of its
    position or edits. Items that are null, a single word or shorter than a shingle never match. Items with the same
    words are deduplicated, keeping the smallest ID. Duplicate documents are reported once, and ties go to the
    earliest position.
    """
    items = materialize(
        benchmark.groupBy(terms("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": xxhash64("words"), "length": F.size("words")})
        .filter(col("length") >= max(config.shingle_words, 2))
    )
    tokenized = select_texts(documents).select("doc_id", terms("text").alias("words"))
    item_shingles = materialize(_shingle_weights(items, config))
    weights = broadcast_if_small(item_shingles, octet_length("shingle"))
    candidate_keys = ["doc_id", "item", "first_word", "exact", "distance"]
    # Adjacent candidates can contain the whole item within their margins. The true one has the most exact window matches.
    best_match = F.min(
        struct(-col("similarity"), -col("exact"), "distance", "first_word")
    )
    simhash_scores = (
        _find_simhash_candidates(tokenized, items, config)
        .select(*candidate_keys, _explode_shingles("excerpt", config))
        .join(weights, ["item", "shingle"])
        .groupBy(*candidate_keys, "item_id")
        .agg((F.sum("weight") / F.max("item_weight")).alias("similarity"))
    )
    anchor_scores = _sliding_similarities(
        _find_anchor_candidates(tokenized, item_shingles, config), weights, config
    )
    return (
        simhash_scores.unionByName(
            anchor_scores.withColumns(
                {"exact": lit(0), "distance": lit(config.radius + 1)}
            )
        )
        .filter(col("similarity") >= config.min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            best_match["first_word"].alias("first_word"),
            F.max("similarity").alias("similarity"),
        )
    )


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching ``item_ids`` and highest ``similarity`` (0 if none)."""
    leaks = materialize(
        find_leaks(documents, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.max("similarity").alias("similarity"),
            sort_array(collect_list("item_id")).alias("item_ids"),
        )
    )
    return (
        select_texts(documents)
        .join(broadcast_if_small(leaks, 8 * F.size("item_ids")), "doc_id", "left")
        .select(
            "doc_id",
            col("similarity").isNotNull().alias("contaminated"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item. If the benchmark is empty, all documents are kept."""
    return exclude_documents(documents, find_leaks(documents, benchmark, config))


def _find_simhash_candidates(
    documents: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each SimHash candidate's ``excerpt``, minimum Hamming ``distance`` and count of ``exact`` matches.

    Document windows use a stride of a few words and item windows a stride of one, so some window of a copy aligns
    with one of the item's regardless of where the copy starts.
    """
    min_length = items.agg(F.min("length")).first()[0] or 1
    stride = min(max(min_length // 3, 1), MAX_STRIDE)
    sizes, item_windows = _build_item_windows(items, stride)
    index_rows = (
        item_windows.count() * BLOCKS * len(get_block_error_masks(config.radius))
    )
    num_passes = max(math.ceil(index_rows / config.index_rows), 1)

    probes = explode_blocks(fingerprint_windows(documents, sizes, stride))
    first_word = greatest(col("start") - col("offset"), lit(0))
    excerpt = F.slice(
        "words", greatest(first_word - _margin(), lit(0)) + 1, _passage_words()
    )

    def probe_shard(shard_id: int) -> DataFrame:
        shard = item_windows.filter(
            pmod(xxhash64("item", "offset"), lit(num_passes)) == shard_id
        )
        index = (
            explode_probe_blocks(shard, config.radius)
            .drop("size")
            .withColumnRenamed("fingerprint", "wanted")
        )
        return (
            probes.join(broadcast(index), "block")
            .withColumn(
                "distance", bit_count(col("fingerprint").bitwiseXOR(col("wanted")))
            )
            .filter(col("distance") <= config.radius)
            .select(
                "doc_id",
                "item",
                first_word.alias("first_word"),
                "distance",
                excerpt.alias("excerpt"),
            )
        )

    candidates = union_all(map(probe_shard, range(num_passes))).groupBy(
        "doc_id", "item", "first_word"
    )
    exact_count = count_if(col("distance") == 0).alias("exact")
    return candidates.agg(
        exact_count,
        F.min("distance").alias("distance"),
        F.max("excerpt").alias("excerpt"),
    )


def _build_item_windows(items: DataFrame, stride: int) -> tuple[list[int], DataFrame]:
    """Return the window sizes in use, and each item's full-size windows plus half-size windows at both ends.

    Windows exclude the item's last word, whose hash may depend on what follows it in a document.
    """
    length = col("length")
    start = col("start")
    size = col("size")
    half_size = _window_size(floor(length / 2) - stride)
    sized_items = items.withColumns(
        {
            "whole": _window_size(length - stride),
            "half": when(half_size >= MIN_HALF_WORDS, half_size),
        }
    )
    size_pairs = sized_items.select("whole", "half").distinct().collect()
    sizes = sorted(
        {window_size for pair in size_pairs for window_size in pair if window_size}
    ) or [WINDOW_SIZES[0]]
    end_gap = length - 1 - start - size
    return sizes, materialize(
        fingerprint_windows(sized_items, sizes, stride=1)
        .filter(
            (end_gap >= 0)
            & (
                (size == col("whole"))
                | (size == col("half")) & (least(start, end_gap) < stride)
            )
        )
        .select("item", "length", start.alias("offset"), "size", "fingerprint")
    )


def _window_size(max_size: Column) -> Column:
    return coalesce(*(when(max_size >= size, size) for size in reversed(WINDOW_SIZES)))


def _find_anchor_candidates(
    documents: DataFrame, item_shingles: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return excerpts covering every passage that contains an anchor. Each ``excerpt`` starts at word ``origin``.

    Anchors are an item's rarest shingles, chosen so that the remaining shingles together cannot reach the minimum
    similarity (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Documents are scanned with a stride of one word.
    """
    rarest_first = Window.partitionBy("item").orderBy(
        desc("weight"), octet_length("shingle").desc(), "shingle"
    )
    preceding_weight = F.sum("weight").over(rarest_first) - col("weight")
    anchors = materialize(
        item_shingles.withColumn(
            "remaining", (col("item_weight") - preceding_weight) / col("item_weight")
        )
        .filter(col("remaining") >= config.min_similarity)
        .select("item", "length", xxhash64(split("shingle", " ")).alias("anchor"))
    )
    num_passes = max(math.ceil(anchors.count() / config.index_rows), 1)

    start = col("start")
    passage_len = _passage_words()
    starts = sequence(lit(0), greatest(F.size("words") - config.shingle_words, lit(0)))
    shingle_hash = xxhash64(
        *(get("words", start + offset) for offset in range(config.shingle_words))
    )
    probes = documents.withColumn("start", explode(starts)).withColumn(
        "anchor", shingle_hash
    )
    # Anchors in the same passage-sized bucket share an excerpt, which also covers both adjacent buckets.
    origin = greatest(start - start % passage_len - passage_len, lit(0))

    def probe_shard(shard_id: int) -> DataFrame:
        shard = anchors.filter(
            pmod(xxhash64("item", "anchor"), lit(num_passes)) == shard_id
        )
        return probes.join(broadcast(shard), "anchor").select(
            "doc_id",
            "item",
            origin.alias("origin"),
            F.slice("words", origin + 1, 3 * passage_len).alias("excerpt"),
        )

    return union_all(map(probe_shard, range(num_passes))).distinct()


def _sliding_similarities(
    excerpts: DataFrame, weights: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Compute the ``similarity`` of each passage that starts with an item shingle. No other passage scores higher.

    A passage-sized window slides backwards over the excerpt. A shingle's weight is added when it enters the window,
    and subtracted when it leaves or when another occurrence of the same shingle enters.
    """
    excerpt_keys = ["doc_id", "item", "item_id", "origin", "wording"]
    start = col("start")
    weight = col("weight")
    prev_start = lag("start").over(
        Window.partitionBy(*excerpt_keys, "offset").orderBy("start")
    )
    exploded_shingles = posexplode(
        shingles(col("excerpt"), config.shingle_words)
    ).alias("start", "shingle")
    matched_shingles = (
        excerpts.select(
            "doc_id", "item", "origin", xxhash64("excerpt").alias("wording"), "excerpt"
        )
        .select("doc_id", "item", "origin", "wording", exploded_shingles)
        .join(weights, ["item", "shingle"])
        .repartition(*excerpt_keys)
        .withColumn(
            "lost_at",
            greatest(start + config.shingle_words - 1 - _passage_words(), prev_start),
        )
        .withColumn(
            "first_word", greatest(col("origin") + start - col("offset"), lit(0))
        )
    )
    weight_deltas = stack(lit(2), start, weight, col("lost_at"), -weight).alias(
        "at", "change"
    )
    running_weight = F.sum("change").over(
        Window.partitionBy(*excerpt_keys).orderBy(desc("at"))
    )
    return (
        matched_shingles.select(
            *excerpt_keys, "first_word", "item_weight", weight_deltas
        )
        .withColumn("similarity", running_weight / col("item_weight"))
        .filter(col("change") > 0)
        .select("doc_id", "item", "item_id", "first_word", "similarity")
    )


def _margin() -> Column:
    return ceil(col("length") * MARGIN_RATIO).cast("int")


def _passage_words() -> Column:
    return col("length") + 2 * _margin()


def _explode_shingles(words_col: str, config: LeakSearchConfig) -> Column:
    return explode(
        array_distinct(shingles(col(words_col), config.shingle_words))
    ).alias("shingle")


def _shingle_weights(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Weight shingles by inverse item frequency (IDF), down-weighting prompt boilerplate shared by many items."""
    exploded_shingles = posexplode(shingles(col("words"), config.shingle_words)).alias(
        "offset", "shingle"
    )
    item_shingles = (
        items.select("item", "item_id", "length", exploded_shingles)
        .groupBy("item", "item_id", "length", "shingle")
        .agg(F.min("offset").alias("offset"))
    )
    idf = log1p(items.count() / count("*"))
    weights = item_shingles.groupBy("shingle").agg(
        ceil(idf / WEIGHT_UNIT).alias("weight")
    )
    return item_shingles.join(weights, "shingle").withColumn(
        "item_weight", F.sum("weight").over(Window.partitionBy("item"))
    )
