"""Line-level deduplication of boilerplate shared across documents, such as menus, disclaimers and licence notices.

Only line hashes and positions are shuffled. The texts are joined to the positions to drop in the final step.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from duebook.functions.arrays import bind
from duebook.llm.tables import drop_null_ids, select_texts
from duebook.llm.text import WHITE_SPACE
from duebook.operators.skew import broadcast_if_small, lookup_join
from duebook.sources import materialize


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for a common line: at least ``min_length`` code points, in at least ``min_documents`` documents.

    Lines are compared after trimming whitespace and lowercasing ASCII letters.
    """

    min_documents: int = 3
    min_length: int = 20


def dedup_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each document's deduplicated ``text``, original line count ``n_lines`` and ``n_dropped``.

    A common line is kept only in the document with the largest id that contains it, which retains every occurrence.
    A null or empty text counts as one empty line. Duplicate rows count as one document.
    """
    reassembled_df = _reassemble_documents(select_texts(documents), config)
    return reassembled_df.select(
        "doc_id", col("kept").alias("text"), "n_lines", "n_dropped"
    )


def drop_common_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Replace each document's text with the result of :func:`dedup_lines`, updating ``n_chars`` if present.

    Documents with no dropped lines are unchanged. Those with every line dropped are kept with an empty text.
    """
    updates = {"text": col("kept"), "n_chars": length("kept")}

    def update_column(name: str) -> Column:
        original = col("document")[name]
        return (
            when(col("n_dropped") > 0, updates[name]).otherwise(original)
            if name in updates
            else original
        )

    return _reassemble_documents(documents, config).select(
        *(update_column(name).alias(name) for name in documents.columns)
    )


def _reassemble_documents(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    text = coalesce("document.text", lit(""))
    # Include a text hash in the join key so positions apply to the right text even if two texts share an id.
    keyed_df = drop_null_ids(documents).select(
        struct("*").alias("document"), "doc_id", F.hash("text").alias("revision")
    )
    drops_df = materialize(
        _positions_to_drop(keyed_df.withColumn("text", text), config)
    )
    joined_df = keyed_df.join(
        broadcast_if_small(drops_df, 16 + 4 * size("dropped")),
        ["doc_id", "revision"],
        "left",
    )

    def concat_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws("\n", transform(positions, lambda position: lines[position]))

    deduped_text = when(col("dropped").isNull(), col("text")).otherwise(
        bind(split("text", "\n"), concat_remaining_lines)
    )
    return joined_df.withColumn("text", text).select(
        "document",
        "doc_id",
        deduped_text.alias("kept"),
        size(split("text", "\n")).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _positions_to_drop(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    # Use 128 bits because 64-bit line hashes would collide in a large corpus.
    digest = struct(xxhash64("key").alias("high"), xxhash64(lit(1), "key").alias("low"))
    lines_df = materialize(
        documents.select(
            "doc_id",
            "revision",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= config.min_length)
        .withColumn(
            "key", translate("line", string.ascii_uppercase, string.ascii_lowercase)
        )
        .select("doc_id", "revision", "position", digest.alias("digest"))
    )
    common_lines_df = materialize(
        lines_df.groupBy("digest")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= config.min_documents)
        .drop("documents")
    )
    return (
        lookup_join(
            lines_df, common_lines_df, "digest", "doc_id", payload_bytes=lit(24)
        )
        .filter(col("doc_id") != col("keeper"))
        .groupBy("doc_id", "revision")
        .agg(collect_set("position").alias("dropped"))
    )
