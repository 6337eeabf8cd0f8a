"""Rule-based quality filtering: compute document metrics once, then apply any number of filter policies.

The metrics table holds each document's metrics and a bitmask of failed rules. A policy is a pair of bitmasks,
so applying or changing one, or running rule ablations, never rescans the texts. Everything uses built-in
DataFrame functions, and computing the metrics requires no shuffle.
"""

import operator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duebook.functions.arrays import bind
from duebook.llm.tables import select_texts
from duebook.llm.text import WORD, array_sum, shingles, split_words

REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's index is its bit position in stored metrics, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "mostly_capitals": "2 * n_capitals > word_chars - n_non_letters",
    "few_distinct_words": "n_distinct_words * n_distinct_words < 2 * n_words",
    "too_long": "n_words > 100000",
}


def rule_bitmask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    bits = {name: 1 << index for index, name in enumerate(RULES)}
    return reduce(operator.or_, (bits[name] for name in rules), 0)


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept if it fails no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = bit_count(failures.bitwiseAND(self.warnings))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerated)


BASE_POLICY = QualityPolicy(
    version=1, fatal=rule_bitmask("too_short", "repeated_passages")
)
PROSE_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | rule_bitmask(
        "many_symbols", "few_letters", "mostly_capitals", "few_distinct_words"
    ),
    warnings=rule_bitmask("repeated_lines", "odd_word_length", "too_long"),
    tolerated=1,
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's quality metrics and ``failures`` bitmask. All metrics are 0 for a null or empty text.

    Only lines containing a word are counted. ``n_dup_lines`` counts lines that duplicate an earlier one, and
    ``n_repeat_words`` counts words covered by any 8-gram that occurs more than once in the text.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    tokenised_df = select_texts(documents).withColumns(
        {"words": split_words("text"), "lines": lines}
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(r"[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{IsAlphabetic}\s]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    metrics_df = tokenised_df.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    bits = (
        shiftleft(expr(condition).cast("long"), index)
        for index, condition in enumerate(RULES.values())
    )
    return metrics_df.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    )


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`compute_quality_metrics` to a new Parquet directory and read it back."""
    metrics_df = compute_quality_metrics(documents)
    metrics_df.write.parquet(path)
    return documents.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and the documents and words recovered by disabling it.

    ``always_with`` is the bitmask of other rules that all the failing documents also fail, which exposes redundant
    rules. Empty input returns no rows.
    """
    failures, bit = col("failures"), col("bit")
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(rule_bitmask(name)).alias("bit"))
            for name in RULES
        )
    )
    other_failures = failures.bitwiseAND(bitwise_not(bit))
    fails_rule = failures.bitwiseAND(bit) != 0
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failures)
    return (
        _aggregate_by_failures(metrics_df)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
                "failed_documents"
            ),
            F.sum(when(is_recovered, col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(when(is_recovered, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def compare_policies(
    metrics_df: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    failures = col("failures")
    return (
        _aggregate_by_failures(metrics_df)
        .groupBy(
            old_policy.keeps(failures).alias("kept_before"),
            new_policy.keeps(failures).alias("kept_after"),
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _aggregate_by_failures(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Most texts have none, so a much cheaper rolling hash check runs first.
    """

    def find_repeat_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(entries, index - 1)["window"], get(entries, index + 1)["window"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return array_sum(transform(starts, count_until_next))

    windows = shingles(words, REPEAT_WINDOW)
    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    n_repeated = bind(
        bind(sort_array(indexed_windows), find_repeat_starts), count_covered_words
    )
    return when(
        size(array_distinct(_window_hashes(words))) < size(words), n_repeated
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by combining the hashes of two half-length windows."""

    def double_window(width: int, hashes: Column) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return shiftleft(left, width).bitwiseXOR(coalesce(right, lit(0)))

        return zip_with(
            hashes, F.slice(hashes, width + 1, size(hashes)), combine_hashes
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind(hashes, partial(double_window, 1 << step))
    return hashes
