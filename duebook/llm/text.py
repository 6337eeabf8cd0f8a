"""Column expressions for words, shingles and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
)

from duebook.functions.arrays import bind

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[\p{L}\p{M}\p{N}]+"


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric terms, which are robust to formatting changes."""
    return regexp_extract_all(lower(text), lit(TERM), 0)


def shingles(tokens: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` tokens, or an empty array if there are too few tokens."""

    def build_shingles(items: Column) -> Column:
        first_tokens = F.slice(items, 1, greatest(size(items) - length + 1, lit(0)))
        return transform(
            first_tokens,
            lambda _, i: concat_ws(
                " ", *(items[i + offset] for offset in range(length))
            ),
        )

    return bind(tokens, build_shingles)


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive integer prefix sums with a Hillis-Steele scan: O(n log n), versus O(n^2) for appending."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return bind(numbers, scan)
