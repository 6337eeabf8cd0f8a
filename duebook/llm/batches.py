"""Helpers for processing Arrow batches of text within a Spark task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class WordOccurrences(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` vocabulary, plus a ``text`` and ``word`` index per occurrence."""

    distinct: pa.Array
    text: np.ndarray
    word: np.ndarray


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``CHUNK_BYTES`` unless already configured, and return ``df`` unchanged.

    Spark's default suits narrow rows. With text it uses tens of megabytes of off-heap memory per task, and
    the same again in the task's Python worker.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    return df


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` to bound memory use when tokenizing. Individual texts are never split."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def extract_word_occurrences(texts: pa.Array, char_class: str) -> WordOccurrences:
    """Lowercase the texts and tokenize them into dictionary-encoded runs of ``char_class``.

    Most words repeat, so processing ``distinct`` is several times cheaper than processing every occurrence.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{char_class} ]+", " "
    )
    word_lists = pc.split_pattern(normalized, " ")
    words = pc.list_flatten(word_lists)
    non_empty = pc.not_equal(words, "")
    encoded = pc.dictionary_encode(words.filter(non_empty))
    text_indices = np.repeat(np.arange(len(texts)), pc.list_value_length(word_lists))[
        non_empty.to_numpy(zero_copy_only=False)
    ]
    return WordOccurrences(encoded.dictionary, text_indices, encoded.indices.to_numpy())
