"""Toxicity scoring with a factorization machine over hashed terms.

The model learns per-term weights and pairwise interactions, such as between an insult and a group mention that are
each harmless alone. Scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    size,
    xxhash64,
)

from duebook.functions.draws import SEED
from duebook.llm.batches import (
    iter_text_chunks,
    with_small_arrow_batches,
    extract_word_occurrences,
)
from duebook.llm.factorization import (
    FactorizationMachine,
    SparseMatrix,
    DiskBackedMatrix,
    fit_factorization_machine,
)
from duebook.llm.tables import drop_null_ids, select_texts
from duebook.operators.sampling import bounded_sample
from duebook.sources import materialize

HASH_BUCKETS = 1 << 24
# Number of hash buckets for terms without a dedicated feature. Bounds the model size without dropping any term.
SHARED_FEATURES = 1 << 16
STEM_LENGTHS = range(3, 8)
# Term counts in longer texts are normalized to this many words, so an isolated term in a long text has little effect.
PASSAGE_WORDS = 200
THRESHOLD = 0.5
# Each word yields up to six terms, so texts are processed in smaller chunks than elsewhere.
TERM_CHUNK_BYTES = 1 << 20
# Collecting to the driver copies the result several times, so fetch about this many feature entries at a time.
ENTRIES_PER_FETCH = 2_000_000


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. At most ``max_labelled`` documents are used, sampled by a hash of their ids.

    Every term has a weight and latent factors, since a term that is uninformative alone may matter in an interaction.
    The ``max_terms`` most informative terms get dedicated features; the rest share ``SHARED_FEATURES`` hash buckets.
    """

    max_labelled: int = 20_000
    max_terms: int = 4096
    rank: int = 4
    weight_penalty: float = 0.5
    factor_penalty: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the sorted term hashes of its dedicated features, which precede the shared ones."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(hash_term_features(texts, apart=self.terms))


def hash_term_features(
    texts: pa.Array, apart: np.ndarray | None = None
) -> SparseMatrix:
    """Return log-scaled counts of each text's hashed words and word prefixes, which approximate stems.

    If ``apart`` is given, the columns are model features: one per term hash in it, followed by the shared features.
    """
    occurrences = extract_word_occurrences(texts, r"\pL\pM\pN")
    word_lengths = pc.utf8_length(occurrences.distinct).to_numpy()

    def hash_to_cells(terms: pa.Array, stem_length: int) -> np.ndarray:
        encoded = pc.dictionary_encode(terms.cast(pa.binary()))
        hashes = map(
            xxhash.xxh32_intdigest,
            encoded.dictionary.to_numpy(zero_copy_only=False),
            repeat(stem_length),
        )
        buckets = (np.fromiter(hashes, np.int64) % HASH_BUCKETS)[
            encoded.indices.to_numpy()
        ]
        if apart is not None:
            dedicated_indices = pd.Index(apart).get_indexer(buckets)
            buckets = np.where(
                dedicated_indices >= 0,
                dedicated_indices,
                len(apart) + buckets % SHARED_FEATURES,
            )
        has_min_length = (word_lengths >= stem_length)[occurrences.word]
        return (
            occurrences.text[has_min_length] * HASH_BUCKETS
            + buckets[occurrences.word[has_min_length]]
        )

    stem_cells = (
        hash_to_cells(pc.utf8_slice_codeunits(occurrences.distinct, 0, n), n)
        for n in STEM_LENGTHS
    )
    cells, counts = np.unique(
        np.concatenate([hash_to_cells(occurrences.distinct, 0), *stem_cells]),
        return_counts=True,
    )
    row, term = np.divmod(cells, HASH_BUCKETS)
    length_norms = np.maximum(
        np.bincount(occurrences.text, minlength=len(texts)) / PASSAGE_WORDS, 1
    )
    n_features = HASH_BUCKETS if apart is None else len(apart) + SHARED_FEATURES
    return SparseMatrix(
        len(texts), n_features, row, term, np.log1p(counts / length_norms[row])
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Null labels are ignored. Identical texts are deduplicated into one example with their mean label. If there are
    no toxic examples, every text scores below ``THRESHOLD``.
    """
    targets = (
        labels.groupBy("doc_id")
        .agg(avg(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .dropna()
    )
    examples = materialize(
        with_small_arrow_batches(select_texts(documents))
        .join(
            broadcast(bounded_sample(targets, "doc_id", training.max_labelled)),
            "doc_id",
        )
        .groupBy("text")
        .agg(avg("toxic").alias("toxic"))
        .withColumn("example", xxhash64("text"))
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), coalesce(F.sum("toxic"), lit(0.0))
    ).first()
    terms = _select_informative_terms(examples, n_examples, n_toxic, training.max_terms)
    with TemporaryFile() as spill_file:
        features, toxic = _build_feature_matrix(examples, terms, spill_file)
        doc_freq, toxic_doc_freq = _count_feature_documents(features, toxic)
        # Zero the scale of features seen in only one example, as their weights could only memorise that text.
        scales = _log_count_ratios(
            doc_freq, toxic_doc_freq, share=(n_toxic + 0.5) / (n_examples + 1)
        ) * (doc_freq > 1)
        penalties = (
            training.weight_penalty,
            training.factor_penalty
            * _overparameterization_factors(doc_freq, len(terms), n_examples),
        )
        return ToxicityModel(
            terms,
            fit_factorization_machine(
                features, toxic, scales, training.rank, *penalties, SEED
            ),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)``, where ``score`` is the probability that the text is toxic.

    Texts that are null, empty or have no known terms get the base rate. Duplicate rows get the same score.
    """
    return with_small_arrow_batches(select_texts(documents)).select(
        "doc_id", _score(model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only documents that score strictly below ``threshold``, preserving all columns."""
    return with_small_arrow_batches(drop_null_ids(documents)).where(
        _score(model) < threshold
    )


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.scores(chunk)
                    for chunk in iter_text_chunks(texts, TERM_CHUNK_BYTES)
                ]
            )
        )

    return score_udf(coalesce("text", lit("")))


def _select_informative_terms(
    examples: DataFrame, n_examples: int, n_toxic: float, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms with the highest information gain."""
    top_terms = (
        examples.mapInArrow(
            _count_term_documents, "term long, holders long, toxic double"
        )
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .where(col("holders") > 1)
        .orderBy(_conditional_entropy(n_examples, n_toxic), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _build_feature_matrix(
    examples: DataFrame, terms: np.ndarray, spill_file: BinaryIO
) -> tuple[DiskBackedMatrix, np.ndarray]:
    """Return the disk-backed feature matrix and its labels, with row order randomized by text hash."""
    schema = "example long, toxic double, columns array<int>, values array<float>"
    feature_rows = materialize(
        examples.mapInArrow(partial(_build_feature_rows, terms), schema)
    )
    n_entries = feature_rows.agg(F.sum(size("columns"))).first()[0] or 0
    n_fetches = n_entries // ENTRIES_PER_FETCH + 1
    features = DiskBackedMatrix(spill_file, len(terms) + SHARED_FEATURES)
    toxic = []
    for low, high in pairwise(
        (i << 64) // n_fetches - (1 << 63) for i in range(n_fetches + 1)
    ):
        rows = (
            feature_rows.where(col("example").between(low, high - 1))
            .toArrow()
            .sort_by("example")
        )
        toxic += rows["toxic"].to_pylist()
        sizes = pc.list_value_length(rows["columns"]).to_numpy()
        features.append(
            sizes,
            *(pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values")),
        )
        del rows
        pa.default_memory_pool().release_unused()
    return features, np.array(toxic)


def _iter_hashed_batches(
    batches: Iterator[pa.RecordBatch], apart: np.ndarray | None = None
) -> Iterator[tuple[pa.RecordBatch, SparseMatrix]]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], TERM_CHUNK_BYTES):
            yield batch[: len(chunk)], hash_term_features(chunk, apart)
            batch = batch[len(chunk) :]


def _count_term_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for examples, features in _iter_hashed_batches(batches):
        terms, term_indices, doc_freq = np.unique(
            features.column, return_inverse=True, return_counts=True
        )
        toxic_doc_freq = np.bincount(
            term_indices, examples["toxic"].to_numpy()[features.row]
        )
        yield pa.record_batch(
            [terms, doc_freq, toxic_doc_freq.astype(float)],
            ["term", "holders", "toxic"],
        )


def _build_feature_rows(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples, features in _iter_hashed_batches(batches, terms):
        offsets = np.searchsorted(features.row, np.arange(len(examples) + 1))
        columns = pa.ListArray.from_arrays(offsets, features.column.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, features.value.astype(np.float32))
        yield examples.select(["example", "toxic"]).append_column(
            "columns", columns
        ).append_column("values", values)


def _count_feature_documents(
    features: DiskBackedMatrix, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency, overall and among toxic examples."""
    doc_freq, toxic_doc_freq = np.zeros((2, features.width))
    for row_indices, block in features.blocks(0, features.height):
        np.add.at(doc_freq, block.column, 1.0)
        np.add.at(toxic_doc_freq, block.column, toxic[row_indices][block.row])
    return doc_freq, toxic_doc_freq


def _overparameterization_factors(
    doc_freq: np.ndarray, own: int, n_examples: int
) -> np.ndarray:
    """Return per-feature penalty multipliers that limit overfitting by the shared features.

    The first ``own`` (dedicated) features get 1. The rest get the ratio of active shared features to examples,
    with a minimum of 1.
    """
    ratio = np.count_nonzero(doc_freq[own:]) / max(n_examples, 1)
    return np.where(np.arange(len(doc_freq)) < own, 1, max(ratio, 1))


def _log_count_ratios(
    doc_freq: np.ndarray, toxic_doc_freq: np.ndarray, share: float
) -> np.ndarray:
    """Return each term's absolute log-odds ratio against the toxic class prior ``share`` (Wang and Manning, 2012)."""
    odds = (toxic_doc_freq + share) / (doc_freq - toxic_doc_freq + 1 - share)
    return np.abs(np.log(odds * (1 - share) / share))


def _conditional_entropy(n_examples: int, toxic: float) -> Column:
    """Return the conditional entropy of the label given a term's presence, scaled by the number of examples."""

    def x_log_x(count: Column) -> Column:
        return coalesce(count * log(count), lit(0.0))

    def entropy(total: Column, positives: Column) -> Column:
        return x_log_x(total) - x_log_x(positives) - x_log_x(total - positives)

    return entropy(col("holders"), col("toxic")) + entropy(
        n_examples - col("holders"), toxic - col("toxic")
    )
