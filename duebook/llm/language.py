"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own probability for every subword piece. The likelihood of a text is marginalised over all
segmentations, so no language is scored on a segmentation optimised for another. Pieces do not cross word boundaries,
so the likelihood factorises over words. Only letters are used; digits and punctuation carry little signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.llm.batches import iter_text_chunks, extract_word_occurrences
from duebook.llm.segmentation import PieceVocabulary
from duebook.llm.tables import select_texts
from duebook.operators.sampling import bounded_sample
from duebook.sources import materialize

UNDETERMINED = "und"
LETTERS = r"\pL\pM"
SAMPLE_DOCUMENTS = 2000
EM_STEPS = 3
# Probability mass spread uniformly over all pieces, so a piece unseen in training does not favour any language.
SMOOTHING = 0.01
# Bounds the model size: it holds one probability per language and piece, and is shipped to every task.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram model. ``probabilities`` has one row per vocabulary piece and one column per language."""

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` and its ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = extract_word_occurrences(texts, LETTERS)
            word_logp = self.vocabulary.log_likelihoods(
                words.distinct, self.probabilities
            )
            text_logp = np.stack(
                [
                    np.bincount(words.text, column[words.word], len(texts))
                    for column in word_logp.T
                ]
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letters] = np.array(self.languages, object)[
                text_logp.argmax(axis=0)
            ][has_letters]
            scores[has_letters] = (
                1 / np.exp(text_logp - text_logp.max(axis=0)).sum(axis=0)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )


def train_languages(
    labelled_df: DataFrame,
    vocabulary: PieceVocabulary,
    max_documents: int = SAMPLE_DOCUMENTS,
    steps: int = EM_STEPS,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on at most ``max_documents`` documents per ``lang``.

    Rows with a null language or no letters are ignored. Each EM step makes one pass over the word counts.
    """
    training_df = select_texts(labelled_df, "lang").filter(col("lang").isNotNull())
    words_df = materialize(
        bounded_sample(training_df, "doc_id", max_documents, per_class="lang")
        .mapInArrow(_word_counts, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    languages = tuple(
        name
        for name, in words_df.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    n_pieces = len(vocabulary.pieces)
    model = LanguageModel(
        vocabulary, languages, np.full((n_pieces, len(languages)), 1 / n_pieces)
    )
    for _ in range(steps):
        expected_df = words_df.mapInArrow(
            partial(_expected_counts, model), "piece long, language long, count double"
        )
        piece_ids, language_ids, totals = (
            expected_df.groupBy("piece", "language").sum("count").toArrow().columns
        )
        counts = np.zeros_like(model.probabilities)
        counts[piece_ids.to_numpy(), language_ids.to_numpy()] = totals.to_numpy()
        model = LanguageModel(
            vocabulary,
            languages,
            (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / n_pieces,
        )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, language, score)``, where the score is the posterior probability under a uniform prior.

    Texts without letters are labelled ``und`` with a score of 0, as are all texts if the model has no languages.
    Ties go to the first language in code point order.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = pa.concat_arrays(
                [model.identify(chunk) for chunk in iter_text_chunks(batch["text"])]
            )
            yield pa.record_batch(
                [batch["doc_id"], *predictions.flatten()],
                ["doc_id", "language", "score"],
            )

    return select_texts(documents).mapInArrow(
        predict_batches, "doc_id long, language string, score double"
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _split_by_language(batches):
        for chunk in iter_text_chunks(rows["text"]):
            words, _, word_ids = extract_word_occurrences(chunk, LETTERS)
            languages = pa.repeat(language, len(words)).cast(words.type)
            yield pa.record_batch(
                [languages, words, np.bincount(word_ids)], ["lang", "word", "count"]
            )


def _expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.probabilities)
    for language, rows in _split_by_language(batches):
        language_id = model.languages.index(language)
        piece_probs = model.probabilities[:, language_id]
        counts[:, language_id] += model.vocabulary.expected_counts(
            rows["word"], rows["count"].to_numpy(), piece_probs
        )
    yield pa.record_batch(
        [*np.nonzero(counts), counts[counts > 0]], ["piece", "language", "count"]
    )
