import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import queries
from duebook.llm.language import identify_languages, train_languages
from duebook.llm.segmentation import PieceVocabulary
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    read,
    make_document_rows,
    add_duplicate_and_null_id_rows,
)

VOCABULARY = PieceVocabulary(
    [b" a", b"ab", b"ba", b"aba", b" abab", b"bbbb", "é".encode(), b"la", b" de"]
)
WORDS = ["a", "abab", "bababa", "éab", "abbbbba", "xyz"]


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


@pytest.fixture
def probabilities():
    return np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), size=3).T


def test_log_likelihoods_match_brute_force_enumeration(probabilities):
    likelihoods = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert VOCABULARY.log_likelihoods(pa.array(WORDS), probabilities) == pytest.approx(
        np.log(likelihoods)
    )


def test_expected_counts_match_brute_force_enumeration(probabilities):
    piece_probs = probabilities[:, 0]
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for piece_ids in segmentations:
            for piece_id in piece_ids:
                expected[piece_id] += (
                    count
                    * piece_probs[piece_ids].prod()
                    / sum(piece_probs[other_ids].prod() for other_ids in segmentations)
                )
    actual = VOCABULARY.expected_counts(
        pa.array(WORDS), np.arange(1, len(WORDS) + 1), piece_probs
    )
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(piece_probs))]
    )


def test_scores_long_word_without_truncation(probabilities):
    log_probs = {
        char: np.log(probabilities[VOCABULARY.pieces.index(char)])
        for char in (b" ", b"x", b"y")
    }
    actual = VOCABULARY.log_likelihoods(pa.array(["x" * 200_000 + "y"]), probabilities)
    assert actual[0] == pytest.approx(
        log_probs[b" "] + 200_000 * log_probs[b"x"] + log_probs[b"y"], rel=1e-9
    )


def test_counts_pieces_at_any_offset_in_long_word(probabilities):
    # No multi-character piece contains "x", so each part of the word is segmented independently.
    part = "abbbbbaéx"
    repeats = 101
    piece_probs = probabilities[:, 0]
    word = pa.array(["x" + part * repeats])
    segmentations = list(enumerate_segmentations(part.encode()))
    (prefix_ids,) = enumerate_segmentations(b" x")
    part_likelihoods = sum(
        probabilities[piece_ids].prod(axis=0) for piece_ids in segmentations
    )
    expected_log_likelihoods = np.log(probabilities[prefix_ids]).sum(
        axis=0
    ) + repeats * np.log(part_likelihoods)
    assert VOCABULARY.log_likelihoods(word, probabilities)[0] == pytest.approx(
        expected_log_likelihoods, rel=1e-12
    )

    expected_counts = np.bincount(prefix_ids, minlength=len(piece_probs)).astype(float)
    for piece_ids in segmentations:
        np.add.at(
            expected_counts,
            piece_ids,
            repeats * piece_probs[piece_ids].prod() / part_likelihoods[0],
        )
    assert VOCABULARY.expected_counts(word, np.ones(1), piece_probs) == pytest.approx(
        expected_counts
    )


def test_identify_languages_handles_edge_cases_and_ties(spark):
    greek = "κα λο μι νε".split()
    train_samples = [
        ("aa", generate_text(1, 50)),
        ("bb", generate_text(1, 50)),
        ("el", generate_text(2, 50, greek)),
        (None, "x"),
        ("zz", "123"),
    ]
    rows = [
        {"doc_id": doc_id, "lang": lang, "text": text}
        for doc_id, (lang, text) in enumerate(train_samples)
    ]
    model = train_languages(create_documents_df(spark, rows), VOCABULARY, steps=1)
    texts = [
        f"{generate_text(3, 100)} {generate_text(4, 30_000, greek).upper()}",
        generate_text(5, 20),
        None,
        "",
        "12 + 3!",
        "\u0301",
    ]

    actual = collect_tuples(
        identify_languages(
            create_documents_df(
                spark, add_duplicate_and_null_id_rows(make_document_rows(texts))
            ),
            model,
        )
    )

    assert model.languages == ("aa", "bb", "el")
    assert actual[:3] == [(0, "el", 1.0), (0, "el", 1.0), (1, "aa", pytest.approx(0.5))]
    assert actual[3:] == [(doc_id, "und", 0.0) for doc_id in range(2, 6)]


def test_predicts_language_of_held_out_documents(spark, small):
    predictions = collect_by_key(queries.language_predictions(spark, small), "doc_id")
    held_out = [row for row in read(small) if predictions[row["doc_id"]].held_out]
    assert math.isclose(len(held_out) / len(predictions), 1 / 4, abs_tol=0.05)
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
