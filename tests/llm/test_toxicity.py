import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import factorization, queries, toxicity
from duebook.llm.factorization import FactorizationMachine, SparseMatrix
from duebook.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    hash_term_features,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read,
    make_document_rows,
    add_duplicate_and_null_id_rows,
    write,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(2, 5)))
    values = rng.random(5)
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * values[i] * values[j]
        for i, j in combinations(range(5), 2)
    )
    expected = [
        1 / (1 + math.exp(-logit))
        for logit in (0.3 + model.weights @ values + interactions, 0.3)
    ]
    assert model.probabilities(
        SparseMatrix(2, 5, np.zeros(5, int), np.arange(5), values)
    ) == pytest.approx(expected)


def test_factors_learn_interaction_that_linear_model_cannot(spark):
    # Synthetic XOR data: each of two terms is toxic when paired with one group and non-toxic with the other.
    rng = random.Random(1)
    filler = generate_text(1, 30).split()
    pairs = [
        (rng.choice(["grub", "muck"]), rng.choice(["elf", "imp"])) for _ in range(800)
    ]
    texts = [" ".join([*pair, *rng.sample(filler, 5)]) for pair in pairs]
    is_toxic = np.array([pair in {("grub", "elf"), ("muck", "imp")} for pair in pairs])
    labels_df = spark.createDataFrame(
        list(enumerate(map(int, is_toxic[:600]))), LABELS_SCHEMA
    )

    def evaluate_accuracy(rank: int) -> float:
        model = train_toxicity(
            create_documents_df(spark, make_document_rows(texts)),
            labels_df,
            ToxicityTrainingConfig(rank=rank),
        )
        return ((model.scores(pa.array(texts[600:])) >= 0.5) == is_toxic[600:]).mean()

    assert evaluate_accuracy(rank=4) >= 0.98
    assert evaluate_accuracy(rank=0) <= 0.8


def test_learns_interaction_when_vocabulary_exceeds_max_terms(spark):
    # The same synthetic XOR data, balanced so each term and group occurs equally often in both classes.
    rng = random.Random(2)
    filler = generate_text(2, 6000).split()
    pairs = [("grub", "elf"), ("grub", "imp"), ("muck", "imp"), ("muck", "elf")] * 600
    texts = [" ".join([*pair, *rng.sample(filler, 10)]) for pair in pairs]
    is_toxic = np.arange(len(pairs)) % 2 == 0
    _, doc_freqs = np.unique(
        hash_term_features(pa.array(texts[:2000])).column, return_counts=True
    )
    assert (doc_freqs > 1).sum() > ToxicityTrainingConfig().max_terms

    labels_df = spark.createDataFrame(
        list(enumerate(map(int, is_toxic[:2000]))), LABELS_SCHEMA
    )
    model = train_toxicity(
        create_documents_df(spark, make_document_rows(texts)), labels_df
    )
    accuracy = ((model.scores(pa.array(texts[2000:])) >= 0.5) == is_toxic[2000:]).mean()
    assert accuracy >= 0.98


def test_training_never_holds_all_features_in_memory(spark, monkeypatch):
    # Synthetic texts with alternating labels.
    texts = [generate_text(seed, 400) for seed in range(1000)]
    corpus_df = create_documents_df(spark, make_document_rows(texts))
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(len(texts))], LABELS_SCHEMA
    )
    feature_bytes = 8 * len(hash_term_features(pa.array(texts)).column)
    monkeypatch.setattr(factorization, "STEPS", 2)
    monkeypatch.setattr(factorization, "ENTRIES_PER_BLOCK", 10_000, raising=False)
    monkeypatch.setattr(toxicity, "SHARED_FEATURES", 1024)
    monkeypatch.setattr(toxicity, "ENTRIES_PER_FETCH", 200_000)

    tracemalloc.start()
    try:
        train_toxicity(corpus_df, labels_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < feature_bytes


def test_generalizes_to_unseen_inflections_of_toxic_stem(spark):
    # "grub" is a placeholder for a toxic stem; each toxic text gives it different suffixes.
    def make_text(seed: int) -> str:
        toxic_terms = [
            f"grub{suffix}" for suffix in generate_text(-seed - 1000, 3).split()
        ]
        return " ".join([generate_text(seed, 60), *toxic_terms * (seed % 4 == 0)])

    labels_df = spark.createDataFrame(
        [(seed, int(seed % 4 == 0)) for seed in range(120)], LABELS_SCHEMA
    )
    model = train_toxicity(
        create_documents_df(
            spark, make_document_rows([make_text(seed) for seed in range(120)])
        ),
        labels_df,
    )
    unseen_texts = [
        f"{generate_text(500, 60)} grubzy grubhood grubyx",
        generate_text(501, 60),
    ]
    assert (model.scores(pa.array(unseen_texts)) >= 0.5).tolist() == [True, False]


def test_scores_edge_cases_and_long_texts_without_truncation(spark):
    # "grub" is a placeholder for a toxic term.
    train_texts = [
        generate_text(seed, 40) + " grub" * 3 * (seed % 4 == 0) for seed in range(120)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(120)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (120, 0),
        (999, 1),
    ]
    corpus_df = create_documents_df(
        spark, add_duplicate_and_null_id_rows(make_document_rows([*train_texts, None]))
    )
    model = train_toxicity(
        corpus_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ToxicityTrainingConfig(max_labelled=100),
    )

    long_text = generate_text(500, 30_000)
    corpus_df = create_documents_df(
        spark,
        add_duplicate_and_null_id_rows(
            make_document_rows(
                [f"{long_text} grub", long_text + " GRUB!" * 600, *EDGE_CASE_TEXTS]
            )
        ),
    )
    assert all(
        0 < score < 1
        for score, in collect_tuples(score_toxicity(corpus_df, model), "score")
    )
    filtered_df = drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert collect_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in [0, 0, *range(2, 2 + len(EDGE_CASE_TEXTS))]
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    predictions = collect_by_key(queries.toxicity_scores(spark, medium), "doc_id")
    labels = read(medium, "labels")
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]].predicted)
        for row in labels
        if predictions[row["doc_id"]].held_out
    ]
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)

    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if predictions[row["doc_id"]].held_out
            else row
        )
        for row in labels
    ]
    assert (
        collect_by_key(
            queries.toxicity_scores(
                spark, write(tmp_path, read(medium), flipped_labels)
            ),
            "doc_id",
        )
        == predictions
    )
