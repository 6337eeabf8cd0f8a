import inspect
from collections import Counter

import pytest

import corpus_pipeline
from duebook.llm import queries
from duebook.sources import materialize
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_id_rows,
    write,
)

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    # "grub" is a placeholder for a toxic term.
    footer = generate_text(900, 60)
    benchmark_item = generate_text(901, 12)
    long_text = generate_text(902, 5000)
    texts = {
        seed: generate_text(seed, 60) + " grub" * 4 * (seed % 5 == 4)
        for seed in range(100)
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 60)}\n{footer}" for doc_id in (100, 101, 102)
    }
    texts |= {
        110: long_text,
        111: f"{long_text} again",
        120: f"{generate_text(120, 30)} {benchmark_item}",
        130: None,
    }
    rows = [
        row | {"source": "ab"[row["doc_id"] % 2]} for row in make_document_rows(texts)
    ]
    labels = [{"doc_id": seed, "toxic": int(seed % 5 == 4)} for seed in range(80)]
    data_dir = write(tmp_path, [], labels, [{"item_id": 1, "text": benchmark_item}])

    docs_df = input_df = create_documents_df(
        spark, add_duplicate_and_null_id_rows(rows)
    )
    changed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        previous_texts, texts = texts, dict(collect_tuples(docs_df, "doc_id", "text"))
        changed_ids[name] = {
            doc_id for doc_id, _ in previous_texts.items() - texts.items()
        }
    assert changed_ids == {
        "toxicity": set(range(4, 100, 5)),
        "line_dedup": {100, 101},
        "near_dedup": {111},
        "decontamination": {120},
    }

    word_counts = Counter()
    for source, text in collect_tuples(
        corpus_pipeline.mix(spark, docs_df.filter("doc_id != 110"), data_dir),
        "source",
        "text",
    ):
        word_counts[source] += len(text.split())
    assert word_counts["a"] / word_counts.total() == pytest.approx(5 / 7, abs=0.02)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write(tmp_path, [])).collect() == []
