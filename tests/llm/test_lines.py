from duebook.llm import queries
from duebook.llm.lines import dedup_lines, drop_common_lines
from duebook.operators import skew
from tests.helpers import assert_same_table, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read,
    make_document_rows,
    run_duckdb_query,
    add_duplicate_and_null_id_rows,
    write,
)

FOOTER = "All rights reserved."


def test_query_matches_duckdb_reference(
    spark, small, tmp_path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    long_text = "\n".join(
        line for seed in range(5000) for line in (generate_text(seed, 5), FOOTER)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"\t{FOOTER.upper()}\r",
        FOOTER,
        *["É" * 20, "é" * 20, "é" * 19] * 2,
        "é" * 20,
    ]
    data_dir = write(
        tmp_path, read(small) + make_document_rows(dict(enumerate(texts, start=1000)))
    )
    assert_same_table(
        queries.line_dedup(spark, data_dir), run_duckdb_query(data_dir, "line_dedup")
    )


def test_keeps_common_line_only_in_last_document(spark):
    rare_line = "only two documents have this line"
    short_line = "nineteen characters"
    texts = [
        f"{rare_line}\n{FOOTER}\n\n{short_line}",
        f" {FOOTER.lower()}",
        f"{FOOTER}\n{short_line}\n{rare_line}\n{FOOTER}",
    ]
    texts += [short_line, None]
    first_row = (0, f"{rare_line}\n\n{short_line}", 4, 1)
    assert collect_tuples(
        dedup_lines(
            create_documents_df(
                spark, add_duplicate_and_null_id_rows(make_document_rows(texts))
            )
        )
    ) == [
        first_row,
        first_row,
        (1, "", 1, 1),
        (2, texts[2], 4, 0),
        (3, short_line, 1, 0),
        (4, "", 1, 0),
    ]


def test_drop_common_lines_preserves_columns(spark):
    rows = make_document_rows(
        [f"{FOOTER}\nown", None, FOOTER, FOOTER]
    ) + make_document_rows(["the same id\nanother text"])
    corpus_df = create_documents_df(spark, rows)
    deduped_df = drop_common_lines(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text", "n_chars", "kept") == [
        (0, "own", 3, "mine"),
        (0, "the same id\nanother text", 24, "mine"),
        (1, None, 0, "mine"),
        (2, "", 0, "mine"),
        (3, FOOTER, 20, "mine"),
    ]
