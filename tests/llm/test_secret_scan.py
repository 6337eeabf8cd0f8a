# All credentials in this file are synthetic test data.
import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duebook.llm import queries
from duebook.llm.secret_scan import (
    ASSIGNMENT,
    PATTERN_KINDS,
    STATES,
    generate_training_samples,
    find_secrets,
    train_randomness_model,
)
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read,
    make_document_rows,
    add_duplicate_and_null_id_rows,
    write,
)

FRAGMENTS = [
    "TOKEN",
    "Api_key",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "0f" * 6,
    "AKIA",
    "Z7" * 4,
    "é\U0001f600",
    "\n",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_training_samples(
            create_documents_df(
                spark,
                make_document_rows([generate_text(seed, 300) for seed in range(60)]),
            )
        )
    )


def reference_secret_spans(text: str) -> list[str]:
    rules = [(ASSIGNMENT, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        f"{PATTERN_KINDS[kind_index]}:{start}:{end}"
        for start, kind_index, end in sorted(spans)
    ]


def test_query_matches_regex_reference(spark, small, tmp_path):
    rng = random.Random(1)
    fuzzed_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    edge_cases = [
        "token=token: abcdefg",
        "to\u212aen=abcdefg",
        "secret=abcdef é " * 5000,
        "ab" * 100_000,
    ]
    rows = read(small) + make_document_rows(
        dict(enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts, *edge_cases], start=1000))
    )
    expected = []
    for row in rows:
        spans = reference_secret_spans(row["text"] or "")
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
            )
        )
    assert collect_tuples(
        queries.secret_spans(spark, write(tmp_path, rows)).drop("spans")
    ) == sorted(expected)


def test_log_likelihood_ratio_matches_smoothed_markov_chains(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    fitted_model = train_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    random_likelihood = (2.5 / (2 + STATES / 2)) ** 2
    identifier_likelihood = 1.5 * 0.5 / (1 + STATES / 2) ** 2
    actual = (
        spark.range(1).select(fitted_model.log_likelihood_ratio(lit("ab"))).first()[0]
    )
    assert actual == pytest.approx(
        math.log(random_likelihood / identifier_likelihood), abs=1e-3
    )


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 48))
        )
        for _ in range(200)
    ]
    phrases = [generate_text(seed, 6) for seed in range(1000, 1100)]
    identifiers = [
        name
        for phrase in phrases
        for name in (phrase.replace(" ", "_") + "_2", phrase.title().replace(" ", ""))
    ]
    spans_df = find_secrets(
        create_documents_df(
            spark, make_document_rows([f"see {token}." for token in keys + identifiers])
        ),
        model,
    )
    flagged_ids = [
        doc_id
        for doc_id, in spans_df.filter(F.size("spans") > 0).select("doc_id").collect()
    ]
    assert sum(doc_id < 200 for doc_id in flagged_ids) >= 196
    assert sum(doc_id >= 200 for doc_id in flagged_ids) <= 2


def test_distinguishes_short_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    lengths = [*range(12, 20)] * 25
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for length in lengths
    ]
    phrases = [
        (generate_text(seed, 6), length)
        for seed, length in enumerate(lengths, start=2000)
    ]
    identifiers = [
        name[:size]
        for phrase, size in phrases
        for name in (phrase.replace(" ", "_"), phrase.title().replace(" ", ""))
    ]
    corpus_df = create_documents_df(
        spark, make_document_rows([f"see {token}." for token in keys + identifiers])
    )

    def get_flagged_ids(**options) -> set[int]:
        return {
            row.doc_id
            for row in find_secrets(corpus_df, model, **options).collect()
            if row.text == "see <SECRET>."
        }

    flagged_ids = get_flagged_ids()
    assert sum(doc_id < 200 for doc_id in flagged_ids) >= 190
    assert sum(doc_id >= 200 for doc_id in flagged_ids) <= 2
    assert get_flagged_ids(shortest_token=16) == {
        doc_id for doc_id in flagged_ids if len((keys + identifiers)[doc_id]) >= 16
    }


def test_masks_overlapping_spans_once(spark, model):
    text = f"\U0001f600 token = '{'3fa9' * 8}'\ufeff and AKIA{'Q7' * 8}\ufeff!"
    result_df = find_secrets(
        create_documents_df(
            spark,
            add_duplicate_and_null_id_rows(
                make_document_rows([text, "1c" * 12, None, "plain"])
            ),
        ),
        model,
    )
    masked_row = (0, "\U0001f600 <SECRET>'\ufeff and <SECRET>\ufeff!")
    assert collect_tuples(result_df, "doc_id", "text") == [
        masked_row,
        masked_row,
        (1, "<SECRET>"),
        (2, ""),
        (3, "plain"),
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small, model, capsys):
    find_secrets(spark.read.parquet(f"{small}/documents.parquet"), model).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
