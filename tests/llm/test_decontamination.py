import math
import random
from itertools import product

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from duebook.llm import queries
from duebook.llm.decontamination import (
    MARGIN_RATIO,
    LeakSearchConfig,
    find_leaks,
    mark_contaminated,
)
from duebook.llm.tables import BENCHMARK
from duebook.llm.text import TERM
from duebook.llm.window_simhash import (
    fingerprint_windows,
    explode_blocks,
    explode_probe_blocks,
)
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read,
    make_document_rows,
    add_duplicate_and_null_id_rows,
)


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hash_words(words: list[str]) -> list[int]:
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    for i, next_word in enumerate(words[1:]):
        if len(words[i]) <= 4:
            hashes[i] = xxhash.xxh64_intdigest(next_word.encode(), hashes[i])
    return hashes


def simhash_from_hashes(hashes: list[int]) -> int:
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_window_fingerprints_match_reference_simhash(spark):
    texts = [
        generate_text(1, 70).split(),
        ["same"] * 20,
        generate_text(2, 4).split(),
        [],
    ]
    sizes = [1, 3, 7, 17, 35]
    words_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, words array<string>"
    )
    assert collect_tuples(
        fingerprint_windows(words_df, sizes, stride=3),
        "id",
        "start",
        "size",
        "fingerprint",
    ) == [
        (
            doc_id,
            start,
            size,
            simhash_from_hashes(hash_words(words)[start : start + size]),
        )
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 3)
        for size in sizes
        if start + size <= len(words)
    ]


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    rng = random.Random(radius)
    pairs = [
        (
            pair_id,
            15,
            to_signed_int64(bits := rng.getrandbits(64)),
            to_signed_int64(bits ^ sum(1 << bit for bit in flipped_bits)),
        )
        for pair_id, flipped_bits in enumerate(
            rng.sample(range(64), radius) for _ in range(400)
        )
    ]
    pairs_df = spark.createDataFrame(
        pairs, "id int, size int, fingerprint long, edited long"
    )
    probes_df = explode_blocks(pairs_df.withColumn("fingerprint", col("edited")))
    assert (
        probes_df.join(explode_probe_blocks(pairs_df, radius), ["id", "block"])
        .select("id")
        .distinct()
        .count()
        == 400
    )


def test_finds_leaks_at_every_offset_without_false_positives(spark):
    prompt = generate_text(50, 45)
    items = {
        1: generate_text(1, 6),
        2: generate_text(2, 13),
        3: generate_text(3, 40),
        4: None,
        5: "",
        6: "too short",
    }
    items |= {10 + i: f"{prompt} {generate_text(60 + i, 8)}" for i in range(12)}
    long_item = items[3].split()
    exact_copies = {
        100 * item_id
        + offset: f"{generate_text(200 + offset, offset)} {items[item_id]} {generate_text(300 + offset, offset % 3)}"
        for item_id in (1, 2, 3)
        for offset in range(7)
    }
    variants = {
        401: ",\n".join(long_item).upper(),
        402: " ".join([*long_item[:20], "changed", *long_item[21:]]),
        403: " ".join(reversed(long_item)),
        404: " ".join(long_item[:20]) + " " + generate_text(9, 40),
        405: f"{prompt} {generate_text(99, 8)}",
        406: f"{generate_text(7, 30_000)} {items[2]} {items[2]}",
    }
    benchmark_df = spark.createDataFrame(
        [*items.items(), (30, items[2].upper()), (2, items[2])], BENCHMARK.schema
    )
    corpus_df = create_documents_df(
        spark,
        add_duplicate_and_null_id_rows(
            make_document_rows(
                exact_copies | variants | dict(enumerate(EDGE_CASE_TEXTS))
            )
        ),
    )

    actual = collect_tuples(
        find_leaks(corpus_df, benchmark_df, LeakSearchConfig(index_rows=8000))
    )

    assert actual == [
        *((doc_id, doc_id // 100, doc_id % 100, 1.0) for doc_id in exact_copies),
        (401, 3, 0, 1.0),
        (402, 3, 0, pytest.approx(31 / 36)),
        (406, 2, 30_000, 1.0),
    ]


def test_finds_long_items_after_any_single_word_edit(spark):
    items = {length: generate_text(length, length).split() for length in (30, 37, 52)}
    edited = [
        (
            length,
            " ".join(
                [
                    *generate_text(pos, pos % 5).split(),
                    *words[:pos],
                    *replacement,
                    *words[pos + 1 :],
                    "end",
                ]
            ),
        )
        for length, words in items.items()
        for pos in range(length)
        for replacement in ([], ["changed"], ["added", words[pos]])
    ]
    benchmark_df = spark.createDataFrame(
        [(length, " ".join(words)) for length, words in items.items()], BENCHMARK.schema
    )
    leaks_df = find_leaks(
        create_documents_df(spark, make_document_rows([text for _, text in edited])),
        benchmark_df,
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [
        (doc_id, length) for doc_id, (length, _) in enumerate(edited)
    ]


def max_window_overlap(words: list[str], item_words: list[str]) -> float:
    item_ngrams = set(zip(*(item_words[offset:] for offset in range(5))))
    doc_ngrams = list(zip(*(words[offset:] for offset in range(5))))
    window_size = len(item_words) + 2 * math.ceil(len(item_words) * MARGIN_RATIO) - 4
    return max(
        len(item_ngrams.intersection(doc_ngrams[start : start + window_size]))
        for start in range(len(doc_ngrams))
    ) / len(item_ngrams)


def test_leaks_of_edited_items_match_brute_force_search(spark):
    # The benchmark items and their corrupted copies are synthetic.
    items = {
        length: generate_text(length, length).split()
        for length in (*range(15, 30), 60, 150)
    }
    edited = [
        (
            length,
            [
                *generate_text(500, offset).split(),
                *items[length][:pos],
                *replacement,
                *items[length][pos + 1 :],
                "end",
            ],
        )
        for length in range(15, 30)
        for pos in range(length)
        for replacement in ([], ["changed"], ["added", items[length][pos]])
        for offset in range(4)
    ]
    for length, gap in product((29, 60, 150), range(0, 80, 3)):
        words, filler, half = (
            items[length],
            generate_text(600, gap).split(),
            length // 2,
        )
        edited += [
            (length, [*filler, *words[:half], *filler, *words[half:]]),
            (length, [*filler, *words[half:], *words[:half]]),
            (length, [*filler, *words[:half] * 3]),
            (
                length,
                [
                    *filler,
                    *(
                        "changed" if pos % 30 == gap % 30 else word
                        for pos, word in enumerate(words)
                    ),
                ],
            ),
        ]
    overlaps = [
        (doc_id, length, max_window_overlap(words, items[length]))
        for doc_id, (length, words) in enumerate(edited)
    ]
    expected = {
        (doc_id, length): overlap
        for doc_id, length, overlap in overlaps
        if overlap >= 0.8
    }

    benchmark_df = spark.createDataFrame(
        [(length, " ".join(words)) for length, words in items.items()], BENCHMARK.schema
    )
    leaks_df = find_leaks(
        create_documents_df(
            spark, make_document_rows([" ".join(words) for _, words in edited])
        ),
        benchmark_df,
    )
    actual = {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks_df.collect()
    }
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected)


def test_matches_full_item_longer_than_largest_window(spark):
    item = generate_text(1, 400)
    corpus_df = create_documents_df(
        spark,
        make_document_rows([f"{generate_text(2, 9)} {item}", item[: len(item) // 2]]),
    )
    assert collect_tuples(
        find_leaks(corpus_df, spark.createDataFrame([(1, item)], BENCHMARK.schema))
    ) == [(0, 1, 9, 1.0)]


def test_marks_contamination_from_item_with_null_id(spark):
    corpus_df = create_documents_df(
        spark,
        add_duplicate_and_null_id_rows(make_document_rows([generate_text(1, 5), None])),
    )
    marked_df = mark_contaminated(
        corpus_df,
        spark.createDataFrame([(None, generate_text(1, 5))], BENCHMARK.schema),
    )
    assert collect_tuples(marked_df) == [
        (0, True, 1.0, []),
        (0, True, 1.0, []),
        (1, False, 0.0, []),
    ]


def test_query_matches_brute_force_window_search(spark, small):
    def extract_ngrams(text: str) -> list[tuple]:
        words = regex.findall(TERM, text.lower())
        return list(zip(*(words[offset:] for offset in range(5))))

    def contains_item(doc_ngrams: list[tuple], item_ngrams: list[tuple]) -> bool:
        target_ngrams = set(item_ngrams)
        min_matches = math.ceil(0.8 * len(set(item_ngrams)))
        starts = (
            start for start, ngram in enumerate(doc_ngrams) if ngram in target_ngrams
        )
        return any(
            len(
                target_ngrams.intersection(doc_ngrams[start : start + len(item_ngrams)])
            )
            >= min_matches
            for start in starts
        )

    ngrams_by_item = {
        row["item_id"]: extract_ngrams(row["text"]) for row in read(small, "benchmark")
    }
    ngrams_by_doc = {row["doc_id"]: extract_ngrams(row["text"]) for row in read(small)}
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id in ngrams_by_item
                if contains_item(doc_ngrams, ngrams_by_item[item_id])
            ],
        )
        for doc_id, doc_ngrams in ngrams_by_doc.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert collect_tuples(
        queries.benchmark_contamination(spark, small), "doc_id", "item_ids"
    ) == sorted(expected)
