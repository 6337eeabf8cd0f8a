import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from duebook.llm import near_duplicates, queries
from duebook.llm.near_duplicates import (
    drop_near_duplicates,
    simhash,
    find_spanning_edges,
)
from duebook.operators import skew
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

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a B c D e", "la " * 70_000], ids=len
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) & UINT64_MASK == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "cell_size", "direct"),
    [(1, 512, 10**6), (4, 512, 10**6), (4, 512, 0), (4, 6, 10**6), (7, 32, 100)],
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, monkeypatch, distance, cell_size, direct
):
    monkeypatch.setattr(near_duplicates, "MOST_DIRECT_COMPARISONS", direct)
    rng, fingerprints = random.Random(distance), {0, UINT64_MASK}
    for _ in range(120):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            fingerprints.add(fingerprint)
    # A third of the fingerprints share their lower 32 bits, which skews the signature buckets.
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(32, 64), 4)) | 12345
        for _ in range(240)
    }
    rows = [
        (int.from_bytes(fingerprint.to_bytes(8), signed=True),)
        for fingerprint in fingerprints
    ]

    edges = find_spanning_edges(
        spark.createDataFrame(rows, "fingerprint long"), distance, cell_size
    ).collect()

    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= distance
    ]
    unsigned_edges = [
        (left & UINT64_MASK, right & UINT64_MASK) for left, right in edges
    ]
    assert reference_connected_components(
        fingerprints, unsigned_edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    rows = [(1 << i | 1 << j,) for i, j in combinations(range(50), 2)]
    assert find_spanning_edges(
        spark.createDataFrame(rows, "fingerprint long")
    ).count() < 20 * len(rows)


def test_query_matches_all_pairs_comparison(
    spark, small, tmp_path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    rows = read(small) + make_document_rows(dict(enumerate(EDGE_CASE_TEXTS, start=-20)))
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, similar_pairs)
    assert any(
        fingerprints[left] != fingerprints[right] for left, right in similar_pairs
    )
    assert collect_tuples(
        queries.near_duplicate_groups(spark, write(tmp_path, rows))
    ) == sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = add_duplicate_and_null_id_rows(
        make_document_rows(
            {
                1: text,
                2: text.upper(),
                3: f"{text} more",
                4: generate_text(2, 50),
                5: None,
                6: " ",
            }
        )
    )
    corpus_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert collect_tuples(deduped_df, "doc_id", "fingerprint") == [
        (1, "mine"),
        (4, "mine"),
        (5, "mine"),
    ]
