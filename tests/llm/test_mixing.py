import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, col, inline, lit, when

from duebook.llm import mixing, queries
from duebook.llm.flow import (
    STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_min_cost_flow,
)
from duebook.llm.mixing import Recipe, mix_sources, plan_mix
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    read,
    make_document_rows,
    add_duplicate_and_null_id_rows,
    write,
)


def test_redistributes_excess_until_targets_are_within_caps():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }
    assert compute_capped_targets(sizes, weights, 9000, 3) == {
        "a": 30,
        "b": 300,
        "c": 2670,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    capacities = {
        pattern: rng.randint(1, 3)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in capacities for source in pattern]

    def score_flow(flows: dict) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), tokens in flows.items():
            outflow[pattern] += tokens
            inflow[source] += tokens
        if inflow - Counter(quotas) or any(
            outflow[pattern] > 2 * capacities[pattern] for pattern in outflow
        ):
            return -1, 0
        marginal_costs = (
            -(-unit * STEPS_PER_EPOCH // capacities[pattern_key])
            for pattern_key in outflow
            for unit in range(1, outflow[pattern_key] + 1)
        )
        return outflow.total(), -sum(marginal_costs)

    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flow(solve_min_cost_flow(capacities, quotas, 2)) == max(
        score_flow(dict(zip(arcs, flow))) for flow in candidate_flows
    )


def test_assigns_shared_documents_to_avoid_repeats(spark):
    source_tags = when(col("doc_id") < 100, lit(["web", "books", "web"])).when(
        col("doc_id") < 200, lit(["web"])
    )
    corpus_df = create_documents_df(spark, make_document_rows([None] * 210))
    plan_df = plan_mix(
        corpus_df,
        Recipe({"web": 1, "books": 1}, budget=2000),
        sources=source_tags,
        size=lit(10),
    )
    assert collect_tuples(plan_df.select("doc_id", inline("picks"))) == [
        (doc_id, 0, "books" if doc_id < 100 else "web") for doc_id in range(200)
    ]


def test_query_meets_each_target_within_one_document(spark, small, tmp_path):
    rows = [
        row | {"source": "hot"} if row["doc_id"] % 3 == 0 else row
        for row in read(small)
    ]
    rows += make_document_rows({900: generate_text(1, 40), 901: None, 902: " "}) + [
        {"doc_id": 903, "source": "Empty"}
    ]
    data_dir = write(tmp_path, rows)
    plan = collect_by_key(queries.source_mix(spark, data_dir), "doc_id")

    sizes = Counter()
    for row in rows:
        assert plan[row["doc_id"]]["size"] == len(
            (row.get("text") or "").encode().split()
        )
        sizes[row.get("source")] += plan[row["doc_id"]]["size"]
    weights = dict(zip([*sorted(filter(None, sizes)), None], [5, 2, 1] * len(sizes)))
    for source, target in compute_capped_targets(
        sizes, weights, sizes.total(), 3
    ).items():
        source_rows = [row for row in plan.values() if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        repeats = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert repeats <= {0, 1, 2, 3} and max(repeats) - min(repeats) <= 1
    assert plan[900].taken == 120
    assert (
        collect_by_key(queries.source_mix(spark, write(tmp_path, rows[::-1])), "doc_id")
        == plan
    )


def test_mix_deduplicates_input_and_upsamples_full_rows(spark):
    corpus_df = create_documents_df(
        spark, add_duplicate_and_null_id_rows(make_document_rows(["a b", "c d", None]))
    ).withColumn("epoch", lit("mine"))
    mixed_df = mix_sources(corpus_df, Recipe({None: 1}, budget=100, max_epochs=2))
    assert collect_tuples(mixed_df, "doc_id", "epoch", "size") == [
        (0, 0, "mine"),
        (0, 1, "mine"),
        (1, 0, "mine"),
        (1, 1, "mine"),
    ]


def test_raises_on_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_PATTERNS", 2)
    with pytest.raises(ValueError, match="combinations of sources"):
        plan_mix(
            create_documents_df(spark, make_document_rows(["a", "b", "c"])),
            Recipe({}),
            sources=array("text"),
        )
