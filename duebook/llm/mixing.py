"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by pattern, the set of sources they belong to. A min-cost flow allocates each pattern's
tokens to the source quotas while minimising repetition. Each pattern's documents are then put in seeded random
order, and each source is assigned the next token interval, wrapping around into another epoch if needed.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
)

from duebook.functions.draws import SEED, deterministic_uniform
from duebook.llm.flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from duebook.llm.tables import drop_null_ids
from duebook.llm.text import word_count
from duebook.operators.running import running_in_slices
from duebook.operators.skew import broadcast_if_small
from duebook.sources import materialize

# Capped because the flow is solved on the driver and its result is broadcast.
MOST_PATTERNS = 100_000

_INTERVAL_TYPE = pa.struct([("source", pa.string()), ("end", pa.int64())])
_QUOTA_TYPE = pa.struct(
    [("source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64())]
)
_ROUTES_SCHEMA = pa.schema(
    [
        ("pattern", pa.list_(pa.string())),
        ("ring", pa.int64()),
        ("stretches", pa.list_(_INTERVAL_TYPE)),
        ("quotas", pa.list_(_QUOTA_TYPE)),
    ]
)


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps each source to its share, or is a function that builds that mapping from the observed sources,
    passed in code point order with null last. Sources without a weight are excluded. ``budget`` is the number of
    tokens in the mix and defaults to the corpus size. No document is sampled more than ``max_epochs`` times.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    budget: int | None = None
    max_epochs: int = 3
    seed: int = SEED


def cyclic_weights(
    *weights: float,
) -> Callable[[Sequence[Source]], dict[Source, float]]:
    """Return a function that assigns the weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    documents: DataFrame,
    recipe: Recipe,
    sources: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return each document's ``size``, ``picks`` (epoch and source of each sample) and total tokens ``taken``.

    ``quotas`` holds the size and target of each of its sources. ``sources`` is an array of names, defaulting to just
    the ``source`` column. ``size`` is a token count, defaulting to the word count of the text.

    Documents are sampled whole, so a source misses its target by at most one document per pattern, unless sources
    overlap so much that their targets cannot all be met. Null is treated as a regular source. Documents without
    sources or tokens are never sampled. Duplicate rows are counted and returned once. Raises ``ValueError`` if there
    are more than ``MOST_PATTERNS`` combinations of sources.
    """
    source_names = array("source") if sources is None else coalesce(sources, array())
    pattern = array_sort(array_distinct(source_names.cast("array<string>")))
    n_tokens = greatest(
        word_count("text") if size is None else size.cast("long"), lit(0)
    )
    sizes_df = drop_null_ids(documents).select(
        "doc_id", pattern.alias("pattern"), n_tokens.alias("size")
    )
    sizes_df = materialize(
        sizes_df.distinct().withColumn(
            "draw", deterministic_uniform("doc_id", seed=recipe.seed)
        )
    )

    routes_df = documents.sparkSession.createDataFrame(
        _build_routes(_collect_capacities(sizes_df), recipe)
    )
    offsets_df = running_in_slices(
        sizes_df, ["pattern"], ["draw", "doc_id", "size"], sums={"reached": col("size")}
    )
    plan_df = offsets_df.join(broadcast(routes_df), "pattern").withColumn(
        "picks", _assign_picks(recipe.max_epochs)
    )
    return plan_df.select(
        "doc_id",
        "size",
        (col("size") * F.size("picks")).alias("taken"),
        "picks",
        "quotas",
    )


def mix_sources(
    documents: DataFrame,
    recipe: Recipe,
    sources: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`, emitting one row each time a document is sampled.

    The columns ``epoch`` (zero-based) and ``taken_for`` (the assigned source) are added, or replaced if they exist.
    """
    plan_df = plan_mix(documents, recipe, sources, size)
    samples_df = materialize(
        plan_df.select("doc_id", inline("picks")).withColumnRenamed(
            "source", "taken_for"
        )
    )
    docs_df = documents.drop("epoch", "taken_for")
    # Deduplication shuffles every text and is usually unnecessary, so check for duplicate ids first.
    if not docs_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        docs_df = docs_df.dropDuplicates(["doc_id"])
    return docs_df.join(
        broadcast_if_small(samples_df, coalesce(octet_length("taken_for"), lit(0))),
        "doc_id",
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_capacities(sizes_df: DataFrame) -> dict[Pattern, int]:
    pattern_totals = (
        sizes_df.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .take(MOST_PATTERNS + 1)
    )
    if len(pattern_totals) > MOST_PATTERNS:
        raise ValueError(
            f"documents belong to more than {MOST_PATTERNS} combinations of sources; merge some"
        )
    return {tuple(pattern): n_tokens for pattern, n_tokens in pattern_totals}


def _build_routes(capacities: Mapping[Pattern, int], recipe: Recipe) -> pa.Table:
    """Return each pattern's tokens per epoch (``ring``), source interval end offsets (``stretches``) and quotas."""
    sizes = Counter()
    for pattern, n_tokens in capacities.items():
        sizes.update(dict.fromkeys(pattern, n_tokens))
    weights = (
        recipe.weights(sorted(sizes, key=_nulls_last_key))
        if callable(recipe.weights)
        else recipe.weights
    )
    budget = sum(capacities.values()) if recipe.budget is None else recipe.budget
    targets = compute_capped_targets(sizes, weights, budget, recipe.max_epochs)
    flows = solve_min_cost_flow(
        capacities,
        {name: round(target) for name, target in targets.items()},
        recipe.max_epochs,
    )
    routes = [
        {
            "pattern": pattern,
            "ring": n_tokens,
            "stretches": list(
                zip(
                    pattern,
                    accumulate(flows.get((pattern, name), 0) for name in pattern),
                )
            ),
            "quotas": [(name, sizes[name], targets[name]) for name in pattern],
        }
        for pattern, n_tokens in capacities.items()
    ]
    return pa.Table.from_pylist(routes, _ROUTES_SCHEMA)


def _assign_picks(max_epochs: int) -> Column:
    """For each epoch, assign a document to the source whose token interval contains its midpoint, if any."""

    def assign_source(epoch: Column) -> Column:
        midpoint = epoch * col("ring") + col("reached") - col("size") / 2
        candidates = F.filter(
            "stretches",
            lambda interval: (interval["end"] > midpoint) & (col("size") > 0),
        )
        first = F.slice(candidates, 1, 1)
        return transform(
            first,
            lambda interval: struct(
                epoch.alias("epoch"), interval["source"].alias("source")
            ),
        )

    return flatten(transform(sequence(lit(0), lit(max_epochs - 1)), assign_source))
