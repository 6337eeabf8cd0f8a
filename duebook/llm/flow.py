"""Allocate tokens from groups of documents to the sources of a data mix.

Inputs are totals per source and per combination of sources, so the problem size depends on the mix recipe
rather than on the corpus.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of times a group's marginal token cost increases per epoch.
STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split the budget by weight, capping each source at ``max_epochs`` times its size and redistributing any excess."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [name for name in sizes if weights.get(name, 0) > 0]
    active_sources.sort(key=lambda name: sizes[name] / weights[name])
    remaining_weight = sum(weights[name] for name in active_sources)
    for i, name in enumerate(active_sources):
        if budget * weights[name] <= max_epochs * sizes[name] * remaining_weight:
            return targets | {
                other: budget * weights[other] / remaining_weight
                for other in active_sources[i:]
            }
        targets[name] = float(max_epochs * sizes[name])
        budget -= targets[name]
        remaining_weight -= weights[name]
    return targets


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[tuple[Pattern, Source], int]:
    """Fill the quotas as far as possible while minimising the cost of repetition.

    Tokens flow from a pattern to any source in it. Each pattern is supplied through parallel arcs of increasing
    cost, one per step of an epoch, which makes the cost convex. All other arcs have zero cost, so successive shortest
    paths reduces to saturating the arcs at each cost level in turn, rerouting earlier flow where needed.
    """
    flows: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    demand = Counter(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, tokens in capacities.items():
            supply = (
                tokens * (step + 1) // STEPS_PER_EPOCH
                - tokens * step // STEPS_PER_EPOCH
            )
            while supply and (path := _find_augmenting_path(pattern, flows, demand)):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                amount = min(
                    supply,
                    demand[path[-1][1]],
                    *(flows[source][supplier] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    flows[source][supplier] += amount
                for supplier, source in reverse_arcs:
                    flows[source][supplier] -= amount
                demand[path[-1][1]] -= amount
                supply -= amount
    return {
        (supplier, source): tokens
        for source, inflows in flows.items()
        for supplier, tokens in inflows.items()
        if tokens
    }


def _find_augmenting_path(
    start: Pattern, flows: Mapping[Source, Counter[Pattern]], demand: Counter[Source]
) -> list[tuple[Pattern, Source]]:
    """Find the shortest path to a source with unmet demand, using breadth-first search.

    Each arc into a saturated source displaces flow from the next pattern on the path.
    """
    visited_sources = set()
    visited_patterns = {start}
    queue = deque([(start, [])])
    while queue:
        pattern, prefix = queue.popleft()
        for source in pattern:
            if source in visited_sources:
                continue
            visited_sources.add(source)
            path = [*prefix, (pattern, source)]
            if demand[source] > 0:
                return path
            next_patterns = [
                supplier
                for supplier, tokens in flows[source].items()
                if tokens and supplier not in visited_patterns
            ]
            visited_patterns.update(next_patterns)
            queue.extend((supplier, path) for supplier in next_patterns)
    return []
