"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from duebook.functions.draws import deterministic_uniform
from duebook.sources import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected graph with edges ``(a, b)``.

    Each component is labelled with an arbitrary member node.

    In each iteration, every node merges into its neighbour with the lowest random priority. The graph shrinks
    by a constant factor regardless of topology, so the iteration count is logarithmic in the size of the
    largest component. A high-degree node's neighbours are reduced by aggregation, not collected in one task.
    """
    edges, merge_maps = materialize(edges), []
    while True:
        merge_maps.append(materialize(_find_merge_targets(edges, seed=len(merge_maps))))
        edges = materialize(_contract_edges(edges, merge_maps[-1]), replacing=edges)
        if edges.isEmpty():
            break

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        relabelled = merge_map.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node of a zero-indexed, in-memory graph with the smallest node index in its component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    edges_with_priority = edges.select(
        "a",
        "b",
        *(
            deterministic_uniform(endpoint, seed=seed).alias(f"{endpoint}_draw")
            for endpoint in "ab"
        ),
    )
    candidates = edges_with_priority.mapInPandas(
        _find_batch_merge_candidates,
        edges_with_priority.drop("b_draw").toDF("node", "component", "draw").schema,
    )
    return candidates.groupBy("node").agg(
        F.min(struct("draw", "component"))["component"].alias("component")
    )


def _find_batch_merge_candidates(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Map each node to the reachable node with the lowest random priority within each Arrow batch of edges.

    That priority is at least as low as any direct neighbour's in the batch, which avoids a long tail of
    iterations that would each shrink a small graph only slightly.
    """
    for batch in batches:
        endpoints = pd.concat(
            batch[[endpoint, f"{endpoint}_draw"]].set_axis(["node", "draw"], axis=1)
            for endpoint in "ab"
        )
        nodes = endpoints.drop_duplicates("node").sort_values(["draw", "node"])
        src, dst = pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
        labels = label_local_components(src, dst, len(nodes))
        node_ids = nodes["node"].to_numpy()
        priorities = nodes["draw"].to_numpy()
        yield pd.DataFrame(
            {
                "node": node_ids,
                "component": node_ids[labels],
                "draw": priorities[labels],
            }
        )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    relabelled = edges.join(merge_map.toDF("a", "new_a"), "a").join(
        merge_map.toDF("b", "new_b"), "b"
    )
    non_loop_edges = relabelled.where(col("new_a") != col("new_b"))
    return non_loop_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
