"""Compute roots, depths and subtree totals for hierarchies that may be deep, wide or cyclic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from duebook.functions.money import coalesce_zero, total
from duebook.schemas import TOTAL
from duebook.sources import materialize


def roll_up(nodes: DataFrame) -> DataFrame:
    """Roll up ``(node, parent, amount)`` into ``(node, root, depth, family_size, family_amount)``.

    Every parent must itself be a node; a root has a null parent. The ``family_*`` columns cover a node
    and all its descendants. ``root`` and ``depth`` are null when the ancestor chain reaches a cycle.

    Uses pointer jumping: each iteration doubles the distance covered in both directions, so depth d takes
    about log2(d) iterations over one row per node. The transitive closure is never materialized.
    """
    state = materialize(
        nodes.select(
            "node",
            "amount",
            col("parent").alias("ancestor"),
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("bigint").alias("depth"),
            col("node").alias("smallest"),
            lit(1).cast("bigint").alias("family_size"),
            col("amount").cast(TOTAL).alias("family_amount"),
        )
    )
    prev_reached_count = 0
    while True:
        state = materialize(_pointer_jump(state), replacing=state)
        reached_count, relabelled_count = (
            state.filter("is_reached")
            .agg(count("*"), count_if("is_relabelled"))
            .first()
        )
        # The set of nodes with a descendant at the current jump distance shrinks until only cycles remain.
        if reached_count in (0, prev_reached_count) and not relabelled_count:
            return _resolve_cycles(state)
        prev_reached_count = reached_count


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one iteration. If ``ancestor`` is n edges up, subtree totals cover nodes fewer than n edges down."""
    ancestors = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "root", "depth", "smallest").alias("above"),
    )
    # Nodes in a cycle are counted repeatedly, so their sums may overflow; those are replaced at the end.
    descendant_totals = state.groupBy(col("ancestor").alias("node")).agg(
        count("*").alias("senders"),
        try_sum("family_size").alias("size_below"),
        try_sum("family_amount").alias("amount_below"),
    )
    # Finished nodes have no ancestor, so they bypass the join to avoid skew on the null key.
    active_df = state.join(ancestors, "ancestor")
    finished_df = state.filter(col("ancestor").isNull())
    return (
        active_df.unionByName(finished_df, allowMissingColumns=True)
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "amount",
            col("above.ancestor").alias("ancestor"),
            coalesce("above.root", "root").alias("root"),
            (col("depth") + coalesce_zero("above.depth")).alias("depth"),
            least("smallest", "above.smallest").alias("smallest"),
            try_add("family_size", coalesce_zero("size_below")).alias("family_size"),
            try_add("family_amount", coalesce_zero("amount_below"))
            .try_cast(TOTAL)
            .alias("family_amount"),
            col("senders").isNotNull().alias("is_reached"),
            (col("above.smallest") < col("smallest")).alias("is_relabelled"),
        )
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Assign each node in a cycle its connected component's totals. A cycle is keyed by its smallest node."""
    cycle_nodes = state.filter("is_reached").select(
        "node", col("smallest").alias("loop")
    )
    cycle_totals = (
        state.groupBy(col("ancestor").alias("node"))
        .agg(count("*").alias("size"), total("amount").alias("amount"))
        .join(cycle_nodes, "node")
        .groupBy("loop")
        .agg(F.sum("size").alias("loop_size"), total("amount").alias("loop_amount"))
    )
    has_root = col("ancestor").isNull()
    return state.join(
        cycle_nodes.join(materialize(cycle_totals), "loop"), "node", "left"
    ).select(
        "node",
        when(has_root, col("root")).alias("root"),
        when(has_root, col("depth")).cast("int").alias("depth"),
        coalesce("loop_size", "family_size").alias("family_size"),
        coalesce("loop_amount", "family_amount").alias("family_amount"),
    )
