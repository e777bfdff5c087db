"""Graph algorithms implemented as joins and aggregations.

Each takes a number of iterations logarithmic in the graph's size or depth, never collects a node's
adjacency list, and materializes every iteration to the shared scratch directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.joins import skew_join, with_group_aggregates
from hourloom.scratch import materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    labels = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_label")
    )
    return (
        skew_join(df, labels, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with the smallest id in its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    every node merges into the neighbour, itself included, with the smallest hash. Each iteration uses a new
    hash and removes a constant fraction of the nodes, so even long chains converge quickly. The first two
    iterations rank by node id instead, which immediately collapses stars centred on small ids.
    """
    active_edges = _deduplicate_edges(edges)
    levels: list[DataFrame] = []
    while not levels or not active_edges.isEmpty():
        pairs = F.stack(F.lit(4), "a", "a", "a", "b", "b", "a", "b", "b").alias(
            "node", "candidate"
        )
        rank = (
            F.col("candidate")
            if len(levels) < 2
            else F.xxhash64(F.lit(len(levels)), "candidate")
        )
        leaders = materialize(
            active_edges.select(pairs)
            .groupBy("node")
            .agg(F.min_by("candidate", rank).alias("leader"))
        )
        active_edges = _deduplicate_edges(
            _relabel(_relabel(active_edges, "a", leaders), "b", leaders)
        )
        levels.append(leaders)
    # Compose the leader mappings from the last (smallest) level back to the first.
    labels = reduce(lambda acc, level: _relabel(level, "leader", acc), reversed(levels))
    return with_group_aggregates(labels, ["leader"], component=F.min("node")).drop(
        "leader"
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve `pointers` (`node`, `target`; one per node) to each node's terminal id (`end`) and distance (`hops`).

    Both are null for nodes in or leading into a cycle. Pointer jumping doubles the distance per iteration. A chain
    has nodes at every distance from its end, so if an iteration resolves no paths, only cyclic ones remain.
    """
    is_unresolved = F.col("is_open")
    non_terminals = pointers.select(
        F.col("node").alias("target"), F.lit(True).alias("is_open")
    )
    paths = skew_join(pointers, non_terminals, ["target"]).fillna({"is_open": False})
    paths = materialize(paths.withColumn("hops", F.lit(1).cast("long")))
    prev_n_unresolved = None
    n_unresolved = paths.filter(is_unresolved).count()
    while n_unresolved and n_unresolved != prev_n_unresolved:
        successors = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "is_open", "hops").alias("ahead"),
        )
        extended = skew_join(
            paths.filter(is_unresolved), successors, ["target"], "inner"
        ).select(
            "node",
            "ahead.target",
            "ahead.is_open",
            (F.col("hops") + F.col("ahead.hops")).alias("hops"),
        )
        paths = materialize(paths.filter(~is_unresolved).unionByName(extended))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter(is_unresolved).count()
    return paths.select(
        "node",
        F.when(~is_unresolved, F.col("target")).alias("end"),
        F.when(~is_unresolved, F.col("hops")).alias("hops"),
    )


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("nodes").alias("nodes"), F.sum("weight").alias("weight")
    )


def _pointer_jump(active: DataFrame) -> DataFrame:
    """Run one `subtree_totals` iteration: add each node's sums to its `ancestor`, then jump to that node's ancestor."""
    ancestors = active.select(
        F.col("node").alias("ancestor"), F.struct("ancestor", "lowest").alias("above")
    )
    advanced = skew_join(active, ancestors, ["ancestor"]).select(
        "node",
        "nodes",
        "weight",
        "above.ancestor",
        F.least("lowest", "above.lowest").alias("lowest"),
        (F.col("above.lowest") < F.col("lowest")).alias("lowered"),
    )
    messages = active.select(
        F.col("ancestor").alias("node"), "nodes", "weight", F.lit(True).alias("reached")
    )
    # Sums accumulate repeatedly around a cycle and may overflow; those values are discarded.
    return (
        advanced.unionByName(messages, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[F.try_sum(name).alias(name) for name in ("nodes", "weight")],
            *[
                F.max(name).alias(name)
                for name in ("ancestor", "lowest", "lowered", "reached")
            ],
        )
    )


def subtree_totals(forest: DataFrame) -> DataFrame:
    """Compute the count (`nodes`) and total `weight` of each `node` and all its descendants.

    `forest` has `node`, `parent` (null or an existing node) and `weight`; parent links may form cycles. After
    k iterations of pointer jumping, a node holds the sums of all nodes fewer than 2^k levels below it and points
    2^k levels up, so the transitive closure is never built. Nodes that still have an ancestor when the set of
    reached nodes stops shrinking are in or lead into a cycle. The reached nodes form the cycle, identified by its
    smallest node id, and each of them gets the total of the cycle and all nodes leading into it.
    """
    nodes = materialize(forest.withColumn("nodes", F.lit(1).cast("long")))
    state = nodes.select(
        "node",
        "nodes",
        "weight",
        F.col("parent").alias("ancestor"),
        F.col("node").alias("lowest"),
    )
    is_active = F.col("ancestor").isNotNull()
    finished: list[DataFrame] = []
    prev_n_reached = None
    while True:
        finished.append(state.filter(~is_active))
        state = materialize(_pointer_jump(state.filter(is_active)))
        n_active, n_reached, n_updated = state.agg(
            F.count("ancestor"), F.count("reached"), F.count_if("lowered")
        ).first()
        if not n_active or (n_reached == prev_n_reached and not n_updated):
            break
        prev_n_reached = n_reached
    finished.append(state.filter(~is_active | F.isnull("reached")))
    partial_sums = reduce(
        DataFrame.union, [df.select("node", "nodes", "weight") for df in finished]
    )
    tree_totals = _sum_by_key(partial_sums, "node")

    cycles = state.filter(is_active & F.col("reached")).select("node", "lowest")
    descendants = skew_join(
        state.select("node", "ancestor"),
        cycles.toDF("ancestor", "lowest"),
        ["ancestor"],
        "inner",
    )
    cycle_totals = skew_join(
        cycles, _sum_by_key(descendants.join(nodes, "node"), "lowest"), ["lowest"]
    )
    return tree_totals.unionByName(cycle_totals.drop("lowest"))
