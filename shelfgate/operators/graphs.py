"""Hierarchy traversal and connected components using pointer doubling.

Each iteration doubles the distance a node's pointer spans, so a chain of n nodes takes about
log2(n) iterations. The state stays at one row per node because ancestors are never enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    try_sum,
    when,
)

from shelfgate.operators.frames import union_all
from shelfgate.operators.joins import join_dimension
from shelfgate.sizes import is_small
from shelfgate.workspace import (
    release_materialized,
    materialize,
    materialize_for_size_stats,
)

_BROADCAST_HOPS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each `node` by following `parent`, which is null or another node.

    Returns node, top (the root) and depth; top and depth are null for nodes in or below a cycle.
    """
    initial_state = parents.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        isnotnull("parent").cast("bigint").alias("depth"),
        isnotnull("parent").alias("climbing"),
    )
    state = materialize_for_size_stats(initial_state)
    prev_active_count = None
    while True:
        state = _advance_state(state, _jump_pointers(state))
        active_count = state.where("climbing").count()
        # Depths are contiguous, so if no node reaches a root in this iteration, none will later.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
    reached_root = ~col("climbing")
    return state.select(
        "node",
        when(reached_root, col("ancestor")).alias("top"),
        when(reached_root, col("depth")).alias("depth"),
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Point each active node at its ancestor's ancestor, taking extra hops if joins are cheap."""
    lookup = state.toDF("ancestor", "further", "further_depth", "still_climbing")
    columns = "node", "further", col("depth") + col("further_depth"), "still_climbing"
    active = state.where("climbing")
    for _ in range(_BROADCAST_HOPS if is_small(state) else 1):
        active = (
            join_dimension(active, lookup, "ancestor")
            .select(*columns)
            .toDF(*state.columns)
        )
    return state.where(~col("climbing")).union(active)


def compute_subtree_totals(parents: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each `node` and all its descendants via `parent`, counting each once.

    After k iterations, a node has summed descendants fewer than 2^k levels down and points to its
    ancestor 2^k levels up. Sums never converge in a cycle, so cycles are resolved at the end.
    """
    state = parents.select(
        "node", col("parent").alias("ancestor"), col("node").alias("lowest"), *measures
    )
    ancestor_count = _get_ancestors(state).count()
    prev_count = None
    distance = 1
    # Once the set of ancestors stops changing, it contains exactly the nodes in cycles.
    while ancestor_count and (
        ancestor_count != prev_count or distance < ancestor_count
    ):
        state = _advance_state(state, _propagate_totals(state, measures))
        ancestor_count, prev_count, distance = (
            _get_ancestors(state).count(),
            ancestor_count,
            2 * distance,
        )
    if not ancestor_count:
        return state.select("node", *measures)
    cycle_totals = _compute_cycle_totals(state, parents, measures)
    non_cycle_nodes = state.join(_get_ancestors(state), "node", "left_anti")
    return non_cycle_nodes.select("node", *measures).unionByName(cycle_totals)


def _filter_active_nodes(state: DataFrame) -> DataFrame:
    return state.where(isnotnull("ancestor"))


def _propagate_totals(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its ancestor, then point the node at that ancestor's ancestor.

    `lowest` is the smallest node on the path so far. Sums in a cycle may overflow, but are unused.
    """
    lookup = state.select("node", "ancestor", "lowest").toDF(
        "via", "ancestor", "lowest"
    )
    pointers = _filter_active_nodes(state).select("node", col("ancestor").alias("via"))
    contributions = _filter_active_nodes(state).select(
        col("ancestor").alias("node"), *measures
    )
    parts = [
        state.drop("ancestor"),
        join_dimension(pointers, lookup, "via").drop("via"),
        contributions,
    ]
    return (
        union_all(parts)
        .groupBy("node")
        .agg(
            F.max("ancestor").alias("ancestor"),
            F.min("lowest").alias("lowest"),
            *(try_sum(name).alias(name) for name in measures),
        )
    )


def _get_ancestors(state: DataFrame) -> DataFrame:
    return _filter_active_nodes(state).select(col("ancestor").alias("node")).distinct()


def _compute_cycle_totals(
    state: DataFrame, parents: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Assign each node in a cycle the total over that cycle and its descendants.

    A cycle is identified by its smallest node.
    """
    cycle_ids = state.select(col("node").alias("ancestor"), col("lowest").alias("loop"))
    labeled = join_dimension(
        _filter_active_nodes(state).select("node", "ancestor"), cycle_ids, "ancestor"
    )
    per_cycle = labeled.join(parents, "node").groupBy("loop")
    totals = per_cycle.agg(*(F.sum(name).alias(name) for name in measures))
    cycle_nodes = labeled.select(col("ancestor").alias("node"), "loop").distinct()
    return join_dimension(cycle_nodes, totals, "loop").drop("loop")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (`node`, `other`) edge list with the smallest node of its component.

    Each node points to its smallest neighbor and each resulting tree is contracted to its root,
    until no edges remain. The number of nodes with edges at least halves every two passes.
    """
    edges = materialize(_canonicalize_edges(edges))
    roots_by_pass = []
    while not (roots_by_pass and edges.isEmpty()):
        neighbors = union_all([edges, edges.select(col("other").alias("node"))])
        roots = find_roots(
            neighbors.groupBy("node").agg(F.min("other").alias("parent"))
        ).drop("depth")
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "node", roots), "other", roots, keys_like=edges
        )
        edges = _advance_state(edges, _canonicalize_edges(contracted))
        roots_by_pass.append(roots)
    components = roots_by_pass.pop()
    for roots in reversed(roots_by_pass):
        components = _replace_with_roots(roots, "top", components)
    return components.toDF("node", "group")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    without_self_loops = edges.where(col("node") != col("other"))
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return without_self_loops.select(*endpoints).distinct()


def _advance_state(state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Materialize the next iteration's state and release the previous one."""
    materialized = materialize(next_state)
    release_materialized(state)
    return materialized


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    joined = join_dimension(df, roots.toDF(column, "_top"), column, "left", keys_like)
    return joined.withColumn(column, coalesce("_top", column)).select(*df.columns)
