"""Find hierarchy roots and connected components in a logarithmic number of joins.

Each iteration is checkpointed to the shared scratch directory. This truncates the lineage, so losing an executor
only requires recomputing the current iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillmart.scratch import ScratchDirectory


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``node`` (unique, non-null) to its root, a node with no existing parent.

    Returns ``node``, ``root``, ``depth`` and ``dangling``, which indicates whether the root references a missing
    parent. The last three are null for nodes that are part of a cycle or lead into one.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the distance
    covered. If any unresolved node has a root, the one closest to that root is resolved in the next iteration, so
    once an iteration makes no progress, all remaining nodes are in a cycle or lead into one.
    """
    scratch = ScratchDirectory(parent_links.sparkSession, "chain-roots")
    # ``dangling`` stays null while ``root`` is still an intermediate ancestor.
    is_unresolved = col("dangling").isNull()
    current, num_unresolved = scratch.keep_counting(
        _link_to_parents(parent_links), is_unresolved
    )
    resolved_dfs, prev_num_unresolved = [], None

    while num_unresolved not in (0, prev_num_unresolved):
        ancestors = reduce(DataFrame.union, resolved_dfs, current).toDF(
            "ancestor", "root", "onward", "dangling"
        )
        updated = (
            current.filter(is_unresolved)
            .selectExpr("node", "root AS ancestor", "depth")
            .join(ancestors, "ancestor")
        )
        updated = updated.selectExpr(
            "node", "root", "depth + onward AS depth", "dangling"
        )
        resolved_dfs.append(current.filter(~is_unresolved))
        prev_num_unresolved = num_unresolved
        current, num_unresolved = scratch.keep_counting(updated, is_unresolved)

    roots = parent_links.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0 AS depth", "false AS dangling"
    )
    last_iteration = current.withColumns(
        {name: when(~is_unresolved, col(name)) for name in ("root", "depth")}
    )
    return reduce(DataFrame.union, [roots, *resolved_dfs, last_iteration])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the undirected edges ``(a, b)``, ignoring self-loops.

    Each component is labelled with an arbitrary one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): each node merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration regardless of its
    topology, and a high-degree node (hub) costs no more than an aggregation.
    """
    scratch = ScratchDirectory(edges.sparkSession, "components")
    is_not_self_loop = col("a") != col("b")
    edges, num_edges = scratch.keep_counting(edges.filter(is_not_self_loop))
    component_maps: list[DataFrame] = []

    while num_edges or not component_maps:
        # Use each seed twice: a hub first takes its lowest-hash neighbour's label, then absorbs its other neighbours.
        component_map = scratch.keep(
            _lowest_neighbours(edges, seed=len(component_maps) // 2)
        )
        component_maps.append(component_map)
        contracted = edges.join(component_map.toDF("a", "new_a"), "a").join(
            component_map.toDF("b", "new_b"), "b"
        )
        contracted = contracted.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        edges, num_edges = scratch.keep_counting(
            contracted.filter(is_not_self_loop).distinct()
        )

    return reduce(_compose_component_maps, reversed(component_maps))


def _link_to_parents(parent_links: DataFrame) -> DataFrame:
    """Point each node with a non-null ``parent`` at that parent, or at itself if the parent is missing."""
    parents = parent_links.selectExpr(
        "node AS parent", "parent IS NULL AS parent_is_root"
    )
    parent_exists = col("parent_is_root").isNotNull()
    children = parent_links.filter("parent IS NOT NULL").join(parents, "parent", "left")
    return children.select(
        "node",
        when(parent_exists, col("parent")).otherwise(col("node")).alias("root"),
        parent_exists.cast("long").alias("depth"),
        when(~parent_exists, True).when(col("parent_is_root"), False).alias("dangling"),
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed = (
        struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("node"))
        for column in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _compose_component_maps(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "onward"), "component", "left")
    return joined.select("node", coalesce("onward", "component").alias("component"))
