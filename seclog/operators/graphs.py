"""Algorithms for an undirected graph, represented as ``(a, b)`` edges between node IDs.

Both algorithms run to completion with no iteration limit. Each iteration is materialized to shared
storage, which truncates lineage and tolerates executor loss. Neighbours are aggregated, never
collected or paired, so a node with millions of edges needs no special handling.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from seclog.operators.joins import lookup_join
from seclog.sources.folders import materialize

_PRUNE_INTERVAL_LEVELS = 8
# Finding unreachable components costs about as much as all iterations up to this pruning round.
_UNREACHABLE_PRUNE_ROUND = 3


def _build_adjacency(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "a", "b", "b", "a")
    return edges.select(both_directions.alias("node", "neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``; a component's ID is one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node takes the ID with
    the smallest hash in its neighbourhood, and nodes with the same ID are merged. The graph shrinks
    by a constant factor per iteration, so even a long chain needs few iterations.
    """
    edges = materialize(edges)
    mappings = []
    for iteration in count():
        # Use each hash seed twice, so a hub that just took a low-hash ID then merges with its spokes.
        candidates = [
            struct(
                xxhash64(lit(iteration // 2), endpoint).alias("hash"),
                col(endpoint).alias("name"),
            )
            for endpoint in ("node", "neighbour")
        ]
        min_hash_node = F.min(least(*candidates))["name"].alias("component")
        mapping = materialize(
            _build_adjacency(edges).groupBy("node").agg(min_hash_node)
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = lookup_join(edges, mapping.toDF(endpoint, "new"), [endpoint]).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("new", endpoint)
        remaining = edges.where(col("a") != col("b"))
        normalized = remaining.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(normalized.distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), ["component"]
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, seed, hops)`` for every node reachable from a ``node`` in ``seeds``.

    Runs a multi-source breadth-first search, breaking distance ties by the smallest seed. A node's
    neighbours are at most one level back, so each iteration checks only the last two levels.

    A few iterations cover most of a graph, and the rest traverse long chains. Edges to visited
    nodes are therefore pruned periodically, and a long search also prunes unreachable edges, so
    later iterations scan only those chains.
    """
    adjacency = _build_adjacency(materialize(edges))
    seed_level = materialize(
        seeds.select("node", col("node").alias("seed"), lit(0).alias("hops"))
    )
    compacted, levels = [], [seed_level]
    while not levels[-1].isEmpty():
        frontier = levels[-1]
        if len(levels) == _PRUNE_INTERVAL_LEVELS:
            compacted.append(materialize(reduce(DataFrame.union, levels[:-1])))
            levels = [frontier]
            visited = (
                compacted[-1].union(frontier).select(col("node").alias("neighbour"))
            )
            adjacency = materialize(
                lookup_join(adjacency, visited, ["neighbour"], "left_anti")
            )
            if len(compacted) == _UNREACHABLE_PRUNE_ROUND:
                adjacency = materialize(_filter_reachable_edges(frontier, adjacency))
        candidates = lookup_join(adjacency, frontier, ["node"], "inner")
        nearest = candidates.groupBy(col("neighbour").alias("node")).agg(
            F.min("seed").alias("seed"), (F.min("hops") + 1).alias("hops")
        )
        recently_visited = reduce(DataFrame.union, levels[-2:])
        levels.append(materialize(nearest.join(recently_visited, "node", "left_anti")))
    return reduce(DataFrame.union, compacted + levels)


def _filter_reachable_edges(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    components = materialize(connected_components(adjacency.toDF("a", "b")))
    frontier_components = (
        components.join(frontier, "node").select("component").distinct()
    )
    reachable = lookup_join(components, frontier_components, ["component"], "left_semi")
    return lookup_join(adjacency, reachable, ["node"], "left_semi")
