"""Shortest-path distances from a set of source users over shared IP addresses.

Breadth-first search (BFS) costs one Spark pass per hop, which works for the shallow bulk of the graph but
not for long chains. The subgraph still unvisited after a few hops is therefore contracted first: nodes with
at most two neighbours are replaced by shortcut edges, shrinking chains and trees by a constant factor per pass.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph import PartitionedEdges
from tallyline.operators.skew import salted_join
from tallyline.workspace import Scratch


def compute_hop_distances(
    user_ip_edges: DataFrame, sources: DataFrame, scratch: Scratch, plain_hops: int = 24
) -> DataFrame:
    """Return each reachable user's minimum ``hops`` and ``nearest_source``, breaking ties by the smallest source ID."""
    levels = _breadth_first_search(user_ip_edges, sources, scratch, plain_hops)
    levels_with_hops = [
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    ]
    visited = reduce(DataFrame.union, levels_with_hops).select(
        "user_id", "hops", "nearest_source"
    )
    if levels[-1].isEmpty():
        return visited

    user_node = F.concat(F.lit("u"), "user_id")
    ip_node = F.concat(F.lit("i"), "ip")
    edges_with_hops = salted_join(
        user_ip_edges,
        visited.filter(F.col("hops") < plain_hops),
        ["user_id"],
        ["ip"],
        "left",
    )
    edges = (
        edges_with_hops.filter(F.col("hops").isNull())
        .select(ip_node, user_node, F.lit(1))
        .toDF("a", "b", "length")
    )
    frontier = levels[-1].select(
        user_node.alias("node"), F.lit(0).alias("distance"), "nearest_source"
    )
    paths = _find_shortest_paths(scratch.keep(edges), frontier, scratch)
    remaining_users = paths.filter(
        F.col("node").startswith("u") & (F.col("distance") > 0)
    )
    hops = plain_hops + (F.col("distance") / 2).cast("int")
    return visited.union(
        remaining_users.select(F.substr("node", F.lit(2)), hops, "nearest_source")
    )


def _breadth_first_search(
    edges: DataFrame, sources: DataFrame, scratch: Scratch, max_hops: int
) -> list[DataFrame]:
    """Return the users at each BFS level, stopping at the first empty level or at ``max_hops``."""
    levels = [
        scratch.keep(
            sources.select("user_id", F.col("user_id").alias("nearest_source"))
        )
    ]
    min_source = F.min("nearest_source").alias("nearest_source")
    with PartitionedEdges(edges, "user_id", "ip") as edges_by_user, PartitionedEdges(
        edges, "ip", "user_id"
    ) as edges_by_ip:
        while len(levels) <= max_hops and not levels[-1].isEmpty():
            reached_ips = edges_by_user.send(levels[-1]).groupBy("ip").agg(min_source)
            reached_users = (
                edges_by_ip.send(reached_ips).groupBy("user_id").agg(min_source)
            )
            # Edges are undirected, so an already visited user can only be in one of the last two levels.
            visited = reduce(DataFrame.union, levels[-2:])
            levels.append(scratch.keep(reached_users.join(visited, "user_id", "anti")))
    return levels


def _find_shortest_paths(
    edges: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` and ``nearest_source``. Edges are undirected, with ``a < b``."""
    contracted_batches = []
    for seed in range(math.ceil(math.log(edges.count() + 1, 1.5))):
        nodes = scratch.keep(
            _select_nodes_to_contract(edges, seed).join(sources, "node", "anti")
        )
        if nodes.isEmpty():
            break
        contracted_batches.append(nodes)
        edges = scratch.keep(_contract_nodes(edges, nodes))

    paths = _run_bellman_ford(edges, sources, scratch)
    for nodes in reversed(contracted_batches):
        incoming_edges = nodes.select("node", F.inline(F.array("one", "other"))).toDF(
            "neighbour", "node", "length"
        )
        paths = paths.union(
            scratch.keep(
                _select_best_paths(
                    _extend_paths(
                        salted_join(incoming_edges, paths, ["node"], ["neighbour"])
                    )
                )
            )
        )
    return paths


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a", "length")).toDF(
        "node", "neighbour", "length"
    )


def _select_nodes_to_contract(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of nodes with at most two edges, returned as ``one`` and ``other``.

    Each selected node has a lower hash than its neighbours, so no two are adjacent.
    """
    edge = F.struct("neighbour", "length")
    has_min_hash = F.min(
        F.xxhash64(F.lit(seed), "node") < F.xxhash64(F.lit(seed), "neighbour")
    )
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.min(edge).alias("one"),
            F.max(edge).alias("other"),
            (has_min_hash & (F.count("*") <= 2)).alias("is_chosen"),
        )
    )
    return nodes.filter("is_chosen").drop("is_chosen")


def _contract_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each node's edges with a shortcut between its neighbours. A negative length marks an edge for removal."""

    def build_edge(src: str, dst: str, length: Column) -> Column:
        return F.struct(
            F.least(src, dst).alias("a"),
            F.greatest(src, dst).alias("b"),
            length.alias("length"),
        )

    shortcut = build_edge(
        "one.neighbour", "other.neighbour", F.col("one.length") + F.col("other.length")
    )
    tombstones = [
        build_edge("node", f"{side}.neighbour", F.lit(-1)) for side in ("one", "other")
    ]
    candidate_edges = edges.union(
        nodes.select(F.inline(F.array(shortcut, *tombstones)))
    )
    shortest_edges = candidate_edges.groupBy("a", "b").agg(
        F.min("length").alias("length")
    )
    return shortest_edges.filter((F.col("length") > 0) & (F.col("a") != F.col("b")))


def _run_bellman_ford(
    edges: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Run Bellman-Ford, extending only the paths that improved in the previous iteration."""
    paths = sources.withColumn("is_new", F.lit(True))
    with PartitionedEdges(
        _symmetrize_edges(edges), "node", "neighbour"
    ) as edges_by_node:
        while not paths.filter("is_new").isEmpty():
            candidate_paths = _extend_paths(
                edges_by_node.send(paths.filter("is_new"))
            ).withColumn("is_new", F.lit(True))
            paths = scratch.keep(
                _select_best_paths(
                    paths.withColumn("is_new", F.lit(False)).union(candidate_paths)
                )
            )
    return paths.drop("is_new")


def _extend_paths(paths_with_edges: DataFrame) -> DataFrame:
    distance = (F.col("distance") + F.col("length")).alias("distance")
    return paths_with_edges.select(
        F.col("neighbour").alias("node"), distance, "nearest_source"
    )


def _select_best_paths(paths: DataFrame) -> DataFrame:
    """Keep the minimum path per node, comparing the remaining columns from left to right."""
    return (
        paths.groupBy("node")
        .agg(F.min(F.struct(*paths.columns[1:])).alias("route"))
        .select("node", "route.*")
    )
