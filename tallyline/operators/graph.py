"""Algorithms on the bipartite graph of users and the IP addresses they paid from.

User pairs are never materialized. Values propagate from users to IP addresses and back, so an address
shared by a million users costs a million rows rather than a million squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.skew import SALT, HotKeys, salted_join
from tallyline.session import shuffle_partitions
from tallyline.workspace import Scratch

_CHECKPOINT_INTERVAL = 5


def filter_with_user_and_ip(payments: DataFrame) -> DataFrame:
    """Keep payments that have both a user ID and a non-empty IP address."""
    return payments.filter(F.col("user_id").isNotNull() & (F.col("ip") != ""))


def build_user_ip_edges(payments: DataFrame) -> DataFrame:
    """Return one edge per user and IP address, with the payment count as ``weight``."""
    return (
        filter_with_user_and_ip(payments)
        .groupBy("user_id", "ip")
        .agg(F.count("*").alias("weight"))
    )


class PartitionedEdges:
    """Edges partitioned by one endpoint and cached, with hot keys salted, so iterations shuffle only the values."""

    def __init__(self, edges: DataFrame, end: str, other_end: str):
        self._hubs = HotKeys.find(edges, [end])
        self._keys = [end, SALT]
        salted = self._hubs.salted(edges, spread_by=[other_end])
        partitioned = salted.repartition(
            shuffle_partitions(edges.sparkSession), *self._keys
        )
        self._links = partitioned.sortWithinPartitions(*self._keys)

    def send(self, values: DataFrame) -> DataFrame:
        """Inner join the edges with ``values`` on the partitioning endpoint."""
        return self._links.join(self._hubs.repeated(values), self._keys)

    def __enter__(self) -> PartitionedEdges:
        self._links.persist()
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges ``(a, b)``.

    Uses randomized contraction: each round merges every node into its lowest-hash neighbour and drops the
    resulting self-loops. Rehashing in each round shrinks any graph by a constant factor on average, so the number
    of rounds is logarithmic regardless of the graph's diameter (Bögeholz, Brand and Todor, ICDE 2020).
    """
    rounds: list[tuple[DataFrame, HotKeys]] = []
    while not rounds or not edges.isEmpty():
        node_mapping = scratch.keep(_find_min_hash_neighbours(edges, seed=len(rounds)))
        hot_keys = HotKeys.among(node_mapping, ["node"], size="degree")
        rounds.append((node_mapping.drop("degree"), hot_keys))
        edges = scratch.keep(_contract_edges(edges, *rounds[-1]))

    labels = rounds.pop()[0]
    for node_mapping, hot_keys in reversed(rounds):
        joined = hot_keys.on("component").join(
            node_mapping, labels.toDF("component", "onward"), ["node"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("onward", "component").alias("component")
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and the ``component`` it merges into, which may be the node itself."""

    def hash_priority(end: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("node")
        )

    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    min_priority = F.min(F.least(hash_priority("a"), hash_priority("b")))
    return endpoints.groupBy("node").agg(
        min_priority["node"].alias("component"), F.count("*").alias("degree")
    )


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for end, other_end in ("a", "b"), ("b", "a"):
        edges = hot_keys.on(end).join(
            edges, node_mapping.toDF(end, f"new_{end}"), spread_by=[other_end]
        )
    cross_edges = edges.filter(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def find_rings(user_ip_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each user with their connected component's smallest user ID (``ring_id``) and user count (``ring_size``)."""
    min_user_per_ip = user_ip_edges.groupBy("ip").agg(
        F.min("user_id").alias("first_user")
    )
    star_edges = salted_join(
        user_ip_edges, min_user_per_ip, ["ip"], spread_by=["user_id"]
    )
    edges = scratch.keep(
        star_edges.select(
            F.col("first_user").alias("a"), F.col("user_id").alias("b")
        ).distinct()
    )
    members = scratch.keep(connected_components(edges, scratch))
    ring_stats = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    members_with_stats = salted_join(
        members, ring_stats, ["component"], spread_by=["node"]
    )
    return members_with_stats.select(
        F.col("node").alias("user_id"), "ring_id", "ring_size"
    )


def propagate_scores(
    edges: DataFrame,
    initial_scores: DataFrame,
    scratch: Scratch,
    iterations: int,
    restart_prob: float,
) -> DataFrame:
    """Propagate the users' ``start`` scores along the edges and return a ``score`` for each user in the graph.

    In each iteration, an IP address gets the weighted mean of its users' scores. Each user's new score blends
    their start score, weighted by ``restart_prob``, with the weighted mean of their IP addresses' scores.
    """
    weighted_mean = (F.sum(F.col("weight") * F.col("score")) / F.sum("weight")).alias(
        "score"
    )
    edges = scratch.keep(
        salted_join(edges, initial_scores, ["user_id"], spread_by=["ip"])
    )
    scores = edges.select("user_id", "start", F.col("start").alias("score")).distinct()
    with PartitionedEdges(edges, "user_id", "ip") as edges_by_user, PartitionedEdges(
        edges, "ip", "user_id"
    ) as edges_by_ip:
        for iteration in range(1, iterations + 1):
            ip_scores = (
                edges_by_user.send(scores.drop("start"))
                .groupBy("ip")
                .agg(weighted_mean)
            )
            user_means = (
                edges_by_ip.send(ip_scores)
                .groupBy("user_id", "start")
                .agg(weighted_mean)
            )
            scores = user_means.withColumn(
                "score",
                restart_prob * F.col("start") + (1 - restart_prob) * F.col("score"),
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = scratch.keep(scores)
    return scores
