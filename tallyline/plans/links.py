"""Graph analysis of accounts linked by payments from shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import graph, risk
from tallyline.operators.distances import compute_hop_distances
from tallyline.operators.event_time import aggregate_windows
from tallyline.sources.tables import read_table
from tallyline.workspace import Scratch, materialize


def shared_ip_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a ring, which is its connected component in the graph of shared IP addresses."""
    edges = graph.build_user_ip_edges(read_table(spark, data_dir, "pay_events"))
    with Scratch(spark) as scratch:
        return materialize(graph.find_rings(scratch.keep(edges), scratch))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of shared-IP hops from each account to the nearest account with confirmed fraud."""
    payments = read_table(spark, data_dir, "pay_events")
    confirmed_fraud = risk.fraud_labels(
        read_table(spark, data_dir, "pay_reviews").filter("is_fraud")
    )
    fraud_users = (
        payments.join(confirmed_fraud, "seq", "semi")
        .select("user_id")
        .dropna()
        .distinct()
    )
    with Scratch(spark) as scratch:
        return materialize(
            compute_hop_distances(
                scratch.keep(graph.build_user_ip_edges(payments).drop("weight")),
                fraud_users,
                scratch,
            )
        )


def risk_propagation_scores(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    restart_probability: float = 0.15,
) -> DataFrame:
    """Propagate risk scores from alerted users across shared IP addresses to rank accounts that no rule flagged."""
    payments = read_table(spark, data_dir, "pay_events")
    is_alerted = F.max(risk.highest_priority_rule_code().isNotNull())
    seed_scores = (
        aggregate_windows(payments)
        .groupBy("user_id")
        .agg(is_alerted.cast("double").alias("start"))
    )
    with Scratch(spark) as scratch:
        edges = scratch.keep(graph.build_user_ip_edges(payments))
        scores = graph.propagate_scores(
            edges, seed_scores, scratch, iterations, restart_probability
        )
        return materialize(
            scores.select("user_id", (F.col("start") > 0).alias("alerted"), "score")
        )
