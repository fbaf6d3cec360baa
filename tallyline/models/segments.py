"""Customer segmentation with k-means on each user's order count and mean order amount.

Each iteration runs over all users on the executors, and only the centroids are collected to the driver. Several
initializations are trained in the same pass, which avoids the poor local optimum that a single one can converge to.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import from_cents
from tallyline.operators.orders import sales, aggregate_orders
from tallyline.operators.skew import array_literal
from tallyline.sinks.tables import publish, read_published
from tallyline.sources.tables import read_table
from tallyline.workspace import cached, materialize, resolve_output_folder

_FEATURE_COLUMNS = ("order_num", "mean_amount")

_NUM_INITIALIZATIONS = 6
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.02

# Coordinates are summed as fixed-point integers with this scale, so the result does not depend on task order.
_FIXED_POINT_SCALE = 2**40

_CENTROIDS_SCHEMA = "array<array<double>>"
Centroids = list[list[float]]


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for log order count and log mean amount, and each segment's standardized centroid."""

    means: list[float]
    deviations: list[float]
    centres: Centroids

    def coordinates(self) -> list[Column]:
        return [
            (_safe_log(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                _FEATURE_COLUMNS, self.means, self.deviations, strict=True
            )
        ]

    def assign(self, users: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        x, y = self.coordinates()
        distances = F.array(
            *[
                F.hypot(x - centroid_x, y - centroid_y)
                for centroid_x, centroid_y in self.centres
            ]
        )
        return users.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        model_df = spark.range(1, numPartitions=1).select(
            array_literal(self.means, "array<double>").alias("means"),
            array_literal(self.deviations, "array<double>").alias("deviations"),
            array_literal(self.centres, "array<array<double>>").alias("centres"),
        )
        publish(model_df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(**read_published(spark, path).first().asDict())


def _safe_log(col_name: str) -> Column:
    """Return the natural log, clamped so it stays finite even if a user's total amount overflows a double."""
    return F.log(F.least(col_name, F.lit(sys.float_info.max)))


def aggregate_user_spending(orders: DataFrame) -> DataFrame:
    totals = aggregate_orders(sales(orders).dropna(subset="user_id"), "user_id")
    return totals.select(
        "user_id",
        "order_num",
        from_cents(F.col("cents") / F.col("order_num")).alias("mean_amount"),
    )


def fit_segments(users: DataFrame, num_segments: int) -> SegmentModel:
    """Fit up to ``num_segments`` segments, numbered in ascending order of their users' mean amount."""
    stats = users.agg(
        *[
            F.array(*[agg_fn(_safe_log(name)) for name in _FEATURE_COLUMNS])
            for agg_fn in (F.avg, F.stddev_pop)
        ]
    )
    # Round away the floating-point noise caused by the nondeterministic order of a distributed sum.
    means, stddevs = (
        [round(value or 0.0, 10) for value in values] for values in stats.first()
    )
    model = SegmentModel(means, stddevs, centres=[[0.0, 0.0]])
    with cached(
        users.select("user_id", *model.coordinates()).toDF("user_id", "x", "y")
    ) as points:
        if points.isEmpty():
            return model
        model = replace(
            model,
            centres=_fit_best_centroids(points, _init_centroids(points, num_segments)),
        )
    spend_levels = (
        model.assign(users)
        .groupBy("segment")
        .agg(F.avg(_safe_log("mean_amount")).alias("level"))
        .collect()
    )
    ranked = sorted(spend_levels, key=lambda row: (round(row.level, 10), row.segment))
    return replace(model, centres=[model.centres[row.segment] for row in ranked])


def _squared_distances(centroids: Column) -> Column:
    return F.transform(
        centroids,
        lambda centroid: (F.col("x") - centroid[0]) ** 2
        + (F.col("y") - centroid[1]) ** 2,
    )


def _nearest_centroid(centroids: Column) -> Column:
    indexed = F.transform(
        _squared_distances(centroids),
        lambda distance, index: F.struct(distance, index.alias("at")),
    )
    return F.array_min(indexed)["at"]


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Run several k-means++ initializations, sampling each new centroid from the users weighted by squared distance.

    Sampling takes the minimum of hash-based exponential keys, so it runs in parallel and is deterministic.
    """
    initializations: list[Centroids] = [[] for _ in range(_NUM_INITIALIZATIONS)]
    for step in range(num_clusters):
        exploded = points.select(
            "*",
            F.posexplode(
                array_literal(initializations, f"array<{_CENTROIDS_SCHEMA}>")
            ).alias("start", "centres"),
        )
        weighted = exploded.withColumn(
            "odds",
            F.coalesce(F.array_min(_squared_distances(F.col("centres"))), F.lit(1.0)),
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64("user_id", "start", F.lit(step)), 12) + 1
        ) / 2**52
        weighted_sample = F.min(F.struct(-F.log(uniform) / F.col("odds"), "x", "y"))
        for run_index, point in (
            weighted.filter(F.col("odds") > 0)
            .groupBy("start")
            .agg(weighted_sample)
            .collect()
        ):
            initializations[run_index].append([point.x, point.y])
    return initializations


def _fit_best_centroids(
    points: DataFrame, initializations: list[Centroids]
) -> Centroids:
    """Run Lloyd's algorithm from each initialization until few users change cluster, and return the best centroids."""
    sums = [
        F.sum(
            F.rint(F.col(axis) * _FIXED_POINT_SCALE)
            .cast("bigint")
            .cast("decimal(19,0)")
        ).alias(axis)
        for axis in "xy"
    ]
    active_runs = [([], centroids) for centroids in initializations]
    finished_runs = []
    for iterations_left in reversed(range(_MAX_ITERATIONS)):
        exploded = points.select(
            "*",
            F.posexplode(
                array_literal(active_runs, f"array<array<{_CENTROIDS_SCHEMA}>>")
            ).alias("start", "both"),
        )
        assigned = exploded.withColumns(
            {
                "before": _nearest_centroid(F.col("both")[0]),
                "now": _nearest_centroid(F.col("both")[1]),
            }
        )
        reassigned_count = F.count_if(~F.col("before").eqNullSafe(F.col("now"))).alias(
            "moved"
        )
        cluster_stats = sorted(
            assigned.groupBy("start", "now")
            .agg(F.count("*").alias("users"), reassigned_count, *sums)
            .collect()
        )
        previous_runs, active_runs = active_runs, []
        for run_index, (_, centroids) in enumerate(previous_runs):
            clusters = [row for row in cluster_stats if row.start == run_index]
            means = [
                [int(row[axis]) / _FIXED_POINT_SCALE / row.users for axis in "xy"]
                for row in clusters
            ]
            if iterations_left and sum(
                row.moved for row in clusters
            ) > _CONVERGENCE_TOLERANCE * sum(row.users for row in clusters):
                active_runs.append((centroids, means))
            else:
                between_cluster_ss = sum(
                    row.users * (x * x + y * y)
                    for row, (x, y) in zip(clusters, means, strict=True)
                )
                finished_runs.append((len(means), between_cluster_ss, means))
        if not active_runs:
            break
    return max(finished_runs)[-1]


def user_spend_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 4
) -> DataFrame:
    """Fit the segment model, save it to ``output`` for scoring new users, and assign every user to a segment."""
    path = resolve_output_folder(spark, "spend_segments", output)
    users = materialize(
        aggregate_user_spending(read_table(spark, data_dir, "order_events"))
    )
    fit_segments(users, segments).save(spark, path)
    return SegmentModel.load(spark, path).assign(users)
