"""Archives orders evicted from a job's active state, so that rare late-arriving changes can still find them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.operators.joins import semi_join_by_keys
from tallyline.operators.ranges import compute_covering_ranges, overlaps_ranges
from tallyline.sinks.keyed_table import sorted_writer


class EvictedStateStore:
    """Stores each eviction in a ``release=<version>_<cutoff>`` directory of rows last updated before that cutoff.

    Rows are sorted by ``id``. A batch of on-time changes reads none of the directories. A directory can be deleted
    once no feed can still deliver a change with a timestamp earlier than its cutoff plus the TTL.
    """

    def __init__(self, path: str, schema: str):
        self._path = path
        self._schema = f"{schema}, version bigint"

    def due_horizon(
        self, spark: SparkSession, version: int, cutoff_ms: int | None
    ) -> int | None:
        """Return the cutoff if it changed since the last eviction. A replayed batch reuses its original cutoff."""
        cutoffs = self._horizons(spark)
        if version in cutoffs:
            return cutoffs[version]
        return None if cutoffs and cutoffs[max(cutoffs)] == cutoff_ms else cutoff_ms

    def add(self, df: DataFrame, version: int, cutoff_ms: int) -> None:
        writer = sorted_writer(
            df.withColumn("version", F.lit(version).cast("bigint")),
            ["id"],
            across_files=False,
        )
        Folder(df.sparkSession, self._folder(version, cutoff_ms)).create_once(
            writer.parquet
        )

    def recall(
        self, changes: DataFrame, before_version: int, ttl_ms: int
    ) -> DataFrame | None:
        """Return evicted rows of the orders in ``changes`` that may still be within the TTL, or None if none can be."""
        spark = changes.sparkSession
        cutoffs = {
            version: cutoff_ms
            for version, cutoff_ms in self._horizons(spark).items()
            if version < before_version
        }
        earliest_ms = changes.agg(F.min("arrival_ms")).first()[0] if cutoffs else None
        if earliest_ms is None:
            return None
        relevant_cutoffs = {
            version: cutoff_ms
            for version, cutoff_ms in cutoffs.items()
            if cutoff_ms + ttl_ms > earliest_ms
        }
        if not relevant_cutoffs:
            return None
        late_ids = changes.filter(
            F.col("arrival_ms") < max(relevant_cutoffs.values()) + ttl_ms
        ).select("id")
        evicted_df = spark.read.schema(self._schema).parquet(
            *[self._folder(*eviction) for eviction in relevant_cutoffs.items()]
        )
        is_within_ttl = F.col("touched_ms") + ttl_ms > earliest_ms
        return semi_join_by_keys(
            evicted_df.filter(
                is_within_ttl
                & overlaps_ranges(compute_covering_ranges(late_ids, "id"), "id")
            ),
            late_ids,
        )

    def _horizons(self, spark: SparkSession) -> dict[int, int]:
        return dict(
            map(int, label.split("_"))
            for label in Folder(spark, self._path).labels("release")
        )

    def _folder(self, version: int, cutoff_ms: int) -> str:
        return f"{self._path}/release={version}_{cutoff_ms}"
