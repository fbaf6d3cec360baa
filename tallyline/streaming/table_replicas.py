"""Replicates the live and archived order tables by loading their snapshots and then applying their CDC feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.schemas import COLD, HOT, ORDER_FIELDS, ORDER_TABLE
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.order_tables import (
    STORED_SNAPSHOT_MS,
    OrderSources,
    Snapshot,
    snapshot_from_chunks,
)
from tallyline.sources.tables import read_table, stream_table
from tallyline.streaming.order_state import start_cdc_stream
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder

_KEY = ["src", "id"]


class TableReplicas:
    """Stores the current rows of both tables, each with the ``seq`` of its latest change (0 for a snapshot row).

    A deleted row is kept as a tombstone with its ``seq``, so that a redelivered change cannot restore it.
    """

    def __init__(self, path: str):
        self._table = KeyedTable(
            path,
            f"src string, {ORDER_TABLE}, seq bigint, is_present boolean",
            _KEY,
            "id",
        )

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        return (
            self._table.read(spark, where=where).filter("is_present").drop("is_present")
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        row = F.struct(
            "seq", (F.col("op_type") != "DELETE").alias("is_present"), *ORDER_FIELDS
        )
        latest_changes = (
            changes.groupBy(*_KEY)
            .agg(F.max_by(row, "seq").alias("row"))
            .select(*_KEY, "row.*")
        )
        stored_rows = self._table.read(
            changes.sparkSession, before=version, matching=changes.select(*_KEY)
        )
        joined = latest_changes.join(
            stored_rows.select(*_KEY, F.col("seq").alias("stored_seq")), _KEY, "left"
        )
        self._table.merge(
            joined.filter(
                F.col("stored_seq").isNull() | (F.col("seq") > F.col("stored_seq"))
            ),
            version,
        )


def start(
    spark: SparkSession, sources: OrderSources, output: str, run: Run
) -> StreamingQuery:
    """Start the CDC stream that maintains the replicas at ``output``."""
    run.claim(spark, output)
    return start_cdc_stream(sources, TableReplicas(output).apply, run)


def live_snapshot_handoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate both tables from chunked scans taken during concurrent writes, then from their CDC feeds.

    Each change is applied exactly once. A row's ``seq`` is 0 if its latest version comes from the snapshot.
    """
    output_dir = resolve_output_folder(spark, "snapshot_handoff", output)
    run = create_drain_run(output_dir)

    def build_snapshot(src: str) -> Snapshot:
        inputs = [
            read_table(spark, data_dir, f"{src}_order_{suffix}")
            for suffix in ("scan", "chunks", "changes")
        ]
        return snapshot_from_chunks(
            *inputs, f"{run.progress}/{src}_snapshot", feed_has_ended=True
        )

    tables = {
        src: (
            build_snapshot(src),
            stream_table(spark, data_dir, f"{src}_order_changes"),
        )
        for src in (HOT, COLD)
    }
    start(
        spark,
        OrderSources.of(tables, STORED_SNAPSHOT_MS),
        f"{output_dir}/replicas",
        run,
    ).awaitTermination()
    return TableReplicas(f"{output_dir}/replicas").read(spark)
