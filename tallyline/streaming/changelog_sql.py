"""Runs a continuous SQL query on the live changelog of both order tables.

The streaming view ``merged_order_view`` contains the snapshot rows as ``+I`` at ``seq`` 0, plus the row images of
every distinct feed row. Rows keep their ``row_kind`` and ``seq``, so a query can subtract retractions:

    SELECT channel, sum(if(row_kind LIKE '+%', amount, -amount)) AS amount FROM merged_order_view GROUP BY channel
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.folders import Folder
from tallyline.operators.changelog import (
    MERGED_VIEW,
    feed_to_changelog,
    snapshot_to_changelog,
)
from tallyline.schemas import ORDER_TABLE
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.tables import AppendTable
from tallyline.sources.order_tables import OrderSources, load_order_sources
from tallyline.sources.tables import stream_parquet
from tallyline.streaming.distinct import first_rows
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder

ALL_ROWS = f"SELECT * FROM {MERGED_VIEW}"

_ABOUT = "_statement"


def live_changelog(spark: SparkSession, sources: OrderSources, run: Run) -> DataFrame:
    """Return the view's rows as a stream. Snapshots are copied once to ``run.progress`` and streamed from there."""
    snapshot_dir = Folder(spark, f"{run.progress}/snapshots")
    snapshot_dir.create_once(sources.snapshots.write.parquet)
    snapshots = stream_parquet(
        spark, snapshot_dir.path, f"src string, {ORDER_TABLE}", **run.source_limits
    )
    snapshot_changelog = snapshot_to_changelog(snapshots, sources.snapshot_ms)
    feed_changelog = first_rows(
        feed_to_changelog(sources.feeds).drop("arrival_ms"), ["src", "seq", "row_kind"]
    )
    return snapshot_changelog.drop("arrival_ms").unionByName(feed_changelog)


def start(
    spark: SparkSession, sql: str, sources: OrderSources, output: str, run: Run
) -> StreamingQuery:
    """Run ``sql`` on the changelog and maintain its result at ``output``, where ``read_results`` can read it.

    Supports any query that Spark can run on a stream. Final rows are appended as changes arrive. Aggregation
    results, which later changes can update, are overwritten after every batch.
    """
    live_changelog(spark, sources, run).createOrReplaceTempView(MERGED_VIEW)
    results = spark.sql(sql)
    schema = results.schema.toNullable().toDDL()
    run.claim(spark, output)
    _record_statement(Folder(spark, f"{output}/{_ABOUT}"), sql, schema)
    try:
        return run.for_each_batch(results, AppendTable(output, schema).append)
    except AnalysisException as exc:
        if "OUTPUT_MODE" not in (exc.getCondition() or ""):
            raise
    return run.for_each_batch(
        results, KeyedTable(output, schema, keys=[]).replace, mode="complete"
    )


def _record_statement(metadata_dir: Folder, sql: str, schema: str) -> None:
    def write_metadata(path: str) -> None:
        Folder(metadata_dir.spark, path).write_text("statement.sql", sql)
        Folder(metadata_dir.spark, path).write_text("schema.ddl", schema)

    metadata_dir.create_once(write_metadata)
    if metadata_dir.read_text("statement.sql") != sql:
        raise ValueError(
            f"{metadata_dir.path} records another statement; a new one needs new output and progress folders"
        )


def read_results(spark: SparkSession, output: str) -> DataFrame:
    schema = Folder(spark, f"{output}/{_ABOUT}").read_text("schema.ddl")
    keyed_table = KeyedTable(output, schema, keys=[])
    return (
        keyed_table if keyed_table.version(spark) >= 0 else AppendTable(output, schema)
    ).read(spark)


def changelog_sql_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, sql: str = ALL_ROWS
) -> DataFrame:
    """Run streaming SQL on the stored snapshots and feeds, and return the final result (all rows by default)."""
    output_dir = resolve_output_folder(spark, "changelog_sql", output)
    run = create_drain_run(output_dir)
    sources = load_order_sources(spark, data_dir, streaming=True, **run.source_limits)
    start(spark, sql, sources, f"{output_dir}/results", run).awaitTermination()
    return read_results(spark, f"{output_dir}/results")
