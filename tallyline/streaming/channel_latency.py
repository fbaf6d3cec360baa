"""Maintains approximate latency percentiles per channel, since the average hides tail latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.times import elapsed_ms
from tallyline.operators.percentiles import approximate_percentiles
from tallyline.schemas import PROCESSING, SUCCESS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.distinct import distinct_keys
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder


def latency_table(output: str) -> KeyedTable:
    schema = "channel string, percentile int, latency_count bigint, estimate_ms bigint"
    return KeyedTable(output, schema, ["channel", "percentile"])


def start(
    spark: SparkSession,
    feed: DataFrame,
    output: str,
    run: Run,
    percentiles: Sequence[int] = (50, 95, 99),
) -> StreamingQuery:
    """Compute the latency of each distinct ``PROCESSING`` to ``SUCCESS`` update, and upsert percentiles per channel."""
    run.claim(spark, output)
    is_success = (
        (F.col("op") == "u")
        & (F.col("old_row.status") == PROCESSING)
        & (F.col("new_row.status") == SUCCESS)
    )
    latency = elapsed_ms(
        F.col("new_row.create_time"), F.col("new_row.finish_time")
    ).alias("latency_ms")
    samples = (
        feed.filter(is_success)
        .select("seq", "new_row.channel", latency)
        .dropna(subset="latency_ms")
    )
    latencies = distinct_keys(samples, samples.columns)
    estimates = approximate_percentiles(
        latencies, ["channel"], "latency_ms", percentiles
    ).withColumnsRenamed({"value_count": "latency_count", "estimate": "estimate_ms"})
    return run.for_each_batch(estimates, latency_table(output).merge, mode="update")


def approx_channel_latency_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the live table's stored change feed, and return latency percentiles per channel."""
    output_dir = resolve_output_folder(spark, "channel_latency", output)
    run = create_drain_run(output_dir)
    feed = stream_table(spark, data_dir, "hot_order_changes", **run.source_limits)
    start(spark, feed, f"{output_dir}/latency", run).awaitTermination()
    return latency_table(f"{output_dir}/latency").read(spark)
