"""Detects hot keys in a streaming topic, with state size independent of key cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.topics import Topic, stored_topic
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder

# Keys are hash-partitioned across this many frequent-items sketches, so no single task merges all partial sketches.
_SKETCHES = 16


def hot_key_table(output: str) -> KeyedTable:
    return KeyedTable(
        output,
        "msg_key string, estimated_count bigint, total_messages bigint",
        ["msg_key"],
    )


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    run: Run,
    hot_share: float = 0.01,
    error: float = 0.001,
) -> StreamingQuery:
    """Report every key that accounts for at least ``hot_share`` of all keyed messages seen so far.

    A sketch tracking ``2 / error`` keys has an error of at most ``error`` times the total count, regardless of
    arrival order. Keys with a share below ``hot_share - 2 * error`` are therefore never reported.
    """
    run.claim(spark, output)
    table = hot_key_table(output)
    share_threshold = hot_share - error
    top_k = F.call_function(
        "approx_top_k",
        F.col("msg_key"),
        F.lit(math.ceil(2 / share_threshold)),
        F.lit(math.ceil(2 / error)),
    )
    sketches = (
        source.stream(spark, **run.source_limits)
        .dropna(subset="msg_key")
        .groupBy(F.pmod(F.xxhash64("msg_key"), F.lit(_SKETCHES)).alias("sketch_no"))
        .agg(F.count("*").alias("messages"), top_k.alias("top"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        total = F.lit(batch.agg(F.sum("messages")).first()[0]).cast("bigint")
        estimates = batch.select(
            F.inline("top").alias("msg_key", "estimated_count"),
            total.alias("total_messages"),
        )
        table.replace(
            estimates.filter(F.col("estimated_count") >= total * share_threshold),
            batch_id,
        )

    return run.for_each_batch(sketches, write_batch, mode="complete")


def approx_hot_users_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored order topic, and return estimated counts for keys with at least 1% of its messages."""
    output_dir = resolve_output_folder(spark, "hot_keys", output)
    start(
        spark,
        stored_topic(data_dir, "order_messages"),
        f"{output_dir}/keys",
        create_drain_run(output_dir),
    ).awaitTermination()
    return hot_key_table(f"{output_dir}/keys").read(spark)
