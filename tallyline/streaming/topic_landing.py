"""Consumes a topic from its latest offsets and writes every subsequent message to a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.folders import Folder
from tallyline.sinks.tables import read_if_present
from tallyline.sources.topics import (
    MAX_TOPIC_PARTITIONS,
    FolderTopic,
    Topic,
    stored_topic,
)
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder

LANDED = "seq bigint, partition_no int, payload string"

# Initial start time of the stored topic's consumer: 2025-03-04 00:00 UTC.
STORED_ATTACH_MS = 1_741_046_400_000


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    run: Run,
    attach_ms: int | None = None,
) -> StreamingQuery:
    """Append raw messages to the Parquet table at ``output``.

    Kafka provides its own latest offsets. For a ``FolderTopic``, each partition starts after the last message
    that arrived before ``attach_ms``, or after its latest message if that is not set. Start offsets are persisted
    on the first run, so messages that arrive while the consumer is stopped are still ingested.
    """
    run.claim(spark, output)
    messages = source.stream(spark, **run.source_limits)
    if isinstance(source, FolderTopic):
        start_offsets = _get_start_offsets(spark, source, run, attach_ms)
        is_after_start = F.col("start_seq").isNull() | (
            F.col("seq") > F.col("start_seq")
        )
        messages = messages.join(start_offsets, "partition_no", "left").filter(
            is_after_start
        )
    raw_messages = messages.select("seq", "partition_no", "payload")
    return run.start(
        spark, raw_messages.writeStream.format("parquet").option("path", output)
    )


def _get_start_offsets(
    spark: SparkSession, topic: FolderTopic, run: Run, attach_ms: int | None
) -> DataFrame:
    def write_offsets(path: str) -> None:
        prior_messages = topic.read(spark).filter(
            F.lit(True) if attach_ms is None else F.col("arrival_ms") < attach_ms
        )
        prior_messages.groupBy("partition_no").agg(
            F.max("seq").alias("start_seq")
        ).write.parquet(path)

    offsets_dir = Folder(spark, f"{run.progress}/start_positions")
    offsets_dir.create_once(write_offsets)
    offsets = spark.read.schema("partition_no int, start_seq bigint").parquet(
        offsets_dir.path
    )
    return F.broadcast(offsets) if offsets.count() <= MAX_TOPIC_PARTITIONS else offsets


def topic_read_from_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    attach_ms: int = STORED_ATTACH_MS,
) -> DataFrame:
    """Ingest the stored order topic as a consumer that started at ``attach_ms``, and return the landing table."""
    output_dir = resolve_output_folder(spark, "topic_landing", output)
    source = stored_topic(data_dir, "order_messages")
    start(
        spark, source, f"{output_dir}/landed", create_drain_run(output_dir), attach_ms
    ).awaitTermination()
    return read_if_present(spark, f"{output_dir}/landed", LANDED)
