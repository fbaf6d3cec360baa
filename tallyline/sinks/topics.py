"""Publish typed records to topics as keyed JSON messages."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.operators.messages import MessageFormat, encode
from tallyline.sources.topics import FolderTopic, KafkaTopic, Topic
from tallyline.workspace import Scratch

logger = logging.getLogger(__name__)

WRITE_RETRIES = 3

# Use leader-only acknowledgements and compressed batches. Allow only one in-flight request so that
# retries cannot reorder messages.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": str(WRITE_RETRIES),
    "kafka.batch.size": "32768",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "lz4",
    "kafka.max.in.flight.requests.per.connection": "1",
}


def to_keyed_messages(
    records_df: DataFrame,
    message_format: MessageFormat,
    key_col: str,
    num_partitions: int,
) -> DataFrame:
    """Encode records as messages, hash-partitioned by key. Records with a null key are distributed evenly."""
    partition_hash = F.when(F.col(key_col).isNotNull(), F.xxhash64(key_col)).otherwise(
        F.xxhash64("seq")
    )
    return records_df.select(
        "seq",
        F.pmod(partition_hash, F.lit(num_partitions)).cast("int").alias("partition_no"),
        F.unix_millis(F.current_timestamp()).alias("arrival_ms"),
        F.col(key_col).alias("msg_key"),
        encode(message_format).alias("payload"),
    )


def publish_messages(messages_df: DataFrame, topic: Topic) -> DataFrame:
    """Publish messages to a topic, preserving ``seq`` order per key, and return them."""
    if isinstance(topic, FolderTopic):
        return _publish_to_folder(messages_df, topic)
    with Scratch(messages_df.sparkSession) as scratch:
        for chunk_df in split_by_seq_range(scratch.keep(messages_df.orderBy("seq"))):
            _to_kafka_records(chunk_df).write.format("kafka").options(
                **kafka_writer_options(topic)
            ).save()
    return messages_df


def split_by_seq_range(
    messages_df: DataFrame, stretch_rows: int = 10_000_000
) -> Iterator[DataFrame]:
    """Yield chunks covering consecutive ``seq`` ranges, with about ``stretch_rows`` messages each."""
    num_chunks = math.ceil(messages_df.count() / stretch_rows)
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        messages_df.agg(F.percentile_approx("seq", quantiles, 10 * num_chunks)).first()[
            0
        ]
        if quantiles
        else []
    )
    for low, high in pairwise([-(2**63), *boundaries, 2**63 - 1]):
        yield messages_df.filter((F.col("seq") > low) & (F.col("seq") <= high))


def _to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's schema, sorted by ``seq`` within each partition.

    A Kafka partition is a sequential log, so preserving order requires a single producer per partition. Sending
    one chunk at a time limits how much data that task sorts, and how much it resends if it fails.
    """
    sorted_df = messages_df.repartitionByRange("partition_no").sortWithinPartitions(
        "partition_no", "seq"
    )
    return sorted_df.select(
        F.col("partition_no").alias("partition"),
        F.col("msg_key").alias("key"),
        F.col("payload").alias("value"),
    )


def kafka_writer_options(topic: KafkaTopic) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": topic.servers,
        "topic": topic.name,
        **KAFKA_PRODUCER_OPTIONS,
        **topic.options,
    }


def _publish_to_folder(messages_df: DataFrame, topic: FolderTopic) -> DataFrame:
    """Atomically publish messages as a new segment, with each task writing one ``seq`` range."""
    spark = messages_df.sparkSession
    segment_no = (
        max(map(int, Folder(spark, topic.path).labels("segment")), default=0) + 1
    )
    segment_dir = Folder(spark, f"{topic.path}/segment={segment_no}")
    with_retries(
        lambda: segment_dir.create_once(messages_df.orderBy("seq").write.parquet)
    )
    return FolderTopic(segment_dir.path).read(spark)


def with_retries(
    write_fn: Callable[[], object], max_retries: int = WRITE_RETRIES
) -> None:
    """Run an atomic write, retrying up to ``max_retries`` times before re-raising the error."""
    for retries_left in range(max_retries, -1, -1):
        try:
            write_fn()
            return
        except (OSError, Py4JJavaError, PySparkException):
            if not retries_left:
                raise
            logger.warning(
                "a write failed and will be retried up to %d more time(s)", retries_left
            )
