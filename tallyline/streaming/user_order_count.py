"""Maintains each user's running order count in a hash in a key-value store.

The job needs no hot-key list or salting: each task partially aggregates its own rows, so a user who sends
a third of all orders reaches the state store as one row per task.

Each message is decoded once. Invalid messages reach the quarantine table through the same aggregation, each keyed
by a unique slot that the next batch reuses, so their state is bounded by the most each task has seen in one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.text import coalesce_null_text
from tallyline.operators.messages import ORDER_FORMAT, decode
from tallyline.sinks.key_value import KeyValueStore, TableStore
from tallyline.sources.topics import Topic, stored_topic
from tallyline.streaming.runtime import Run, create_drain_run, select_stream
from tallyline.workers import distribute_library
from tallyline.workspace import resolve_output_folder

HASH_NAME = "order_cnt"


def start(
    spark: SparkSession, source: Topic, store: KeyValueStore, run: Run
) -> StreamingQuery:
    """After each micro-batch, write the cumulative order count of every user who ordered in that batch."""
    run.claim(spark, run.quarantine_table.path)
    distribute_library(spark)
    is_valid = F.col("is_valid")
    messages = decode(source.stream(spark, **run.source_limits), ORDER_FORMAT).select(
        F.when(is_valid, coalesce_null_text(F.col("user_id"))).alias("field"),
        F.when(~is_valid, F.struct("seq", "is_valid", "payload")).alias("invalid"),
        F.unix_millis(F.current_timestamp()).alias("batch_ms"),
    )
    messages_with_slots = messages.mapInArrow(
        _assign_slots, f"{messages.schema.toNullable().toDDL()}, slot bigint"
    )
    updates = messages_with_slots.groupBy("field", "slot").agg(
        F.count("*").cast("string").alias("value"),
        F.max_by("invalid", "batch_ms").alias("invalid"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run.set_aside_invalid(select_stream(batch, "invalid"), ORDER_FORMAT, batch_id)
        store.set_hash_fields(
            batch.dropna(subset="field").select(
                F.lit(HASH_NAME).alias("key"), "field", "value"
            )
        )

    return run.for_each_batch(updates, write_batch, mode="update")


def _assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each invalid message a slot id that is unique within the micro-batch and reused by the next one."""
    last_slot = TaskContext.get().partitionId() << 32
    for batch in batches:
        is_invalid = batch["invalid"].is_valid().to_numpy(zero_copy_only=False)
        yield batch.append_column(
            "slot", pa.array(last_slot + is_invalid.cumsum(), mask=~is_invalid)
        )
        last_slot += is_invalid.sum()


def read_stored_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    return store.hash_fields(spark).toDF("hash_name", "user_field", "stored_count")


def user_order_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orders per user in the stored order topic and return the counts from the key-value store."""
    output_dir = resolve_output_folder(spark, "user_order_count", output)
    store = TableStore(f"{output_dir}/store")
    start(
        spark,
        stored_topic(data_dir, "order_messages"),
        store,
        create_drain_run(output_dir),
    ).awaitTermination()
    return read_stored_counts(spark, store)
