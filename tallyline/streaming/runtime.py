"""Shared runtime for the streaming jobs: starting and resuming, quarantining invalid messages, and batch handling.

Spark replays an uncommitted micro-batch with the same rows and batch ID. Every batch handler here is
idempotent, which turns that guarantee into exactly-once results.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyline.folders import Folder
from tallyline.operators.messages import (
    REJECTS_SCHEMA,
    MessageFormat,
    get_rejected_records,
    raise_on_rejects,
)
from tallyline.session import scoped_settings
from tallyline.sinks.tables import AppendTable
from tallyline.streaming.backlog import BatchSplitter
from tallyline.workspace import cached

logger = logging.getLogger(__name__)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Keep state on local disk instead of the heap, and upload only each batch's changelog to the checkpoint.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Coalesce small batches into a few tasks to avoid writing one tiny file per state partition.
_MIN_ROWS_PER_TASK = 20_000

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Run:
    """Runtime configuration for a streaming job.

    ``progress`` is the shared directory for the job's checkpoints and state; reusing it resumes the job.
    With ``drain`` the job processes the available data and stops; otherwise it triggers and checkpoints
    a batch every ``interval``. Invalid messages are appended to the table at ``quarantine`` (by default
    inside the progress directory), unless ``stop_on_invalid`` is set, in which case they fail the job.

    A backlog is processed and committed in sub-batches of about ``max_batch_rows``. A job that does not depend on
    row order limits file source batches by ``max_batch_bytes`` instead. Neither limit affects the results.
    """

    progress: str
    drain: bool = False
    interval: str = "5 seconds"
    quarantine: str | None = None
    stop_on_invalid: bool = False
    max_batch_rows: int = 10_000_000
    max_batch_bytes: int = 512 * 2**20

    @property
    def source_limits(self) -> dict[str, int]:
        """Source options that limit batch size. They ignore arrival order, so only order-independent jobs may use them."""
        return {
            "maxOffsetsPerTrigger": self.max_batch_rows,
            "maxBytesPerTrigger": self.max_batch_bytes,
        }

    def claim(self, spark: SparkSession, *outputs: str) -> None:
        """Require empty outputs on a fresh start, because new batches would otherwise be mistaken for replays."""
        claim_marker = Folder(spark, f"{self.progress}/claimed")
        if claim_marker.exists():
            return
        for output in outputs:
            if Folder(spark, output).names():
                raise FileExistsError(
                    f"{output} is not empty, but {self.progress} holds no progress to resume"
                )
        claim_marker.create()

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        has_state_store = spark.conf.get(_STATE_STORE_SETTING, None) is not None
        with scoped_settings(spark, {} if has_state_store else _ROCKSDB_STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.progress}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each batch, fully materialized and cached, to ``handler``.

        Spark commits a stateful operator's state only if its output is fully consumed, which a handler
        that skips a replayed batch would not do.
        """
        writer = stream.writeStream.outputMode(mode).foreachBatch(
            partial(self._handle_cached, handler)
        )
        return self.start(stream.sparkSession, writer)

    def in_steps(
        self,
        stream: DataFrame,
        order_by: str,
        handler: BatchHandler,
        preprocess: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Like ``for_each_batch`` for a stateless stream, but split a backlog into bounded sub-batches by ``order_by``.

        ``handler`` receives sub-batch IDs instead of Spark's batch IDs. Expensive transformations, such as decoding,
        belong in ``preprocess``, which runs once per sub-batch.
        """
        splitter = BatchSplitter(
            f"{self.progress}/backlog", order_by, self.max_batch_rows
        )

        def process_sub_batches(batch_df: DataFrame, batch_id: int) -> None:
            for sub_batch_id, df, row_count in splitter.steps(batch_df, batch_id):
                self._handle_cached(
                    handler,
                    (
                        preprocess(
                            _repartition_for_parallelism(df, row_count, order_by)
                        )
                        if preprocess
                        else df
                    ),
                    sub_batch_id,
                )

        return self.start(
            stream.sparkSession, stream.writeStream.foreachBatch(process_sub_batches)
        )

    def _handle_cached(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        with cached(batch_df):
            row_count = batch_df.count()
            logger.info("%s: batch %d has %d rows", self.progress, batch_id, row_count)
            # Spark disables adaptive query execution for stateful streams. Re-enable it, as handlers run batch queries.
            with scoped_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(
                    batch_df.coalesce(1 + row_count // _MIN_ROWS_PER_TASK), batch_id
                )

    @property
    def quarantine_table(self) -> AppendTable:
        return AppendTable(
            self.quarantine or f"{self.progress}/quarantine", REJECTS_SCHEMA
        )

    def set_aside_invalid(
        self, decoded_df: DataFrame, message_format: MessageFormat, batch_id: int
    ) -> None:
        """Quarantine a batch's invalid messages, or raise. Call this before writing any of the batch's results."""
        self.set_aside(get_rejected_records(decoded_df, message_format), batch_id)

    def set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        if self.stop_on_invalid:
            raise_on_rejects(rejected_df)
        elif not rejected_df.isEmpty():
            self.quarantine_table.append(rejected_df, batch_id)
            logger.info(
                "the invalid messages of batch %d are in %s",
                batch_id,
                self.quarantine_table.path,
            )


def _repartition_for_parallelism(
    df: DataFrame, row_count: int, partition_col: str
) -> DataFrame:
    """Repartition input from a few small files to use cores that would otherwise be idle."""
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        1 + row_count // _MIN_ROWS_PER_TASK,
    )
    return (
        df.repartition(num_tasks, partition_col)
        if num_tasks > 1 and 2 * df.rdd.getNumPartitions() < num_tasks
        else df
    )


def create_drain_run(job_dir: str) -> Run:
    """Create a config that processes the available data and stops, storing its progress under ``job_dir``."""
    return Run(f"{job_dir}/progress", drain=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them, then raise the first error, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, each in its own struct column, so that they share micro-batches and a checkpoint."""
    wrapped_streams = [
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        wrapped_streams,
    )


def select_stream(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a batch produced by ``multiplex_streams``."""
    return batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Union the stream with a rate source that ticks every second but adds no rows, so batches also run when idle."""
    ticks = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    ]
    return stream.union(ticks.filter(F.col("value") < 0).select(*null_columns))


def advance_clock(
    clock_ms: int | None, batch_df: DataFrame, time_col: str
) -> int | None:
    """Return the greater of ``clock_ms`` and the batch's maximum ``time_col``."""
    return batch_df.agg(
        F.greatest(F.max(time_col), F.lit(clock_ms).cast("bigint"))
    ).first()[0]
