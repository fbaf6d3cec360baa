"""Raises an alert for every live order that is not settled within a timeout after its processing began.

The clock is the feed's maximum arrival time, so an order times out even if it never changes again. Pending timers
are checkpointed between batches, so finding the expired ones does not require scanning the full timer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.times import MINUTE_MS
from tallyline.operators.scan import OrderedScan, lowest
from tallyline.schemas import FAILED, PROCESSING, SUCCESS
from tallyline.sinks.handover import BatchCheckpoint
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.runtime import Run, advance_clock, create_drain_run
from tallyline.workspace import cached, resolve_output_folder

_ALERTS = "id bigint, channel string, amount decimal(18,2), started_ms bigint, deadline_ms bigint"
_WATCHES = f"{_ALERTS}, seq bigint, is_settled boolean"


class TimeoutMonitor:
    """Starts a timer at each order's first ``PROCESSING`` row and raises an alert when it expires.

    An alert is retracted if a later batch shows that the order settled by its deadline.
    """

    def __init__(self, output: str, run: Run, timeout_ms: int = 30 * MINUTE_MS):
        self.run = run
        self.timeout_ms = timeout_ms
        self.alerts = KeyedTable(output, _ALERTS, ["id"])
        self._watches = KeyedTable(
            f"{run.progress}/watches", _WATCHES, ["id"], cluster_by="id"
        )
        self._handover = BatchCheckpoint(f"{run.progress}/clock")

    def start(self, spark: SparkSession, feed: DataFrame) -> StreamingQuery:
        self.run.claim(spark, self.alerts.path)
        status = F.when(F.col("op").isin("c", "u"), F.col("new_row.status")).alias(
            "status"
        )
        changes = feed.select(
            "id", "seq", "arrival_ms", status, "new_row.channel", "new_row.amount"
        )
        return self.run.in_steps(changes, "seq", self._watch_batch)

    def _watch_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        prev_clock_ms = self._handover.note_after(spark, batch_id - 1)
        clock_ms = advance_clock(prev_clock_ms, batch_df, "arrival_ms")
        is_expired = F.col("deadline_ms") < F.lit(clock_ms)
        was_expired = F.col("deadline_ms") < (
            -(2**63) if prev_clock_ms is None else prev_clock_ms
        )
        with cached(self._updated_watches(batch_df, batch_id)) as updated_timers:
            self._watches.merge(updated_timers, batch_id)
            unchanged_timers = self._handover.rows_after(
                spark, batch_id - 1, _WATCHES
            ).join(updated_timers, "id", "anti")
            pending_timers = unchanged_timers.unionByName(
                updated_timers.filter(~was_expired & ~F.col("is_settled"))
            )
            alert_updates = pending_timers.filter(is_expired).unionByName(
                updated_timers.filter(was_expired)
            )
            self.alerts.merge(alert_updates, batch_id, delete=F.col("is_settled"))
            self._handover.save(
                spark, batch_id, clock_ms, pending_timers.filter(~is_expired)
            )

    def _updated_watches(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the timer for each started order in the batch. Stored timers are replayed as ``PROCESSING`` rows."""
        status_changes = batch_df.filter(
            F.col("status").isin(PROCESSING, SUCCESS, FAILED)
        )
        stored_timers = self._watches.read(
            batch_df.sparkSession, before=batch_id, matching=status_changes.select("id")
        )
        restored_changes = stored_timers.withColumns(
            {"arrival_ms": F.col("started_ms"), "status": F.lit(PROCESSING)}
        )
        scan = OrderedScan.plan(status_changes, ["id"], ["seq"])
        history = scan.without_mass_copies(status_changes).unionByName(
            restored_changes.select(*status_changes.columns, "is_settled"),
            allowMissingColumns=True,
        )
        is_start = F.col("status") == PROCESSING
        start_candidate = F.struct(
            "seq", F.col("arrival_ms").alias("started_ms"), "channel", "amount"
        )
        with_start = scan.last_step(
            history, start=lowest(F.when(is_start, start_candidate))
        )
        deadline = F.col("start.started_ms") + self.timeout_ms
        is_settled = F.coalesce(
            "is_settled", ~is_start & (F.col("arrival_ms") <= deadline)
        )
        timers = (
            with_start.filter(F.col("start").isNotNull())
            .groupBy("id")
            .agg(F.min("start").alias("start"), F.max(is_settled).alias("is_settled"))
        )
        return timers.select(
            "id", "start.*", deadline.alias("deadline_ms"), "is_settled"
        )


def order_timeout_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the live table's stored change feed, and return the orders that did not settle within 30 minutes."""
    output_dir = resolve_output_folder(spark, "order_timeouts", output)
    monitor = TimeoutMonitor(f"{output_dir}/alerts", create_drain_run(output_dir))
    monitor.start(
        spark, stream_table(spark, data_dir, "hot_order_changes")
    ).awaitTermination()
    return monitor.alerts.read(spark)
