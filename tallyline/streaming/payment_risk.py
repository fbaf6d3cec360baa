"""Monitors the payment topic for rapid or large payments, and stores each user's latest alert.

Lateness is evaluated per payment, so the alerts do not depend on batch boundaries. The only state kept between
batches is the maximum event time and the open windows, which amount to a few seconds of traffic.
The maximum is taken over all topic partitions, so an idle partition does not hold back the watermark.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.folders import Folder
from tallyline.functions.money import to_cents
from tallyline.operators import event_time, risk
from tallyline.operators.messages import PAYMENT_FORMAT, decode, get_valid_records
from tallyline.sinks.handover import BatchCheckpoint
from tallyline.sinks.key_value import KeyValueStore, TableStore
from tallyline.sources.topics import Topic, stored_topic
from tallyline.streaming.runtime import Run, advance_clock, create_drain_run
from tallyline.workspace import cached, resolve_output_folder

logger = logging.getLogger(__name__)

_OPEN_WINDOWS = "user_id string, window_start bigint, pay_count bigint, cents double"


class RiskMonitor:
    """Evaluates the risk rules once for each user's window, when the watermark passes the window's end."""

    def __init__(
        self,
        source: Topic,
        store: KeyValueStore,
        run: Run,
        rules: Sequence[risk.Rule] = risk.RULES,
        windows: event_time.SlidingWindows = event_time.RISK_WINDOWS,
        delay_ms: int = event_time.WATERMARK_DELAY_MS,
    ):
        self.source = source
        self.store = store
        self.run = run
        self.rules = rules
        self.windows = windows
        self.delay_ms = delay_ms
        self._handover = BatchCheckpoint(f"{run.progress}/open_windows")

    def start(self, spark: SparkSession) -> StreamingQuery:
        self.run.claim(spark, self.run.quarantine_table.path)

        def decode_payments(messages: DataFrame) -> DataFrame:
            columns = [
                *self.source.arrival_order,
                "is_valid",
                "payload",
                "user_id",
                "amount",
                "event_time",
            ]
            return decode(messages, PAYMENT_FORMAT).select(*columns)

        return self.run.in_steps(
            self.source.stream(spark),
            self.source.step_order(),
            self._judge_batch,
            decode_payments,
        )

    def finish(self, spark: SparkSession) -> None:
        """Close and evaluate the remaining open windows once the input has ended.

        An end-of-input marker makes this idempotent. Payments that arrive afterwards count as late for those windows.
        """
        last_batch_id = self._handover.last_batch(spark)
        if (
            last_batch_id >= 0
            and not (end_marker := self._closure_after(spark, last_batch_id)).exists()
        ):
            self._store_alerts(
                self._handover.rows_after(spark, last_batch_id, _OPEN_WINDOWS)
            )
            end_marker.create()

    def _closure_after(self, spark: SparkSession, batch_id: int) -> Folder:
        return Folder(spark, f"{self.run.progress}/input_ended/batch={batch_id}")

    def _left_by(
        self, spark: SparkSession, batch_id: int
    ) -> tuple[int | None, DataFrame]:
        """Load the maximum event time and the open windows checkpointed after a batch.

        If ``finish`` ran after that batch, the time is advanced past all of those windows and none are returned.
        """
        max_event_time = self._handover.note_after(spark, batch_id)
        open_windows = self._handover.rows_after(spark, batch_id, _OPEN_WINDOWS)
        if max_event_time is not None and self._closure_after(spark, batch_id).exists():
            return min(
                max_event_time + self.windows.size_ms + self.delay_ms, 2**63 - 1
            ), open_windows.limit(0)
        return max_event_time, open_windows

    def _judge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        self.run.set_aside_invalid(batch_df, PAYMENT_FORMAT, batch_id)
        payments = risk.fill_null_user_ids(get_valid_records(batch_df))
        prev_max_event_time, open_windows = self._left_by(spark, batch_id - 1)
        max_event_time = advance_clock(prev_max_event_time, payments, "event_time")
        logger.info(
            "batch %d moves the highest event time from %s to %s",
            batch_id,
            prev_max_event_time,
            max_event_time,
        )
        watermark = F.try_subtract(
            F.lit(max_event_time).cast("bigint"), F.lit(self.delay_ms)
        )
        is_closed = self.windows.is_closed(F.col("window_start"), watermark)
        with cached(
            self._add_on_time(payments, prev_max_event_time, open_windows)
        ) as window_totals:
            self._store_alerts(window_totals.filter(is_closed))
            self._handover.save(
                spark, batch_id, max_event_time, window_totals.filter(~is_closed)
            )

    def _add_on_time(
        self,
        payments: DataFrame,
        prev_max_event_time: int | None,
        open_windows: DataFrame,
    ) -> DataFrame:
        watermarked = event_time.with_watermark(
            payments, self.delay_ms, self.source.arrival_order, prev_max_event_time
        )
        windowed_payments = event_time.assign_open_windows(
            watermarked, self.windows
        ).select(
            "user_id",
            "window_start",
            F.lit(1).alias("pay_count"),
            to_cents(F.col("amount")).alias("cents"),
        )
        return (
            windowed_payments.unionByName(open_windows)
            .groupBy("user_id", "window_start")
            .agg(F.sum("pay_count").alias("pay_count"), F.sum("cents").alias("cents"))
        )

    def _store_alerts(self, closed: DataFrame) -> None:
        """Store each user's latest alert. Windows close in time order, so a batch's latest is the latest overall."""
        alerts = risk.generate_alerts(
            event_time.finalize_windows(closed, self.windows), self.rules
        )
        entries = risk.with_store_entry(risk.latest_alerts(alerts))
        self.store.set_expiring(
            entries.withColumn("ttl_ms", F.lit(risk.ALERT_TTL_MS).cast("bigint"))
        )


def read_stored_alerts(spark: SparkSession, store: TableStore) -> DataFrame:
    return store.live_entries(spark).select(
        F.col("key").alias("store_key"),
        *risk.parse_stored_alert(F.col("value")),
        (F.col("ttl_ms") / 1000).cast("int").alias("ttl_seconds"),
    )


def payment_risk_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the stored payment topic for rapid or large payments, and return each user's stored alert."""
    output_dir = resolve_output_folder(spark, "payment_risk", output)
    store = TableStore(f"{output_dir}/store")
    monitor = RiskMonitor(
        stored_topic(data_dir, "pay_messages"), store, create_drain_run(output_dir)
    )
    monitor.start(spark).awaitTermination()
    monitor.finish(spark)
    return read_stored_alerts(spark, store)
