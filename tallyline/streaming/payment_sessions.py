"""Sessionizes each user's payments with a one-minute inactivity gap.

Spark's ``session_window`` either drops late rows or rewrites all sessions in every batch, and it sends
all of a user's rows to one task. This job merges each batch into a stored session table instead, so
a payment can extend or merge sessions no matter how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.money import to_rounded_amount, to_cents
from tallyline.functions.times import MINUTE_MS, floor_to
from tallyline.operators.joins import semi_join_by_keys
from tallyline.operators.ranges import compute_covering_ranges, overlaps_ranges
from tallyline.operators.timeline import merge_intervals
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import Scratch, resolve_output_folder

_SESSIONS = "user_id string, first_time bigint, last_time bigint, pay_count bigint, cents double"
_KEY = ["user_id", "first_time"]


class PaymentSessions:
    """Maintains and reads the session table at ``output``."""

    def __init__(self, output: str, run: Run, gap_ms: int = MINUTE_MS):
        self.run = run
        self._table = KeyedTable(output, _SESSIONS, _KEY, cluster_by="first_time")
        self.gap_ms = gap_ms

    def start(self, spark: SparkSession, payments: DataFrame) -> StreamingQuery:
        self.run.claim(spark, self._table.path)
        single_payment_sessions = payments.select(
            "user_id",
            F.col("event_time").alias("first_time"),
            F.col("event_time").alias("last_time"),
            F.lit(1).alias("pay_count"),
            to_cents(F.col("amount")).alias("cents"),
        )
        return self.run.for_each_batch(single_payment_sessions, self._merge_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self._table.read(spark)
            .withColumn("amount_sum", to_rounded_amount(F.col("cents")))
            .drop("cents")
        )

    def _merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with Scratch(spark) as scratch:
            affected_sessions = (
                scratch.keep(self._touched_sessions(batch_df, batch_id))
                if batch_id > 0
                else batch_df.limit(0)
            )
            fragments = scratch.keep(
                self._join_close_starts(batch_df.unionByName(affected_sessions))
            )
            merged_sessions = merge_intervals(
                fragments,
                ["user_id"],
                "first_time",
                "last_time",
                self.gap_ms,
                sums=["pay_count", "cents"],
            )
            # A stored session whose first_time no longer starts a session gets null totals, marking it for deletion.
            previous_bounds = affected_sessions.select(*_KEY, "last_time")
            updates = _merge_session_fragments(
                merged_sessions.unionByName(previous_bounds, allowMissingColumns=True),
                F.col("first_time"),
            )
            self._table.merge(updates, batch_id, delete=F.col("pay_count").isNull())

    def _touched_sessions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions in time buckets that are within one gap of a new payment by the same user.

        A session's end time never decreases, so the time filter can safely be pushed down to the scan.
        """
        range_filter = overlaps_ranges(
            compute_covering_ranges(batch_df, "first_time"),
            "first_time",
            "last_time",
            self.gap_ms,
        )
        stored_sessions = self._table.read(
            batch_df.sparkSession, before=batch_id, where=range_filter
        )
        lookup_keys = batch_df.select("user_id", self._slots(margin=1))
        return (
            semi_join_by_keys(
                stored_sessions.select("*", self._slots(margin=0)), lookup_keys
            )
            .drop("slot")
            .dropDuplicates(_KEY)
        )

    def _slots(self, margin: int) -> Column:
        """Explode a session, padded by ``margin`` gaps, into one ``slot`` row per 64-gap time bucket it overlaps."""
        first_index, last_index = (
            F.call_function("div", F.col(col_name), F.lit(self.gap_ms))
            for col_name in ("first_time", "last_time")
        )
        return F.explode(
            F.sequence(
                F.shiftright(first_index - margin, 6),
                F.shiftright(last_index + margin, 6),
            )
        ).alias("slot")

    def _join_close_starts(self, fragments: DataFrame) -> DataFrame:
        """Pre-aggregate fragments that start in the same gap-wide bucket, to reduce skew before any sort.

        Such fragments always belong to the same session.
        """
        return _merge_session_fragments(
            fragments, floor_to(F.col("first_time"), self.gap_ms)
        )


def _merge_session_fragments(fragments: DataFrame, bucket: Column) -> DataFrame:
    merged_df = fragments.groupBy("user_id", bucket.alias("slot")).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("pay_count").alias("pay_count"),
        F.sum("cents").alias("cents"),
    )
    return merged_df.drop("slot")


def payment_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored payments, and return each user's sessions, using a one-minute inactivity gap."""
    output_dir = resolve_output_folder(spark, "payment_sessions", output)
    sessions = PaymentSessions(f"{output_dir}/sessions", create_drain_run(output_dir))
    sessions.start(
        spark, stream_table(spark, data_dir, "pay_events", **sessions.run.source_limits)
    ).awaitTermination()
    return sessions.read(spark)
