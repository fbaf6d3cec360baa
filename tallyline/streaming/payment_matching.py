"""Matches the order stream to the payment stream to identify unpaid orders.

Payments have no order ID, so each order is matched to the first payment with the same user and amount within
the maximum wait. A stream-stream join would pair every order with every such payment, which is quadratic for a
high-volume user who repeats the same amount. An as-of join over stored orders and payments avoids this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.times import MINUTE_MS, time_bucket_index
from tallyline.operators.joins import semi_join_by_keys
from tallyline.operators.orders import sales
from tallyline.operators.ranges import compute_covering_ranges, overlaps_ranges
from tallyline.operators.timeline import asof_join
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.runtime import (
    Run,
    multiplex_streams,
    run_concurrently,
    create_drain_run,
    select_stream,
)
from tallyline.workspace import Scratch, resolve_output_folder

_PAYMENTS = "pay_seq bigint, user_id string, amount double, event_time bigint"
_MATCHES = "order_seq bigint, user_id string, amount double, ts bigint, pay_seq bigint, wait_ms bigint"
_BUYER = ["user_id", "amount"]


class PaymentMatcher:
    """Maintains one row per order, and updates it if a payment with an earlier event time arrives, however late."""

    def __init__(self, output: str, run: Run, max_wait_ms: int = 15 * MINUTE_MS):
        self.run = run
        self.max_wait_ms = max_wait_ms
        self._matches = KeyedTable(output, _MATCHES, ["order_seq"], cluster_by="ts")
        self._payments = KeyedTable(
            f"{run.progress}/payments", _PAYMENTS, ["pay_seq"], cluster_by="event_time"
        )

    def start(
        self, spark: SparkSession, orders: DataFrame, payments: DataFrame
    ) -> StreamingQuery:
        self.run.claim(spark, self._matches.path)
        multiplexed = multiplex_streams(
            orders=sales(orders).select(F.col("seq").alias("order_seq"), *_BUYER, "ts"),
            payments=payments.dropna(subset="user_id").select(
                F.col("seq").alias("pay_seq"), *_BUYER, "event_time"
            ),
        )
        return self.run.for_each_batch(multiplexed, self._match_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._matches.read(spark).drop("ts")

    def _match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        orders, new_payments = select_stream(batch_df, "orders"), select_stream(
            batch_df, "payments"
        )
        payments = new_payments
        with Scratch(spark) as scratch:
            if batch_id > 0:
                orders_to_rematch = self._stored_near(
                    self._matches, batch_id, new_payments, "event_time", direction=-1
                )
                orders = orders.unionByName(
                    scratch.keep(orders_to_rematch.select(*orders.columns))
                )
                candidate_payments = self._stored_near(
                    self._payments, batch_id, orders, "ts", direction=1
                )
                payments = payments.unionByName(scratch.keep(candidate_payments))
            run_concurrently(
                spark,
                lambda: self._matches.merge(
                    self._first_payments(orders, payments), batch_id
                ),
                lambda: self._payments.merge(new_payments, batch_id),
            )

    def _stored_near(
        self,
        table: KeyedTable,
        batch_id: int,
        probe_df: DataFrame,
        time: str,
        direction: int,
    ) -> DataFrame:
        """Return the stored rows that match a row of ``probe_df`` on user, amount and time bucket.

        Buckets are ``max_wait_ms`` wide. The adjacent bucket in ``direction`` also counts as a match.
        """
        stored_time = F.col(table.cluster_by)
        range_filter = overlaps_ranges(
            compute_covering_ranges(probe_df, time),
            table.cluster_by,
            margin=self.max_wait_ms,
        )
        stored_df = table.read(
            probe_df.sparkSession, before=batch_id, where=range_filter
        )
        bucket = time_bucket_index(F.col(time), self.max_wait_ms)
        lookup_keys = probe_df.select(
            *_BUYER, F.explode(F.array(bucket, bucket + direction)).alias("slot")
        )
        bucketed_df = stored_df.withColumn(
            "slot", time_bucket_index(stored_time, self.max_wait_ms)
        )
        return semi_join_by_keys(bucketed_df, lookup_keys).drop("slot")

    def _first_payments(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        joined_df = asof_join(
            orders,
            payments,
            _BUYER,
            ("ts", "order_seq"),
            ("event_time", "pay_seq"),
            forward=True,
        )
        wait_ms = F.try_subtract("match.event_time", "ts")
        is_on_time = wait_ms <= self.max_wait_ms
        return joined_df.withColumns(
            {
                "pay_seq": F.when(is_on_time, F.col("match.pay_seq")),
                "wait_ms": F.when(is_on_time, wait_ms),
            }
        )


def order_payment_match_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored orders and payments, and return each order with its payment within 15 minutes, if any."""
    output_dir = resolve_output_folder(spark, "payment_matching", output)
    matcher = PaymentMatcher(f"{output_dir}/matches", create_drain_run(output_dir))
    limits = matcher.run.source_limits
    orders, payments = (
        stream_table(spark, data_dir, table, **limits)
        for table in ("order_events", "pay_events")
    )
    matcher.start(spark, orders, payments).awaitTermination()
    return matcher.read(spark)
