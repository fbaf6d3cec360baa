"""Batch jobs that recompute the channel ledger from the full change history. No state TTL applies unless noted."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.times import utc_date
from tallyline.operators import ledger
from tallyline.operators.changelog import SNAPSHOT_SEQ, scan_order_histories
from tallyline.operators.ledger import MONEY_TOTAL_TYPE
from tallyline.operators.order_state import (
    STATE_TTL_MS,
    compute_expiring_state_steps,
    is_accepted,
    merge_changes,
    compute_state_steps,
)
from tallyline.operators.scan import Frame, OrderedScan, nearest
from tallyline.operators.skew import salted_join
from tallyline.schemas import SUCCESS
from tallyline.sinks.tables import publish, replace_partitions
from tallyline.sources.order_tables import read_stored_changes
from tallyline.workspace import Scratch, materialize, resolve_output_folder


def _load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.bookings(compute_state_steps(read_stored_changes(spark, data_dir)))


def channel_deltas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the journal of signed bookings, which is the audit trail for the channel totals."""
    return publish(
        _load_bookings(spark, data_dir).drop("arrival_ms"),
        resolve_output_folder(spark, "journal", output),
    )


def live_channel_deltas(
    spark: SparkSession, data_dir: str, ttl_ms: int = STATE_TTL_MS
) -> DataFrame:
    """Recompute the journal with the streaming job's state TTL, to validate or restore that job's output."""
    with Scratch(spark) as scratch:
        steps = compute_expiring_state_steps(
            read_stored_changes(spark, data_dir), scratch, ttl_ms
        )
        return materialize(ledger.bookings(steps).drop("arrival_ms"))


def channel_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, success count and latency per channel."""
    return ledger.channel_totals(_load_bookings(spark, data_dir))


def ledger_expiry_drift(
    spark: SparkSession, data_dir: str, ttl_ms: int = STATE_TTL_MS
) -> DataFrame:
    """Compute how far the streaming job's channel totals exceed the true totals because idle order state expires.

    Only orders whose state expired can be booked differently, so only those are recomputed without the TTL.
    """
    changes = read_stored_changes(spark, data_dir)
    with Scratch(spark) as scratch:
        steps = compute_expiring_state_steps(changes, scratch, ttl_ms)
        expired_ids = scratch.keep(steps.filter("expired").select("id").distinct())
        live_steps = scratch.keep(
            salted_join(steps, expired_ids, ["id"], spread_by=["seq"])
        )
        expected_bookings = ledger.bookings(
            compute_state_steps(live_steps.select(*changes.columns))
        )
        negated_bookings = expected_bookings.withColumns(
            {name: -F.col(name) for name in ledger.DELTA_COLUMNS}
        )
        drift = materialize(
            ledger.channel_totals(
                ledger.bookings(live_steps).unionByName(negated_bookings)
            )
        )
    excess_columns = [
        F.col(name).alias(f"excess_{name.removeprefix('total_')}")
        for name in ledger.TOTAL_COLUMNS
    ]
    return drift.filter(
        reduce(or_, [F.col(name) != 0 for name in ledger.TOTAL_COLUMNS])
    ).select("channel", *excess_columns)


def running_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's running totals after every booking."""
    return ledger.compute_running_totals(
        materialize(_load_bookings(spark, data_dir).drop("arrival_ms"))
    )


def daily_channel_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write totals and closing balances per channel and UTC day. A rerun overwrites the partitions it computes.

    A snapshot reflects activity before it was taken, so a midnight snapshot is booked to the previous day.
    """
    booked_ms = F.col("arrival_ms") - (F.col("seq") == SNAPSHOT_SEQ).cast("int")
    daily_totals = (
        _load_bookings(spark, data_dir)
        .groupBy("channel", utc_date(booked_ms).alias("book_date"))
        .agg(
            F.sum(F.greatest("amount_delta", F.lit(0)))
            .cast(MONEY_TOTAL_TYPE)
            .alias("credits"),
            F.sum(F.greatest(-F.col("amount_delta"), F.lit(0)))
            .cast(MONEY_TOTAL_TYPE)
            .alias("debits"),
            F.coalesce(F.sum("success_count_delta"), F.lit(0)).alias("net_successes"),
        )
    )
    # Skew is not a concern for this window: even the busiest channel has only one row per day.
    closing_balance = F.sum(F.col("credits") - F.col("debits")).over(
        Window.partitionBy("channel").orderBy("book_date")
    )
    daily_ledger = daily_totals.withColumn(
        "closing_amount", closing_balance.cast(MONEY_TOTAL_TYPE)
    )
    return replace_partitions(
        daily_ledger,
        resolve_output_folder(spark, "daily_ledger", output),
        ["book_date"],
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose bookings and current state disagree, explaining ledger differences from successful orders."""

    def compute_accepted_steps(df: DataFrame, scan: OrderedScan) -> DataFrame:
        accepted_changes = merge_changes(df, scan).filter(is_accepted())
        return scan.last_step(
            accepted_changes, next_seq=nearest(F.col("seq"), Frame.AFTER)
        )

    steps = ledger.with_deltas(
        scan_order_histories(
            read_stored_changes(spark, data_dir), compute_accepted_steps
        )
    )
    ends_in_success = F.col("next_seq").isNull() & (F.col("new_status") == SUCCESS)
    balances = steps.groupBy("id", F.col("new_channel").alias("channel")).agg(
        F.coalesce(F.sum("amount_delta"), F.lit(0))
        .cast(MONEY_TOTAL_TYPE)
        .alias("booked_amount"),
        F.coalesce(F.sum("success_count_delta"), F.lit(0)).alias("booked_count"),
        F.coalesce(F.max(F.when(ends_in_success, F.col("new_amount"))), F.lit(0)).alias(
            "expected_amount"
        ),
        F.count_if(ends_in_success).alias("expected_count"),
    )
    return balances.filter(
        (F.col("booked_amount") != F.col("expected_amount"))
        | (F.col("booked_count") != F.col("expected_count"))
    )
