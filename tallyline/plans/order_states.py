"""Reports on each order's merged state over the full change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR_MS, elapsed_ms, floor_to
from tallyline.operators import order_state
from tallyline.operators.joins import join_on_keys
from tallyline.operators.ledger import MONEY_TOTAL_TYPE
from tallyline.operators.order_state import STATE_TTL_MS, is_accepted
from tallyline.operators.percentiles import exact_percentiles
from tallyline.schemas import FAILED, ORDER_FIELDS, PROCESSING, SUCCESS
from tallyline.sinks.tables import publish
from tallyline.sources.order_tables import read_stored_changes
from tallyline.workspace import Scratch, materialize, resolve_output_folder


def _load_state_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_state.compute_state_steps(read_stored_changes(spark, data_dir))


def accepted_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes applied to the ledger, which excludes stale updates and deletes from the live table."""
    return (
        _load_state_steps(spark, data_dir)
        .filter(is_accepted())
        .select("src", "seq", "id", "op_type", *ORDER_FIELDS)
    )


def ignored_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that the ledger ignores, with the reason for each."""
    skipped = _load_state_steps(spark, data_dir).filter(~is_accepted())
    renamed = skipped.withColumnsRenamed(
        {"skipped": "reason", "old_update_time": "stored_update_time"}
    )
    return renamed.select(
        "src", "seq", "id", "reason", "update_time", "stored_update_time"
    )


def order_state_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each order's merged state, for audits and point-in-time lookups."""
    versions = order_state.build_state_versions(read_stored_changes(spark, data_dir))
    return publish(versions, resolve_output_folder(spark, "order_history", output))


def state_expiry_events(
    spark: SparkSession, data_dir: str, ttl_ms: int = STATE_TTL_MS
) -> DataFrame:
    """Return changes that arrive after their order's state TTL has expired, with any double-counted revenue."""
    is_rebooked = (F.col("status") == SUCCESS) & (F.col("idle_status") == SUCCESS)
    expired_status = F.col("idle_status").alias("forgotten_status")
    rebooked_amount = (
        F.when(is_rebooked, F.col("new_amount")).otherwise(0).alias("rebooked_amount")
    )
    with Scratch(spark) as scratch:
        expired = order_state.compute_expiring_state_steps(
            read_stored_changes(spark, data_dir), scratch, ttl_ms
        ).filter("expired")
        return materialize(
            expired.select(
                "src", "seq", "id", "idle_ms", expired_status, rebooked_amount
            )
        )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, including those for which the ledger has no rule."""
    return (
        _load_state_steps(spark, data_dir)
        .filter(is_accepted())
        .groupBy("old_status", "new_status")
        .agg(
            F.count("*").alias("steps"),
            F.count_distinct("id").alias("order_count"),
            F.sum("new_amount").cast(MONEY_TOTAL_TYPE).alias("amount_sum"),
        )
    )


def order_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current channel, status and create-to-finish latency in milliseconds."""
    latency = elapsed_ms(F.col("create_time"), F.col("finish_time")).alias("latency_ms")
    return order_state.get_current_states(_load_state_steps(spark, data_dir)).select(
        "id", "channel", "status", latency
    )


def channel_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's success rate and the exact latency percentiles of its successful orders."""
    is_success = F.col("status") == SUCCESS
    histogram = materialize(
        order_latencies(spark, data_dir)
        .groupBy("channel", F.when(is_success, F.col("latency_ms")).alias("latency_ms"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_success).alias("successes"),
            F.count_if(F.col("status") == FAILED).alias("failures"),
        )
    )
    counts = histogram.groupBy("channel").agg(
        *[F.sum(name).alias(name) for name in ("order_count", "successes", "failures")]
    )
    success_rates = counts.withColumn(
        "success_rate",
        F.try_divide("successes", F.col("successes") + F.col("failures")),
    )
    percentiles = exact_percentiles(
        histogram,
        ["channel"],
        "latency_ms",
        "order_count",
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
    )
    return join_on_keys(success_rates, percentiles, ["channel"], "left")


def processing_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and amount of orders still processing per channel at the end of each hour."""

    def backlog_delta(prefix: str, sign: int) -> Column:
        delta = F.struct(
            F.col(f"{prefix}_channel").alias("channel"),
            F.lit(sign).alias("orders"),
            (F.col(f"{prefix}_amount") * sign).alias("amount"),
        )
        return F.when(F.col(f"{prefix}_status") == PROCESSING, delta)

    hour_start = floor_to(F.col("arrival_ms"), HOUR_MS).alias("hour_start")
    accepted = _load_state_steps(spark, data_dir).filter(is_accepted())
    deltas = accepted.select(
        hour_start, F.inline(F.array(backlog_delta("old", -1), backlog_delta("new", 1)))
    ).dropna(subset="orders")
    hourly_deltas = deltas.groupBy("channel", "hour_start").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
    # Pre-aggregation leaves at most one row per channel and hour, so a busy channel cannot skew this window.
    running_window = Window.partitionBy("channel").orderBy("hour_start")
    return hourly_deltas.select(
        "channel",
        "hour_start",
        F.sum("orders").over(running_window).alias("open_orders"),
        F.sum("amount")
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("open_amount"),
    )
