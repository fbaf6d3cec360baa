"""Payment window and watermark analysis: which late events the streaming risk job drops, and their impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import to_rounded_amount, sum_cents, to_cents
from tallyline.operators import event_time
from tallyline.operators.event_time import WATERMARK_DELAY_MS, RISK_WINDOWS
from tallyline.operators.risk import RULES, Rule
from tallyline.operators.scan import Frame, highest, with_running_aggregates
from tallyline.sinks.tables import publish
from tallyline.sources.tables import read_table
from tallyline.workspace import resolve_output_folder

CANDIDATE_DELAYS_MS = (0, 1_000, 5_000, 10_000, 30_000, 60_000, 600_000, 3_600_000)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_events")


def sliding_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's payment count and amount over ten-second sliding windows, including late payments."""
    return event_time.aggregate_windows(_payments(spark, data_dir))


def watermark_trace(
    spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return each payment with the watermark at its arrival, to debug windows that close too early."""
    watermarked = event_time.with_watermark(_payments(spark, data_dir), delay_ms)
    return watermarked.select("seq", "user_id", "event_time", "watermark")


def idle_aware_watermark(
    spark: SparkSession, data_dir: str, idle_ms: int = event_time.IDLE_TIMEOUT_MS
) -> DataFrame:
    """Compute the watermark across the topic's partitions, both including and excluding idle partitions."""
    return event_time.compute_partition_watermarks(
        _payments(spark, data_dir), idle_ms=idle_ms
    )


def on_time_window_totals(
    spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Reproduce the streaming job's window totals, excluding late payments and windows that are still open."""
    payments = _payments(spark, data_dir)
    last_watermark = F.lit(payments.agg(F.max("event_time") - delay_ms).first()[0])
    on_time_payments = event_time.assign_open_windows(
        event_time.with_watermark(payments, delay_ms)
    )
    closed_window_payments = on_time_payments.filter(
        RISK_WINDOWS.is_closed(F.col("window_start"), last_watermark)
    )
    return event_time.finalize_windows(
        event_time.aggregate_payments(closed_window_payments, "user_id", "window_start")
    )


def late_payments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Write the payments that the streaming job drops from one or both of their windows to a side output table."""
    with_lateness = event_time.with_watermark(
        _payments(spark, data_dir), delay_ms
    ).select(
        "seq",
        "user_id",
        "amount",
        "event_time",
        F.try_subtract("watermark", "event_time").alias("late_ms"),
        RISK_WINDOWS.missed(F.col("event_time"), F.col("watermark")).alias(
            "windows_missed"
        ),
    )
    return publish(
        with_lateness.filter(F.col("windows_missed") > 0),
        resolve_output_folder(spark, "late_payments", output),
    )


def fast_clock_impact(
    spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return future-dated payments with the count and amount of payments that their clock skew made late.

    A single fast clock advances the global watermark. A late payment is attributed to the payment that set its
    watermark if it misses more windows than it would with every event time capped at its arrival time.
    """
    event_ms = F.col("event_time")
    arrival_ms = F.col("arrival_ms")
    event_struct = F.struct(
        "event_time", (-F.col("seq")).alias("earliest"), "seq", "user_id", "arrival_ms"
    )
    with_running_max = with_running_aggregates(
        _payments(spark, data_dir),
        [],
        ["seq"],
        leader=highest(event_struct, Frame.BEFORE),
        capped=highest(F.least(event_ms, arrival_ms), Frame.BEFORE),
    )
    windows_missed = RISK_WINDOWS.missed(
        event_ms, F.col("leader.event_time") - delay_ms
    )
    windows_missed_without_skew = RISK_WINDOWS.missed(
        event_ms, F.col("capped") - delay_ms
    )
    future_dated_event = F.when(
        event_ms > arrival_ms,
        F.struct(
            event_struct.alias("cause"), F.lit(None).cast("double").alias("amount")
        ),
    )
    late_attribution = F.when(
        windows_missed > windows_missed_without_skew,
        F.struct(F.col("leader").alias("cause"), "amount"),
    )
    ahead_ms = (F.col("cause.event_time") - F.col("cause.arrival_ms")).alias("ahead_ms")
    return (
        with_running_max.select(F.inline(F.array(future_dated_event, late_attribution)))
        .dropna(subset="cause")
        .groupBy("cause.seq", "cause.user_id", ahead_ms)
        .agg(
            F.count("amount").alias("payments_made_late"),
            to_rounded_amount(F.coalesce(sum_cents(), F.lit(0))).alias(
                "amount_made_late"
            ),
        )
    )


def late_alert_compensation(
    spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return the alerts to raise, amend or retract once late payments are included."""
    windowed_payments = event_time.assign_windows(
        event_time.with_watermark(_payments(spark, data_dir), delay_ms)
    )
    is_on_time = ~RISK_WINDOWS.is_closed(F.col("window_start"), F.col("watermark"))
    totals = windowed_payments.groupBy("user_id", "window_start").agg(
        F.count_if(is_on_time).alias("live_pay_count"),
        F.count("*").alias("full_pay_count"),
        to_rounded_amount(
            F.sum(F.when(is_on_time, to_cents(F.col("amount"))).otherwise(0))
        ).alias("live_amount_sum"),
        to_rounded_amount(sum_cents()).alias("full_amount_sum"),
    )
    affected_windows = totals.filter(F.col("live_pay_count") < F.col("full_pay_count"))
    corrections = affected_windows.select(
        "user_id", "window_start", F.inline(F.array(*map(_correction, RULES)))
    )
    return corrections.dropna(subset="correction")


def _correction(rule: Rule) -> Column:
    live_measure = F.col(f"live_{rule.measure}")
    full_measure = F.col(f"full_{rule.measure}")
    was_raised = rule.is_raised_by(live_measure)
    is_raised = rule.is_raised_by(full_measure)
    correction = (
        F.when(~was_raised & is_raised, "raise")
        .when(was_raised & ~is_raised, "retract")
        .when(was_raised & (live_measure != full_measure), "amend")
    )
    return F.struct(
        F.lit(rule.code).alias("rule_code"),
        correction.alias("correction"),
        live_measure.cast("double").alias("live_measure"),
        full_measure.cast("double").alias("full_measure"),
    )


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Count the payments that each candidate watermark delay would drop, evaluating all delays in a single pass."""

    def count_by_lateness(delay_ms: int) -> Column:
        windows_missed = RISK_WINDOWS.missed(
            F.col("event_time"), F.col("watermark") - delay_ms
        )
        return F.struct(
            F.lit(delay_ms).cast("bigint").alias("delay_ms"),
            F.count_if(windows_missed == 0).alias("on_time"),
            F.count_if(windows_missed == 1).alias("missed_one"),
            F.count_if(windows_missed == 2).alias("missed_both"),
        )

    zero_delay_df = event_time.with_watermark(_payments(spark, data_dir), delay_ms=0)
    return zero_delay_df.agg(
        F.array(*map(count_by_lateness, delays_ms)).alias("sweep")
    ).select(F.inline("sweep"))
