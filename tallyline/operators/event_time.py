"""Sliding windows, watermarks and late data handling based on ``event_time``.

Spark's streaming watermark advances between micro-batches, so which events it drops depends on the
batch boundaries. The watermark here advances with every event, in arrival order. Lateness therefore
depends only on the data, and a backfill can reproduce the results of the live job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.money import to_rounded_amount, sum_cents
from tallyline.functions.times import floor_to
from tallyline.operators.scan import (
    Frame,
    highest,
    nearest,
    row_number,
    with_running_aggregates,
)
from tallyline.operators.skew import salted_join
from tallyline.workspace import Scratch, materialize

# Maximum out-of-orderness, and the idle time after which a topic partition stops holding back the watermark.
WATERMARK_DELAY_MS = 5_000
IDLE_TIMEOUT_MS = 10_000


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows that start at every multiple of the slide. A bound that overflows 64 bits is null."""

    size_ms: int = 10_000
    slide_ms: int = 5_000

    def __post_init__(self):
        if not 0 < self.slide_ms <= self.size_ms or self.size_ms % self.slide_ms:
            raise ValueError("the window size must be a positive multiple of the slide")

    @property
    def offsets(self) -> range:
        """The start offsets of the panes within a window. Each pane is one slide long."""
        return range(0, self.size_ms, self.slide_ms)

    def pane(self, event_time: Column) -> Column:
        return floor_to(event_time, self.slide_ms)

    def starts(self, event_time: Column) -> list[Column]:
        """Return the start of each window that contains ``event_time``."""
        return [
            F.try_subtract(self.pane(event_time), F.lit(offset))
            for offset in self.offsets
        ]

    def end(self, start: Column) -> Column:
        return F.try_add(start, F.lit(self.size_ms))

    def is_closed(self, start: Column, watermark: Column) -> Column:
        return F.coalesce(self.end(start) <= watermark, F.lit(False))

    def missed(self, event_time: Column, watermark: Column) -> Column:
        """Count the windows containing ``event_time`` that the watermark has already closed."""
        return sum(
            self.is_closed(start, watermark).cast("int")
            for start in self.starts(event_time)
        )


RISK_WINDOWS = SlidingWindows()


def with_watermark(
    events: DataFrame,
    delay_ms: int = WATERMARK_DELAY_MS,
    order_by: Sequence[str] = ("seq",),
    prior_max_time: int | None = None,
) -> DataFrame:
    """Add each event's ``watermark``: the maximum event time among earlier arrivals, minus the delay.

    ``prior_max_time`` is the maximum event time seen before any of these events arrived.
    """
    with_running_max = with_running_aggregates(
        events, [], order_by, watermark=highest(F.col("event_time"), Frame.BEFORE)
    )
    max_event_time = F.greatest("watermark", F.lit(prior_max_time).cast("bigint"))
    return with_running_max.withColumn(
        "watermark", F.try_subtract(max_event_time, F.lit(delay_ms))
    )


def assign_windows(
    events: DataFrame, windows: SlidingWindows = RISK_WINDOWS
) -> DataFrame:
    """Explode events into one row per event and ``window_start``."""
    return events.withColumn(
        "window_start", F.explode(F.array(*windows.starts(F.col("event_time"))))
    )


def assign_open_windows(
    watermarked: DataFrame, windows: SlidingWindows = RISK_WINDOWS
) -> DataFrame:
    """Like ``assign_windows``, but exclude windows that were already closed when the event arrived."""
    return assign_windows(watermarked, windows).filter(
        ~windows.is_closed(F.col("window_start"), F.col("watermark"))
    )


def aggregate_payments(payments: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``pay_count`` and total ``cents`` per key."""
    return payments.groupBy(*keys).agg(
        F.count("*").alias("pay_count"), sum_cents().alias("cents")
    )


def finalize_windows(
    totals: DataFrame, windows: SlidingWindows = RISK_WINDOWS
) -> DataFrame:
    """Convert totals per user and window start into the rows that the risk rules evaluate."""
    return totals.select(
        "user_id",
        "window_start",
        windows.end(F.col("window_start")).alias("window_end"),
        "pay_count",
        to_rounded_amount(F.col("cents")).alias("amount_sum"),
    )


def aggregate_windows(
    payments: DataFrame, windows: SlidingWindows = RISK_WINDOWS
) -> DataFrame:
    """Compute the payment count and amount per user and window, including all late payments."""
    return finalize_windows(
        aggregate_payments(
            assign_windows(payments, windows), "user_id", "window_start"
        ),
        windows,
    )


def with_trailing_totals(
    payments: DataFrame, span_ms: int = RISK_WINDOWS.size_ms
) -> DataFrame:
    """Add the user's ``pay_count`` and ``cents`` over the trailing ``span_ms`` ending at each payment's event time.

    Time is split into buckets of ``span_ms``, so a trailing window is a suffix of one bucket plus a prefix
    of the next. Payments are pre-aggregated per millisecond, which limits each window partition to
    ``2 * span_ms`` rows regardless of how many payments the user has.
    """
    totals_per_ms = aggregate_payments(payments, "user_id", "event_time")
    is_original = F.col("is_own")
    with_shifted_copies = totals_per_ms.withColumn(
        "is_own", F.explode(F.lit([True, False]))
    ).withColumn(
        "place",
        F.when(is_original, F.col("event_time")).otherwise(
            F.try_add("event_time", F.lit(span_ms))
        ),
    )
    bucket_window = Window.partitionBy("user_id", "bucket")
    prefix_window = bucket_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = bucket_window.orderBy(
        F.desc("place"), F.desc("is_own")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing_sum(col_name: str) -> Column:
        current_bucket_sum = F.sum(
            F.when(is_original, F.col(col_name)).otherwise(0)
        ).over(prefix_window)
        previous_bucket_sum = F.sum(
            F.when(is_original, 0).otherwise(F.col(col_name))
        ).over(suffix_window)
        return (current_bucket_sum + previous_bucket_sum).alias(col_name)

    trailing_totals = with_shifted_copies.withColumn(
        "bucket", floor_to(F.col("place"), span_ms)
    ).select(
        "user_id",
        "event_time",
        "is_own",
        trailing_sum("pay_count"),
        trailing_sum("cents"),
    )
    return salted_join(
        payments,
        trailing_totals.filter(is_original).drop("is_own"),
        ["user_id", "event_time"],
        spread_by=["seq"],
    )


def compute_partition_watermarks(
    events: DataFrame,
    tick_ms: int = 5_000,
    delay_ms: int = WATERMARK_DELAY_MS,
    idle_ms: int = IDLE_TIMEOUT_MS,
) -> DataFrame:
    """Compute the minimum watermark across topic partitions at each tick that follows an arrival.

    ``strict_watermark`` covers every partition seen so far. ``watermark`` covers only those with an arrival
    in the last ``idle_ms``, and never decreases. After the first aggregation, the cost depends on the number
    of ticks and partitions rather than the number of events.
    """
    with Scratch(events.sparkSession) as scratch:
        tick_watermarks = materialize(
            _compute_tick_watermarks(events, tick_ms, delay_ms, idle_ms, scratch)
        )
    return with_running_aggregates(
        tick_watermarks, [], ["tick_ms"], watermark=highest(F.col("watermark"))
    )


def _compute_tick_watermarks(
    events: DataFrame, tick_ms: int, delay_ms: int, idle_ms: int, scratch: Scratch
) -> DataFrame:
    tick = (floor_to(F.col("arrival_ms"), tick_ms) + tick_ms).alias("tick_ms")
    partition_stats = scratch.keep(
        events.groupBy("partition_no", tick).agg(
            F.max("event_time").alias("high"), F.max("arrival_ms").alias("last_arrival")
        )
    )
    ticks = scratch.keep(
        with_running_aggregates(
            partition_stats.select("tick_ms").distinct(),
            [],
            ["tick_ms"],
            tick_no=row_number(),
        )
    )
    partition_watermarks = with_running_aggregates(
        scratch.keep(partition_stats.join(ticks, "tick_ms")),
        ["partition_no"],
        ["tick_no"],
        mark=highest(F.col("high") - delay_ms),
        next_no=nearest(F.col("tick_no"), Frame.AFTER),
    )
    # Forward-fill each partition's watermark across ticks until its next arrival.
    fill_until_tick = F.coalesce(F.col("next_no") - 1, F.lit(ticks.count()))
    forward_filled = partition_watermarks.select(
        "mark",
        "last_arrival",
        F.explode(F.sequence("tick_no", fill_until_tick)).alias("tick_no"),
    )
    is_active = F.col("last_arrival") >= F.col("tick_ms") - idle_ms
    return (
        forward_filled.join(ticks, "tick_no")
        .groupBy("tick_no", "tick_ms")
        .agg(
            F.count_if(is_active).cast("int").alias("active_partitions"),
            F.min("mark").alias("strict_watermark"),
            F.min(F.when(is_active, F.col("mark"))).alias("watermark"),
        )
        .drop("tick_no")
    )
