"""Signed journal entries derived from order status transitions, and their totals per channel.

The ledger records *transitions*, so its totals are not the sum of the currently successful orders: a
reopened order that succeeds again is counted twice, latency is never reversed, and moving an order to
another channel does not transfer its amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import elapsed_ms
from tallyline.operators.changelog import CHANGE_ORDER, with_src_rank
from tallyline.operators.scan import with_running_aggregates, total
from tallyline.schemas import FAILED, PROCESSING, SUCCESS

MONEY_TOTAL_TYPE = "decimal(38,2)"

# Maps each channel total to the delta column it sums and its data type.
TOTAL_COLUMNS = {
    "total_amount": ("amount_delta", MONEY_TOTAL_TYPE),
    "success_count": ("success_count_delta", "bigint"),
    "total_latency_ms": ("latency_delta", "bigint"),
    "latency_count": ("latency_count_delta", "bigint"),
}
DELTA_COLUMNS = tuple(delta for delta, _ in TOTAL_COLUMNS.values())


def with_deltas(transitions: DataFrame) -> DataFrame:
    """Add the four delta columns to each transition. ``amount_delta`` is null if it produces no journal entry."""
    old_status = F.col("old_status")
    new_status = F.col("new_status")
    old_amount = F.col("old_amount")
    new_amount = F.col("new_amount")
    is_new_success = (new_status == SUCCESS) & (
        old_status.isNull() | old_status.isin(PROCESSING, FAILED)
    )
    is_reversed = (old_status == SUCCESS) & (new_status == FAILED)
    is_corrected = (
        (old_status == SUCCESS) & (new_status == SUCCESS) & (new_amount != old_amount)
    )
    amount_delta = (
        F.when(is_new_success, new_amount)
        .when(is_reversed, -old_amount)
        .when(is_corrected, new_amount - old_amount)
    )
    latency = F.when(
        is_new_success & (old_status == PROCESSING),
        elapsed_ms(F.col("new_create_time"), F.col("new_finish_time")),
    )
    return transitions.withColumns(
        {
            "amount_delta": amount_delta.cast("decimal(19,2)"),
            "success_count_delta": F.when(is_new_success, 1)
            .when(is_reversed, -1)
            .cast("bigint"),
            "latency_delta": latency,
            "latency_count_delta": F.when(latency.isNotNull(), 1).cast("bigint"),
        }
    )


def bookings(transitions: DataFrame) -> DataFrame:
    """Return at most one journal entry per transition, attributed to the order's channel after the transition."""
    return to_journal_entries(with_deltas(transitions))


def to_journal_entries(transitions_with_deltas: DataFrame) -> DataFrame:
    entries = transitions_with_deltas.filter(F.col("amount_delta").isNotNull())
    return entries.select(
        "src",
        "seq",
        "id",
        "arrival_ms",
        F.col("new_channel").alias("channel"),
        *DELTA_COLUMNS,
    )


def channel_totals(journal: DataFrame) -> DataFrame:
    """Return the totals for every channel with a journal entry, even if they net to zero."""
    sums = [
        F.coalesce(F.sum(delta), F.lit(0)).cast(dtype).alias(name)
        for name, (delta, dtype) in TOTAL_COLUMNS.items()
    ]
    return journal.groupBy("channel").agg(*sums).select("*", average_latency())


def compute_running_totals(journal: DataFrame) -> DataFrame:
    """Compute each channel's running totals after every journal entry, ordered by ``CHANGE_ORDER``, then order ID."""
    aggregates = {
        name: total(F.col(delta)) for name, (delta, _) in TOTAL_COLUMNS.items()
    }
    running_totals = with_running_aggregates(
        with_src_rank(journal), ["channel"], [*CHANGE_ORDER, "id"], **aggregates
    )
    total_cols = [
        F.col(name).cast(dtype).alias(name)
        for name, (_, dtype) in TOTAL_COLUMNS.items()
    ]
    return running_totals.select(
        "src", "seq", "id", "channel", *total_cols, average_latency()
    )


def average_latency() -> Column:
    """Return the mean latency in ms, rounded half-up to two decimals, or 0 if no latency was recorded."""
    count = F.col("latency_count")
    mean = F.col("total_latency_ms").cast("decimal(19,0)") / count.cast("decimal(19,0)")
    return (
        F.when(count > 0, mean)
        .otherwise(0)
        .cast("decimal(20,2)")
        .alias("avg_latency_ms")
    )
