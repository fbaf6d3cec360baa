"""As-of joins and interval merging. Both sort rows by time instead of using a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.scan import (
    Frame,
    OrderedScan,
    highest,
    nearest,
    with_running_aggregates,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row: the last right row with the same key at or before its time, or null.

    With ``forward``, match the first right row at or after that time. ``left_order`` and ``right_order``
    each name a time column and an integer tiebreaker column. Key comparison is null-safe.
    """
    payload = F.struct(
        *[column for column in right.columns if column not in keys]
    ).alias("match")

    def build_sort_columns(order: tuple[str, str], side: int) -> list:
        return [
            F.col(order[0]).alias("_time"),
            F.lit(side).alias("_side"),
            F.col(order[1]).alias("_tie"),
        ]

    # On equal timestamps, sort right rows so that they fall inside the left row's window frame.
    candidates = right.select(
        *keys, payload, *build_sort_columns(right_order, 1 if forward else -1)
    )
    timeline = left.select("*", *build_sort_columns(left_order, 0)).unionByName(
        candidates, allowMissingColumns=True
    )
    match = nearest(F.col("match"), Frame.AFTER if forward else Frame.BEFORE)
    matched = with_running_aggregates(
        timeline, keys, ["_time", "_side", "_tie"], match=match
    )
    return matched.filter(F.col("_side") == 0).select(*left.columns, "match")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing the ``sums`` columns.

    Start values must be unique within a key. The input is read more than once.
    """
    scan = OrderedScan.plan(intervals, keys, [start_col])
    with_max_end = scan.step(intervals, _reach=highest(F.col(end_col), Frame.BEFORE))
    is_within_gap = F.coalesce(
        F.try_subtract(start_col, "_reach") <= max_gap, F.lit(False)
    )
    with_group_start = scan.last_step(
        with_max_end, _first=highest(F.when(~is_within_gap, F.col(start_col)))
    )
    return with_group_start.groupBy(*keys, F.col("_first").alias(start_col)).agg(
        F.max(end_col).alias(end_col), *[F.sum(column).alias(column) for column in sums]
    )
