"""Running aggregates that stay parallel when keys are skewed or there is no partition key.

A plain window sends all rows of a key to one task. Here a hot key is range-partitioned into buckets
along its sort order. Each bucket is aggregated with an ordinary window, then combined with the carry-in
from the other buckets, derived from one summary row per bucket. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.operators.joins import join_on_keys
from tallyline.operators.ranges import find_range_index
from tallyline.operators.skew import (
    SAMPLES_PER_BUCKET,
    HotKeys,
    key_hash,
    sample_positions,
)
from tallyline.workspace import Scratch, materialize

BUCKET = "_piece"


class Frame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    THROUGH = "earlier rows and the current one"
    BEFORE = "earlier rows"
    AFTER = "later rows"

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self is Frame.AFTER else F.asc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window_spec.rowsBetween(
            Window.unboundedPreceding,
            Window.currentRow if self is Frame.THROUGH else -1,
        )


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to aggregate a value over a window and combine it with the carry-in from other buckets."""

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def piece_summary(self, order: Sequence[str]) -> Column:
        if not self.depends_on_order:
            return self.aggregate(self.value)
        select_by = F.min_by if self.frame is Frame.AFTER else F.max_by
        return select_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


def total(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Sum over the frame, treating nulls as 0. The result is null only for an empty frame."""
    return RunningAggregate(
        F.coalesce(value, F.lit(0)),
        frame,
        F.sum,
        lambda local, carry_in: F.coalesce(local + carry_in, local, carry_in),
    )


def row_number() -> RunningAggregate:
    return total(F.lit(1))


def highest(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    return RunningAggregate(value, frame, F.max, F.greatest)


def lowest(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    return RunningAggregate(value, frame, F.min, F.least)


def nearest(value: Column, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Take the non-null value closest to the current row: a forward fill, lag or lead, depending on the frame."""
    return RunningAggregate(
        value,
        frame,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


@dataclass(frozen=True)
class OrderedScan:
    """Bucket boundaries for a table's hot keys. Reusing one scan for several steps lets them share a shuffle.

    Each step recomputes the hot keys' rows to build its bucket summaries. That cost compounds over many steps,
    unless the scan has a ``scratch`` in which to materialize the summaries. On a large table, use ``walk``.
    """

    hot: HotKeys
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]
    has_mass_copies: bool
    scratch: Scratch | None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        scratch: Scratch | None = None,
    ) -> OrderedScan:
        """Choose bucket boundaries. ``order`` names non-null integer columns that identify each distinct row of a key."""
        sample = sample_positions(df, [key_hash(keys), *map(F.col, order)])
        hot_keys = HotKeys.in_sample(sample, keys)
        boundaries = {
            sort_key
            for sort_key in sample[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]
            if sort_key[0] in hot_keys.hashes
        }
        has_heavy_duplicates = (
            max(Counter(sample).values(), default=0) > SAMPLES_PER_BUCKET // 2
        )
        return cls(
            hot_keys,
            tuple(order),
            tuple(sorted(boundaries)),
            has_heavy_duplicates,
            scratch,
        )

    def walk(
        self, df: DataFrame, transform: Callable[[DataFrame, OrderedScan], DataFrame]
    ) -> DataFrame:
        """Apply a transform with any number of steps while reading the input only twice.

        Hot-key rows are materialized once, and only they use the bucketed scan. All other rows use plain windows.
        """
        if not self.cuts:
            return transform(df, self)
        is_hot = self.hot.holds_row()
        with Scratch(df.sparkSession) as scratch:
            hot_df = scratch.keep(
                self._in_pieces(self.without_mass_copies(df.filter(is_hot)))[0]
            )
            hot_result = materialize(
                transform(
                    hot_df, replace(self, has_mass_copies=False, scratch=scratch)
                ).drop(BUCKET)
            )
        return transform(
            df.filter(~is_hot), replace(self, cuts=(), has_mass_copies=False)
        ).unionByName(hot_result)

    def without_mass_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate heavily duplicated input before the window shuffle, since duplicates always share a bucket."""
        return df.distinct() if self.has_mass_copies else df

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns, as a first step. Rows that match on them must be exact duplicates."""
        df, partition_cols = self._in_pieces(self.without_mass_copies(df))
        window_spec = Window.partitionBy(*partition_cols).orderBy(*self.order)
        is_duplicate = reduce(
            and_,
            [
                F.lag(name).over(window_spec).eqNullSafe(F.col(name))
                for name in self.order
            ],
        )
        return (
            df.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def step(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, keeping the bucket column so that the next step needs no shuffle."""
        df, partition_cols = self._in_pieces(df)
        if not self.cuts:
            return df.withColumns(
                {
                    name: self._over_rows(agg, partition_cols)
                    for name, agg in aggregates.items()
                }
            )
        carry_in_df = self._carried(df, aggregates)
        # Safe to broadcast: one row per hot-key bucket, so fewer than 2 * MAX_BUCKETS regardless of input size.
        carry_in_df = F.broadcast(
            self.scratch.keep(carry_in_df) if self.scratch else carry_in_df
        )
        local_df = df.withColumns(
            {
                f"_own_{name}": self._over_rows(agg, partition_cols)
                for name, agg in aggregates.items()
            }
        )
        combined = {
            name: agg.combine(F.col(f"_own_{name}"), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        temp_cols = [
            f"_{prefix}_{name}" for name in aggregates for prefix in ("own", "carried")
        ]
        return (
            join_on_keys(local_df, carry_in_df, partition_cols, "left")
            .withColumns(combined)
            .drop(*temp_cols)
        )

    def last_step(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate and drop the bucket column."""
        return self.step(df, **aggregates).drop(BUCKET)

    def _in_pieces(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame, with a bucket column if the scan has boundaries, and its window partition columns."""
        if not self.cuts:
            return df, list(self.hot.keys)
        return df if BUCKET in df.columns else df.withColumn(BUCKET, self._piece()), [
            *self.hot.keys,
            BUCKET,
        ]

    def _over_rows(self, agg: RunningAggregate, keys: Sequence[str]) -> Column:
        return agg.aggregate(agg.value).over(agg.frame.window(keys, self.order))

    def _piece(self) -> Column:
        """Return the bucket id: the number of boundaries at or before a hot-key row, and 0 for other rows."""
        bucket = find_range_index(
            self.cuts, key_hash(self.hot.keys), *map(F.col, self.order)
        )
        return F.when(self.hot.holds_row(), bucket).otherwise(0)

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each hot-key bucket's carry-in: every aggregate over the preceding or following buckets, per its frame."""
        keys = self.hot.keys
        summaries = (
            df.filter(self.hot.holds_row())
            .groupBy(*keys, BUCKET)
            .agg(
                *[
                    agg.piece_summary(self.order).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        carry_in_cols = []
        for name, agg in aggregates.items():
            bucket_frame = Frame.AFTER if agg.frame is Frame.AFTER else Frame.BEFORE
            value = agg.aggregate(F.col(name)).over(bucket_frame.window(keys, [BUCKET]))
            carry_in_cols.append(value.alias(f"_carried_{name}"))
        return summaries.select(*keys, BUCKET, *carry_in_cols)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and sorted by ``order``. Empty ``keys`` means the whole table.

    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    return OrderedScan.plan(df, keys, order).last_step(df, **aggregates)
