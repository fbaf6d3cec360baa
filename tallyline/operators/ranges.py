"""Integer range utilities: range lookup by binary search, and covering ranges for data skipping."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.skew import array_literal

MAX_RANGES = 64

_BUCKETS_PER_DOUBLING = 256

Range = tuple[int, int]


def find_range_index(boundaries: Sequence[Sequence[int]], *sort_key: Column) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to a row's sort key, using binary search."""
    boundary_array = array_literal(list(boundaries), "array<array<bigint>>")
    strides = array_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundary_array, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    # Passing the sort key through ``transform`` evaluates it once instead of at every stride.
    return F.transform(
        F.array(F.array(*[column.cast("bigint") for column in sort_key])), binary_search
    )[0]


def compute_covering_ranges(df: DataFrame, column: str) -> list[Range]:
    """Return at most ``MAX_RANGES`` ranges that cover all values of a column and exclude the widest gaps.

    Values are first grouped into log-scale buckets by their distance from the median. This caps the bucket
    count at 32,769 and keeps an outlier from reducing the resolution for the other values.
    """
    median = df.agg(F.approx_percentile(column, 0.5, 100)).first()[0]
    if median is None:
        return []
    distance = F.col(column).cast("double") - float(median)
    bucket = F.signum(distance) * F.ceil(
        F.log2(1 + F.abs(distance)) * _BUCKETS_PER_DOUBLING
    )
    bucket_bounds = (
        df.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    lows, highs = zip(*sorted(row[1:] for row in bucket_bounds.collect()), strict=True)
    gap_indices = heapq.nlargest(
        MAX_RANGES - 1, range(1, len(lows)), key=lambda i: lows[i] - highs[i - 1]
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *sorted(gap_indices), len(lows)])
    ]


def overlaps_ranges(
    ranges: Sequence[Range], start_col: str, end_col: str | None = None, margin: int = 0
) -> Column:
    """Test whether a column, or the interval between two columns, is within ``margin`` of any range.

    The predicate is pushed down to Parquet statistics, so a scan of sorted files skips pages far from all ranges.
    """
    padded_ranges = [
        (max(low - margin, -(2**63)), min(high + margin, 2**63 - 1))
        for low, high in ranges
    ]
    return F.expr(
        " OR ".join(
            f"{end_col or start_col} >= {low}L AND {start_col} <= {high}L"
            for low, high in padded_ranges
        )
        or "false"
    )
