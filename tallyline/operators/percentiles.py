"""Exact and approximate percentiles that avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.scan import Frame, with_running_aggregates, total


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key: one named column per p, with the value at rank ``ceil(n * p / 100)``.

    ``histogram`` has one row per key and integer value, with its frequency in ``weight_col``.
    Null values are ignored. The histogram is read more than once.
    """
    ranked = with_running_aggregates(
        histogram.filter(F.col(value_col).isNotNull()),
        keys,
        [value_col],
        _through=total(F.col(weight_col)),
        _above=total(F.col(weight_col), Frame.AFTER),
    )
    total_weight = F.col("_through") + F.coalesce("_above", F.lit(0))
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    F.col("_through") * 100 >= total_weight * percent, F.col(value_col)
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 2_000,
) -> DataFrame:
    """Return one row per key and ``percentile``, with the exact ``value_count`` and an ``estimate``.

    The rank error is at most ``value_count / accuracy``. Supports batch and streaming DataFrames.
    """
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percentiles], accuracy
    )
    summary = df.groupBy(*keys).agg(
        F.count(value_col).alias("value_count"), estimates.alias("estimates")
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "percentile", "estimate"
    )
    return summary.select("*", pairs).select(
        *keys, "percentile", "value_count", "estimate"
    )
