"""Point-in-time aggregates over the earlier payments of a user, IP address or country."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.scan import Frame, highest, with_running_aggregates, total
from tallyline.operators.skew import key_hash

# Log amounts are summed as integer hundredths, which keeps the sums exact and the scores reproducible.
_MAGNITUDE_SCALE = 100


def amount_magnitude() -> Column:
    """Return the log-scaled absolute amount, ``log1p(abs(amount))``."""
    return F.log1p(F.abs("amount"))


def with_history(
    payments: DataFrame, grouping_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one struct column per named grouping, aggregating the earlier payments with the same key.

    Each struct holds their ``count``, the ``size_sum`` and ``square_sum`` of their log amounts, and the ``gap_ms``
    since the previous payment. Payments are ordered by event time, which prevents leakage from future data.
    All groupings are computed in a single scan.
    """
    key_hashes = F.array(*[key_hash(columns) for columns in grouping_keys.values()])
    magnitude = F.rint(amount_magnitude() * _MAGNITUDE_SCALE).cast("bigint")
    exploded_df = payments.select(
        "seq",
        "event_time",
        magnitude.alias("size"),
        F.posexplode(key_hashes).alias("group", "key"),
    )
    running_df = with_running_aggregates(
        exploded_df,
        ["group", "key"],
        ["event_time", "seq"],
        count=total(F.lit(1), Frame.BEFORE),
        size_sum=total(F.col("size"), Frame.BEFORE),
        square_sum=total(F.col("size") * F.col("size"), Frame.BEFORE),
        last_time=highest(F.col("event_time"), Frame.BEFORE),
    )
    stats = {
        "count": F.coalesce("count", F.lit(0)),
        "size_sum": F.coalesce("size_sum", F.lit(0)) / _MAGNITUDE_SCALE,
        "square_sum": F.coalesce("square_sum", F.lit(0)) / _MAGNITUDE_SCALE**2,
        "gap_ms": F.try_subtract("event_time", "last_time"),
    }

    def build_history_struct(group_idx: int) -> Column:
        return F.struct(
            *[
                F.max(F.when(F.col("group") == group_idx, stat)).alias(name)
                for name, stat in stats.items()
            ]
        )

    history_df = running_df.groupBy("seq").agg(
        *[build_history_struct(i).alias(name) for i, name in enumerate(grouping_keys)]
    )
    return payments.join(history_df, "seq")
