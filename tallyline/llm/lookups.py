"""Joins to lookup tables that are usually small but may grow with the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import prefilter_by_keys
from tallyline.operators.skew import salted_join
from tallyline.workspace import Scratch

MAX_BROADCAST_BYTES = 64 << 20


def join_lookup_table(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    varying_bytes: Column | int = 0,
    spread_by: Sequence[str] = (),
    sift_into: Scratch | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table on non-null join keys.

    The table's size is estimated first, at 8 bytes per value plus ``varying_bytes`` per row for strings and arrays.
    It is broadcast if it fits in ``MAX_BROADCAST_BYTES``; otherwise both sides are shuffled. If the keys may be
    skewed, ``spread_by`` names the columns used to salt the join. For a selective inner or semi join, pass
    ``sift_into`` to prefilter ``df`` into that scratch space, so that only rows that may match are shuffled.
    """
    row_bytes = F.lit(8 * (len(table.columns) + 1)).cast("bigint") + varying_bytes
    if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(table), list(keys), how)
    if sift_into:
        df = sift_into.keep(prefilter_by_keys(df, table.select(*keys)))
    if spread_by:
        return salted_join(df, table, keys, spread_by, how)
    return df.join(table, list(keys), how)
