"""Null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the prefilter bitmap used by ``semi_join_by_keys``.
_BITMAP_WORDS = 2**22


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on ``keys``, keeping the left side's key columns."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), condition, how).drop(
        *right_key_names.values()
    )


def semi_join_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large table with ``keys_df``, using all columns of ``keys_df`` as the join key.

    ``keys_df`` may be too large to broadcast, in which case a plain semi join would shuffle the whole table.
    To avoid that, most rows are filtered out at the scan first.
    """
    return join_on_keys(
        prefilter_by_keys(df, keys_df), keys_df.distinct(), keys_df.columns, "semi"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``semi_join_by_keys`` plus a few false positives, using a Bloom-style filter.

    ``df`` is not shuffled; only a bitmap of bounded size is broadcast.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    keys_df = keys_df.to(df.select(*keys_df.columns).schema.toNullable())
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, "semi")
