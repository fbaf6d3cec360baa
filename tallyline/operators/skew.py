"""Data skew handling: hot key detection and salting.

A bounded sample determines only how rows are *partitioned*. Every row is processed, and no result
depends on which rows are sampled.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import join_on_keys
from tallyline.session import shuffle_partitions

# A bucket is the largest slice of one key assigned to a task: a fraction of an average shuffle partition.
BUCKETS_PER_PARTITION = 8
MIN_BUCKET_ROWS = 250
MAX_BUCKETS = 16_384
SAMPLES_PER_BUCKET = 16

SALT = "_salt"


def sample_positions(
    df: DataFrame, sort_key: Sequence[Column]
) -> list[tuple[int, ...]]:
    """Return a sorted sample of integer sort keys, about ``SAMPLES_PER_BUCKET`` for each of up to ``MAX_BUCKETS`` buckets."""
    row_count = df.count()
    num_buckets = min(_target_bucket_count(df), row_count // MIN_BUCKET_ROWS)
    if num_buckets < 2:
        return []
    sample = df.select(*sort_key).sample(
        fraction=num_buckets * SAMPLES_PER_BUCKET / row_count, seed=0
    )
    return sorted(tuple(row) for row in sample.collect())


def _target_bucket_count(df: DataFrame) -> int:
    return min(BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_BUCKETS)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a bigint. Collisions are harmless: colliding keys are just distributed together."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


@dataclass(frozen=True)
class HotKeys:
    """The keys whose rows exceed one bucket. There are always fewer than ``MAX_BUCKETS`` of them."""

    keys: tuple[str, ...]
    hashes: frozenset[int] = frozenset()
    salts: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        return cls.in_sample(sample_positions(df, [key_hash(keys)]), keys)

    @classmethod
    def in_sample(
        cls, sample: Sequence[tuple[int, ...]], keys: Sequence[str]
    ) -> HotKeys:
        hash_counts = Counter(sort_key[0] for sort_key in sample)
        hot_hashes = frozenset(
            hash_value
            for hash_value, count in hash_counts.items()
            if count > SAMPLES_PER_BUCKET
        )
        return cls(
            tuple(keys),
            hot_hashes,
            math.ceil(max(hash_counts.values(), default=1) / SAMPLES_PER_BUCKET),
        )

    @classmethod
    def among(cls, key_counts: DataFrame, keys: Sequence[str], size: str) -> HotKeys:
        """Detect hot keys from a table with one row per key, whose ``size`` column holds the key's row count."""
        num_buckets = _target_bucket_count(key_counts)
        candidates = key_counts.filter(F.col(size) > MIN_BUCKET_ROWS).select(
            key_hash(keys), size
        )
        top_keys = candidates.orderBy(F.desc(size)).head(num_buckets)
        if not top_keys:
            return cls(tuple(keys))
        rows_per_bucket = max(
            key_counts.agg(F.sum(size)).first()[0] / num_buckets, MIN_BUCKET_ROWS
        )
        hot_hashes = frozenset(
            hash_value
            for hash_value, row_count in top_keys
            if row_count > rows_per_bucket
        )
        return cls(
            tuple(keys), hot_hashes, math.ceil(top_keys[0][size] / rows_per_bucket)
        )

    def on(self, *keys: str) -> HotKeys:
        """Return a copy that applies the same hot values to other key columns of the same types."""
        return replace(self, keys=keys)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        return key_hash(self.keys).isin(sorted(self.hashes))

    def salted(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a ``SALT`` column that distributes each hot key's rows by a hash of the ``spread_by`` columns."""
        return facts.withColumn(SALT, salt(self.holds_row(), spread_by, self.salts))

    def repeated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per possible ``SALT`` value."""
        max_salt = F.when(self.holds_row(), self.salts - 1).otherwise(0)
        return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join facts to a lookup with one row per key, salting hot keys. The join is null-safe."""
        if not self:
            return join_on_keys(facts, lookup, self.keys, how)
        return join_on_keys(
            self.salted(facts, spread_by),
            self.repeated(lookup),
            [*self.keys, SALT],
            how,
        ).drop(SALT)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys in ``facts``, then join using ``HotKeys.join``."""
    return HotKeys.find(facts, keys).join(facts, lookup, spread_by, how)


def salt(is_hot: Column, spread_by: Sequence[str], salts: int) -> Column:
    """Return a salt in ``[0, salts)`` for hot rows and 0 for others. Hashing keeps it deterministic across task retries."""
    return (
        F.when(is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
        .otherwise(0)
        .cast("int")
    )


def salted_partial_counts(
    df: DataFrame,
    key: str,
    hot_keys: Sequence[str],
    spread_by: Sequence[str],
    salts: int,
) -> DataFrame:
    """Compute ``partial_count`` per key and ``salt``, the first stage of a salted count."""
    salted_df = df.withColumn(
        "salt", salt(F.col(key).isin(list(hot_keys)), spread_by, salts)
    )
    return salted_df.groupBy(key, "salt").agg(F.count("*").alias("partial_count"))


def merge_partial_counts(partials: DataFrame, key: str) -> DataFrame:
    """Sum the partial counts into the final ``count`` per key, also reporting their number and maximum."""
    return partials.groupBy(key).agg(
        F.sum("partial_count").alias("count"),
        F.count("*").cast("int").alias("partials"),
        F.max("partial_count").alias("largest_partial"),
    )
