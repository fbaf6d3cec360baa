"""Deterministic sampling and partitioning of training data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.workspace import Scratch

_ROWS_PER_TASK = 10_000


def bounded_sample(df: DataFrame, max_rows: int, scratch: Scratch) -> DataFrame:
    """Return one row for each of the ``max_rows`` lowest values of ``draw``, a hash of the example's key columns.

    Duplicates count once, so a heavily duplicated example cannot dominate the sample. Because hashes are uniformly
    distributed, only the low end of the hash range (about twice ``max_rows`` values) needs to be sorted.
    """
    fraction = min(
        1,
        (2 * max_rows + 100)
        / max(1, df.agg(F.approx_count_distinct("draw")).first()[0]),
    )
    candidates = df.select("draw").filter(
        F.col("draw") <= math.ceil(fraction * 2**64) - 2**63 - 1
    )
    lowest_hashes = candidates.distinct().orderBy("draw").limit(max_rows)
    max_hash = F.lit(lowest_hashes.agg(F.max("draw")).first()[0])
    return scratch.keep(df.filter(F.col("draw") <= max_hash).dropDuplicates(["draw"]))


def repartition_for_training(
    df: DataFrame, row_count: int, scratch: Scratch
) -> DataFrame:
    """Repartition a sample into a few sorted partitions whose contents and order depend only on the data.

    This lets an iterative fit run in parallel without many tiny tasks, and makes it reproducible on any cluster.
    """
    num_partitions = max(2, math.ceil(row_count / _ROWS_PER_TASK))
    partitioned_df = scratch.keep(df).repartitionById(
        num_partitions, F.pmod("draw", F.lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("draw")
