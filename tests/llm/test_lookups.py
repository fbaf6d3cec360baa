"""Tests that a lookup join returns the same rows whether or not the lookup table is small enough to broadcast."""

import pytest

from tallyline.llm.lookups import join_lookup_table
from tallyline.workspace import Scratch


@pytest.mark.parametrize(("how", "spread_by"), [("inner", ["id"]), ("semi", [])])
def test_prefilters_rows_before_shuffle_join_with_large_table(
    spark, without_broadcasts, how, spread_by
):
    df = spark.range(100_000).selectExpr("id", "id % 50000 AS key")
    lookup_df = spark.range(0, 60_000, 1000).toDF("key")
    with Scratch(spark) as scratch:
        joined = join_lookup_table(
            df, lookup_df, ["key"], how, spread_by=spread_by, sift_into=scratch
        )
        assert sorted(row.id for row in joined.collect()) == list(
            range(0, 100_000, 1000)
        )
        assert spark.read.parquet(*joined.inputFiles()).count() < 200
