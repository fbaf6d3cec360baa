"""Test that operators that split or salt hot keys match their naive equivalents and reduce data skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.joins import semi_join_by_keys
from tallyline.operators.ranges import (
    MAX_RANGES,
    compute_covering_ranges,
    overlaps_ranges,
)
from tallyline.operators.scan import (
    BUCKET,
    Frame,
    OrderedScan,
    highest,
    lowest,
    nearest,
    row_number,
    with_running_aggregates,
    total,
)
from tallyline.operators.skew import SALT, HotKeys, salted_join
from tallyline.operators.timeline import asof_join
from tallyline.plans.orders import salted_user_counts
from tallyline.sinks.tables import read_published
from tests.support.compare import assert_same_rows, run_sql

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed DataFrame: a third of the rows have the key ``hot`` in a narrow time range, and a sixth a null key."""
    rng = random.Random(4)
    keys = (
        ["hot"] * (NUM_ROWS // 3)
        + [None] * (NUM_ROWS // 6)
        + [f"k{rng.randrange(900)}" for _ in range(NUM_ROWS // 2)]
    )
    seqs = rng.sample(range(-(10**12), 10**12), NUM_ROWS)
    times = [rng.randrange(3 if key == "hot" else 10**6) for key in keys]
    sparse_values = [
        rng.randrange(-50, 50) if rng.random() < 0.002 else None for _ in keys
    ]
    rows = list(zip(keys, times, seqs, sparse_values, strict=True))
    return spark.createDataFrame(
        rows, "key string, time int, seq bigint, rare int"
    ).cache()


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_aggregates_match_native_window_functions(skewed, keys):
    asc_window = Window.partitionBy(*keys).orderBy("time", "seq")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("time"), F.desc("seq"))
    windows = {
        Frame.THROUGH: asc_window.rowsBetween(Window.unboundedPreceding, 0),
        Frame.BEFORE: asc_window.rowsBetween(Window.unboundedPreceding, -1),
        Frame.AFTER: desc_window.rowsBetween(Window.unboundedPreceding, -1),
    }
    native_aggs = {
        total: F.sum(F.coalesce("rare", F.lit(0))),
        highest: F.max("rare"),
        lowest: F.min("rare"),
        nearest: F.last("rare", ignorenulls=True),
    }
    cases = {
        f"{agg_fn.__name__}_{frame.name}": (agg_fn, frame)
        for agg_fn in native_aggs
        for frame in Frame
    }
    running_aggs = {
        name: agg_fn(F.col("rare"), frame) for name, (agg_fn, frame) in cases.items()
    }
    expected_cols = {
        name: native_aggs[agg_fn].over(windows[frame])
        for name, (agg_fn, frame) in cases.items()
    }
    assert_same_rows(
        with_running_aggregates(
            skewed, keys, ["time", "seq"], **running_aggs
        ).collect(),
        skewed.withColumns(expected_cols).collect(),
    )


def test_scan_bounds_bucket_size(skewed):
    bucketed_df = OrderedScan.plan(skewed, ["key"], ["time", "seq"]).step(
        skewed, place=row_number()
    )
    assert (
        bucketed_df.groupBy("key", BUCKET).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 8
    )


def test_scan_without_hot_keys_has_no_split_points(skewed):
    assert not OrderedScan.plan(
        skewed.filter(F.col("key").startswith("k")), ["key"], ["seq"]
    ).cuts


@pytest.mark.parametrize("copies", [3, NUM_ROWS // 2])
def test_distinct_handles_low_and_high_duplicate_counts(skewed, copies):
    duplicates_df = (
        skewed.orderBy("seq")
        .limit(1)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    )
    df = skewed.union(duplicates_df.drop("copy"))
    scan = OrderedScan.plan(df, ["key"], ["seq"])
    assert scan.has_mass_copies == (copies > 3)
    assert_same_rows(scan.distinct(df).drop(BUCKET).collect(), skewed.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_null_safe_join(spark, skewed, how):
    labels = {"hot": 1, None: 2, "k1": 3, "absent": 4}
    lookup_df = spark.createDataFrame(list(labels.items()), "key string, label int")
    expected = [
        (*row, labels.get(row.key))
        for row in skewed.collect()
        if how == "left" or row.key in labels
    ]
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], ["seq"], how).collect(), expected
    )


def test_salting_bounds_group_size(skewed):
    for hot_keys in HotKeys.find(skewed, ["key"]), HotKeys.among(
        skewed.groupBy("key").count(), ["key"], "count"
    ):
        assert len(hot_keys.hashes) == 2
        assert (
            hot_keys.salted(skewed, ["seq"])
            .groupBy("key", SALT)
            .count()
            .agg(F.max("count"))
            .first()[0]
            < NUM_ROWS / 8
        )


def test_semi_join_by_keys_is_exact_and_null_safe(spark, skewed):
    keys = [None, "k1", "k1", "k77", "absent"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    assert_same_rows(
        semi_join_by_keys(skewed, keys_df).collect(),
        [row for row in skewed.collect() if row.key in keys],
    )


def test_covering_ranges_include_all_values_and_isolate_outliers(spark, skewed):
    values_df = skewed.select("seq").union(
        spark.createDataFrame([(-(2**63),), (2**63 - 1,), (None,)], "seq bigint")
    )
    ranges = compute_covering_ranges(values_df, "seq")
    assert len(ranges) == MAX_RANGES and (ranges[0], ranges[-1]) == (
        (-(2**63),) * 2,
        (2**63 - 1,) * 2,
    )
    assert (
        values_df.filter(overlaps_ranges(ranges, "seq", margin=1)).count()
        == NUM_ROWS + 2
    )
    assert values_df.filter(
        overlaps_ranges(compute_covering_ranges(values_df.limit(0), "seq"), "seq")
    ).isEmpty()


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(skewed, forward):
    right_df = skewed.filter(F.pmod("seq", F.lit(100)) == 0).select(
        "key", "time", "seq"
    )
    right_rows = right_df.collect()

    def find_match(row):
        candidates = [
            (other.time, other.seq) for other in right_rows if other.key == row.key
        ]
        if forward:
            return min(
                (pair for pair in candidates if pair[0] >= row.time),
                default=(None, None),
            )
        return max(
            (pair for pair in candidates if pair[0] <= row.time), default=(None, None)
        )

    joined_df = asof_join(
        skewed, right_df, ["key"], ("time", "seq"), ("time", "seq"), forward
    )
    expected = [(row.seq, *find_match(row)) for row in skewed.collect()]
    assert_same_rows(joined_df.select("seq", "match.*").collect(), expected)


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_salted_counts_match_unsalted_counts(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    counts = salted_user_counts(spark, data_dir, str(tmp_path)).collect()
    expected = run_sql(
        data_dir, "SELECT user_id, count(*) FROM order_events GROUP BY 1"
    )[1]
    assert_same_rows([row[:2] for row in counts], expected)
    for row in counts:
        if row.user_id == "1":
            assert row.partials == 16 and row.largest_partial <= row.order_count / 8
        else:
            assert (row.partials, row.largest_partial) == (1, row.order_count)
    assert read_published(spark, str(tmp_path)).count() == sum(
        row.partials for row in counts
    )
