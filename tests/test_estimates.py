"""Test that the approximate jobs stay within their error bounds."""

from tallyline.plans import lateness_sql
from tallyline.plans.orders import approx_distinct_buyers
from tallyline.plans.risk import approx_window_quantiles
from tallyline.streaming.channel_latency import approx_channel_latency_stream
from tallyline.streaming.hot_keys import approx_hot_users_stream
from tests.support.compare import run_sql
from tests.support.estimates import (
    assert_hot_keys_found,
    assert_latency_percentiles_close,
    assert_within_rank_error,
)
from tests.support.tables import write_tables

_EXACT_BUYERS_SQL = """
WITH sales AS (
    SELECT province, epoch_ms(ts)::DATE AS day, user_id FROM order_events WHERE amount > 0 AND user_id IS NOT NULL
)
SELECT province, day, count(*), count(DISTINCT user_id), (
    SELECT count(DISTINCT user_id) FROM sales AS week
    WHERE week.province IS NOT DISTINCT FROM sales.province AND week.day BETWEEN sales.day - 6 AND sales.day
)
FROM sales GROUP BY province, day
"""


def assert_buyer_counts_close(spark, data_dir):
    exact_counts = {row[:2]: row[2:] for row in run_sql(data_dir, _EXACT_BUYERS_SQL)[1]}
    rows = approx_distinct_buyers(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        order_num, *buyer_counts = exact_counts[row.province, row.order_date]
        assert row.order_num == order_num
        for estimate, exact in zip(
            (row.buyers_day, row.buyers_week), buyer_counts, strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_buyers(spark, data_dir):
    assert_buyer_counts_close(spark, data_dir)


def test_distinct_buyers_at_high_cardinality(spark, tmp_path):
    orders = [
        {
            "seq": seq,
            "user_id": f"u{seq % 150_000}",
            "amount": 1.0,
            "ts": seq // 100_000 * 86_400_000,
        }
        for seq in range(1, 200_000)
    ]
    assert_buyer_counts_close(spark, write_tables(tmp_path, order_events=orders))


def test_window_quantiles(spark, data_dir):
    sql = f"""
    SELECT epoch_ms(window_start)::DATE, measure, list(value ORDER BY value)
    FROM (UNPIVOT ({lateness_sql.SLIDING_WINDOW_TOTALS}) ON pay_count, amount_sum INTO NAME measure VALUE value)
    GROUP BY ALL
    """
    values = {row[:2]: row[2] for row in run_sql(data_dir, sql)[1]}
    rows = approx_window_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, percent) for key in values for percent in (50, 90, 99)
    )
    for row in rows:
        assert row.window_count == len(values[row[:2]])
        assert_within_rank_error(row.estimate, values[row[:2]], row.percentile, 0.001)


def test_hot_keys(spark, data_dir):
    assert_hot_keys_found(approx_hot_users_stream(spark, data_dir), data_dir)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_key(seq):
        return (
            "exactly 1%"
            if seq % 100 == 0
            else "just under 0.8%" if seq % 126 == 1 else f"rare{seq}"
        )

    rows = [
        {"seq": seq, "partition_no": 0, "arrival_ms": 0, "msg_key": make_key(seq)}
        for seq in range(1, 300_001)
    ]
    data_dir = write_tables(tmp_path, order_messages=rows)
    assert_hot_keys_found(approx_hot_users_stream(spark, data_dir), data_dir)


def test_latency_percentiles(spark, data_dir):
    assert_latency_percentiles_close(
        approx_channel_latency_stream(spark, data_dir), data_dir
    )
