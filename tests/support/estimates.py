"""Assertions that approximate results are within their error bounds of the exact values."""

import math

from tests.support.compare import run_sql


def assert_within_rank_error(estimate, sorted_values, percentile, rank_error):
    count = len(sorted_values)
    quantile = percentile / 100
    min_rank = max(math.floor(count * (quantile - rank_error)), 1)
    max_rank = min(math.ceil(count * (quantile + rank_error) + 1), count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_hot_keys_found(hot_keys_df, data_dir):
    exact_counts = dict(
        run_sql(
            data_dir,
            "SELECT msg_key, count(*) FROM order_messages WHERE msg_key NOTNULL GROUP BY 1",
        )[1]
    )
    total = sum(exact_counts.values())
    rows = hot_keys_df.collect()
    assert len({row.msg_key for row in rows}) == len(rows)
    assert {row.msg_key for row in rows} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    }
    for row in rows:
        assert row.total_messages == total
        assert exact_counts[row.msg_key] >= 0.008 * total
        assert abs(row.estimated_count - exact_counts[row.msg_key]) <= 0.001 * total


def assert_latency_percentiles_close(estimates_df, data_dir):
    sql = """
    SELECT channel, list(latency ORDER BY latency) FROM (
        SELECT DISTINCT seq, new_row.channel, epoch_ms(new_row.finish_time) - epoch_ms(new_row.create_time) AS latency
        FROM hot_order_changes WHERE op = 'u' AND old_row.status = 'PROCESSING' AND new_row.status = 'SUCCESS'
    ) WHERE latency IS NOT NULL GROUP BY channel
    """
    latencies = dict(run_sql(data_dir, sql)[1])
    rows = estimates_df.collect()
    assert (
        len(rows)
        == len({(row.channel, row.percentile) for row in rows})
        == 3 * len(latencies)
    )
    for row in rows:
        assert row.latency_count == len(latencies[row.channel])
        assert_within_rank_error(
            row.estimate_ms, latencies[row.channel], row.percentile, 0.005
        )
