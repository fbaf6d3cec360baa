"""Test that an extreme timestamp or amount in a valid message neither fails a job nor corrupts its other results."""

import json
import math
from itertools import product

import pytest

from tallyline.catalog import JOBS
from tallyline.streaming.runtime import create_drain_run
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables

EXTREME_TIMESTAMPS = (
    0,
    1_741_000_000_000,
    1_741_000_000_000_000_000,
    2**63 - 1,
    -(2**63),
)
EXTREME_AMOUNTS = (19.95, 5e-324, 1e18, 1.7e308, -1e300)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    def make_row(seq, ts, amount, time_field):
        return {
            **{
                "seq": seq,
                "partition_no": 0,
                "arrival_ms": seq,
                "user_id": f"u{seq % 7}",
                "amount": amount,
            },
            **{
                "ts": ts,
                "event_time": ts,
                "payload": json.dumps({"amount": amount, time_field: ts}),
            },
        }

    orders, payments = (
        [
            make_row(seq, *values, time_field)
            for seq, values in enumerate(
                product(EXTREME_TIMESTAMPS, EXTREME_AMOUNTS), 1
            )
        ]
        for time_field in ("ts", "eventTime")
    )
    folder = tmp_path_factory.mktemp("extreme")
    return write_tables(
        folder,
        order_events=orders,
        order_messages=orders,
        pay_events=payments,
        pay_messages=payments,
    )


def sales(data_dir):
    return [row for row in read_rows(data_dir, "order_events") if row["amount"] > 0]


def test_running_totals_count_all_sales_and_stay_finite_until_cents_overflow(
    spark, extreme_dir
):
    rows = (
        JOBS["order_totals_job"](spark, extreme_dir)
        .filter("sink = 'user_order'")
        .orderBy("seq")
        .collect()
    )
    assert [(row.order_num, row.seq) for row in rows] == list(
        enumerate((row["seq"] for row in sales(extreme_dir)), 1)
    )
    assert [row.amount for row in rows] == [19.95, 19.95, 1e18] + [math.inf] * 17


def test_risk_job_stores_latest_window_with_null_end_on_int64_overflow(
    spark, extreme_dir
):
    alerts = JOBS["payment_risk_job"](spark, extreme_dir).select(
        "store_key", "rule_code", "window_start", "window_end"
    )
    assert_same_rows(
        alerts.collect(),
        [("risk::null", "RULE_2", EXTREME_TIMESTAMPS[3] // 5000 * 5000, None)],
    )


def test_payments_with_out_of_range_timestamps_are_quarantined(
    spark, extreme_dir, tmp_path
):
    windows = (
        JOBS["closed_window_stream"](spark, extreme_dir, str(tmp_path))
        .filter("user_id = 'u1'")
        .collect()
    )
    assert_same_rows(
        windows, [("u1", -5000, 5000, 1, 19.95), ("u1", 0, 10_000, 1, 19.95)]
    )
    quarantined_rows = (
        create_drain_run(str(tmp_path)).quarantine_table.read(spark).collect()
    )
    actual = [
        (row.reason, json.loads(row.payload)["event_time"]) for row in quarantined_rows
    ]
    assert_same_rows(
        actual,
        [("undatable", ts) for ts in EXTREME_TIMESTAMPS[2:] for _ in EXTREME_AMOUNTS],
    )


def test_rollup_counts_orders_with_null_date(spark, extreme_dir):
    assert max(
        row.order_num for row in JOBS["gmv_rollup"](spark, extreme_dir).collect()
    ) == len(sales(extreme_dir))


def test_episodes_with_normal_timestamps_are_unaffected(spark, extreme_dir):
    episodes = JOBS["risk_alert_episodes"](spark, extreme_dir).filter(
        "episode_start = -5000"
    )
    assert_same_rows(
        episodes.select("user_id", "episode_end").collect(),
        [("u3", 10_000), ("u4", 10_000)],
    )


def test_anomaly_scores_are_finite_and_report_amount_as_main_reason(spark, extreme_dir):
    scores = JOBS["payment_anomaly_scores"](spark, extreme_dir).collect()
    assert len(scores) == 25 and all(math.isfinite(row.anomaly_score) for row in scores)
    assert {
        row.main_reason
        for row in scores
        if EXTREME_AMOUNTS[(row.seq - 1) % 5] == 1.7e308
    } == {"amount"}


def test_every_buyer_is_assigned_a_segment(spark, extreme_dir):
    users = JOBS["user_spend_segments"](spark, extreme_dir).collect()
    assert sum(row.order_num for row in users) == len(sales(extreme_dir))
    assert len(users) == 7 and min(users, key=lambda row: row.mean_amount).segment == 0
