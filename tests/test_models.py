"""Test the ML models for holdout accuracy, data leakage and reproducibility."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyline.models import STORED_CUTOFF_MS
from tallyline.models.anomalies import payment_anomaly_scores
from tallyline.models.forecast import province_order_forecast
from tallyline.models.order_failure import order_failure_model
from tallyline.models.payment_fraud import payment_fraud_model
from tallyline.models.segments import SegmentModel, user_spend_segments
from tallyline.sinks.tables import read_published
from tests.support.compare import run_sql
from tests.support.tables import read_rows, write_tables

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_LATER_ORDERS_SQL = f"""
WITH created AS (
    SELECT DISTINCT ON (id) * FROM hot_order_changes WHERE op = 'c' AND new_row.status = 'PROCESSING' ORDER BY id, seq
)
SELECT id, new_row.channel, (
    SELECT arg_min(later.new_row.status, later.seq) = 'FAILED' FROM hot_order_changes AS later
    WHERE later.id = created.id AND later.seq > created.seq AND later.op = 'u'
      AND later.new_row.status IN ('SUCCESS', 'FAILED')
)
FROM created WHERE arrival_ms >= {STORED_CUTOFF_MS}
"""

_UNUSUAL_PAYMENTS_SQL = f"""
SELECT seq, median(amount) OVER own > 0 AND amount >= 10 * median(amount) OVER own,
       country IS NOT NULL AND 20 * count(*) OVER (PARTITION BY user_id, country) <= count(*) OVER own,
       100 * count(*) OVER (PARTITION BY user_id, event_time // {HOUR_MS} % 24) <= count(*) OVER own
FROM pay_events WHERE user_id IS NOT NULL WINDOW own AS (PARTITION BY user_id) QUALIFY count(*) OVER own >= 20
"""


def area_under_roc(scores, labels):
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positive_scores, negative_scores = (
        np.array([score for key, score in scores.items() if labels.get(key) is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_fraud_model_meets_holdout_auc_threshold(spark, large_sample_dir, tmp_path):
    scores = dict(payment_fraud_model(spark, large_sample_dir, str(tmp_path)).collect())
    labels = dict(
        run_sql(
            large_sample_dir,
            "SELECT pay_seq, bool_or(is_fraud) FROM pay_reviews GROUP BY 1",
        )[1]
    )
    auc = area_under_roc(scores, labels)
    assert auc >= 0.9
    assert read_published(
        spark, f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.002)


def test_fraud_scores_ignore_future_payments_and_holdout_labels(
    spark, sample_dir, tmp_path
):
    payments = [
        row
        for row in read_rows(sample_dir, "pay_events")
        if row["event_time"] < STORED_CUTOFF_MS + 2 * DAY_MS
    ]
    training_seqs = {
        row["seq"] for row in payments if row["event_time"] < STORED_CUTOFF_MS
    }
    reviews = [
        row
        for row in read_rows(sample_dir, "pay_reviews")
        if row["pay_seq"] in training_seqs
    ]
    truncated_dir = write_tables(
        tmp_path, pay_events=payments[::-1], pay_reviews=reviews
    )
    scores = dict(payment_fraud_model(spark, truncated_dir).collect())
    assert (
        scores
        and scores.items()
        <= dict(payment_fraud_model(spark, sample_dir).collect()).items()
    )


@pytest.mark.parametrize(
    "cutoff_ms",
    [STORED_CUTOFF_MS - 10 * DAY_MS, -(10**15)],
    ids=["with history", "without"],
)
def test_fraud_model_scores_every_holdout_payment(spark, awkward_dir, cutoff_ms):
    rows = payment_fraud_model(spark, awkward_dir, cutoff_ms=cutoff_ms).collect()
    holdout_seqs = [
        row["seq"]
        for row in read_rows(awkward_dir, "pay_events")
        if row["event_time"] >= cutoff_ms
    ]
    assert sorted(row.seq for row in rows) == sorted(holdout_seqs)
    assert all(0 <= row.fraud_score <= 1 for row in rows)


def test_failure_model_meets_holdout_auc_threshold_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    scores = {
        row.id: row.failure_score
        for row in order_failure_model(spark, large_sample_dir).collect()
    }
    labels = {
        order_id: failed
        for order_id, _, failed in run_sql(large_sample_dir, _LATER_ORDERS_SQL)[1]
    }
    assert area_under_roc(scores, labels) >= 0.75
    feed = read_rows(large_sample_dir, "hot_order_changes")
    masked_feed = [
        row
        for row in reversed(feed)
        if row["arrival_ms"] < STORED_CUTOFF_MS or row["op"] == "c"
    ]
    rescored_df = order_failure_model(
        spark, write_tables(tmp_path, hot_order_changes=masked_feed)
    )
    assert {row.id: row.failure_score for row in rescored_df.collect()} == scores


def test_failure_model_scores_every_holdout_order(spark, data_dir):
    rows = order_failure_model(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in run_sql(data_dir, _LATER_ORDERS_SQL)[1]
    )
    assert all(0 <= row.failure_score <= 1 for row in rows)


def assert_segment_quality(users):
    features = np.log([[user.order_num, user.mean_amount] for user in users])
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-9
    )
    segments = np.array([user.segment for user in users])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 1]) >= 0).all()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(users)), segments].sum()
        <= 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_ordered_and_deterministic(spark, request, tables):
    users = user_spend_segments(spark, request.getfixturevalue(tables)).collect()
    assert_segment_quality(users)
    rerun_users = user_spend_segments(spark, request.getfixturevalue(tables)).collect()
    assert {user.user_id: user.segment for user in rerun_users} == {
        user.user_id: user.segment for user in users
    }


def test_segment_model_splits_dense_cluster_despite_outlier_and_assigns_new_users(
    spark, tmp_path
):
    amounts = [1000 + cents / 100 for cents in range(60)] + [1e12]
    orders = [
        {"seq": seq, "user_id": f"u{seq}", "amount": amount, "ts": 0}
        for seq, amount in enumerate(amounts, 1)
    ]
    model_path = str(tmp_path / "model")
    assert_segment_quality(
        user_spend_segments(
            spark, write_tables(tmp_path, order_events=orders), model_path
        ).collect()
    )
    new_user_df = spark.createDataFrame(
        [(1, 5e11)], "order_num bigint, mean_amount double"
    )
    assert SegmentModel.load(spark, model_path).assign(new_user_df).first().segment == 3


def test_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    orders = [
        row for row in read_rows(large_sample_dir, "order_events") if row["amount"] > 0
    ]
    history = Counter(
        row["province"]
        for row in orders
        if STORED_CUTOFF_MS - 21 * DAY_MS <= row["ts"] < STORED_CUTOFF_MS
    )
    actual = Counter(
        (row["province"], row["ts"] // HOUR_MS * HOUR_MS) for row in orders
    )
    forecasts = {
        row[:2]: row.forecast
        for row in province_order_forecast(spark, large_sample_dir).collect()
    }
    assert set(forecasts) == {
        (province, STORED_CUTOFF_MS + hour * HOUR_MS)
        for province in history
        for hour in range(168)
    }
    squared_error = sum(
        (forecast - actual[key]) ** 2 for key, forecast in forecasts.items()
    )
    assert squared_error <= 0.25 * sum(
        (history[key[0]] / 504 - actual[key]) ** 2 for key in forecasts
    )


def test_forecast_captures_weekly_seasonality_and_ignores_one_off_spike(
    spark, tmp_path
):
    hours = [
        hour for hour in range(504) for _ in range(50 if hour % 168 == 116 else 2)
    ] + [400] * 3000
    start_ms = STORED_CUTOFF_MS - 504 * HOUR_MS
    orders = [
        {"seq": seq, "amount": 1.0, "ts": start_ms + hour * HOUR_MS}
        for seq, hour in enumerate(hours, 1)
    ]
    rows = (
        province_order_forecast(spark, write_tables(tmp_path, order_events=orders))
        .orderBy("hour_start")
        .collect()
    )
    assert [row.forecast for row in rows] == pytest.approx(
        [50 if hour == 116 else 2 for hour in range(168)], abs=0.5
    )


def test_forecast_ignores_orders_after_cutoff(spark, data_dir, tmp_path):
    training_orders = [
        row
        for row in read_rows(data_dir, "order_events")
        if row["ts"] < STORED_CUTOFF_MS
    ]
    forecasts = set(province_order_forecast(spark, data_dir).collect())
    assert forecasts == set(
        province_order_forecast(
            spark, write_tables(tmp_path, order_events=training_orders)
        ).collect()
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts)


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    def make_normal_payment(user, day):
        profile = {
            "user_id": f"u{user}",
            "ip": f"home{user}",
            "country": "XA",
            "amount": 20.0 + day % 5,
        }
        return {
            **profile,
            "seq": day * 100 + user,
            "partition_no": 0,
            "arrival_ms": 0,
            "event_time": day * DAY_MS,
        }

    anomalies = {
        "amount": {**make_normal_payment(1, 31), "amount": 4000.0},
        "place": {**make_normal_payment(2, 31), "country": "QQ"},
        "time": {
            **make_normal_payment(3, 31),
            "event_time": 31 * DAY_MS + 15 * HOUR_MS,
        },
    }
    rule_flagged_payment = {**make_normal_payment(5, 31), "amount": 9000.0}
    cleared_payment = {**make_normal_payment(4, 31), "amount": 4500.0}
    payments = [
        make_normal_payment(user, day) for user in range(1, 21) for day in range(30)
    ]
    payments += [*anomalies.values(), rule_flagged_payment, cleared_payment]
    reviews = [{"pay_seq": cleared_payment["seq"], "is_fraud": False}] * 2 + [
        {"pay_seq": anomalies["time"]["seq"]}
    ]
    rows = payment_anomaly_scores(
        spark, write_tables(tmp_path, pay_events=payments, pay_reviews=reviews)
    ).collect()
    top_seq_by_reason = {
        row.main_reason: row.seq
        for row in rows
        if row.review_rank and row.review_rank <= 3
    }
    assert [(row.seq, row.review_rank) for row in rows if row.reviewed] == [
        (cleared_payment["seq"], None)
    ]
    assert top_seq_by_reason == {
        reason: payment["seq"] for reason, payment in anomalies.items()
    }
    assert [row.seq for row in rows if row.rule_flagged] == [
        rule_flagged_payment["seq"]
    ]


def test_review_ranks_are_ordered_by_anomaly_score(spark, data_dir):
    rows = payment_anomaly_scores(spark, data_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(
        row["seq"] for row in read_rows(data_dir, "pay_events")
    )
    review_candidates = [
        row for row in rows if not row.rule_flagged and not row.reviewed
    ]
    ranked = sorted(review_candidates, key=lambda row: (-row.anomaly_score, row.seq))
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert sum(row.review_rank is not None for row in rows) == len(ranked)


def test_anomaly_scores_detect_each_anomaly_type_and_fraud_without_labels(
    spark, sample_dir, tmp_path
):
    scores = {
        row.seq: row.anomaly_score
        for row in payment_anomaly_scores(spark, sample_dir).collect()
    }
    flag_rows = run_sql(sample_dir, _UNUSUAL_PAYMENTS_SQL)[1]
    for i in range(3):
        assert (
            area_under_roc(
                scores,
                {
                    seq: flags[i]
                    for seq, *flags in flag_rows
                    if flags[i] or not any(flags)
                },
            )
            >= 0.95
        )
    labels = dict(
        run_sql(
            sample_dir, "SELECT pay_seq, bool_or(is_fraud) FROM pay_reviews GROUP BY 1"
        )[1]
    )
    assert area_under_roc(scores, labels) >= 0.8
    unlabelled_dir = write_tables(
        tmp_path, pay_events=read_rows(sample_dir, "pay_events")[::-1]
    )
    assert {
        row.seq: row.anomaly_score
        for row in payment_anomaly_scores(spark, unlabelled_dir).collect()
    } == scores


def test_models_accept_empty_tables(spark, empty_dir):
    assert payment_fraud_model(spark, empty_dir).isEmpty()
    assert user_spend_segments(spark, empty_dir).isEmpty()
