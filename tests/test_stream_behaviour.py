"""Hand-written streaming job scenarios, with assertions between micro-batches. All messages are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.schemas import ORDER_IMAGE
from tallyline.sinks.key_value import TableStore
from tallyline.streaming import (
    live_windows,
    order_export,
    order_totals,
    topic_landing,
    user_order_count,
)
from tallyline.streaming.distinct import distinct_keys
from tallyline.streaming.order_state import OrderStateStore
from tallyline.streaming.order_timeouts import TimeoutMonitor
from tallyline.streaming.payment_matching import PaymentMatcher
from tallyline.streaming.payment_risk import RiskMonitor, read_stored_alerts
from tallyline.streaming.payment_sessions import PaymentSessions
from tallyline.workspace import Scratch
from tests.support.compare import assert_same_rows

DAY_MS = 86_400_000


def message(seq, partition_no=0, **fields):
    return {
        "seq": seq,
        "partition_no": partition_no,
        "arrival_ms": seq,
        "payload": json.dumps(fields),
    }


def payment(seq, event_time, amount=1.0):
    return {
        "seq": seq,
        "partition_no": 0,
        "arrival_ms": 0,
        "user_id": "a",
        "amount": amount,
        "event_time": event_time,
    }


def read_text_lines(output_dir):
    files = Path(output_dir).glob("**/hour=*/batch=*/*.txt")
    return sorted(
        line for path in files for line in path.read_text(encoding="utf-8").splitlines()
    )


def test_exported_orders_round_trip_through_text_files(spark, replay):
    orders = [
        ("gd", 100.5),
        ("bj", 200.0),
        ("gd", 50.0),
        ("gd,50.0,1710000002000\nx", 1.0),
        ("\ufeffy", 2.0),
    ]
    lines = [
        f"{province},{amount},{1_710_000_000_000 + 1000 * i}"
        for i, (province, amount) in enumerate(orders)
    ]
    rows = [
        message(
            i + 1, province=province, amount=amount, ts=1_710_000_000_000 + 1000 * i
        )
        for i, (province, amount) in enumerate(orders)
    ]
    for batch in rows[:-1], rows[-1:]:
        replay.deliver("order_messages", batch)
        order_export.start(
            spark, replay.topic("order_messages"), replay.output, replay.run
        ).awaitTermination()
    assert lines[:3] == [
        "gd,100.5,1710000000000",
        "bj,200.0,1710000001000",
        "gd,50.0,1710000002000",
    ]
    assert read_text_lines(replay.output) == sorted("\n".join(lines).split("\n"))
    assert sorted(
        row.line
        for row in order_export.export_files(replay.output).read(spark).collect()
    ) == sorted(lines)


def test_order_totals_writes_running_totals_per_user_and_province(spark, replay):
    cases = [
        ("u1", "zhejiang", 100.0, "u1,1,100.0", "zhejiang,100.0"),
        ("u2", "guangdong", 80.5, "u2,1,80.5", "guangdong,80.5"),
        ("u1", "zhejiang", 200.0, "u1,2,300.0", "zhejiang,300.0"),
        ("u3", "beijing", 50.0, "u3,1,50.0", "beijing,50.0"),
        ("u2", "guangdong", 19.5, "u2,2,100.0", "guangdong,100.0"),
        ("u4", "shanghai", 0.0),
        ("u5", "zhejiang", -10.0),
        ("u1", "zhejiang", 300.0, "u1,3,600.0", "zhejiang,600.0"),
        ("u3", "beijing", 70.0, "u3,2,120.0", "beijing,120.0"),
        ("u2", "jiangsu", 40.0, "u2,3,140.0", "jiangsu,40.0"),
        ("u2", "guangdong", 60.0, "u2,4,200.0", "guangdong,160.0"),
        ("u6", "jiangsu", 15.0, "u6,1,15.0", "jiangsu,55.0"),
    ]
    orders = [
        message(seq, userId=case[0], province=case[1], amount=case[2])
        for seq, case in enumerate(cases, 1)
    ]
    replay.deliver("order_messages", orders)
    topic = replay.topic("order_messages")
    order_totals.start(
        spark, topic, replay.output, replay.output, replay.run
    ).awaitTermination()
    assert read_text_lines(f"{replay.output}/user_order") == sorted(
        case[3] for case in cases if case[3:]
    )
    assert read_text_lines(f"{replay.output}/province_gmv") == sorted(
        case[4] for case in cases if case[3:]
    )
    assert not Path(replay.run.progress, "journal").exists()


def test_user_order_count_reads_each_message_once(spark, replay):
    replay.deliver(
        "order_messages", [message(1), message(2), message(3, coupon="unknown field")]
    )
    query = user_order_count.start(
        spark, replay.topic("order_messages"), TableStore(replay.output), replay.run
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 3


def test_distinct_keys_deduplicates_per_task_before_single_stateful_operator(
    spark, replay
):
    replay.deliver(
        "pay_events", [payment(seq, event_time=min(seq, 2)) for seq in range(5000)]
    )
    output_rows = []
    keys_df = distinct_keys(
        replay.stream("pay_events"), ["user_id", "ip", "event_time"]
    )
    query = replay.run.for_each_batch(
        keys_df, lambda batch_df, _: output_rows.extend(batch_df.collect())
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        len(output_rows) == state.numRowsUpdated == 3
        and state.customMetrics["numDroppedDuplicateRows"] == 0
    )


def test_running_export_picks_up_new_orders(spark, replay):
    run = replace(replay.run, drain=False, interval="100 milliseconds")
    query = order_export.start(
        spark, replay.topic("order_messages"), replay.output, run
    )
    for order in (
        message(1, province="north", amount=200, ts=5),
        message(2, amount="12500000", ts=7.9),
        message(3),
    ):
        replay.deliver("order_messages", [order])
        query.processAllAvailable()
    assert read_text_lines(f"{replay.output}/gmv") == [
        "north,200.0,5",
        "null,0.0,0",
        "null,1.25E7,7",
    ]


def test_job_fails_on_invalid_message_and_resumes_with_quarantine_enabled(
    spark, replay
):
    topic = replay.topic("order_messages")
    replay.deliver(
        "order_messages",
        [message(1, province="north"), message(2, coupon="unknown field")],
    )
    with pytest.raises(
        StreamingQueryException,
        match="message 2 on order_topic is invalid: unknown_field",
    ):
        order_export.start(
            spark, topic, replay.output, replace(replay.run, stop_on_invalid=True)
        ).awaitTermination()
    assert read_text_lines(replay.output) == []
    order_export.start(spark, topic, replay.output, replay.run).awaitTermination()
    assert read_text_lines(replay.output) == ["north,0.0,0"]


def test_job_rejects_existing_output_with_new_checkpoint_dir(spark, replay):
    topic = replay.topic("order_messages")
    replay.deliver("order_messages", [message(1)])
    order_export.start(spark, topic, replay.output, replay.run).awaitTermination()
    with pytest.raises(FileExistsError):
        order_export.start(
            spark,
            topic,
            replay.output,
            replace(replay.run, progress=f"{replay.run.progress}-new"),
        )


def test_running_totals_keep_precision_in_batch_with_very_large_amount(spark, replay):
    def make_order(seq, user_id, amount):
        return message(seq, userId=user_id, province="north", amount=amount)

    first_batch = [
        make_order(1, "a", 0.1),
        make_order(2, None, 0.2),
        make_order(3, "a", 0),
        make_order(4, "a", "NaN"),
        make_order(5, "a", -1),
    ]
    for orders in first_batch, [make_order(6, "a", 0.2), make_order(7, "a", 1e20)]:
        replay.deliver("order_messages", orders)
        topic = replay.topic("order_messages")
        order_totals.start(
            spark, topic, f"{replay.output}/u", f"{replay.output}/p", replay.run
        ).awaitTermination()
    assert read_text_lines(f"{replay.output}/u/user_order") == [
        "a,1,0.1",
        "a,2,0.3",
        "a,3,1.0E20",
        "null,1,0.2",
    ]
    assert read_text_lines(f"{replay.output}/p/province_gmv") == [
        "north,0.1",
        "north,0.3",
        "north,0.5",
        "north,1.0E20",
    ]


def test_running_totals_are_independent_of_batch_boundaries(spark, replay):
    amounts = [2e10, 5, 1e30]
    batch_ids_by_user = {"a": (0, 0, 0), "b": (0, 1, 1), "c": (0, 0, 1), "d": (0, 1, 2)}
    for batch_id in range(3):
        batch_rows = [
            (user, amounts[i])
            for user, batch_ids in batch_ids_by_user.items()
            for i in range(3)
            if batch_ids[i] == batch_id
        ]
        orders = [
            message(seq, userId=user, amount=amount)
            for seq, (user, amount) in enumerate(batch_rows, 100 * batch_id + 1)
        ]
        replay.deliver("order_messages", orders)
        topic = replay.topic("order_messages")
        order_totals.start(
            spark, topic, replay.output, replay.output, replay.run
        ).awaitTermination()
    totals = ["1,2.0E10", "2,2.0000000005E10", "3,1.0E30"]
    assert read_text_lines(f"{replay.output}/user_order") == [
        f"{user},{total}" for user in "abcd" for total in totals
    ]


def test_risk_windows_are_evaluated_once_when_any_partition_closes_them(spark, replay):
    store = TableStore(replay.output)
    monitor = RiskMonitor(replay.topic("pay_messages"), store, replay.run)

    def run_and_get_alerts(*payments):
        rows = [
            message(seq, seq // 9, userId=user, amount=amount, eventTime=ts)
            for seq, user, amount, ts in payments
        ]
        replay.deliver("pay_messages", rows)
        monitor.start(spark).awaitTermination()
        return (
            read_stored_alerts(spark, store)
            .select("user_id", "rule_code", "window_start", "detail")
            .collect()
        )

    at_threshold = [
        (1, "a", 1, 1000),
        (2, "a", 1, 6000),
        (3, "a", 1, 4000),
        (4, "b", 5000, 6000),
    ]
    above_threshold = [
        (5, "c", 5000.25, 7000),
        (6, "d", 2000, 7000),
        (7, "d", 2000, 8000),
        (8, "d", 2000, 9999),
    ]
    assert (
        run_and_get_alerts(*at_threshold, *above_threshold, (9, "z", 1, 14_999)) == []
    )
    expected_alerts = [
        ("a", "RULE_1", 0, "count=3"),
        ("c", "RULE_2", 0, "amountSum=5000.25"),
        ("d", "RULE_2", 0, "amountSum=6000.0"),
    ]
    assert_same_rows(
        run_and_get_alerts((10, "z", 1, 15_000), (11, "c", -1, 7000)), expected_alerts
    )
    monitor.finish(spark)
    stored_alerts = {
        row.key: json.loads(row.value) for row in store.live_entries(spark).collect()
    }
    assert (
        stored_alerts["risk::c"]["windowStart"] == 0
    ), "the late refund counts only in the window that was still open"
    assert list(stored_alerts["risk::d"].items()) == [
        ("userId", "d"),
        ("ruleCode", "RULE_2"),
        ("ruleName", "10秒内总金额>5000"),
        ("windowStart", 5000),
        ("windowEnd", 15_000),
        ("detail", "amountSum=6000.0"),
    ]

    entries_before = store.live_entries(spark).collect()
    monitor.finish(spark)
    run_and_get_alerts((12, "d", 9000, 9999))
    monitor.finish(spark)
    assert_same_rows(store.live_entries(spark).collect(), entries_before)


def test_spark_watermark_drops_late_payments_per_window_and_ignores_idle_source(
    spark, replay
):
    idle_df = spark.readStream.schema(replay.stream("pay_events").schema).parquet(
        replay.source_path("silent")
    )
    for event_times in [101_000, 106_000], [115_000], [107_000, 102_000], [200_000]:
        replay.deliver("pay_events", [payment(ts, ts) for ts in event_times])
        live_windows.start(
            spark, [replay.stream("pay_events"), idle_df], replay.output, replay.run
        ).awaitTermination()
    counts = (
        spark.read.parquet(replay.output).select("window_start", "pay_count").collect()
    )
    assert_same_rows(
        counts, [(95_000, 1), (100_000, 2), (105_000, 2), (110_000, 1), (115_000, 1)]
    )


def test_new_consumer_skips_backlog_but_reads_messages_sent_while_stopped(
    spark, replay
):
    for messages in (
        [message(5)],
        [message(6), message(2, partition_no=1)],
        [message(7)],
    ):
        replay.deliver("order_messages", messages)
        topic_landing.start(
            spark, replay.topic("order_messages"), replay.output, replay.run
        ).awaitTermination()
    assert sorted(row.seq for row in spark.read.parquet(replay.output).collect()) == [
        2,
        6,
        7,
    ]


def test_late_payment_merges_two_sessions(spark, replay):
    sessions = PaymentSessions(replay.output, replay.run)

    def run_and_get_sessions(*payments):
        replay.deliver("pay_events", payments)
        sessions.start(spark, replay.stream("pay_events")).awaitTermination()
        return sorted(row[1:4] for row in sessions.read(spark).collect())

    separate_sessions = [(0, 0, 1), (120_000, 120_000, 1), (180_001, 180_001, 1)]
    assert (
        run_and_get_sessions(payment(1, 0), payment(2, 120_000), payment(3, 180_001))
        == separate_sessions
    )
    assert run_and_get_sessions(payment(4, 60_000)) == [
        (0, 120_000, 3),
        (180_001, 180_001, 1),
    ]


def test_outlier_event_time_rewrites_only_nearby_sessions(spark, replay):
    sessions = PaymentSessions(replay.output, replay.run)
    for batch in [payment(day, day * DAY_MS) for day in range(1, 30)], [
        payment(30, 0),
        payment(31, 29 * DAY_MS + 1),
    ]:
        replay.deliver("pay_events", batch)
        sessions.start(spark, replay.stream("pay_events")).awaitTermination()
    assert (
        spark.read.parquet(f"{replay.output}/versions=1-1").count() == 2
        and sessions.read(spark).count() == 30
    )


def test_late_payment_with_earlier_event_time_replaces_order_match(spark, replay):
    matcher = PaymentMatcher(replay.output, replay.run)
    replay.deliver(
        "order_events", [{"seq": 1, "user_id": "a", "amount": 1.0, "ts": 899_999}]
    )
    matches = []
    for pay_event in (
        payment(1, 899_998),
        payment(2, 1_799_999),
        payment(3, 900_000),
        payment(4, 900_000),
    ):
        replay.deliver("pay_events", [pay_event])
        matcher.start(
            spark, replay.stream("order_events"), replay.stream("pay_events")
        ).awaitTermination()
        matches += [row[3:] for row in matcher.read(spark).collect()]
    assert matches == [(None, None), (2, 900_000), (3, 1), (3, 1)]


def test_unchanged_order_times_out_and_terminal_status_within_deadline_retracts_alert(
    spark, replay
):
    monitor = TimeoutMonitor(replay.output, replay.run)
    changes = [
        (1, 0, "PROCESSING"),
        (2, 1_800_000, "CREATED"),
        (2, 1_800_001, "CREATED"),
        (1, 1_800_000, "FAILED"),
    ]
    alert_ids_per_batch = []
    for seq, (order_id, arrival_ms, status) in enumerate(changes, 1):
        row = {
            "seq": seq,
            "arrival_ms": arrival_ms,
            "op": "u",
            "id": order_id,
            "new_row": {"status": status},
        }
        replay.deliver("hot_order_changes", [row])
        monitor.start(spark, replay.stream("hot_order_changes")).awaitTermination()
        alert_ids_per_batch.append(
            [alert.id for alert in monitor.alerts.read(spark).collect()]
        )
    assert alert_ids_per_batch == [[], [], [1], []]


def test_expired_order_state_is_evicted(spark, tmp_path):
    state_store = OrderStateStore(str(tmp_path), ttl_ms=7 * DAY_MS)
    schema = f"src string, seq bigint, arrival_ms bigint, op_type string, id bigint, {ORDER_IMAGE}"
    for version, day in enumerate([0, 1, 8]):
        row = (
            "hot",
            version,
            day * DAY_MS,
            "INSERT",
            day,
            "app",
            Decimal(1),
            "SUCCESS",
            *[datetime(2025, 1, 1)] * 3,
        )
        with Scratch(spark) as scratch:
            state_store.save(
                state_store.steps(
                    spark.createDataFrame([row], schema), version, scratch
                ),
                version,
            )
    assert sorted(row.id for row in state_store.current(spark).collect()) == [1, 8]
