"""Tests that streaming job results are unaffected by micro-batch boundaries, restarts and replayed batches."""

import pytest
from pyspark.sql import functions as F

from tallyline.plans import changes_sql, common_sql, ledger_sql, topics_sql
from tallyline.sinks.key_value import TableStore
from tallyline.sinks.labelled import LabelledTables
from tallyline.sinks.text_files import RollingTextFiles
from tallyline.streaming import (
    channel_latency,
    hot_keys,
    hourly_gmv,
    order_dedup,
    order_export,
    order_state,
    order_totals,
    shared_ip_alerts,
    topic_landing,
    user_order_count,
)
from tallyline.streaming import final_results_sql as sql
from tallyline.streaming.channel_ledger import ChannelLedger
from tallyline.streaming.order_timeouts import TimeoutMonitor
from tallyline.streaming.payment_matching import PaymentMatcher
from tallyline.streaming.payment_risk import RiskMonitor, read_stored_alerts
from tallyline.streaming.payment_sessions import PaymentSessions
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.estimates import (
    assert_hot_keys_found,
    assert_latency_percentiles_close,
)

CHANGE_FEED_TABLES = ("hot_order_changes", "cold_order_changes")


def assert_quarantined(replay, data_dir, topic):
    expected_sql = f"FROM ({topics_sql.MESSAGE_QUARANTINE}) WHERE topic = '{topic}'"
    assert_matches_sql(
        replay.run.quarantine_table.read(replay.spark), data_dir, expected_sql
    )


def test_order_export(spark, replay, awkward_dir):
    def start_query():
        return order_export.start(
            spark, replay.topic("order_messages"), replay.output, replay.run
        )

    replay.through(start_query, awkward_dir, "order_messages")
    assert_matches_sql(
        order_export.export_files(replay.output).read(spark),
        awkward_dir,
        sql.ORDER_EXPORT_JOB,
    )
    assert_quarantined(replay, awkward_dir, "order_topic")


def test_order_totals(spark, replay, awkward_dir):
    def start_query():
        topic = replay.topic("order_messages")
        return order_totals.start(
            spark, topic, replay.output, replay.output, replay.run, keep_journal=True
        )

    replay.through(start_query, awkward_dir, "order_messages")
    journal_df = order_totals.read_journal(spark, replay.run)
    assert_matches_sql(journal_df, awkward_dir, sql.ORDER_TOTALS_JOB)
    assert_quarantined(replay, awkward_dir, "order_topic")
    for sink in (order_totals.USER_SINK, order_totals.PROVINCE_SINK):
        lines = [
            row.line.rsplit(",", 1)
            for row in RollingTextFiles(replay.output, sink).read(spark).collect()
        ]
        line_prefix = F.concat_ws(
            ",", F.coalesce("group_key", F.lit("null")), "order_num"
        )
        expected = (
            journal_df.filter(F.col("sink") == sink)
            .select(line_prefix, "amount")
            .collect()
        )
        assert_same_rows(
            [(prefix, float(amount)) for prefix, amount in lines], expected
        )


def test_user_order_count(spark, replay, awkward_dir):
    def start_query():
        return user_order_count.start(
            spark, replay.topic("order_messages"), TableStore(replay.output), replay.run
        )

    replay.through(start_query, awkward_dir, "order_messages")
    counts_df = user_order_count.read_stored_counts(spark, TableStore(replay.output))
    assert_matches_sql(counts_df, awkward_dir, sql.USER_ORDER_COUNT_JOB)
    assert_quarantined(replay, awkward_dir, "order_topic")


def test_payment_risk(spark, replay, awkward_dir):
    def make_monitor():
        return RiskMonitor(
            replay.topic("pay_messages"), TableStore(replay.output), replay.run
        )

    replay.through(lambda: make_monitor().start(spark), awkward_dir, "pay_messages")
    make_monitor().finish(spark)
    assert_matches_sql(
        read_stored_alerts(spark, TableStore(replay.output)),
        awkward_dir,
        sql.PAYMENT_RISK_JOB,
    )
    assert_quarantined(replay, awkward_dir, "pay_topic")


def test_channel_ledger(spark, replay, awkward_dir):
    sink = LabelledTables(replay.output)

    def start_query():
        return ChannelLedger(sink, replay.run).start(
            spark, replay.order_sources(awkward_dir)
        )

    replay.through(start_query, awkward_dir, *CHANGE_FEED_TABLES)
    assert_matches_sql(
        ChannelLedger(sink, replay.run).totals(spark),
        awkward_dir,
        sql.CHANNEL_LEDGER_JOB,
    )
    events_df = sink.read(spark, "event").drop("arrival_ms")
    change_events_sql = f"SELECT {', '.join(events_df.columns)} FROM ({changes_sql.ORDER_CHANGE_EVENTS})"
    assert_matches_sql(events_df, awkward_dir, change_events_sql)
    assert_matches_sql(
        sink.read(spark, "delta").drop("arrival_ms"),
        awkward_dir,
        ledger_sql.LIVE_CHANNEL_DELTAS,
    )
    running_totals_sql = f"""
    WITH RECURSIVE {common_sql.EXPIRING_LEDGER}
    SELECT src, seq, id, channel, {common_sql.channel_totals("OVER so_far")}
    FROM bookings WINDOW so_far AS (PARTITION BY channel ORDER BY seq, src DESC, id)
    """
    assert_matches_sql(sink.read(spark, "agg"), awkward_dir, running_totals_sql)


def test_order_state(spark, replay, awkward_dir):
    def start_query():
        return order_state.start(
            spark, replay.order_sources(awkward_dir), replay.output, replay.run
        )

    replay.through(start_query, awkward_dir, *CHANGE_FEED_TABLES)
    orders_df = order_state.OrderStateStore(replay.output).current(spark)
    assert_matches_sql(orders_df, awkward_dir, sql.ORDER_STATE_UPSERT_STREAM)


def test_topic_landing(spark, replay, sample_dir):
    def start_query():
        topic = replay.topic("order_messages")
        return topic_landing.start(
            spark, topic, replay.output, replay.run, topic_landing.STORED_ATTACH_MS
        )

    replay.through(start_query, sample_dir, "order_messages")
    assert_matches_sql(
        spark.read.parquet(replay.output), sample_dir, sql.TOPIC_READ_FROM_LATEST
    )


def test_order_dedup(spark, replay, awkward_dir):
    def start_query():
        return order_dedup.start(
            spark, replay.stream("order_events"), replay.output, replay.run
        )

    replay.through(start_query, awkward_dir, "order_events")
    assert_matches_sql(
        order_dedup.deduplicated_orders_table(replay.output).read(spark),
        awkward_dir,
        sql.ORDER_DEDUP_STREAM,
    )


def test_hourly_gmv(spark, replay, awkward_dir):
    def start_query():
        return hourly_gmv.start(
            spark, replay.stream("order_events"), replay.output, replay.run
        )

    replay.through(start_query, awkward_dir, "order_events")
    assert_matches_sql(
        hourly_gmv.hourly_table(replay.output).read(spark),
        awkward_dir,
        sql.HOURLY_PROVINCE_GMV_STREAM,
    )


def test_shared_ip_alerts(spark, replay, awkward_dir):
    def start_query():
        return shared_ip_alerts.start(
            spark, replay.stream("pay_events"), replay.output, replay.run
        )

    replay.through(start_query, awkward_dir, "pay_events")
    alerts_df = shared_ip_alerts.alert_table(replay.output).read(spark)
    assert_matches_sql(alerts_df, awkward_dir, sql.SHARED_IP_ALERTS_STREAM)


def test_payment_sessions(spark, replay, awkward_dir):
    def make_job():
        return PaymentSessions(replay.output, replay.run)

    replay.through(
        lambda: make_job().start(spark, replay.stream("pay_events")),
        awkward_dir,
        "pay_events",
        pieces=4,
    )
    assert_matches_sql(make_job().read(spark), awkward_dir, sql.PAYMENT_SESSIONS_STREAM)


def test_payment_matching(spark, replay, awkward_dir):
    def start_query():
        orders_df = replay.stream("order_events")
        payments_df = replay.stream("pay_events")
        return PaymentMatcher(replay.output, replay.run).start(
            spark, orders_df, payments_df
        )

    replay.through(start_query, awkward_dir, "order_events", "pay_events")
    matches_df = PaymentMatcher(replay.output, replay.run).read(spark)
    assert_matches_sql(matches_df, awkward_dir, sql.ORDER_PAYMENT_MATCH_STREAM)


def test_order_timeouts(spark, replay, awkward_dir):
    def start_query():
        return TimeoutMonitor(replay.output, replay.run).start(
            spark, replay.stream("hot_order_changes")
        )

    replay.through(start_query, awkward_dir, "hot_order_changes", pieces=4)
    alerts_df = TimeoutMonitor(replay.output, replay.run).alerts.read(spark)
    assert_matches_sql(alerts_df, awkward_dir, sql.ORDER_TIMEOUT_STREAM)


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_hot_keys(spark, replay, request, tables):
    def start_query():
        return hot_keys.start(
            spark, replay.topic("order_messages"), replay.output, replay.run
        )

    replay.through(start_query, request.getfixturevalue(tables), "order_messages")
    assert_hot_keys_found(
        hot_keys.hot_key_table(replay.output).read(spark),
        request.getfixturevalue(tables),
    )


def test_channel_latency(spark, replay, sample_dir):
    def start_query():
        return channel_latency.start(
            spark, replay.stream("hot_order_changes"), replay.output, replay.run
        )

    replay.through(start_query, sample_dir, "hot_order_changes")
    assert_latency_percentiles_close(
        channel_latency.latency_table(replay.output).read(spark), sample_dir
    )
