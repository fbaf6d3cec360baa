"""Test that a backlog of unordered files is committed in bounded steps and resumes after a failure without data loss."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.sinks.key_value import TableStore
from tallyline.sinks.labelled import LabelledTables
from tallyline.streaming import final_results_sql as sql
from tallyline.streaming import order_export, order_totals, user_order_count
from tallyline.streaming.channel_ledger import ChannelLedger
from tallyline.streaming.payment_risk import RiskMonitor, read_stored_alerts
from tallyline.streaming.runtime import Run
from tests.support.compare import assert_matches_sql
from tests.support.tables import read_rows


@pytest.fixture
def work_off(replay, awkward_dir, monkeypatch):
    """Deliver tables as shuffled files, fail the job before its third step, and restart with different batch limits."""
    attempted_steps = []
    original_handle = Run._handle_cached

    def fail_once(run_config, handler, batch_df, step_id):
        attempted_steps.append(step_id)
        if attempted_steps == [0, 1, 2]:
            raise InterruptedError("stopped on purpose")
        original_handle(run_config, handler, batch_df, step_id)

    def process_backlog(start_query, *table_names):
        row_count = 0
        for table_name in table_names:
            rows = read_rows(awkward_dir, table_name)
            random.Random(0).shuffle(rows)
            row_count += len(rows)
            for file_index in range(9):
                replay.deliver(table_name, rows[file_index::9])
        total_bytes = sum(
            path.stat().st_size for path in replay.folder.glob("sources/*/*")
        )
        limited_config = replace(
            replay.run,
            max_batch_rows=row_count // 3 + 1,
            max_batch_bytes=total_bytes * 2 // 5,
        )
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query(limited_config).awaitTermination()
        start_query(replay.run).awaitTermination()
        assert attempted_steps == [0, 1, 2, 2]

    monkeypatch.setattr(Run, "_handle_cached", fail_once)
    return process_backlog


def test_steps_are_bounded_ordered_and_numbered_across_batches(replay):
    steps = {}

    def record(df, step_id):
        steps[step_id] = sorted(row.seq for row in df.collect())

    for seqs in range(1, 101), range(101, 111):
        replay.deliver("order_events", [{"seq": seq} for seq in seqs])
        replace(replay.run, max_batch_rows=30).in_steps(
            replay.stream("order_events"), "seq", record
        ).awaitTermination()
    assert list(steps) == [0, 1, 2, 3, 4] and max(map(len, steps.values())) <= 30
    assert [seq for seqs in steps.values() for seq in seqs] == list(range(1, 111))
    assert not list(Path(replay.run.progress).glob("backlog/staged/*"))


def test_order_export(spark, replay, work_off, awkward_dir):
    topic = replay.topic("order_messages")
    work_off(
        lambda run: order_export.start(spark, topic, replay.output, run),
        "order_messages",
    )
    assert_matches_sql(
        order_export.export_files(replay.output).read(spark),
        awkward_dir,
        sql.ORDER_EXPORT_JOB,
    )


def test_order_totals(spark, replay, work_off, awkward_dir):
    topic = replay.topic("order_messages")
    output = replay.output
    work_off(
        lambda run: order_totals.start(
            spark, topic, output, output, run, keep_journal=True
        ),
        "order_messages",
    )
    assert_matches_sql(
        order_totals.read_journal(spark, replay.run), awkward_dir, sql.ORDER_TOTALS_JOB
    )


def test_user_order_count(spark, replay, work_off, awkward_dir):
    topic = replay.topic("order_messages")
    store = TableStore(replay.output)
    work_off(
        lambda run: user_order_count.start(spark, topic, store, run), "order_messages"
    )
    assert_matches_sql(
        user_order_count.read_stored_counts(spark, store),
        awkward_dir,
        sql.USER_ORDER_COUNT_JOB,
    )


def test_payment_risk(spark, replay, work_off, awkward_dir):
    topic = replay.topic("pay_messages")
    store = TableStore(replay.output)
    work_off(lambda run: RiskMonitor(topic, store, run).start(spark), "pay_messages")
    RiskMonitor(topic, store, replay.run).finish(spark)
    assert_matches_sql(
        read_stored_alerts(spark, store), awkward_dir, sql.PAYMENT_RISK_JOB
    )


def test_channel_ledger(spark, replay, work_off, awkward_dir):
    output = LabelledTables(replay.output)
    sources = replay.order_sources(awkward_dir)
    work_off(
        lambda run: ChannelLedger(output, run).start(spark, sources),
        "hot_order_changes",
        "cold_order_changes",
    )
    assert_matches_sql(
        ChannelLedger(output, replay.run).totals(spark),
        awkward_dir,
        sql.CHANNEL_LEDGER_JOB,
    )
