"""Test that batch jobs that write tables are idempotent and can be rerun after an interruption."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyline.catalog import JOBS
from tallyline.operators import replication
from tallyline.operators.messages import ORDER_FORMAT, decode, get_valid_records
from tallyline.plans import changes_sql
from tallyline.sinks.key_value import TableStore
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import read_table
from tallyline.sources.topics import FolderTopic
from tallyline.streaming import user_order_count
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import write_tables


@pytest.mark.parametrize(
    "name",
    [
        "message_quarantine",
        "risk_alert_history",
        "order_snapshot_load",
        "order_table_replicas",
        "hot_to_cold_archive",
        "daily_channel_ledger",
    ],
)
def test_job_is_idempotent(spark, sample_dir, tmp_path, name):
    first_run_rows = JOBS[name](spark, sample_dir, output=str(tmp_path)).collect()
    assert first_run_rows
    assert_same_rows(
        JOBS[name](spark, sample_dir, output=str(tmp_path)).collect(), first_run_rows
    )


def test_replication_handles_overlapping_feed_batches(spark, awkward_dir, tmp_path):
    replica = replication.get_or_create_order_table(
        str(tmp_path), read_table(spark, awkward_dir, "hot_order")
    )
    feed_df = read_table(spark, awkward_dir, "hot_order_changes")
    for min_seq, max_seq in (0, 1500), (1000, 3000), (0, 1500), (3001, 10**9):
        replication.apply_feed(
            replica, feed_df.filter(F.col("seq").between(min_seq, max_seq))
        )
    expected_sql = f"SELECT * EXCLUDE (src) FROM ({changes_sql.ORDER_TABLE_REPLICAS}) WHERE src = 'hot'"
    assert_matches_sql(replica.read(spark), awkward_dir, expected_sql)


def test_rerun_completes_interrupted_archive_job(spark, tmp_path, monkeypatch):
    def make_order(order_id, day, status="SUCCESS"):
        return {
            "id": order_id,
            "status": status,
            "update_time": day and datetime(2025, 3, day),
        }

    hot_orders = [
        make_order(1, 1),
        make_order(2, 1),
        make_order(3, 1),
        make_order(4, 2),
        make_order(5, None),
        make_order(6, 1, "PROCESSING"),
    ]
    data_dir = write_tables(
        tmp_path,
        hot_order=hot_orders,
        cold_order=[make_order(2, 2, "FAILED"), make_order(3, None, "FAILED")],
    )
    output_path = str(tmp_path / "tables")
    original_merge = KeyedTable.merge_next

    def fail_before_delete(table, df, delete=None):
        if delete is not None:
            raise InterruptedError
        original_merge(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge_next", fail_before_delete)
        JOBS["hot_to_cold_archive"](spark, data_dir, output_path)
    result_df = JOBS["hot_to_cold_archive"](spark, data_dir, output_path)
    assert_matches_sql(result_df, data_dir, changes_sql.HOT_TO_COLD_ARCHIVE)
    archived_df = result_df.filter(F.col("src") == "cold").select("id", "status")
    assert_same_rows(
        archived_df.collect(), [(1, "SUCCESS"), (2, "FAILED"), (3, "SUCCESS")]
    )


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_snapshot_load_rejects_duplicate_or_null_primary_key(spark, tmp_path, ids):
    with pytest.raises(replication.PrimaryKeyViolationError, match="cold"):
        JOBS["order_snapshot_load"](
            spark,
            write_tables(tmp_path, cold_order=[{"id": order_id} for order_id in ids]),
        )


def test_rebuilt_store_contains_only_unexpired_alerts(spark, sample_dir, tmp_path):
    alerts = JOBS["risk_store_rebuild"](spark, sample_dir, str(tmp_path)).collect()
    unexpired = [row for row in alerts if row.remaining_ms > 0]
    assert 0 < len(unexpired) < len(alerts)
    assert_same_rows(
        TableStore(str(tmp_path)).live_entries(spark).drop("written_ms").collect(),
        unexpired,
    )


def test_published_orders_round_trip(spark, data_dir):
    published_df = JOBS["order_publish_job"](spark, data_dir)
    decoded_df = get_valid_records(decode(published_df, ORDER_FORMAT))
    original_df = read_table(spark, data_dir, "order_events")
    assert set(decoded_df.select(*original_df.columns).collect()) == set(
        original_df.collect()
    )
    partition_by_key = {}
    for row in decoded_df.collect():
        assert row.msg_key == row.user_id and row.partition_no in range(4)
        assert (
            row.msg_key is None
            or partition_by_key.setdefault(row.msg_key, row.partition_no)
            == row.partition_no
        )


def test_streaming_job_consumes_published_topic(spark, tmp_path, replay):
    orders = [
        {"seq": 1, "user_id": 'a"\n', "amount": 12500000.0, "ts": 5},
        {"seq": 2, "amount": 200.0, "ts": 6},
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    published_df = JOBS["order_publish_job"](
        spark, write_tables(tmp_path, order_events=orders), topic.path
    )
    assert sorted(row.payload for row in published_df.collect()) == [
        r'{"orderId":null,"userId":"a\"\n","province":null,"amount":1.25E7,"ts":5}',
        '{"orderId":null,"userId":null,"province":null,"amount":200.0,"ts":6}',
    ]
    store = TableStore(replay.output)
    user_order_count.start(spark, topic, store, replay.run).awaitTermination()
    assert_same_rows(
        store.hash_fields(spark).collect(),
        [("order_cnt", 'a"\n', "1"), ("order_cnt", "null", "1")],
    )
