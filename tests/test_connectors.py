"""Test the Kafka, Debezium and JDBC connectors without a broker or database. Hosts and passwords are fake."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyline.operators.messages import ORDER_FORMAT
from tallyline.schemas import CHANGE_FEED, MESSAGES, ORDER_TABLE
from tallyline.sinks.tables import empty_table
from tallyline.sinks.topics import (
    split_by_seq_range,
    kafka_writer_options,
    to_keyed_messages,
    publish_messages,
)
from tallyline.sources.order_tables import decode_envelopes, read_snapshot
from tallyline.sources.tables import read_table
from tallyline.sources.topics import FolderTopic, from_kafka_records, resolve_topic


def test_resolve_topic_parses_addresses():
    assert resolve_topic("/data/orders") == FolderTopic("/data/orders")
    topic = resolve_topic(
        "kafka://a.example:9092,b.example:9092/order_topic",
        {"kafka.ssl.key.password": "made-up"},
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "order_topic",
        "startingOffsets": "latest",
        "kafka.ssl.key.password": "made-up",
    }
    assert (
        kafka_writer_options(topic).items()
        >= {"topic": "order_topic", "kafka.retries": "3"}.items()
    )
    assert "made-up" not in repr(topic)
    with pytest.raises(ValueError):
        resolve_topic("kafka://a.example:9092")


def test_kafka_records_convert_to_messages_in_arrival_order(spark):
    def record(partition, offset, second):
        return (
            None,
            f"岚{second}/{offset}".encode(),
            partition,
            offset,
            datetime.fromtimestamp(second, UTC),
        )

    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = from_kafka_records(
        spark.createDataFrame(
            [record(0, 1, 2), record(0, 0, 2), record(3, 900, 1)], schema
        )
    )
    assert messages.dtypes == empty_table(spark, MESSAGES).dtypes
    ordered_rows = messages.orderBy(
        *resolve_topic("kafka://a.example:9092/t").arrival_order
    ).collect()
    assert [row.payload for row in ordered_rows] == ["岚1/900", "岚2/0", "岚2/1"]


def test_each_kafka_partition_is_written_by_one_task_in_order(
    spark, awkward_dir, monkeypatch
):
    written_rows = []

    def fake_save(writer):
        written_rows.extend(
            writer._df.withColumn("task", F.spark_partition_id()).collect()
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    messages = to_keyed_messages(
        read_table(spark, awkward_dir, "order_events"), ORDER_FORMAT, "user_id", 4
    )
    publish_messages(
        messages.withColumn("payload", F.col("seq")),
        resolve_topic("kafka://a.example:9092/order_topic"),
    )
    assert len(written_rows) == messages.count()
    for partition in range(4):
        partition_rows = [row for row in written_rows if row.partition == partition]
        assert len({row.task for row in partition_rows}) == 1
        assert [row.value for row in partition_rows] == sorted(
            row.value for row in partition_rows
        )


def test_split_by_seq_range_covers_all_rows_in_order(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "order_events")
    chunks = [
        sorted(row.seq for row in chunk.collect())
        for chunk in split_by_seq_range(orders, stretch_rows=400)
    ]
    assert len(chunks) == 4 and max(map(len, chunks)) < 480
    assert [seq for chunk in chunks for seq in chunk] == sorted(
        row.seq for row in orders.collect()
    )
    assert [chunk.count() for chunk in split_by_seq_range(orders)] == [orders.count()]


def make_debezium_envelope(op, before, after, file="binlog.000001", pos=4, row=0):
    source = {"file": file, "pos": pos, "row": row, "table": "hot_order"}
    return json.dumps(
        {"op": op, "before": before, "after": after, "source": source, "ts_ms": 77}
    )


def test_envelopes_decode_to_change_feed_in_binlog_order(spark):
    image = {
        "id": 5,
        "channel": "app",
        "amount": "19.95",
        "status": None,
        "update_time": 1741487400123,
    }
    payloads = [
        make_debezium_envelope("d", image, None, file="binlog.000002"),
        None,
        make_debezium_envelope("u", image, image, pos=2**32 - 1, row=1),
        make_debezium_envelope("r", None, image, pos=2**32 - 1),
    ]
    feed = decode_envelopes(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    )
    assert feed.dtypes == empty_table(spark, CHANGE_FEED).dtypes
    expected_image = (
        "app",
        Decimal("19.95"),
        None,
        None,
        None,
        datetime(2025, 3, 9, 2, 30, 0, 123000),
    )
    assert [row[1:] for row in feed.orderBy("seq").collect()] == [
        (77, "c", 5, None, expected_image),
        (77, "u", 5, expected_image, expected_image),
        (77, "d", 5, expected_image, None),
    ]


@pytest.mark.parametrize(
    "payload",
    ["{cut off", "{}", make_debezium_envelope("c", None, {"channel": "no id"})],
)
def test_malformed_envelope_raises(spark, payload):
    with pytest.raises(Exception, match="MALFORMED|a change envelope has no"):
        decode_envelopes(
            spark.createDataFrame([(payload,)], "payload string")
        ).collect()


def test_jdbc_snapshot_is_partitioned_by_id_and_uses_declared_schema():
    mock_spark = MagicMock()
    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.return_value.first.return_value = (10, 990)
    user_options = {"password": "made-up", "numPartitions": "7"}
    read_snapshot(mock_spark, "jdbc:mysql://db.example/shop", "hot_order", user_options)
    table_options = {"dbtable": "hot_order", "customSchema": ORDER_TABLE}
    partition_options = {"partitionColumn": "id", "lowerBound": 10, "upperBound": 990}
    assert (
        mock_options.call_args.kwargs.items()
        >= (user_options | table_options | partition_options).items()
    )
