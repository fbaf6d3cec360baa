"""Jobs on the raw topics: decoding, quarantine, monitoring and publishing."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import utc_date
from tallyline.operators import messages
from tallyline.operators.messages import ORDER_FORMAT, PAYMENT_FORMAT, MessageFormat
from tallyline.sinks.tables import publish
from tallyline.sinks.topics import to_keyed_messages, publish_messages
from tallyline.sources.tables import read_table
from tallyline.sources.topics import resolve_topic
from tallyline.workspace import resolve_output_folder

_TOPIC_TABLES = {ORDER_FORMAT: "order_messages", PAYMENT_FORMAT: "pay_messages"}


def order_json_parse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_on_invalid: bool = False,
) -> DataFrame:
    """Decode the raw order topic into a typed table; quarantine invalid messages, or raise if ``stop_on_invalid``."""
    return _parse_topic(
        spark,
        data_dir,
        ORDER_FORMAT,
        resolve_output_folder(spark, "parsed_orders", output),
        stop_on_invalid,
    )


def payment_json_parse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_on_invalid: bool = False,
) -> DataFrame:
    """Decode the raw payment topic into a typed table; quarantine invalid messages, or raise if ``stop_on_invalid``."""
    return _parse_topic(
        spark,
        data_dir,
        PAYMENT_FORMAT,
        resolve_output_folder(spark, "parsed_payments", output),
        stop_on_invalid,
    )


def _parse_topic(
    spark: SparkSession,
    data_dir: str,
    message_format: MessageFormat,
    folder: str,
    stop_on_invalid: bool,
) -> DataFrame:
    """Write the ``outcome=valid`` and ``outcome=quarantined`` partitions in one pass and return the valid records."""
    raw = read_table(spark, data_dir, _TOPIC_TABLES[message_format]).select(
        "seq", "payload"
    )
    decoded = messages.decode(raw, message_format)
    if stop_on_invalid:
        messages.raise_on_rejects(
            messages.get_rejected_records(decoded, message_format)
        )
    classified = decoded.select(
        "seq",
        *message_format.columns,
        F.when(~F.col("is_valid"), messages.reject_reason(message_format)).alias(
            "reason"
        ),
        "payload",
        F.when(F.col("is_valid"), "valid").otherwise("quarantined").alias("outcome"),
    )
    published = publish(classified, folder, partition_by=["outcome"])
    return published.filter(F.col("outcome") == "valid").select(
        "seq", *message_format.columns
    )


def _union_topics(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, MessageFormat], DataFrame],
) -> DataFrame:
    topic_dfs = [
        transform(read_table(spark, data_dir, table), message_format).withColumn(
            "topic", F.lit(message_format.topic)
        )
        for message_format, table in _TOPIC_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, topic_dfs)


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages from both topics with their reject reasons, for producers to fix and resend."""
    rejected = _union_topics(
        spark,
        data_dir,
        lambda raw, fmt: messages.get_rejected_records(messages.decode(raw, fmt), fmt),
    )
    rebalanced = rejected.hint("rebalance")
    return publish(
        rebalanced,
        resolve_output_folder(spark, "quarantine", output),
        partition_by=["topic"],
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON fields and value types by message count and first and last arrival, to detect schema drift."""

    def extract_fields(raw: DataFrame, message_format: MessageFormat) -> DataFrame:
        is_known = F.col("field_name").isin(message_format.wire_names)
        return messages.infer_field_types(raw, message_format).withColumn(
            "known", is_known
        )

    return (
        _union_topics(spark, data_dir, extract_fields)
        .groupBy("topic", "field_name", "json_type", "known")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrival_ms").alias("first_arrival_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's daily load and most frequent key, to size topics and detect skew."""
    group_keys = ["topic", "partition_no", "arrival_date"]
    key_totals = (
        _union_topics(spark, data_dir, lambda raw, _: raw)
        .withColumn("arrival_date", utc_date(F.col("arrival_ms")))
        .groupBy(*group_keys, "msg_key")
        .agg(
            F.count("*").alias("sent"), F.sum(F.octet_length("payload")).alias("bytes")
        )
    )
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(
        F.when(has_key, F.struct((-F.col("sent")).alias("rank"), "msg_key", "sent"))
    )
    return key_totals.groupBy(*group_keys).agg(
        F.sum("sent").alias("messages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
        F.sum(F.when(has_key, 0).otherwise(F.col("sent"))).alias("keyless"),
        top_key["msg_key"].alias("top_key"),
        F.coalesce(top_key["sent"], F.lit(0)).alias("top_key_messages"),
    )


def order_publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 4
) -> DataFrame:
    """Publish the order table as JSON messages keyed by user, to a ``kafka://`` topic or a folder."""
    topic = resolve_topic(resolve_output_folder(spark, ORDER_FORMAT.topic, output))
    order_messages = to_keyed_messages(
        read_table(spark, data_dir, "order_events"), ORDER_FORMAT, "user_id", partitions
    )
    return publish_messages(order_messages, topic).select(
        "seq", "partition_no", "msg_key", "payload"
    )
