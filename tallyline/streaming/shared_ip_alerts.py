"""Raises an alert when several accounts pay from the same IP address within the same hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.money import to_rounded_amount, sum_cents
from tallyline.functions.times import HOUR_MS, floor_to
from tallyline.operators.graph import filter_with_user_and_ip
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.distinct import distinct_keys
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder


def alert_table(output: str) -> KeyedTable:
    schema = "ip string, hour_start bigint, user_count bigint, pay_count bigint, amount_sum double"
    return KeyedTable(output, schema, ["ip", "hour_start"], cluster_by="hour_start")


def aggregate_hourly_by_ip(payments: DataFrame) -> DataFrame:
    """Return an update-mode stream of the exact user count, payment count and total amount per IP and hour.

    Streaming aggregations do not support distinct counts, and a set of users would grow without bound for a
    large gateway. Instead, payments are deduplicated to one marker row per IP, hour and user, and those are counted.
    """
    hourly_payments = filter_with_user_and_ip(payments).withColumn(
        "hour_start", floor_to(F.col("event_time"), HOUR_MS)
    )
    distinct_users = distinct_keys(hourly_payments, ["ip", "hour_start", "user_id"])
    return (
        distinct_users.unionByName(
            hourly_payments.select("ip", "hour_start", "amount"),
            allowMissingColumns=True,
        )
        .groupBy("ip", "hour_start")
        .agg(
            F.count("user_id").alias("user_count"),
            F.count_if(F.col("user_id").isNull()).alias("pay_count"),
            to_rounded_amount(sum_cents()).alias("amount_sum"),
        )
    )


def start(
    spark: SparkSession, payments: DataFrame, output: str, run: Run, min_users: int = 3
) -> StreamingQuery:
    """Upsert one alert per IP and hour into the table at ``output``; later payments update the alert."""
    run.claim(spark, output)
    alerts = aggregate_hourly_by_ip(payments).filter(F.col("user_count") >= min_users)
    return run.for_each_batch(alerts, alert_table(output).merge, mode="update")


def shared_ip_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored payments and return the hours in which three or more users paid from the same IP."""
    output_dir = resolve_output_folder(spark, "shared_ip_alerts", output)
    run = create_drain_run(output_dir)
    payments = stream_table(spark, data_dir, "pay_events", **run.source_limits)
    start(spark, payments, f"{output_dir}/alerts", run).awaitTermination()
    return alert_table(f"{output_dir}/alerts").read(spark)
