"""Maintains hourly gross merchandise value (GMV) per province, updating past hours when orders arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.money import from_cents
from tallyline.functions.times import HOUR_MS, floor_to
from tallyline.operators.orders import sales, aggregate_orders
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import resolve_output_folder


def hourly_table(output: str) -> KeyedTable:
    schema = "province string, hour_start bigint, order_num bigint, gmv double"
    return KeyedTable(
        output, schema, ["province", "hour_start"], cluster_by="hour_start"
    )


def start(
    spark: SparkSession, orders: DataFrame, output: str, run: Run
) -> StreamingQuery:
    """Upsert the hourly totals that each batch changes. There is no watermark, so late orders are never dropped."""
    run.claim(spark, output)
    hourly_totals = aggregate_orders(
        sales(orders), "province", floor_to(F.col("ts"), HOUR_MS).alias("hour_start")
    )
    hourly_gmv = hourly_totals.withColumn("gmv", from_cents(F.col("cents")))
    return run.for_each_batch(hourly_gmv, hourly_table(output).merge, mode="update")


def hourly_province_gmv_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored orders, and return the resulting table of GMV per province and hour."""
    output_dir = resolve_output_folder(spark, "hourly_gmv", output)
    run = create_drain_run(output_dir)
    orders = stream_table(spark, data_dir, "order_events", **run.source_limits)
    start(spark, orders, f"{output_dir}/hours", run).awaitTermination()
    return hourly_table(f"{output_dir}/hours").read(spark)
