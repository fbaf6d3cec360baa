"""Deduplicates orders resent by producers, so that downstream totals count each order id once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.schemas import ORDER_EVENTS
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.distinct import distinct_keys
from tallyline.streaming.runtime import (
    Run,
    multiplex_streams,
    create_drain_run,
    select_stream,
)
from tallyline.workspace import resolve_output_folder


def deduplicated_orders_table(output: str) -> AppendTable:
    return AppendTable(output, ORDER_EVENTS)


def deduplicate_orders(orders: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Return the batch's lowest-``seq`` row for each id in ``new_ids``, plus all rows with a null id."""
    has_id = F.col("order_id").isNotNull()
    earliest = (
        orders.filter(has_id)
        .groupBy("order_id")
        .agg(F.min_by(F.struct("*"), "seq").alias("first"))
    )
    return (
        earliest.join(new_ids, "order_id", "semi")
        .select("first.*")
        .unionByName(orders.filter(~has_id))
    )


def start(
    spark: SparkSession, orders: DataFrame, output: str, run: Run
) -> StreamingQuery:
    """Append the first delivery of each order to the table at ``output``.

    Ids never expire, since a duplicate can arrive arbitrarily late, so state stores only the ids. The row to keep
    is selected within the batch, because ``dropDuplicates`` would keep an arbitrary one.
    """
    run.claim(spark, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated_orders_table(output).append(
            deduplicate_orders(
                select_stream(batch, "orders"), select_stream(batch, "new_ids")
            ),
            batch_id,
        )

    new_ids = distinct_keys(orders.dropna(subset="order_id"), ["order_id"])
    return run.for_each_batch(
        multiplex_streams(orders=orders, new_ids=new_ids), write_batch
    )


def order_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored orders, and return them deduplicated to the first delivery of each order id."""
    output_dir = resolve_output_folder(spark, "order_dedup", output)
    start(
        spark,
        stream_table(spark, data_dir, "order_events"),
        f"{output_dir}/orders",
        create_drain_run(output_dir),
    ).awaitTermination()
    return deduplicated_orders_table(f"{output_dir}/orders").read(spark)
