"""Compacts the many small text files of the order export into a typed table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.functions.times import utc_date
from tallyline.operators.orders import parse_export_lines
from tallyline.sinks.tables import read_if_present
from tallyline.streaming.order_export import export_files

_ORDERS_SCHEMA = "province string, amount double, ts bigint, order_date date"
_MANIFEST_FILE = "_taken.json"


def compact_export(spark: SparkSession, export_dir: str, output: str) -> DataFrame:
    """Append completed export files that are not yet compacted to the table at ``output``, and return the table.

    Each run commits ``output/run=N/order_date=...`` together with a manifest of the export batches processed so far,
    so runs are incremental and idempotent. Rebalancing writes a small date partition as a single file while still
    splitting a large one across many tasks.
    """
    files = export_files(export_dir)
    last_run = max(map(int, Folder(spark, output).labels("run")), default=0)
    processed_batches = (
        json.loads(Folder(spark, f"{output}/run={last_run}").read_text(_MANIFEST_FILE))
        if last_run
        else []
    )
    batches = files.batches(spark)

    if new_batches := sorted(set(batches) - set(processed_batches)):
        orders = parse_export_lines(files.read(spark, new_batches)).withColumn(
            "order_date", utc_date(F.col("ts"))
        )

        def write_run(path: str) -> None:
            orders.hint("rebalance", "order_date").write.partitionBy(
                "order_date"
            ).parquet(path)
            Folder(spark, path).write_text(_MANIFEST_FILE, json.dumps(batches))

        Folder(spark, f"{output}/run={last_run + 1}").create_once(write_run)
    return read_compacted_orders(spark, output)


def read_compacted_orders(spark: SparkSession, path: str) -> DataFrame:
    return read_if_present(spark, path, _ORDERS_SCHEMA).select(
        "province", "amount", "ts", "order_date"
    )
