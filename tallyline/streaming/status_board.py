"""Maintains a summary of both order tables per channel and status under inserts, updates and deletes.

A count can be retracted when a row leaves its group, but a minimum cannot, so the aggregation has two levels.
Orders are pre-aggregated per block of consecutive ids, and each batch recomputes only the affected blocks. The
groups in those blocks are then rolled up from their block aggregates. No task processes a whole group's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.joins import semi_join_by_keys
from tallyline.operators.ledger import MONEY_TOTAL_TYPE
from tallyline.operators.ranges import compute_covering_ranges, overlaps_ranges
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.order_tables import OrderSources, load_order_sources
from tallyline.streaming.order_state import start_cdc_stream
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.streaming.table_replicas import TableReplicas
from tallyline.workspace import Scratch, resolve_output_folder

_GROUP = ["src", "channel", "status"]
_BOARD = (
    f"src string, channel string, status string, order_count bigint, amount_sum {MONEY_TOTAL_TYPE}, "
    "oldest_create_time timestamp_ntz"
)


class StatusBoard:
    """Streaming job that maintains the ``summary`` table at ``output``. Each block spans ``2 ** block_bits`` ids."""

    def __init__(self, output: str, run: Run, block_bits: int = 18):
        self.run = run
        self.block_bits = block_bits
        self.summary = KeyedTable(output, _BOARD, _GROUP)
        self._replicas = TableReplicas(f"{run.progress}/replicas")
        self._blocks = KeyedTable(
            f"{run.progress}/blocks",
            f"block bigint, {_BOARD}",
            ["block", *_GROUP],
            "block",
        )

    def start(self, spark: SparkSession, sources: OrderSources) -> StreamingQuery:
        self.run.claim(spark, self.summary.path)
        return start_cdc_stream(sources, self._update, self.run)

    def _update(self, changes: DataFrame, version: int) -> None:
        spark = changes.sparkSession
        is_empty = F.col("order_count").isNull()
        self._replicas.apply(changes, version)
        with Scratch(spark) as scratch:
            block_aggregates = scratch.keep(self._touched_blocks(changes, version))
            self._blocks.merge(block_aggregates, version, delete=is_empty)
            group_keys = block_aggregates.select(*_GROUP)
            self.summary.merge(
                _sum_by_keys(self._blocks.read(spark, matching=group_keys), group_keys),
                version,
                delete=is_empty,
            )

    def _touched_blocks(self, changes: DataFrame, version: int) -> DataFrame:
        """Recompute the block aggregates of every group that has, or had, rows in a block affected by ``changes``."""
        spark = changes.sparkSession
        bits = self.block_bits
        block = F.shiftright("id", bits).alias("block")
        affected_blocks = changes.select(block)
        id_ranges = [
            (low << bits, (high + 1 << bits) - 1)
            for low, high in compute_covering_ranges(affected_blocks, "block")
        ]
        orders = self._replicas.read(
            spark, where=overlaps_ranges(id_ranges, "id")
        ).select(
            block,
            *_GROUP,
            F.lit(1).alias("order_count"),
            F.coalesce("amount", F.lit(0)).alias("amount_sum"),
            F.col("create_time").alias("oldest_create_time"),
        )
        previous_keys = self._blocks.read(
            spark, before=version, matching=affected_blocks
        ).select("block", *_GROUP)
        return _sum_by_keys(semi_join_by_keys(orders, affected_blocks), previous_keys)


def _sum_by_keys(sums: DataFrame, keys: DataFrame) -> DataFrame:
    """Aggregate ``sums`` by the columns of ``keys``. A key with no matching rows gets a null count."""
    return (
        sums.unionByName(keys, allowMissingColumns=True)
        .groupBy(*keys.columns)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("amount_sum").cast(MONEY_TOTAL_TYPE).alias("amount_sum"),
            F.min("oldest_create_time").alias("oldest_create_time"),
        )
    )


def order_status_board_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored snapshots and CDC feeds and return the order summary per table, channel and status."""
    output_dir = resolve_output_folder(spark, "status_board", output)
    board = StatusBoard(f"{output_dir}/summary", create_drain_run(output_dir))
    board.start(
        spark, load_order_sources(spark, data_dir, streaming=True)
    ).awaitTermination()
    return board.summary.read(spark)
