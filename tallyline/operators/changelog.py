"""Merge table snapshots and change data capture (CDC) feeds into one ordered change history per order.

A *feed* row holds an ``op`` with its before and after images. A *changelog* has one row per row image,
tagged with ``row_kind``. A *change* is a changelog row that gives an order's new state, labelled with ``op_type``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.scan import OrderedScan
from tallyline.schemas import HOT, ORDER_FIELDS

MERGED_VIEW = "merged_order_view"

# Map each feed operation to its row kinds, and each row kind to its change type.
ROW_KINDS = {"c": ["+I"], "u": ["-U", "+U"], "d": ["-D"]}
OP_TYPES = {"+I": "INSERT", "+U": "UPDATE", "-D": "DELETE"}

# Snapshot rows have seq 0, so they sort first. When seq is tied, the live table sorts before the archive.
SNAPSHOT_SEQ = 0
CHANGE_ORDER = ("seq", "src_rank")


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources without deduplicating, adding each source's name as ``src``."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("src"), "*") for name, df in sources.items()],
    )


def filter_known_operations(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("op").isin(list(ROW_KINDS)))


def image_fields(image_col: str) -> list[Column]:
    """Return the order fields of ``old_row`` or ``new_row``. All are null if the row image is null."""
    return [F.col(image_col)[field].alias(field) for field in ORDER_FIELDS]


def snapshot_to_changelog(snapshots: DataFrame, snapshot_time_ms: int) -> DataFrame:
    """Convert snapshot rows to inserts, using the snapshot time as their arrival time."""
    return snapshots.select(
        "src",
        F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
        F.lit(snapshot_time_ms).cast("bigint").alias("arrival_ms"),
        F.lit("+I").alias("row_kind"),
        "id",
        *ORDER_FIELDS,
    )


def feed_to_changelog(feeds: DataFrame) -> DataFrame:
    """Explode a feed into one row per row image, dropping unknown operations."""
    row_kinds = F.coalesce(
        *[F.when(F.col("op") == op, F.lit(kinds)) for op, kinds in ROW_KINDS.items()]
    )
    # Spark does not prune nested fields through a generator, so flatten them first.
    flattened = feeds.withColumns(
        {
            f"{side}_{field}": F.col(f"{side}_row")[field]
            for side in ("old", "new")
            for field in ORDER_FIELDS
        }
    )
    is_before_image = F.col("row_kind").startswith("-")
    fields = [
        F.when(is_before_image, F.col(f"old_{name}"))
        .otherwise(F.col(f"new_{name}"))
        .alias(name)
        for name in ORDER_FIELDS
    ]
    return flattened.withColumn("row_kind", F.explode(row_kinds)).select(
        "src", "seq", "arrival_ms", "row_kind", "id", *fields
    )


def to_changes(changelog: DataFrame) -> DataFrame:
    """Drop the before images of updates and label the remaining rows with ``op_type``."""
    op_type = F.coalesce(
        *[F.when(F.col("row_kind") == kind, name) for kind, name in OP_TYPES.items()]
    )
    changes = changelog.filter(F.col("row_kind").isin(list(OP_TYPES)))
    return changes.select(
        "src", "seq", "arrival_ms", op_type.alias("op_type"), "id", *ORDER_FIELDS
    )


def is_from_live_table() -> Column:
    return F.lower("src").eqNullSafe(HOT)


def with_src_rank(changes: DataFrame) -> DataFrame:
    return changes.withColumn("src_rank", F.when(is_from_live_table(), 0).otherwise(1))


def scan_order_histories(
    changes: DataFrame, transform: Callable[[DataFrame, OrderedScan], DataFrame]
) -> DataFrame:
    """Deduplicate redelivered changes, then apply ``transform`` with an ordered scan over each order's history."""
    ranked = with_src_rank(changes)
    history_scan = OrderedScan.plan(ranked, ["id"], CHANGE_ORDER)
    return history_scan.walk(
        ranked, lambda df, scan: transform(scan.distinct(df), scan)
    )
