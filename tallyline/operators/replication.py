"""Order table replication: applying a change feed to a replica, and archiving settled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.changelog import (
    SNAPSHOT_SEQ,
    image_fields,
    filter_known_operations,
)
from tallyline.operators.timeline import asof_join
from tallyline.schemas import FAILED, ORDER_FIELDS, ORDER_TABLE, SUCCESS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.workspace import Scratch


class PrimaryKeyViolationError(ValueError):
    """Raised when an order table has a null or duplicate id."""


def validate_order_ids(snapshots: DataFrame) -> None:
    """Raise unless ``id`` is non-null and unique within each ``src``."""
    counts = snapshots.groupBy("src", "id").agg(F.count("*").alias("row_count"))
    if violation := counts.filter(
        F.col("id").isNull() | (F.col("row_count") > 1)
    ).head():
        raise PrimaryKeyViolationError(
            f"the {violation.src} table has {violation.row_count} row(s) with id {violation.id}"
        )


def get_or_create_order_table(path: str, snapshot: DataFrame) -> KeyedTable:
    """Return the order table at ``path``, initializing it from the snapshot if it does not exist."""
    table = KeyedTable(path, ORDER_TABLE, ["id"])
    table.merge(snapshot, version=0)
    return table


def get_latest_operations(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the ``seq``, ``op`` and after-image fields of the latest feed row for each key."""
    latest = F.max_by(F.struct("seq", "op", *image_fields("new_row")), "seq")
    return (
        filter_known_operations(feed)
        .groupBy(*keys)
        .agg(latest.alias("latest"))
        .select(*keys, "latest.*")
    )


def apply_feed(replica: KeyedTable, feed: DataFrame) -> None:
    """Merge unapplied feed rows into the replica, whose version is the highest ``seq`` applied so far."""
    new_changes = feed.filter(F.col("seq") > replica.version(feed.sparkSession))
    if max_seq := new_changes.agg(F.max("seq")).first()[0]:
        replica.merge(
            get_latest_operations(new_changes, "id"), max_seq, delete=F.col("op") == "d"
        )


def select_orders_to_archive(live: DataFrame, cutoff: str) -> DataFrame:
    """Return the settled orders last updated before ``cutoff``, a timezone-naive timestamp."""
    is_before_cutoff = F.col("update_time") < F.lit(cutoff).cast("timestamp_ntz")
    return live.filter(F.col("status").isin(SUCCESS, FAILED) & is_before_cutoff)


def archive_settled_orders(
    spark: SparkSession, live: KeyedTable, archive: KeyedTable, cutoff: str
) -> None:
    """Upsert eligible orders into the archive, and only then delete them from the live table.

    A failure between the two writes leaves them in both tables, and the next run completes the move.
    An archived row with a later update time is not overwritten.
    """
    to_archive = select_orders_to_archive(live.read(spark), cutoff)
    if to_archive.isEmpty():
        return
    archived = archive.read(spark).select(
        "id", F.col("update_time").alias("archived_time")
    )
    is_stale = (F.col("archived_time") > F.col("update_time")).eqNullSafe(True)
    archive.merge_next(to_archive.join(archived, "id", "left").filter(~is_stale))
    live.merge_next(to_archive, delete=F.lit(True))


def reconcile_chunked_scan(
    snapshot: DataFrame,
    chunks: DataFrame,
    feed: DataFrame,
    as_of_seq: int,
    scratch: Scratch,
) -> DataFrame:
    """Reconstruct a table as of ``as_of_seq`` from an earlier chunked snapshot taken during concurrent writes.

    A large table is read in chunks without locks, so each chunk reflects a different point in time. A chunk covers
    the ids from its ``first_id`` to the next chunk's, and ``seq_before`` is the feed position recorded just before
    it was read. Earlier changes are already in the chunk and are skipped. Later ones may be in it too, but they
    carry full row images, so replaying them is idempotent. For an id below all chunks, no changes are skipped.
    """
    latest = scratch.keep(
        get_latest_operations(feed.filter(F.col("seq") <= as_of_seq), "id")
    )
    with_chunk = asof_join(
        latest, chunks, [], ("id", "seq"), ("first_id", "seq_before")
    )
    to_replay = with_chunk.filter(
        F.col("match").isNull() | (F.col("seq") > F.col("match.seq_before"))
    ).drop("match")
    versions = snapshot.withColumns(
        {"seq": F.lit(SNAPSHOT_SEQ), "op": F.lit("c")}
    ).unionByName(to_replay)
    latest_versions = versions.groupBy("id").agg(
        F.max_by(F.struct("op", *ORDER_FIELDS), "seq").alias("row")
    )
    return latest_versions.filter(F.col("row.op") != "d").select(
        "id", *image_fields("row")
    )
