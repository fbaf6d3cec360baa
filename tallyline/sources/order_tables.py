"""Sources for the live and archived order tables, each read as a snapshot plus a CDC feed of later changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.functions.times import to_timestamp_ntz
from tallyline.operators.changelog import (
    SNAPSHOT_SEQ,
    feed_to_changelog,
    snapshot_to_changelog,
    to_changes,
    union_sources,
)
from tallyline.operators.replication import reconcile_chunked_scan
from tallyline.schemas import CHANGE_FEED, COLD, HOT, ORDER_FIELD_TYPES, ORDER_TABLE
from tallyline.sources.tables import read_table, stream_parquet, stream_table
from tallyline.sources.topics import KafkaTopic, resolve_topic
from tallyline.workspace import Scratch

# Timestamp of the stored snapshots: 2025-03-03 00:00 UTC.
STORED_SNAPSHOT_MS = 1_740_960_000_000

_RAW_IMAGE_SCHEMA = ", ".join(f"{name} string" for name in ORDER_FIELD_TYPES)
_ENVELOPE_SCHEMA = (
    f"op string, ts_ms bigint, before struct<id bigint, {_RAW_IMAGE_SCHEMA}>, after struct<id bigint, {_RAW_IMAGE_SCHEMA}>, "
    "source struct<file string, pos bigint, row bigint>"
)

# A log position is encoded as file number * _LOG_FILE_BYTES + event byte offset + row index within the event.
# Every row takes at least one byte, so the result is always below the next event's position.
_LOG_FILE_BYTES = 2**40


class Snapshot(NamedTuple):
    """A table's rows and the feed ``position`` up to which changes are already applied to them."""

    rows: DataFrame
    position: int = SNAPSHOT_SEQ


@dataclass(frozen=True)
class OrderSources:
    """Snapshot and change feed rows of both tables, tagged by ``src``. The feeds may be a streaming DataFrame."""

    snapshots: DataFrame
    feeds: DataFrame
    snapshot_ms: int

    @classmethod
    def of(
        cls, tables: Mapping[str, tuple[Snapshot, DataFrame]], snapshot_ms: int
    ) -> OrderSources:
        """Combine each table's snapshot and feed, dropping changes that are already applied to the snapshot."""
        feeds = {
            src: feed.filter(F.col("seq") > snapshot.position)
            for src, (snapshot, feed) in tables.items()
        }
        snapshots = {src: snapshot.rows for src, (snapshot, _) in tables.items()}
        return cls(union_sources(snapshots), union_sources(feeds), snapshot_ms)

    def snapshot_changes(self) -> DataFrame:
        return to_changes(snapshot_to_changelog(self.snapshots, self.snapshot_ms))

    def feed_changes(self) -> DataFrame:
        return to_changes(feed_to_changelog(self.feeds))

    def changes(self) -> DataFrame:
        return self.snapshot_changes().unionByName(self.feed_changes())


def load_order_sources(
    spark: SparkSession,
    data_dir: str,
    streaming: bool = False,
    snapshot_ms: int = STORED_SNAPSHOT_MS,
    **limits: int,
) -> OrderSources:
    """Load the snapshots and change feeds from the stored tables."""
    load_feed = partial(stream_table, **limits) if streaming else read_table
    return OrderSources(
        union_sources(
            {src: read_table(spark, data_dir, f"{src}_order") for src in (HOT, COLD)}
        ),
        union_sources(
            {
                src: load_feed(spark, data_dir, f"{src}_order_changes")
                for src in (HOT, COLD)
            }
        ),
        snapshot_ms,
    )


def read_stored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full stored change history: both snapshots followed by both feeds."""
    return load_order_sources(spark, data_dir).changes()


def read_snapshot(
    spark: SparkSession,
    address: str,
    table: str,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an order table from a database if ``address`` is a ``jdbc:`` URL, otherwise from Parquet at that path.

    JDBC reads are partitioned by id range across ``numPartitions`` connections. Pass credentials in
    ``jdbc_options``, which Spark redacts in plans and logs, rather than in the URL.
    """
    if not address.startswith("jdbc:"):
        return spark.read.schema(ORDER_TABLE).parquet(address)

    def read_jdbc(**options) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"url": address, **options, **(jdbc_options or {})})
            .load()
        )

    min_id, max_id = read_jdbc(
        query=f"SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {table}"
    ).first()
    partitioning = {
        "partitionColumn": "id",
        "lowerBound": min_id or 0,
        "upperBound": max_id or 0,
        "numPartitions": 32,
    }
    df = read_jdbc(
        dbtable=table,
        customSchema=ORDER_TABLE,
        preferTimestampNTZ="true",
        fetchsize=10_000,
        **partitioning,
    )
    return df.select("id", *ORDER_FIELD_TYPES)


def snapshot_from_chunks(
    scan: DataFrame,
    chunks: DataFrame,
    feed: DataFrame,
    path: str,
    feed_has_ended: bool = False,
) -> Snapshot:
    """Reconcile a chunked scan up to the highest position recorded for any chunk, and save it at ``path``.

    The feed must have reached that position unless it has ended permanently. Later calls reuse the saved rows.
    """
    spark = scan.sparkSession
    position = (
        chunks.agg(F.max(F.greatest("seq_before", "seq_after"))).first()[0]
        or SNAPSHOT_SEQ
    )

    def write_snapshot(target_path: str) -> None:
        if (
            position
            and not feed_has_ended
            and feed.filter(F.col("seq") >= position).isEmpty()
        ):
            raise ValueError(
                f"the feed has not yet reached position {position}, at which the scan ended"
            )
        with Scratch(spark) as scratch:
            reconcile_chunked_scan(scan, chunks, feed, position, scratch).write.parquet(
                target_path
            )

    Folder(spark, path).create_once(write_snapshot)
    return Snapshot(spark.read.schema(ORDER_TABLE).parquet(path), position)


def stream_feed(
    spark: SparkSession,
    address: str,
    kafka_options: Mapping[str, str] | None = None,
    **limits: int,
) -> DataFrame:
    """Stream a change feed from JSON envelopes in a Kafka topic or from typed rows in a Parquet directory.

    Topics are read from the earliest offset so that no change made during the snapshot is missed. The
    ``Snapshot`` position determines which of those changes to skip.
    """
    topic = resolve_topic(
        address, {"startingOffsets": "earliest", **(kafka_options or {})}
    )
    if isinstance(topic, KafkaTopic):
        return decode_envelopes(topic.stream(spark, **limits))
    return stream_parquet(spark, address, CHANGE_FEED, **limits)


def read_feed(
    spark: SparkSession, address: str, kafka_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the current contents of a change feed as a batch DataFrame."""
    topic = resolve_topic(address, kafka_options)
    if isinstance(topic, KafkaTopic):
        return decode_envelopes(topic.read(spark))
    return (
        spark.read.schema(CHANGE_FEED)
        .option("recursiveFileLookup", "true")
        .parquet(address)
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Parse Debezium-style JSON envelopes (decimals as strings, timestamps as epoch milliseconds) into feed rows.

    ``seq`` is derived from the database log position, so it is comparable across that database's tables.
    Tombstones are skipped. A malformed envelope fails the job, since dropping a change would corrupt totals.
    """
    parsed = F.from_json("payload", _ENVELOPE_SCHEMA, {"mode": "FAILFAST"})
    envelopes = messages.filter(F.col("payload").isNotNull()).select(
        F.inline(F.array(parsed))
    )
    file_number = F.substring_index("source.file", ".", -1).cast("bigint")
    seq = file_number * _LOG_FILE_BYTES + F.col("source.pos") + F.col("source.row")
    return envelopes.select(
        _require_non_null(seq, "log position").alias("seq"),
        _require_non_null(F.col("ts_ms"), "time").alias("arrival_ms"),
        F.when(F.col("op") == "r", "c")
        .otherwise(_require_non_null(F.col("op"), "operation"))
        .alias("op"),
        _require_non_null(F.coalesce("after.id", "before.id"), "order id").alias("id"),
        _cast_image(F.col("before")).alias("old_row"),
        _cast_image(F.col("after")).alias("new_row"),
    )


def _require_non_null(value: Column, field_label: str) -> Column:
    return F.coalesce(value, F.raise_error(f"a change envelope has no {field_label}"))


def _cast_image(image: Column) -> Column:
    def cast_field(raw: Column, data_type: str) -> Column:
        return (
            to_timestamp_ntz(raw.cast("bigint"))
            if data_type == "timestamp_ntz"
            else raw.cast(data_type)
        )

    fields = [
        cast_field(image[name], data_type).alias(name)
        for name, data_type in ORDER_FIELD_TYPES.items()
    ]
    return F.when(image.isNotNull(), F.struct(*fields))
