"""Changelog, replication and change feed audit jobs for the hot (live) and cold (archived) order tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    elapsed_ms,
    floor_to,
    to_timestamp_ntz,
)
from tallyline.operators import changelog, replication
from tallyline.operators.changelog import (
    MERGED_VIEW,
    SNAPSHOT_SEQ,
    image_fields,
    union_sources,
)
from tallyline.operators.scan import Frame, OrderedScan, nearest, row_number
from tallyline.schemas import COLD, HOT, ORDER_FIELDS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.tables import publish
from tallyline.sources.order_tables import load_order_sources
from tallyline.sources.tables import read_table
from tallyline.workspace import resolve_output_folder


def order_snapshot_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the keys of both snapshots, then write their rows as the initial inserts of a changelog table."""
    sources = load_order_sources(spark, data_dir)
    replication.validate_order_ids(sources.snapshots)
    inserts = changelog.snapshot_to_changelog(sources.snapshots, sources.snapshot_ms)
    return publish(inserts, resolve_output_folder(spark, "changelog", output)).select(
        "src", "id", "row_kind", *ORDER_FIELDS
    )


def merged_changelog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds as one typed changelog and register it as the temp view ``merged_order_view``."""
    changelog_df = changelog.feed_to_changelog(
        load_order_sources(spark, data_dir).feeds.distinct()
    )
    changelog_df.drop("arrival_ms").createOrReplaceTempView(MERGED_VIEW)
    return spark.table(MERGED_VIEW)


def query_changelog(
    spark: SparkSession,
    data_dir: str,
    sql: str = f"SELECT src, seq, row_kind, id, {', '.join(ORDER_FIELDS)} FROM {MERGED_VIEW}",
) -> DataFrame:
    """Run a Spark SQL query on ``merged_order_view``; by default, list all rows with row kind and sequence number."""
    merged_changelog_view(spark, data_dir)
    return spark.sql(sql)


def order_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both snapshots and both feeds into a numbered history of inserts, updates and deletes per order."""
    changes = load_order_sources(spark, data_dir).changes()
    numbered_changes = changelog.scan_order_histories(
        changes, lambda df, scan: scan.last_step(df, change_no=row_number())
    )
    return numbered_changes.select(
        "id", "change_no", "src", "seq", "op_type", *ORDER_FIELDS
    )


def _replica_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, KeyedTable]:
    return {
        src: replication.get_or_create_order_table(
            f"{output_dir}/{src}_order", read_table(spark, data_dir, f"{src}_order")
        )
        for src in (HOT, COLD)
    }


def order_table_replicas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate both order tables under ``output``. Reruns are incremental and merge only new feed rows."""
    replicas = _replica_tables(
        spark, data_dir, resolve_output_folder(spark, "replicas", output)
    )
    for src, replica in replicas.items():
        replication.apply_feed(
            replica, read_table(spark, data_dir, f"{src}_order_changes")
        )
    return union_sources(
        {src: replica.read(spark) for src, replica in replicas.items()}
    )


def hot_to_cold_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2025-03-02 00:00:00",
) -> DataFrame:
    """Move orders that settled before the cutoff from the hot table to the cold table under ``output``."""
    tables = _replica_tables(
        spark, data_dir, resolve_output_folder(spark, "archive", output)
    )
    replication.archive_settled_orders(spark, tables[HOT], tables[COLD], cutoff)
    return union_sources({src: table.read(spark) for src, table in tables.items()})


def _table_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each table's snapshot rows (as initial inserts) with its feed rows, filling in null row images."""
    sources = load_order_sources(spark, data_dir)
    snapshot_inserts = sources.snapshots.select(
        "src",
        F.lit(SNAPSHOT_SEQ).alias("seq"),
        "id",
        F.lit("c").alias("op"),
        F.struct(*ORDER_FIELDS).alias("new_row"),
    )
    feed_operations = changelog.filter_known_operations(sources.feeds).select(
        "src",
        "seq",
        "id",
        "op",
        *[
            F.struct(*image_fields(image)).alias(image)
            for image in ("new_row", "old_row")
        ],
    )
    return snapshot_inserts.unionByName(feed_operations, allowMissingColumns=True)


def change_feed_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost or replayed changes by comparing each before image with the previous change's after image."""
    operations = _table_operations(spark, data_dir)
    scan = OrderedScan.plan(operations, ["src", "id"], ["seq"])
    with_previous = scan.last_step(
        scan.distinct(operations),
        previous=nearest(F.struct("op", "new_row"), Frame.BEFORE),
    )
    was_present = F.coalesce(F.col("previous.op") != "d", F.lit(False))
    problem = (
        F.when(F.col("op") == "c", F.when(was_present, "already_present"))
        .when(~was_present, "row_missing")
        .when(~F.col("old_row").eqNullSafe(F.col("previous.new_row")), "image_mismatch")
    )
    return with_previous.select(
        "src", "seq", "id", "op", problem.alias("problem")
    ).dropna(subset="problem")


def change_feed_lag_hourly(
    spark: SparkSession, data_dir: str, max_lag_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute hourly arrival lag for each change feed to detect stalls and replays.

    When one feed stalls, the other gets ahead of it and the ledger then skips the delayed changes as stale.
    """
    arrival_time = to_timestamp_ntz(F.col("arrival_ms"))
    upserts = load_order_sources(spark, data_dir).feeds.filter(
        F.col("op").isin("c", "u")
    )
    lags = upserts.select(
        "src",
        "seq",
        floor_to(F.col("arrival_ms"), HOUR_MS).alias("hour_start"),
        elapsed_ms(F.col("new_row.update_time"), arrival_time).alias("lag_ms"),
    )
    return (
        lags.dropna(subset="lag_ms")
        .distinct()
        .groupBy("src", "hour_start")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("lag_ms") > max_lag_ms).alias("delayed_changes"),
            F.min("lag_ms").alias("lowest_lag_ms"),
            F.max("lag_ms").alias("highest_lag_ms"),
        )
    )


def archive_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that archiving lost, left in both tables or copied incorrectly. The ledger does not check this."""
    is_delete = F.col("op") == "d"
    is_archive_copy = (F.col("op") == "c") & (F.col("seq") != SNAPSHOT_SEQ)
    row_image = (
        F.when(is_delete, F.col("old_row")).otherwise(F.col("new_row")).alias("row")
    )

    def seq_for_source(src: str) -> Column:
        return F.when(F.col("src") == src, F.col("seq"))

    orders = (
        _table_operations(spark, data_dir)
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct(is_delete.alias("left"), row_image), seq_for_source(HOT)
            ).alias("hot"),
            F.max_by(~is_delete, seq_for_source(COLD)).alias("in_cold"),
            F.min_by("new_row", F.when(is_archive_copy, seq_for_source(COLD))).alias(
                "copy"
            ),
        )
    )
    problem = (
        F.when(~F.col("hot.left") & F.col("in_cold"), "in_both")
        .when(F.col("hot.left") & F.col("in_cold").isNull(), "lost")
        .when(F.col("hot.left") & (F.col("copy") != F.col("hot.row")), "copy_differs")
    )
    audit_results = orders.select(
        "id", problem.alias("problem"), F.col("hot.row.amount").alias("hot_amount")
    )
    return audit_results.dropna(subset="problem")
