"""Test the CDC jobs on the hot and cold order tables: state eviction, snapshot handoff, status board and live SQL."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.cli import main
from tallyline.operators import ledger
from tallyline.plans.ledger_sql import LIVE_CHANNEL_DELTAS
from tallyline.schemas import ORDER_IMAGE
from tallyline.session import scoped_settings
from tallyline.sinks.labelled import LabelledTables
from tallyline.sinks.tables import empty_table
from tallyline.sources.order_tables import snapshot_from_chunks, load_order_sources
from tallyline.sources.tables import read_table
from tallyline.streaming import changelog_sql
from tallyline.streaming import final_results_sql as sql
from tallyline.streaming.order_state import STORED_SEQ, OrderStateStore
from tallyline.streaming.status_board import StatusBoard
from tallyline.streaming.table_replicas import live_snapshot_handoff
from tallyline.workspace import Scratch
from tests.support.awkward import DAY_MS, START_MS
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.tables import write_tables

CHANGE_FEED_TABLES = ("hot_order_changes", "cold_order_changes")


def image(status, amount=100, day=1):
    ts = datetime(2025, 3, day)
    return {
        "channel": "app",
        "amount": Decimal(amount),
        "status": status,
        "create_time": ts,
        "update_time": ts,
    }


def make_change(seq, order_id, row, op="u", arrival_ms=0):
    image_col = "old_row" if op == "d" else "new_row"
    return {
        "seq": seq,
        "arrival_ms": START_MS + arrival_ms,
        "op": op,
        "id": order_id,
        image_col: row,
    }


@pytest.mark.parametrize(
    ("max_parts", "batches"),
    [
        (2, [[1, 2], [3], [4], [5], [1, 6], [7]]),
        (16, [[1], [2, 3], [4, 5], [1], [6, 7]]),
    ],
)
def test_state_eviction_does_not_change_ledger_entries(
    spark, tmp_path, max_parts, batches
):
    paid = image("SUCCESS")
    hot_feed = [
        make_change(1, 1, paid, "c"),
        make_change(2, 2, paid, "c"),
        make_change(3, 3, paid, "c", 9 * DAY_MS),
    ]
    hot_feed += [
        make_change(4, 1, paid, "d", 9 * DAY_MS),
        make_change(7, 4, paid, "c", 30 * DAY_MS),
    ]
    delayed_copy = make_change(5, 1, paid, "c", 7 * DAY_MS - 1000)
    expired_copy = make_change(6, 2, paid, "c", 30 * DAY_MS)
    data_dir = write_tables(
        tmp_path,
        hot_order_changes=hot_feed,
        cold_order_changes=[delayed_copy, expired_copy],
    )
    changes_df = load_order_sources(spark, data_dir).feed_changes()
    state_store = OrderStateStore(str(tmp_path / "state"), ttl_ms=7 * DAY_MS)
    state_store.table.max_parts = max_parts
    entries, processed_seqs = [], []
    for version, seqs in enumerate(batches, 1):
        with Scratch(spark) as scratch:
            steps_df = state_store.steps(
                changes_df.filter(F.col("seq").isin(seqs)), version, scratch
            )
            new_steps_df = steps_df.filter(F.col("seq") != STORED_SEQ)
            entries += ledger.bookings(new_steps_df).drop("arrival_ms").collect()
            processed_seqs += sorted(row.seq for row in new_steps_df.collect())
            state_store.save(steps_df, version)
    assert_same_rows(entries, run_sql(data_dir, LIVE_CHANNEL_DELTAS)[1])
    assert [row.seq for row in entries if row.id == 1] == [1] and processed_seqs == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert sorted(row.id for row in state_store.table.read(spark).collect()) == [
        2,
        4,
    ], "idle orders have been released"


def test_bytes_read_per_batch_scale_sublinearly_with_state_size(spark, tmp_path):
    file_system_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    def get_total_bytes_read():
        return sum(
            statistics.getBytesRead()
            for statistics in file_system_cls.getAllStatistics()
        )

    def make_inserts(ids_df, seq_offset):
        amount = (F.pmod(F.xxhash64("id"), F.lit(10**9)) / 100).cast("decimal(18,2)")
        columns = {"src": F.lit("hot"), "op_type": F.lit("INSERT"), "amount": amount}
        inserts_df = ids_df.withColumns(
            {"seq": F.col("id") + seq_offset, "arrival_ms": F.col("id"), **columns}
        )
        return inserts_df.unionByName(
            empty_table(spark, ORDER_IMAGE), allowMissingColumns=True
        )

    def measure_batch_bytes_read(num_orders):
        state_store = OrderStateStore(str(tmp_path / str(num_orders)))
        batch_ids_df = spark.range(num_orders - 500, num_orders).union(
            spark.range(7, 9)
        )
        with Scratch(spark) as scratch:
            state_store.save(
                state_store.steps(make_inserts(spark.range(num_orders), 0), 0, scratch),
                0,
            )
            bytes_before = get_total_bytes_read()
            assert (
                len(
                    state_store.steps(
                        make_inserts(batch_ids_df, num_orders), 1, scratch
                    ).collect()
                )
                == 2 * 502
            )
            return get_total_bytes_read() - bytes_before

    # Disable vectored reads: Hadoop's counters miss them and would report only the Parquet footer bytes.
    with scoped_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        assert measure_batch_bytes_read(1_500_000) < 2 * measure_batch_bytes_read(
            150_000
        )


def test_ledger_skips_changes_already_in_snapshot_across_restarts(
    spark, replay, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables", hot_order=[{"id": 1, **image("SUCCESS")}]
    )
    command = f"""stream channel_ledger --hot-position 2 --snapshot-ms {START_MS}
        --hot-snapshot {data_dir}/hot_order.parquet --cold-snapshot {data_dir}/cold_order.parquet
        --hot-feed {replay.source_path(CHANGE_FEED_TABLES[0])} --cold-feed {replay.source_path(CHANGE_FEED_TABLES[1])}
        --output {replay.output} --progress {replay.run.progress} --drain"""
    feed = [
        make_change(1, 1, image("PROCESSING")),
        make_change(2, 1, image("SUCCESS")),
        make_change(3, 2, image("SUCCESS", 5)),
    ]
    for batch in feed[:1], feed[1:]:
        replay.deliver(CHANGE_FEED_TABLES[0], batch)
        main(command.split())
    entries_df = (
        LabelledTables(replay.output)
        .read(spark, "delta")
        .select("id", "amount_delta", "success_count_delta")
    )
    assert_same_rows(entries_df.collect(), [(1, 100, 1), (2, 5, 1)])


def test_handoff_uses_scan_up_to_chunk_start_position_then_applies_feed(
    spark, tmp_path
):
    chunks = [
        {"first_id": 10, "seq_before": 5, "seq_after": 8},
        {"first_id": 20, "seq_before": 9, "seq_after": 12},
    ]
    scan = [{"id": order_id, **image("scanned")} for order_id in (10, 11, 19, 20, 21)]
    order_id_by_seq = {1: 9, 2: 12, 5: 10, 6: 19, 7: 20, 13: 21}
    feed = [
        make_change(seq, order_id, image("fed"))
        for seq, order_id in order_id_by_seq.items()
    ]
    data_dir = write_tables(
        tmp_path,
        hot_order_scan=scan,
        hot_order_chunks=chunks,
        hot_order_changes=[*feed, make_change(8, 11, None, "d")],
    )
    result_df = live_snapshot_handoff(spark, data_dir)
    expected = [
        (9, "fed", 0),
        (10, "scanned", 0),
        (19, "fed", 0),
        (20, "scanned", 0),
        (21, "fed", 13),
    ]
    assert_same_rows(result_df.select("id", "status", "seq").collect(), expected)
    assert_matches_sql(result_df, data_dir, sql.LIVE_SNAPSHOT_HANDOFF)

    *input_dfs, feed_df = (
        read_table(spark, data_dir, f"hot_order_{suffix}")
        for suffix in ("scan", "chunks", "changes")
    )
    with pytest.raises(ValueError, match="not yet reached position 12"):
        snapshot_from_chunks(
            *input_dfs, feed_df.filter("seq < 12"), str(tmp_path / "too_early")
        )


def test_status_board_is_consistent_across_restarts(spark, replay, awkward_dir):
    def make_board():
        return StatusBoard(replay.output, replay.run, block_bits=2)

    replay.through(
        lambda: make_board().start(spark, replay.order_sources(awkward_dir)),
        awkward_dir,
        *CHANGE_FEED_TABLES,
        pieces=2,
    )
    assert_matches_sql(
        make_board().summary.read(spark), awkward_dir, sql.ORDER_STATUS_BOARD_STREAM
    )


def test_status_board_retracts_oldest_order_and_drops_empty_group(
    spark, replay, tmp_path
):
    snapshot = [
        {"id": 1, **image("OPEN")},
        {"id": 2**40, **image("OPEN", 5, day=2)},
        {"id": -3, **image("DONE")},
    ]
    board = StatusBoard(replay.output, replay.run)
    sources = replay.order_sources(write_tables(tmp_path, hot_order=snapshot))
    update = make_change(1, 1, image("DONE"))
    deletes = [make_change(2, 1, None, "d"), make_change(3, -3, None, "d")]
    for batch in [update, *deletes], [update]:
        replay.deliver(CHANGE_FEED_TABLES[0], batch)
        board.start(spark, sources).awaitTermination()
        assert_same_rows(
            board.summary.read(spark).collect(),
            [("hot", "app", "OPEN", 1, 5, datetime(2025, 3, 2))],
        )


@pytest.mark.parametrize(
    "statement",
    [
        changelog_sql.ALL_ROWS,
        """SELECT status, CAST(sum(if(row_kind LIKE '+%', 1, -1)) AS BIGINT) AS orders, max(seq) AS last_seq
           FROM merged_order_view GROUP BY status HAVING count(*) % 2 = 0""",
    ],
    ids=["rows", "aggregation"],
)
def test_live_sql_final_result_matches_batch_query(
    spark, replay, awkward_dir, statement
):
    def start_query(sql_text=statement):
        return changelog_sql.start(
            spark,
            sql_text,
            replay.order_sources(awkward_dir),
            replay.output,
            replay.run,
        )

    replay.through(start_query, awkward_dir, *CHANGE_FEED_TABLES, pieces=2)
    expected_sql = f"WITH merged_order_view AS ({sql.CHANGELOG_SQL_STREAM}) {statement}"
    assert_matches_sql(
        changelog_sql.read_results(spark, replay.output), awkward_dir, expected_sql
    )
    with pytest.raises(ValueError, match="another statement"):
        start_query("SELECT id FROM merged_order_view")
