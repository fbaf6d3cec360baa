"""Test rolling files that span micro-batches against a line-by-line reference writer. All messages are synthetic."""

import json
import time
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.plans.common_sql import VALID_ORDERS, double_text
from tallyline.sinks.open_files import OpenTextFiles
from tallyline.sinks.roll_policy import (
    ReplayClock,
    RollLimits,
    RollPolicy,
    TextFile,
    WallClock,
)
from tallyline.sinks.tables import AppendTable
from tallyline.streaming import order_export, order_totals
from tallyline.streaming.final_results_sql import ORDER_EXPORT_JOB
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql

HOUR_MS = 3_600_000
LINE_SCHEMA = "partition_no int, seq bigint, arrival_ms bigint, line string"

_EXPORTED_LINES_SQL = f"""
WITH {VALID_ORDERS}, orders AS (SELECT seq, province, amount, ts FROM valid_orders)
SELECT partition_no, seq, arrival_ms, coalesce(province, 'null') || ',' || {double_text("amount")} || ',' || ts
FROM orders JOIN order_messages USING (seq)
"""


def compute_expected_files(lines, limits, speed):
    """Return the partition, close reason and ``(seq, time, bytes)`` entries of each expected file."""
    open_files, closed_files = {}, []
    for partition_no, seq, arrival_ms, line in sorted(lines, key=lambda row: row[1]):
        now_ms = arrival_ms // speed
        if file := open_files.get(partition_no):
            now_ms = max(now_ms, file[-1][1])
            roll_conditions = {
                "size": sum(len(content) for *_, content in file) > limits.max_bytes,
                "idle": now_ms - file[-1][1] >= limits.idle_ms,
                "age": now_ms - file[0][1] >= limits.age_ms,
                "hour": now_ms // HOUR_MS != file[0][1] // HOUR_MS,
            }
            if any(roll_conditions.values()):
                closed_files.append(
                    (
                        partition_no,
                        next(filter(roll_conditions.get, roll_conditions)),
                        open_files.pop(partition_no),
                    )
                )
        open_files.setdefault(partition_no, []).append(
            (seq, now_ms, f"{line}\n".encode())
        )
    return closed_files + [
        (partition_no, "end", file) for partition_no, file in open_files.items()
    ]


def assert_files_match(output_dir, manifest_df, expected_files):
    expected_contents, expected_rows = {}, []
    for partition_no, reason, file in expected_files:
        (first_seq, opened_ms, _), content = file[0], b"".join(
            entry[2] for entry in file
        )
        hour_dir = f"hour={datetime.fromtimestamp(opened_ms // 1000, UTC):%Y-%m-%d--%H}"
        expected_contents[hour_dir, f"part-{partition_no}-{first_seq}.txt"] = content
        expected_rows.append(
            (
                partition_no,
                first_seq,
                file[-1][0],
                opened_ms,
                len(file),
                len(content),
                reason,
            )
        )
    paths = Path(output_dir).glob("gmv/hour=*/batch=*/*.txt")
    actual_contents = [
        ((path.parts[-3], path.name), path.read_bytes()) for path in paths
    ]
    assert sorted(actual_contents) == sorted(expected_contents.items())
    assert_same_rows(manifest_df.collect(), expected_rows)


def read_committed_files(output_dir):
    return sorted(
        path.read_text() for path in Path(output_dir).glob("*/hour=*/batch=*/*.txt")
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-3, 6), st.integers(0, 9)), min_size=1, max_size=40),
    st.sets(st.integers(1, 39)),
)
def test_file_boundary_search_matches_line_by_line_reference(line_specs, splits):
    limits = RollLimits(max_bytes=20, idle_ms=5, age_ms=8)
    times = HOUR_MS - 10 + np.cumsum([delta_ms for delta_ms, _ in line_specs])
    sizes = np.array([size + 1 for _, size in line_specs])
    seqs = np.arange(len(line_specs))
    files = [TextFile(0, 0, 0, opened_ms=times[0], last_ms=times[0])]
    for start, end in pairwise(
        [
            0,
            *sorted(split for split in splits if split < len(line_specs)),
            len(line_specs),
        ]
    ):
        files += limits.append(
            files.pop(), start, seqs[start:end], times[start:end], sizes[start:end]
        )
    expected = compute_expected_files(
        [(0, seq, times[seq], "x" * line_specs[seq][1]) for seq in seqs],
        limits,
        speed=1,
    )
    actual = [
        (file.close_reason or "end", file.first_seq, file.line_count) for file in files
    ]
    assert actual == [(reason, file[0][0], len(file)) for _, reason, file in expected]


def test_sample_topic_export_matches_line_by_line_reference(
    spark, sample_dir, tmp_path
):
    manifest_df = order_export.export_file_rolling(spark, sample_dir, str(tmp_path))
    assert_files_match(
        tmp_path,
        manifest_df,
        compute_expected_files(
            run_sql(sample_dir, _EXPORTED_LINES_SQL)[1], RollLimits(), speed=1000
        ),
    )


def test_files_are_unaffected_by_batch_boundaries_restarts_and_replays(
    spark, replay, awkward_dir
):
    policy = RollPolicy(
        RollLimits(max_bytes=3000, idle_ms=200_000, age_ms=2_000_000),
        ReplayClock(speed=200),
    )

    def start_query():
        return order_export.start(
            spark, replay.topic("order_messages"), replay.output, replay.run, policy
        )

    replay.through(start_query, awkward_dir, "order_messages")
    order_export.finish(spark, replay.output, replay.run)
    manifest_df = order_export.finish(spark, replay.output, replay.run).select(
        "partition_no",
        "first_seq",
        "last_seq",
        "opened_ms",
        "line_count",
        "file_bytes",
        "close_reason",
    )
    assert_files_match(
        replay.output,
        manifest_df,
        compute_expected_files(
            run_sql(awkward_dir, _EXPORTED_LINES_SQL)[1], policy.limits, speed=200
        ),
    )
    assert_matches_sql(
        order_export.export_files(replay.output).read(spark),
        awkward_dir,
        ORDER_EXPORT_JOB,
    )


def test_active_file_rolls_by_age_and_recovers_from_interrupted_close(
    spark, tmp_path, monkeypatch
):
    def write_batch(batch_id, now_ms):
        policy = RollPolicy(RollLimits(idle_ms=HOUR_MS), WallClock(lambda: now_ms))
        sink = OpenTextFiles(
            order_export.export_files(str(tmp_path)), str(tmp_path / "progress"), policy
        )
        sink.write(
            spark.createDataFrame(
                [(0, batch_id + 1, 0, f"line {batch_id}")], LINE_SCHEMA
            ),
            batch_id,
        )

    def raise_interrupted(*_):
        raise InterruptedError

    write_batch(0, 0)
    write_batch(1, 59_999)
    assert read_committed_files(tmp_path) == []
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", raise_interrupted)
        write_batch(2, 60_000)
    mtimes_before_retry = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.txt")
    }
    write_batch(2, 2 * HOUR_MS)
    assert read_committed_files(tmp_path) == ["line 0\nline 1\n"]
    assert mtimes_before_retry == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.txt")
    }


def test_wall_clock_closes_idle_files_without_new_input(spark, replay):
    now_ms = 0
    run_config = replace(replay.run, drain=False, interval="1 second")
    policy = RollPolicy(clock=WallClock(lambda: now_ms))
    payload = json.dumps({"userId": "a", "province": "north", "amount": 2})
    replay.deliver(
        "order_messages",
        [{"seq": 1, "partition_no": 0, "arrival_ms": 0, "payload": payload}],
    )
    query = order_totals.start(
        spark,
        replay.topic("order_messages"),
        replay.output,
        replay.output,
        run_config,
        policy,
    )

    def wait_until(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    wait_until(Path(run_config.progress, "checkpoint", "commits", "1").exists)
    assert read_committed_files(replay.output) == []
    now_ms = 10_000
    wait_until(
        lambda: read_committed_files(replay.output) == ["a,1,2.0\n", "north,2.0\n"]
    )
