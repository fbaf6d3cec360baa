"""Test that jobs can be run from the command line."""

import shlex
from pathlib import Path

import pytest

from tallyline.cli import main
from tallyline.plans.compaction import compact_export, read_compacted_orders
from tallyline.plans.topics_sql import ORDER_JSON_PARSE
from tallyline.sinks.tables import read_published
from tallyline.streaming.order_export import export_files
from tests.support.compare import assert_matches_sql

_ORDER_TABLE_ARGS = (
    "--hot-snapshot {data}/hot_order.parquet --cold-snapshot {data}/cold_order.parquet --snapshot-ms 0 "
    "--hot-feed {data}/hot_order_changes.parquet --cold-feed {data}/cold_order_changes.parquet"
)
STREAM_COMMANDS = [
    "order_export --source {data}/order_messages.parquet --output {out}",
    "order_totals --source {data}/order_messages.parquet --user-output {out} --province-output {out}",
    "user_order_count --source {data}/order_messages.parquet --store {out}",
    "payment_risk --source {data}/pay_messages.parquet --store {out} --input-ended",
    f"channel_ledger {_ORDER_TABLE_ARGS} --output console",
    f"order_state {_ORDER_TABLE_ARGS} --output {{out}}",
    f"table_replicas {_ORDER_TABLE_ARGS} --hot-chunks {{data}}/hot_order_chunks.parquet --output {{out}}",
    f"status_board {_ORDER_TABLE_ARGS} --output {{out}}",
    f"changelog_sql {_ORDER_TABLE_ARGS} --sql 'SELECT count(*) FROM merged_order_view' --output {{out}}",
    "order_export --source {data}/order_messages.parquet --output {out} --roll --input-ended",
    "topic_landing --source {data}/order_messages.parquet --output {out}",
    "hot_keys --source {data}/order_messages.parquet --output {out}",
    "order_dedup --orders {data}/order_events.parquet --output {out}",
    "hourly_gmv --orders {data}/order_events.parquet --output {out}",
    "shared_ip_alerts --payments {data}/pay_events.parquet --output {out}",
    "live_windows --payments {data}/pay_events.parquet --output {out}",
    "payment_sessions --payments {data}/pay_events.parquet --output {out}",
    "payment_matching --orders {data}/order_events.parquet --payments {data}/pay_events.parquet --output {out}",
    "order_timeouts --hot-feed {data}/hot_order_changes.parquet --output {out}",
    "channel_latency --hot-feed {data}/hot_order_changes.parquet --output {out}",
]


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "province_gmv: Each province's gross merchandise value."
        in capsys.readouterr().out.splitlines()
    )


def test_run_passes_parameters_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "top_users_per_province",
            "--data",
            sample_dir,
            "--set",
            "top=2",
            "--save",
            str(tmp_path),
        ]
    )
    assert {
        row.spend_rank for row in read_published(spark, str(tmp_path)).collect()
    } == {1, 2}


def test_run_rejects_unknown_parameter_and_lists_valid_ones(sample_dir):
    with pytest.raises(SystemExit, match="does not take output; it takes: top"):
        main(
            [
                "run",
                "top_users_per_province",
                "--data",
                sample_dir,
                "--output",
                "anywhere",
            ]
        )


@pytest.mark.parametrize(
    "command", STREAM_COMMANDS, ids=lambda command: command.split()[0]
)
def test_stream_commits_first_batch(spark, empty_dir, tmp_path, command):
    args = shlex.split(command.format(data=empty_dir, out=tmp_path / "out"))
    main(["stream", *args, "--progress", str(tmp_path / "progress"), "--drain"])
    assert Path(tmp_path, "progress", "checkpoint", "commits", "0").exists()


def test_compaction_round_trips_exported_orders_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    export_dir = str(tmp_path / "export")
    table_dir = str(tmp_path / "table")
    args = STREAM_COMMANDS[0].format(data=awkward_dir, out=export_dir).split()
    main(["stream", *args, "--progress", str(tmp_path / "progress"), "--drain"])
    expected_sql = f"""
    SELECT nullif(province, 'null') AS province, amount, ts, epoch_ms(ts)::DATE AS order_date FROM ({ORDER_JSON_PARSE})
    """
    for _ in range(2):
        main(["compact", "--export", export_dir, "--output", table_dir])
        assert_matches_sql(
            read_compacted_orders(spark, table_dir), awkward_dir, expected_sql
        )


def test_compaction_reads_only_new_files(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    table_dir = str(tmp_path / "table")
    for batch_id in range(2):
        export_files(export_dir).write(
            spark.createDataFrame([(f"north,1.0,{batch_id}",)], "line string"), batch_id
        )
        orders_df = compact_export(spark, export_dir, table_dir)
        for processed_file in Path(export_dir).rglob("*.txt"):
            processed_file.write_text(
                "corrupted on purpose, so that reading it again would fail\n"
            )
    assert sorted(row.ts for row in orders_df.collect()) == [0, 1]
