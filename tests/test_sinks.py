"""Tests that sinks commit atomically, are idempotent, and never delete files they did not create."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.sinks.key_value import (
    RedisAddress,
    RedisStore,
    TableStore,
    resolve_store,
)
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.labelled import LabelledConsole, format_labelled_lines
from tallyline.sinks.tables import publish, read_published, replace_partitions
from tallyline.sinks.text_files import RollingTextFiles
from tallyline.sinks.topics import with_retries
from tallyline.workspace import Scratch, shared_folder
from tests.support.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    publish(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), str(tmp_path))
    with pytest.raises(Exception, match="broken on purpose"):
        publish(
            spark.range(1).select(F.raise_error("broken on purpose").cast("string")),
            str(tmp_path),
        )
    assert_same_rows(read_published(spark, str(tmp_path)).collect(), [("a", 1)])
    assert Folder(spark, str(tmp_path)).names() == ["notes.txt", "version=1"]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    replace_partitions(
        spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], KEY_VALUE_SCHEMA),
        str(tmp_path),
        ["key"],
    )
    stored_df = replace_partitions(
        spark.createDataFrame([("b", 4), ("c", 5)], KEY_VALUE_SCHEMA),
        str(tmp_path),
        ["key"],
    )
    assert_same_rows(stored_df.collect(), [("a", 1), ("b", 4), ("c", 5)])


@pytest.mark.parametrize("first_rows", [1, 3000], ids=["small table", "large table"])
def test_keyed_table_matches_reference_dict_across_compactions_and_replays(
    spark, tmp_path, first_rows
):
    expected = {f"k{i}": -i for i in range(first_rows)}
    KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).merge(
        spark.createDataFrame(list(expected.items()), KEY_VALUE_SCHEMA), 0
    )
    table = KeyedTable(
        str(tmp_path), KEY_VALUE_SCHEMA, ["key"], cluster_by="value", max_parts=2
    )
    for version in range(1, 7):
        previous = dict(expected)
        changes = {None: version, f"k{version}": version, f"k{version - 2}": None}
        for _ in range(2):
            table.merge(
                spark.createDataFrame(list(changes.items()), KEY_VALUE_SCHEMA),
                version,
                delete=F.col("value").isNull(),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(spark).collect(), expected.items())
        assert_same_rows(table.read(spark, before=version).collect(), previous.items())
    parts = Folder(spark, str(tmp_path)).labels("versions")
    assert "0-0" in parts, "an earlier run's folder must stay"
    assert "1-1" not in parts
    was_rewritten = any(part.startswith("0-") for part in parts if part != "0-0")
    assert was_rewritten == (first_rows == 1)


def test_text_files_roll_by_size_and_hour_and_skip_replayed_batch(spark, tmp_path):
    lines_df = spark.range(100, numPartitions=1).select(
        F.format_string("岚%06d", "id").alias("line")
    )

    def make_sink(hour):
        return RollingTextFiles(
            str(tmp_path), "gmv", 250, lambda: datetime(2025, 3, 3, hour, tzinfo=UTC)
        )

    make_sink(10).write(lines_df, 0)
    make_sink(11).write(lines_df, 0)
    make_sink(11).write(lines_df, 1)
    output_files = sorted(tmp_path.rglob("*.txt"))
    partition_dirs = {str(path.parent.relative_to(tmp_path)) for path in output_files}
    assert partition_dirs == {
        "gmv/hour=2025-03-03--10/batch=0",
        "gmv/hour=2025-03-03--11/batch=1",
    }
    assert len(output_files) == 8 and all(
        path.stat().st_size == 250 for path in output_files
    )
    assert (
        output_files[0].read_text(encoding="utf-8").startswith("岚000000\n岚000001\n")
    )
    assert make_sink(11).read(spark).count() == 200


def make_recording_client(output_dir):
    """Return a factory for a fake Redis client that writes each pipelined request to a file."""

    def pipeline(transaction):
        commands = []
        return SimpleNamespace(
            hset=lambda *args: commands.append(["HSET", *args]),
            set=lambda key, value, px: commands.append(["SET", key, value, px]),
            execute=lambda: Path(output_dir, uuid.uuid4().hex).write_text(
                json.dumps(commands)
            ),
        )

    return lambda: SimpleNamespace(pipeline=pipeline, close=lambda: None)


def test_redis_writes_are_pipelined_and_skip_null_records(spark, tmp_path):
    store = RedisStore(make_recording_client(str(tmp_path)), commands_per_request=2)
    fields = [("order_cnt", f"u{i}", "1") for i in range(5)]
    df = spark.createDataFrame(
        [*fields, ("order_cnt", None, "1")], ["key", "field", "value"]
    )
    store.set_hash_fields(df.coalesce(1))
    store.set_expiring(
        spark.createDataFrame(
            [("risk::a", "{}", 86_400_000)], ["key", "value", "ttl_ms"]
        )
    )
    requests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sorted(map(len, requests)) == [1, 1, 2, 2]
    expected = [("HSET", *field) for field in fields] + [
        ("SET", "risk::a", "{}", 86_400_000)
    ]
    assert_same_rows([command for request in requests for command in request], expected)


def test_table_store_excludes_expired_keys_until_rewritten(spark, tmp_path):
    store = TableStore(str(tmp_path))
    columns = ["key", "value", "ttl_ms"]
    store.set_expiring(
        spark.createDataFrame(
            [("a", "old", 1), ("b", "old", 1), ("c", "old", 600_000)], columns
        )
    )
    store.set_expiring(spark.createDataFrame([("a", "new", 600_000)], columns))
    assert_same_rows(
        store.live_entries(spark).select("key", "value").collect(),
        [("a", "new"), ("c", "old")],
    )


def test_resolve_store_rejects_password_in_url():
    assert resolve_store("rediss://cache.example:7000") == RedisStore(
        RedisAddress("cache.example", 7000, tls=True)
    )
    # Dummy password, used only in this test.
    with pytest.raises(ValueError, match="REDIS_PASSWORD") as exc_info:
        resolve_store("redis://:made-up@cache.example")
    assert "made-up" not in str(exc_info.value)


def test_console_lines_are_prefixed_with_label(spark):
    df = spark.createDataFrame([("app", None)], KEY_VALUE_SCHEMA)
    assert (
        format_labelled_lines("agg", df).first().line
        == 'agg> {"key":"app","value":null}'
    )
    LabelledConsole().emit("agg", df, 0)


@pytest.mark.parametrize("failures", [3, 4])
def test_write_is_retried_three_times(failures):
    attempts = []

    def flaky_write():
        attempts.append(None)
        if len(attempts) <= failures:
            raise OSError("unavailable")

    if failures == 4:
        with pytest.raises(OSError):
            with_retries(flaky_write)
    else:
        with_retries(flaky_write)
    assert len(attempts) == 4


def test_scratch_space_uses_shared_folder_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        scratch_file = Folder(spark, scratch.keep(spark.range(1)).inputFiles()[0])
        assert (
            shared_folder(spark).removeprefix("file:") in scratch_file.path
            and scratch_file.exists()
        )
    assert not scratch_file.exists() and Folder(spark, shared_folder(spark)).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_replace_retains_only_current_and_previous_versions(
    spark, tmp_path
):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version in (0, 1, 2, 2):
        table.replace(
            spark.createDataFrame([(f"k{version}", version)], KEY_VALUE_SCHEMA), version
        )
    assert_same_rows(table.read(spark).collect(), [("k2", 2)])
    assert Folder(spark, str(tmp_path)).labels("versions") == ["0-1", "0-2"]
