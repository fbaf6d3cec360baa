"""Tests that shards match a recursive bucket-splitting reference and contain every document exactly once."""

from collections import Counter

from pyspark.sql import functions as F

from tallyline.llm.sharding import (
    assign_shards,
    build_shard_directory,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_split_shards(hashed_sizes, max_bytes, prefix=""):
    size = sum(size for _, size in hashed_sizes)
    if size <= max_bytes or len({bits for bits, _ in hashed_sizes}) == 1:
        return [
            (
                int(f"1{prefix}", 2),
                prefix,
                len(prefix),
                size,
                len(hashed_sizes),
                size > max_bytes,
            )
        ]
    children = {
        child_prefix: [row for row in hashed_sizes if row[0].startswith(child_prefix)]
        for child_prefix in (f"{prefix}0", f"{prefix}1")
    }
    return [
        shard
        for child_prefix, rows in children.items()
        for shard in reference_split_shards(rows, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets_at_any_depth(spark, without_broadcasts):
    rows = (
        [(doc_id, "é" * (doc_id % 50)) for doc_id in range(600)]
        + [(600, "x" * 500)]
        + [(7, "seven")] * 300
    )
    docs = documents(spark, rows)
    hashed_sizes = docs.select(F.xxhash64("doc_id"), F.octet_length("text")).collect()
    expected = reference_split_shards(
        [(f"{id_hash % 2**64:064b}", size) for id_hash, size in hashed_sizes], 120
    )
    directory = build_shard_directory(docs, max_bytes=120)
    assert_same_rows(directory.collect(), expected)
    assert (
        max(shard[2] for shard in expected) > 10
        and sum(shard[5] for shard in expected) == 2
    )
    rows_per_shard = Counter(
        row.shard_id for row in assign_shards(docs, directory).collect()
    )
    assert rows_per_shard == {shard[0]: shard[4] for shard in expected if shard[4]}


def test_adding_documents_only_splits_existing_shards(spark):
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(330)]
    directories = [
        build_shard_directory(documents(spark, rows[:count]), 900).collect()
        for count in (300, 330)
    ]
    before, after = ({row.prefix for row in directory} for directory in directories)
    assert before != after and len(before & after) > len(before) / 2
    assert all(
        any(prefix.startswith(old_prefix) for old_prefix in before) for prefix in after
    )


def test_written_shards_round_trip_with_one_file_each(spark, tmp_path):
    docs = documents(spark, edge_case_rows()).withColumn("hash", F.lit("mine"))
    shards, directory = write_shards(docs, str(tmp_path), max_bytes=1000)
    assert_same_rows(shards.drop("shard_id").collect(), docs.collect())
    nonempty_partitions = [
        f"shard_id={row.shard_id}" for row in directory.collect() if row.shard_rows
    ]
    assert sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*/*.parquet")
    ) == sorted(nonempty_partitions)
    conflicting_df = with_conflicting_columns(docs)
    assert_conflicting_columns_preserved(
        assign_shards(conflicting_df, directory).drop("shard_id"), conflicting_df
    )


def test_empty_corpus_produces_empty_root_shard(spark, tmp_path):
    shards, directory = write_shards(documents(spark, []), str(tmp_path))
    assert shards.isEmpty()
    assert_same_rows(directory.collect(), [(1, "", 0, 0, 0, False)])


def test_assigns_every_sample_document_to_shard_within_size_limit(spark, sample_dir):
    assignments = shard_documents(spark, sample_dir, max_bytes=200_000).collect()
    assert_same_rows(
        [(row.doc_id,) for row in assignments],
        sample_rows(sample_dir, "documents", "doc_id"),
    )
    bytes_per_shard = Counter()
    for row in assignments:
        bytes_per_shard[row.shard_id] += row.n_bytes
    assert all(
        bytes_per_shard[row.shard_id] == row.shard_bytes <= 200_000
        for row in assignments
    )
