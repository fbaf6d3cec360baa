"""Tests line deduplication against an in-memory reference that maps each line to the first document containing it."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from tallyline.llm import line_dedup
from tallyline.session import scoped_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    split_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    min_rank_by_line = {}
    for _, rank, lines in split_docs:
        for line in lines:
            min_rank_by_line[normalize(line)] = min(
                rank, min_rank_by_line.get(normalize(line), rank)
            )
    for doc_id, rank, lines in split_docs:
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_line[normalize(line)] == rank
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_sample_digests_match_reference(spark, sample_dir):
    expected = reference_dedup(sample_rows(sample_dir, "documents", "doc_id", "text"))
    report = (
        line_dedup.repeated_line_report(spark, sample_dir).drop("keep_runs").collect()
    )
    assert_same_rows(
        report,
        [
            (*counts, hashlib.sha256(text.encode()).hexdigest())
            for *counts, text in expected
        ],
    )


def test_deduplicates_frequent_line_across_partitions_and_batches(
    spark, without_broadcasts
):
    rng = random.Random(1)
    lines = ["Accept all cookies"] * 12 + [
        " ACCEPT ALL COOKIES\r",
        "123456789",
        "1234567890",
        "😀" * 9,
        "😀" * 10,
        "",
    ]
    lines += [
        "ÉÉÉÉÉ ÉÉÉÉÉ",
        "ééééé ééééé",
        *[f"shared line {number}" for number in range(20)],
    ]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(250)]
    rows += [
        *edge_case_rows(),
        (None, "accept all cookies"),
        (3, "another text of id three\nshared line 1"),
    ]
    docs = documents(spark, rows)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with scoped_settings(spark, small_batch_conf):
        deduplicated = line_dedup.apply_bitmaps(
            docs, line_dedup.build_keep_bitmaps(docs)
        )
    assert_same_rows(
        deduplicated.select("doc_id", "n_lines", "n_dropped", "kept_text").collect(),
        reference_dedup(rows),
    )


def test_bitmaps_are_run_length_encoded_and_other_columns_are_preserved(spark):
    rows = [
        (1, "a repeated line\na repeated line"),
        (2, "a\nb\na repeated line\nc"),
        (3, "A REPEATED LINE"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    runs = sorted(
        list(map(tuple, row.keep_runs))
        for row in line_dedup.build_keep_bitmaps(docs).collect()
    )
    assert runs == [[], [(0, 2), (3, 1)]]
    deduplicated = line_dedup.drop_duplicate_lines(docs)
    expected = [(*rows[0], 31), (2, "a\nb\nc", 5), (3, "", 0), (4, None, None)]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "n_chars").collect(), expected
    )
    assert_conflicting_columns_preserved(deduplicated, docs)


def test_empty_corpus_returns_no_rows(spark):
    assert line_dedup.drop_duplicate_lines(documents(spark, [])).isEmpty()
