"""Deduplicate lines that repeat across documents, such as menus, notices and licences.

Line hashes are shuffled instead of the text. They are range-partitioned and sorted by hash, document and position,
so a single streaming pass sees each line's first document first, and a very common line can span several partitions
without causing skew. The result is a run-length encoded bitmap per document, which can be stored and applied
wherever the texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import ROW_KEY, with_row_key, read_corpus
from tallyline.llm.expressions import WHITESPACE, bind, lower_ascii
from tallyline.llm.lookups import join_lookup_table
from tallyline.workers import distribute_library
from tallyline.workspace import Scratch, materialize

MIN_KEY_CHARS = 10

_SORT_COLUMNS = ["line_hash", *ROW_KEY, "position"]
_FLAGGED_LINES_SCHEMA = "line_hash binary, doc_key bigint, text_hash bigint, position int, n_lines int, dropped boolean"
_BYTES_PER_RUN = 32


def build_keep_bitmaps(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_dropped`` and a bitmap of kept lines (``keep_runs``) per document that loses lines.

    The bitmap is encoded as ``(start, length)`` runs of set bits; all-ones bitmaps are omitted. A line's key is
    the line trimmed of ASCII whitespace with A-Z lowercased, and keys are compared by a 128-bit hash. Lines whose
    key has at least ``min_key_chars`` code points are kept only in the document with the smallest id that contains
    the key, including any repeats within that document. Rows that share an id count as one document, so duplicate
    rows do not remove lines from each other. Null ids sort last.
    """
    distribute_library(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        hashes = scratch.keep(_hash_lines(docs, min_key_chars))
        sorted_hashes = hashes.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
        flagged = scratch.keep(
            sorted_hashes.mapInArrow(_flag_duplicate_lines, _FLAGGED_LINES_SCHEMA)
        )

        first_doc_key = F.min("doc_key").over(Window.partitionBy("line_hash"))
        boundary_lines = flagged.filter(~F.col("dropped")).withColumn(
            "dropped", F.col("doc_key") > first_doc_key
        )
        dropped = flagged.unionByName(boundary_lines).filter("dropped")
        gaps = dropped.groupBy(*ROW_KEY, "n_lines").agg(
            F.sort_array(F.collect_set("position")).alias("gaps")
        )
        runs = _gaps_to_runs(F.col("gaps"), F.col("n_lines"))
        return materialize(
            gaps.select(
                *ROW_KEY, F.size("gaps").alias("n_dropped"), runs.alias("keep_runs")
            )
        )


def _hash_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    split_docs = with_row_key(docs).select(
        *ROW_KEY, F.split("text", "\n").alias("lines")
    )
    with_counts = split_docs.withColumn("n_lines", F.size("lines"))
    lines = with_counts.select(
        *ROW_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    line_hash = F.unhex(F.md5(lower_ascii(stripped))).alias("line_hash")
    return lines.filter(F.length(stripped) >= min_key_chars).select(
        line_hash, *ROW_KEY, "position", "n_lines"
    )


def _flag_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted partition that come after their key's first document, flagged as ``dropped``.

    The partition's first key may start in an earlier partition, and its last key may continue in a later one. Their
    first occurrences are emitted unflagged so that they can be compared across partitions.
    """
    first_hash = last_group_start = None
    for batch in filter(len, batches):
        hashes = batch["line_hash"]
        doc_keys = batch["doc_key"].to_numpy()
        if first_hash is None:
            first_hash = hashes[0]
            last_group_start = batch.slice(0, 1)
        previous_hashes = pa.concat_arrays([last_group_start["line_hash"], hashes[:-1]])
        is_group_start = pc.not_equal(hashes, previous_hashes).to_numpy(
            zero_copy_only=False
        )
        first_doc_keys = np.concatenate(
            [last_group_start["doc_key"].to_numpy(), doc_keys[is_group_start]]
        )[np.cumsum(is_group_start)]
        dropped = pa.array(doc_keys != first_doc_keys)
        yield batch.append_column("dropped", dropped).filter(
            pc.or_(dropped, pc.equal(hashes, first_hash))
        )
        if is_group_start.any():
            last_group_start = batch.slice(np.flatnonzero(is_group_start)[-1], 1)
    if last_group_start is not None:
        yield last_group_start.append_column("dropped", pa.array([False]))


def _gaps_to_runs(gaps: Column, n_lines: Column) -> Column:
    def build_runs(boundaries: Column) -> Column:
        return F.transform(
            boundaries,
            lambda boundary, i: _make_run(
                boundary + 1, F.get(boundaries, i + 1) - boundary - 1
            ),
        )

    return F.filter(
        bind(F.concat(F.array(F.lit(-1)), gaps, F.array(n_lines)), build_runs),
        lambda run: run["length"] > 0,
    )


def _make_run(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``keep_runs``, ``kept_text`` and the original ``row`` per row.

    A null or empty text counts as one empty line. A bitmap applies only to the exact text it was built from.
    """

    def build_kept_text(lines: Column) -> Column:
        def get_run_lines(run: Column) -> Column:
            return F.transform(
                F.sequence(run["start"], run["start"] + run["length"] - 1),
                lambda i: lines[i],
            )

        return F.array_join(F.flatten(F.transform("keep_runs", get_run_lines)), "\n")

    with_bitmaps = join_lookup_table(
        with_row_key(docs),
        bitmaps,
        ROW_KEY,
        "left",
        varying_bytes=_BYTES_PER_RUN * F.size("keep_runs"),
    )
    lines = F.split("text", "\n")
    return with_bitmaps.select(
        "doc_id",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce("keep_runs", F.array(_make_run(F.lit(0), F.size(lines)))).alias(
            "keep_runs"
        ),
        F.when(F.col("keep_runs").isNull(), F.col("text"))
        .otherwise(bind(lines, build_kept_text))
        .alias("kept_text"),
        "row",
    )


def drop_duplicate_lines(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Remove duplicate lines from ``text`` and update ``n_chars`` if present, preserving all rows and columns.

    A row with no dropped lines is unchanged, even if its text is null. If all lines are dropped, the text is empty.
    """
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, min_key_chars))
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    rows = deduplicated.select(
        F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row")).alias("row")
    )
    return rows.select("row.*")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line counts and keep bitmap, with the SHA-256 of its deduplicated text."""
    docs = read_corpus(spark, data_dir, "documents")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "keep_runs",
    )
