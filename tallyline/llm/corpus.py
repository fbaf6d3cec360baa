"""Corpus table reader and the row key that all operators use to identify documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import table_path

ROW_KEY = ["doc_key", "text_hash"]
NULL_ID_KEY = 2**63 - 1


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (null as empty), the ``ROW_KEY`` columns and the input row as a ``row`` struct.

    The key is non-null and deterministic across reads, so results from one pass can be joined back to their rows
    in the next. It sorts by ID, nulls last. Rows with the same ID and text share a key. Nesting the input columns
    in ``row`` prevents name collisions with an operator's own columns.
    """
    return docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_KEY)).alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
