"""Readers for the stored input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **limits: int
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name], **limits)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **limits: int
) -> DataFrame:
    """Stream a single Parquet file, or a directory that receives new files over time.

    Without ``limits`` (see ``Run.source_limits``), each micro-batch reads all new files. Rows may then be in
    any order within and across those files, as long as files that arrive later contain later rows.
    """
    # The file source rejects a plain path to a single file, but accepts a glob pattern that matches it.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **limits
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")
