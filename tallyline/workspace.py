"""Materializes intermediate tables in the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyline.folders import ScratchDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_enclosing_scratch: ContextVar[Scratch | None] = ContextVar(
    "enclosing_scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, name: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the shared directory."""
    return chosen or f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Truncates lineage by writing a DataFrame to Parquet and reading it back.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
    As a context manager, it deletes its tables on exit; use ``materialize`` for results that must outlive it.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ScratchDirectory(spark, shared_folder(spark), "scratch")

    def keep(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table, which is retained because the returned DataFrame reads it lazily."""
    return (_enclosing_scratch.get() or Scratch(rows.sparkSession)).keep(rows)


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in the block on exit. Callers must consume the results inside the block."""
    with Scratch(spark) as scratch:
        token = _enclosing_scratch.set(scratch)
        try:
            yield
        finally:
            _enclosing_scratch.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Spark recomputes any partitions lost with an executor."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
