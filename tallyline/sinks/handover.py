"""Checkpointing for small amounts of state carried between micro-batches."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyline.folders import Folder, ScratchDirectory
from tallyline.sinks.tables import empty_table

_METADATA_FILE = "note.json"


class BatchCheckpoint:
    """Stores state for the next micro-batch: JSON metadata, such as a timestamp, and pending rows."""

    def __init__(self, path: str):
        self._path = path
        self._own_folders: list[ScratchDirectory] = []

    def last_batch(self, spark: SparkSession) -> int:
        return max(map(int, Folder(spark, self._path).labels("batch")), default=-1)

    def note_after(self, spark: SparkSession, batch_id: int) -> Any:
        return (
            json.loads(self._folder(spark, batch_id).read_text(_METADATA_FILE))
            if batch_id >= 0
            else None
        )

    def rows_after(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        if batch_id < 0:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(
            f"{self._folder(spark, batch_id).path}/rows"
        )

    def save(
        self,
        spark: SparkSession,
        batch_id: int,
        note: Any,
        pending_df: DataFrame | None = None,
    ) -> None:
        """Save the checkpoint for a batch, unless a previous attempt already committed it."""

        def write_checkpoint(path: str) -> None:
            Folder(spark, path).write_text(_METADATA_FILE, json.dumps(note))
            if pending_df is not None:
                pending_df.write.parquet(f"{path}/rows")

        if created_dir := self._folder(spark, batch_id).create_once(write_checkpoint):
            self._own_folders.append(created_dir)
        # Replaying this batch requires the previous checkpoint, so only older ones can be deleted.
        while len(self._own_folders) > 2:
            self._own_folders.pop(0).remove()

    def _folder(self, spark: SparkSession, batch_id: int) -> Folder:
        return Folder(spark, f"{self._path}/batch={batch_id}")
