"""Helpers for replaying stored tables into a streaming job in batches."""

import random
from dataclasses import replace
from pathlib import Path

from tallyline.operators.changelog import union_sources
from tallyline.schemas import TABLES
from tallyline.sources.order_tables import load_order_sources
from tallyline.sources.tables import stream_parquet
from tallyline.sources.topics import FolderTopic
from tallyline.streaming.runtime import Run
from tests.support.tables import read_rows, write_rows


class StreamReplay:
    """Test harness that manages a streaming job's source, output and checkpoint directories."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = Path(base_dir)
        self.output = str(self.folder / "output")
        self.run = Run(str(self.folder / "progress"), drain=True)
        self._files = 0

    def source_path(self, table):
        path = self.folder / "sources" / table
        path.mkdir(parents=True, exist_ok=True)
        return str(path)

    def topic(self, table):
        return FolderTopic(self.source_path(table))

    def stream(self, table):
        return stream_parquet(self.spark, self.source_path(table), TABLES[table])

    def order_sources(self, data_dir):
        """Return order sources with snapshots from ``data_dir`` and change feeds streamed from the delivered files."""
        feeds = union_sources(
            {src: self.stream(f"{src}_order_changes") for src in ("hot", "cold")}
        )
        return replace(load_order_sources(self.spark, data_dir), feeds=feeds)

    def deliver(self, table, rows):
        """Add one Parquet file of shuffled rows to the table's source directory."""
        self._files += 1
        staging_path = self.folder / f"{self._files}.parquet"
        write_rows(staging_path, table, random.Random(0).sample(rows, len(rows)))
        staging_path.rename(Path(self.source_path(table)) / staging_path.name)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
        commits_dir = Path(self.run.progress) / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()

    def through(self, start_query, data_dir, *tables, pieces=3):
        """Deliver the tables in ``seq`` order, restarting the job for each batch and replaying the second batch."""
        for batch_index, batch in enumerate(
            split_into_batches(data_dir, tables, pieces)
        ):
            for table in tables:
                self.deliver(table, [row for name, row in batch if name == table])
            start_query().awaitTermination()
            if batch_index == 1:
                self.forget_last_commit()
                start_query().awaitTermination()


def split_into_batches(data_dir, tables, pieces):
    """Return batches of ``(table, row)`` pairs in ``seq`` order, splitting between duplicate rows where possible."""
    rows = [(name, row) for name in tables for row in read_rows(data_dir, name)]
    rows.sort(key=lambda pair: pair[1]["seq"])
    boundaries = [0]
    for batch_index in range(1, pieces):
        even_split = len(rows) * batch_index // pieces
        boundaries.append(
            next(
                (
                    index
                    for index in range(even_split, len(rows))
                    if rows[index] == rows[index - 1]
                ),
                even_split,
            )
        )
    return [
        rows[start:end]
        for start, end in zip(boundaries, [*boundaries[1:], len(rows)], strict=True)
    ]
