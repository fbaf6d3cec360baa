"""Sinks for jobs that emit output from multiple stages, each identified by a label."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder

CONSOLE = "console"


class LabelledOutput(Protocol):
    @property
    def folders(self) -> list[str]:
        """The directories this sink writes to."""

    def emit(self, label: str, df: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class LabelledTables:
    """Writes one Parquet table per label, under ``path/label/batch=N``. Replayed batches are skipped."""

    path: str

    @property
    def folders(self) -> list[str]:
        return [self.path]

    def emit(self, label: str, df: DataFrame, batch_id: int) -> None:
        Folder(df.sparkSession, f"{self.path}/{label}/batch={batch_id}").create_once(
            df.write.parquet
        )

    def read(self, spark: SparkSession, label: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{label}").drop("batch")


class LabelledConsole:
    """Prints rows to the executor logs as ``label> {json}``. Replayed batches are printed again."""

    folders: list[str] = []

    def emit(self, label: str, df: DataFrame, batch_id: int) -> None:
        def print_lines(partition: Iterator[Row]) -> None:
            for row in partition:
                sys.stdout.write(f"{row.line}\n")
                sys.stdout.flush()

        format_labelled_lines(label, df).foreachPartition(print_lines)


def format_labelled_lines(label: str, df: DataFrame) -> DataFrame:
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.select(F.concat(F.lit(f"{label}> "), json_col).alias("line"))


def resolve_labelled_output(address: str) -> LabelledOutput:
    return LabelledConsole() if address == CONSOLE else LabelledTables(address)
