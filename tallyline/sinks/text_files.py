"""Exactly-once text file sink, partitioned by hour."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.sinks.tables import empty_table

MAX_FILE_BYTES = 1024 * 2**20
HOUR_FORMAT = "%Y-%m-%d--%H"
IRREGULAR_DIR = "_irregular"

# A task writes this many lines in seconds, so a file stays open for well under a minute.
_MAX_FILE_LINES = 2_000_000
_LINES_SCHEMA = "line string"
_BATCH_GLOB = "hour=*/batch=*"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class RollingTextFiles:
    """Writes every line to headerless UTF-8 files at ``folder/name/hour=<UTC hour>/batch=N/*.txt``.

    ``write`` opens and closes each file within a single task, so none stays open while the input is idle, and rolls
    to a new file before exceeding ``max_file_bytes``. Use ``sinks.open_files`` to keep files open across batches.

    Lines that contain a line feed or start with a byte order mark do not round-trip through a text file. They are
    also written to a sidecar in the batch's hidden ``IRREGULAR_DIR`` directory, which ``read`` uses to restore them.
    """

    folder: str
    name: str
    max_file_bytes: int = MAX_FILE_BYTES
    clock: Callable[[], datetime] = _now

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def write(self, lines_df: DataFrame, batch_id: int) -> None:
        """Write the ``line`` column, unless a previous attempt already committed this batch."""
        spark, lines_df = lines_df.sparkSession, lines_df.select("line")
        # A replayed batch is always the last one written, so only the latest hour partition needs checking.
        latest_hour = max(Folder(spark, self.path).labels("hour"), default="")
        if Folder(spark, f"{self.path}/hour={latest_hour}/batch={batch_id}").exists():
            return
        max_line_bytes, has_irregular = lines_df.agg(
            F.max(F.octet_length("line")), F.max(is_irregular())
        ).first()
        if max_line_bytes is None:
            return
        lines_per_file = min(
            max(1, self.max_file_bytes // (max_line_bytes + 1)), _MAX_FILE_LINES
        )

        def write_files(path: str) -> None:
            lines_df.write.option("maxRecordsPerFile", lines_per_file).text(path)
            if has_irregular:
                lines_df.filter(is_irregular()).write.parquet(
                    f"{path}/{IRREGULAR_DIR}/lines"
                )

        hour = max(latest_hour, self.clock().strftime(HOUR_FORMAT))
        Folder(spark, f"{self.path}/hour={hour}/batch={batch_id}").create_once(
            write_files
        )

    def batches(self, spark: SparkSession) -> list[str]:
        """List batch directories as ``hour=<UTC hour>/batch=N``. Each is committed atomically and is immutable."""
        return Folder(spark, self.path).matches(_BATCH_GLOB)

    def read(
        self, spark: SparkSession, batches: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the lines of all committed files, or only those in the given ``batches``."""
        batches = set(self.batches(spark) if batches is None else batches)
        if not batches:
            return empty_table(spark, _LINES_SCHEMA)
        raw_df = spark.read.text(
            [f"{self.path}/{name}" for name in sorted(batches)], lineSep="\n"
        ).toDF("line")
        all_sidecars = Folder(spark, self.path).matches(
            f"{_BATCH_GLOB}/{IRREGULAR_DIR}/*"
        )
        sidecar_paths = [
            f"{self.path}/{name}"
            for name in all_sidecars
            if name.rsplit("/", 2)[0] in batches
        ]
        return (
            _restore_irregular_lines(
                raw_df, spark.read.schema(_LINES_SCHEMA).parquet(*sidecar_paths)
            )
            if sidecar_paths
            else raw_df
        )


def is_irregular() -> Column:
    return F.col("line").contains("\n") | F.col("line").startswith(_BYTE_ORDER_MARK)


def _restore_irregular_lines(raw_df: DataFrame, irregular_df: DataFrame) -> DataFrame:
    """Replace the fragments that the text reader produces for irregular lines with the original lines."""
    line_without_bom = F.ltrim("line", F.lit(_BYTE_ORDER_MARK)).alias("line")
    raw_df = raw_df.select(line_without_bom)
    fragments_df = irregular_df.select(
        F.explode(F.split("line", "\n")).alias("line")
    ).select(line_without_bom)
    regular_matches_df = raw_df.join(fragments_df, "line", "semi").exceptAll(
        fragments_df
    )
    return (
        raw_df.join(fragments_df, "line", "anti")
        .union(regular_matches_df)
        .union(irregular_df)
    )
