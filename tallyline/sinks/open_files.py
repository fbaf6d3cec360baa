"""Text files that stay open across batches and restarts, so frequent commits do not create many small files.

Executors hold no file handles between batches. An open file is a ``seq`` range within one topic partition, whose
lines are buffered in the progress directory. When the file rolls, a single task writes it and it is moved to its
final path.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder, ScratchDirectory
from tallyline.operators.ranges import find_range_index
from tallyline.operators.skew import array_literal
from tallyline.sinks.handover import BatchCheckpoint
from tallyline.sinks.roll_policy import (
    TEXT_FILE_SCHEMA,
    RollLimits,
    RollPolicy,
    TextFile,
)
from tallyline.sinks.tables import AppendTable
from tallyline.sinks.text_files import (
    HOUR_FORMAT,
    IRREGULAR_DIR,
    RollingTextFiles,
    is_irregular,
)
from tallyline.workers import distribute_library

POSITION_COLUMNS = ("partition_no", "seq", "arrival_ms")

_PENDING_LINES_SCHEMA = "partition_no int, seq bigint, arrival_ms bigint, line string"
_FILE_ARROW_TYPES = dict.fromkeys(TextFile._fields, pa.int64()) | {
    "partition_no": pa.int32(),
    "close_reason": pa.string(),
}


class OpenTextFiles:
    """Keeps one open file per topic partition and rolls it into the hourly directories of ``files`` by policy.

    Each commit is recorded in a write-ahead log before any output file is written, and an interrupted commit is
    completed before the next one starts. Closed files are therefore never rewritten, and each line is written
    exactly once. Commit IDs are ``2n`` for batch ``n`` and ``2n + 1`` for a subsequent ``finish``. The ``finished``
    table lists the closed files.
    """

    def __init__(self, files: RollingTextFiles, progress: str, policy: RollPolicy):
        self.path = files.path
        self._policy = policy
        self._state = f"{progress}/files/{files.name}"
        self._decisions = BatchCheckpoint(f"{self._state}/decisions")
        self._own_lines: dict[int, ScratchDirectory] = {}
        self.finished = AppendTable(f"{self._state}/finished", TEXT_FILE_SCHEMA)

    def write(self, lines_df: DataFrame, batch_id: int) -> None:
        """Append each ``line`` according to its ``POSITION_COLUMNS`` and roll any due files. The batch may be empty."""
        spark = lines_df.sparkSession
        commit_id = 2 * batch_id
        open_files = self._complete_last_change(spark)
        if commit_id <= self._decisions.last_batch(spark):
            return
        files = (
            list(open_files.values())
            if lines_df.isEmpty()
            else self._append(lines_df, open_files, commit_id)
        )
        if (now_ms := self._policy.clock.now_ms()) is not None:
            get_close_reason = partial(self._policy.limits.close_reason, now_ms=now_ms)
            files = [
                file._replace(close_reason=file.close_reason or get_close_reason(file))
                for file in files
            ]
        self._decisions.save(spark, commit_id, files)
        self._complete_last_change(spark)

    def finish(self, spark: SparkSession) -> None:
        """Close all open files at the end of the input."""
        if open_files := self._complete_last_change(spark):
            closed_files = [
                file._replace(close_reason="end") for file in open_files.values()
            ]
            self._decisions.save(
                spark, self._decisions.last_batch(spark) + 1, closed_files
            )
            self._complete_last_change(spark)

    def _append(
        self, lines_df: DataFrame, open_files: Mapping[int, TextFile], commit_id: int
    ) -> list[TextFile]:
        """Buffer the lines and assign them to files. Each task loads three numbers per line of one bounded batch."""
        spark = lines_df.sparkSession
        distribute_library(spark)
        pending_dir = Folder(spark, f"{self._state}/lines/batch={commit_id}")
        if created_dir := pending_dir.create_once(
            lines_df.select(*POSITION_COLUMNS, "line").write.parquet
        ):
            self._own_lines[commit_id] = created_dir
        pending_df = spark.read.schema(_PENDING_LINES_SCHEMA).parquet(pending_dir.path)
        time_col = self._policy.clock.line_time().alias("time")
        size_col = (F.octet_length("line") + 1).alias("size")
        splitter = _make_file_splitter(open_files, self._policy.limits, commit_id)
        by_partition = pending_df.select(
            "partition_no", "seq", time_col, size_col
        ).groupBy("partition_no")
        files = [
            TextFile(*row)
            for row in by_partition.applyInArrow(splitter, TEXT_FILE_SCHEMA).collect()
        ]
        idle_partitions = open_files.keys() - {file.partition_no for file in files}
        return files + [open_files[partition_no] for partition_no in idle_partitions]

    def _complete_last_change(self, spark: SparkSession) -> dict[int, TextFile]:
        """Publish the files closed by the last commit, if not already published, and return the open files."""
        commit_id = self._decisions.last_batch(spark)
        files = sorted(
            TextFile(*fields)
            for fields in self._decisions.note_after(spark, commit_id) or []
        )
        closed_files = [file._asdict() for file in files if file.close_reason]
        if (
            closed_files
            and not Folder(spark, f"{self.finished.path}/batch={commit_id}").exists()
        ):
            self._publish(spark, files, commit_id)
            manifest_entries = F.inline(
                array_literal(closed_files, f"array<struct<{TEXT_FILE_SCHEMA}>>")
            )
            self.finished.append(
                spark.range(1, numPartitions=1).select(manifest_entries), commit_id
            )
        open_files = {
            file.partition_no: file for file in files if not file.close_reason
        }
        min_retained_batch = min(
            (file.first_batch for file in open_files.values()), default=commit_id + 1
        )
        for obsolete_batch in [
            batch for batch in self._own_lines if batch < min_retained_batch
        ]:
            self._own_lines.pop(obsolete_batch).remove()
        return open_files

    def _publish(
        self, spark: SparkSession, files: Sequence[TextFile], commit_id: int
    ) -> None:
        """Stage all closed files in a single job, then move them into one new directory per hour."""
        staging_dir = ScratchDirectory(spark, self.path, "_pending")

        def move_staged_files(final_names: Mapping[str, str], target_path: str) -> None:
            for source, name in final_names.items():
                staging_dir.move_out(source, f"{target_path}/{name}")

        lines_df = self._lines_of_finished(spark, files, commit_id)
        sorted_df = (
            lines_df.repartition("file")
            .sortWithinPartitions("file", "seq")
            .select("file", "line")
        )
        try:
            sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
                f"{staging_dir.path}/text"
            )
            lines_df.filter(is_irregular()).drop("seq").write.partitionBy(
                "file"
            ).parquet(f"{staging_dir.path}/lists")
            for hour, final_names in _resolve_final_names(staging_dir, files).items():
                Folder(spark, f"{self.path}/hour={hour}/batch={commit_id}").create_once(
                    partial(move_staged_files, final_names)
                )
        finally:
            staging_dir.remove()

    def _lines_of_finished(
        self, spark: SparkSession, files: Sequence[TextFile], commit_id: int
    ) -> DataFrame:
        """Return the buffered lines of closed files, with a ``file`` column indexing into the sorted ``files``."""
        first_batch = min(file.first_batch for file in files if file.close_reason)
        lines_dir = Folder(spark, f"{self._state}/lines")
        paths = [
            f"{lines_dir.path}/batch={batch}"
            for batch in lines_dir.labels("batch")
            if first_batch <= int(batch) <= commit_id
        ]
        range_starts = [(file.partition_no, file.first_seq) for file in files]
        closed_file_partitions = array_literal(
            [file.partition_no if file.close_reason else None for file in files],
            "array<int>",
        )
        pending_df = spark.read.schema(_PENDING_LINES_SCHEMA).parquet(*paths)
        indexed_df = pending_df.withColumn(
            "file",
            find_range_index(range_starts, F.col("partition_no"), F.col("seq")) - 1,
        )
        return indexed_df.filter(
            F.get(closed_file_partitions, F.col("file")) == F.col("partition_no")
        ).select("file", "seq", "line")


def _resolve_final_names(
    staging_dir: Folder, files: Sequence[TextFile]
) -> dict[str, dict[str, str]]:
    """Map each staged text file and irregular-line sidecar to its final name, grouped by hour."""
    names_by_hour = defaultdict(dict)
    for pattern, name_template in ("text/*/*.txt", "{}.txt"), (
        "lists/file=*",
        f"{IRREGULAR_DIR}/{{}}",
    ):
        for source in staging_dir.matches(pattern):
            file = files[int(source.split("/")[1].removeprefix("file="))]
            hour = datetime.fromtimestamp(file.opened_ms // 1000, UTC).strftime(
                HOUR_FORMAT
            )
            names_by_hour[hour][source] = name_template.format(
                f"part-{file.partition_no}-{file.first_seq}"
            )
    return names_by_hour


def _make_file_splitter(
    open_files: Mapping[int, TextFile], limits: RollLimits, commit_id: int
) -> Callable[[pa.Table], pa.Table]:
    def split_partition(lines: pa.Table) -> pa.Table:
        partition_no = lines["partition_no"][0].as_py()
        sorted_lines = lines.sort_by("seq")
        seqs, times, sizes = (
            sorted_lines[name].to_numpy() for name in ("seq", "time", "size")
        )
        empty_file = TextFile(
            partition_no,
            commit_id,
            int(seqs[0]),
            opened_ms=int(times[0]),
            last_ms=int(times[0]),
        )
        files = limits.append(
            open_files.get(partition_no, empty_file), commit_id, seqs, times, sizes
        )
        return pa.Table.from_pylist(
            [file._asdict() for file in files], pa.schema(_FILE_ARROW_TYPES)
        )

    return split_partition


TextSink = RollingTextFiles | OpenTextFiles


def create_text_sink(
    files: RollingTextFiles, progress: str, policy: RollPolicy | None
) -> TextSink:
    """Return a sink that rolls files according to ``policy``, or after every batch if it is None."""
    return OpenTextFiles(files, progress, policy) if policy else files
