"""Policies for rolling text files by size, inactivity, age or hour boundary, using a configurable clock."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, time_bucket_index
from tallyline.sinks.text_files import MAX_FILE_BYTES


def _system_ms() -> int:
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class WallClock:
    """Processing-time clock. Lines are timestamped when written, and time advances even without input."""

    now_ms: Callable[[], int] = _system_ms

    def line_time(self) -> Column:
        return F.lit(self.now_ms()).cast("bigint")


@dataclass(frozen=True)
class ReplayClock:
    """Clock driven by each line's ``arrival_ms``, accelerated by ``speed``. Time advances only with input."""

    speed: int = 1

    def now_ms(self) -> None:
        return None

    def line_time(self) -> Column:
        return time_bucket_index(F.col("arrival_ms"), self.speed)


class TextFile(NamedTuple):
    """File metadata for lines ``first_seq`` to ``last_seq`` of a topic partition. Open until ``close_reason`` is set."""

    partition_no: int
    first_batch: int
    first_seq: int
    opened_ms: int
    last_seq: int = 0
    last_ms: int = 0
    line_count: int = 0
    file_bytes: int = 0
    close_reason: str | None = None


TEXT_FILE_SCHEMA = (
    "partition_no int, first_batch bigint, first_seq bigint, opened_ms bigint, last_seq bigint, last_ms bigint, "
    "line_count bigint, file_bytes bigint, close_reason string"
)


@dataclass(frozen=True)
class RollLimits:
    max_bytes: int = MAX_FILE_BYTES
    idle_ms: int = 10 * SECOND_MS
    age_ms: int = MINUTE_MS

    def close_reason(self, file: TextFile, now_ms: int) -> str | None:
        """Return the first roll condition the file meets at ``now_ms``, or None if it can stay open."""
        roll_conditions = {
            "size": file.file_bytes > self.max_bytes,
            "idle": now_ms - file.last_ms >= self.idle_ms,
            "age": now_ms - file.opened_ms >= self.age_ms,
            "hour": now_ms >= _next_hour(file.opened_ms),
        }
        return next(
            (reason for reason, is_met in roll_conditions.items() if is_met), None
        )

    def append(
        self,
        file: TextFile,
        batch_id: int,
        seqs: np.ndarray,
        times: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[TextFile]:
        """Append a batch's lines, in order, to an open file and yield the resulting files. The last remains open.

        Timestamps are clamped to be non-decreasing within a partition. File boundaries are found by binary search
        rather than by iterating over the lines.
        """
        times = np.maximum.accumulate(np.maximum(times, file.last_ms))
        byte_offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        idle_cutoffs = np.append(
            np.flatnonzero(np.diff(times) >= self.idle_ms) + 1, len(times)
        )
        start = 0
        while start < len(seqs):
            if file.line_count and (
                reason := self.close_reason(file, int(times[start]))
            ):
                yield file._replace(close_reason=reason)
                file = TextFile(
                    file.partition_no, batch_id, int(seqs[start]), int(times[start])
                )
            time_cutoff = times.searchsorted(
                min(file.opened_ms + self.age_ms, _next_hour(file.opened_ms))
            )
            size_cutoff = byte_offsets.searchsorted(
                byte_offsets[start] + self.max_bytes - file.file_bytes, "right"
            )
            end = int(
                max(
                    start + 1,
                    min(
                        time_cutoff,
                        size_cutoff,
                        idle_cutoffs[idle_cutoffs.searchsorted(start, "right")],
                    ),
                )
            )
            file = file._replace(
                last_seq=int(seqs[end - 1]),
                last_ms=int(times[end - 1]),
                line_count=file.line_count + end - start,
                file_bytes=file.file_bytes
                + int(byte_offsets[end] - byte_offsets[start]),
            )
            start = end
        yield file


def _next_hour(time_ms: int) -> int:
    return (time_ms // HOUR_MS + 1) * HOUR_MS


@dataclass(frozen=True)
class RollPolicy:
    limits: RollLimits = RollLimits()
    clock: WallClock | ReplayClock = WallClock()

    @property
    def needs_heartbeat(self) -> bool:
        """Whether files can roll without new input, which requires the job to also run empty batches."""
        return isinstance(self.clock, WallClock)
