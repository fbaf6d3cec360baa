"""Upserts into plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.folders import Folder, ScratchDirectory
from tallyline.operators.joins import join_on_keys, semi_join_by_keys
from tallyline.operators.ranges import compute_covering_ranges, overlaps_ranges
from tallyline.sinks.tables import empty_table

RowFilter = Callable[[DataFrame], DataFrame]

# Lookups read entire pages plus the dictionaries and indexes of their row groups, so keep all of these small.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.dictionary.page.size": 2**15,
    "parquet.page.row.count.limit": 2048,
}


def sorted_writer(
    df: DataFrame, sort_cols: Sequence[str], across_files: bool
) -> DataFrameWriter:
    """Return a writer for sorted Parquet files, optimized for range lookups on the first sort column."""
    return (
        df.orderBy(*sort_cols) if across_files else df.sortWithinPartitions(*sort_cols)
    ).write.options(**_LOOKUP_PARQUET_OPTIONS)


class _DeltaPart(NamedTuple):
    """Identifies the directory holding the net changes for an inclusive range of versions."""

    first: int
    last: int


class KeyedTable:
    """A merge-on-read table with one row per key, updated through versioned merges.

    A merge writes only the changed rows as a new delta part, and reads resolve each key to its row in the latest
    part that contains it. Merging an already committed version is a no-op, and ``read(before=version)``
    gives a replayed batch the same snapshot as its first attempt.

    When the part count exceeds ``max_parts``, the newest parts are compacted into one. An older part is included
    only once they total at least half its size, so large tables are rarely rewritten. All files are sorted by the
    integer column ``cluster_by``, which makes the cost of a range lookup roughly independent of table size.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
        max_parts: int = 16,
    ):
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.cluster_by = cluster_by
        self.max_parts = max_parts
        self._own_folders: dict[_DeltaPart, ScratchDirectory] = {}

    def version(self, spark: SparkSession) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.last for part in self._parts(spark)), default=-1)

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        Two filters are pushed down to the scan: ``matching`` selects rows by a subset of the key columns, and
        ``where`` is a predicate that, once true for a key, must stay true in later versions. If ``matching``
        contains the ``cluster_by`` column, only the ranges covering its values are scanned.
        """
        parts = self._parts(spark, before)
        if not parts:
            return empty_table(spark, self.schema)
        where = F.lit(True) if where is None else where
        if matching is not None and self.cluster_by in matching.columns:
            where &= overlaps_ranges(
                compute_covering_ranges(matching, self.cluster_by), self.cluster_by
            )

        def scan_parts(selected_parts: Sequence[_DeltaPart]) -> DataFrame:
            df = self._load(spark, selected_parts).filter(where)
            return df if matching is None else semi_join_by_keys(df, matching)

        df = scan_parts(parts[:1])
        if parts[1:]:
            updates_df = self._newest_per_key(scan_parts(parts[1:]))
            df = join_on_keys(
                df, updates_df.select(*self.keys), self.keys, "anti"
            ).unionByName(updates_df)
        return df.filter(~F.col("_deleted")).select(*self.columns)

    def merge(
        self,
        df: DataFrame,
        version: int,
        delete: Column | None = None,
        on_rewrite: RowFilter | None = None,
    ) -> None:
        """Upsert rows, deleting the keys of those that match ``delete``. Keys must be unique within ``df``.

        If the merge triggers a full compaction, only the rows returned by ``on_rewrite`` are retained.
        """
        spark = df.sparkSession
        parts = self._parts(spark)
        if parts and version <= parts[-1].last:
            return
        parts.append(_DeltaPart(version, version))
        self._write(
            self._marked(df, version, delete), parts[-1], is_large=len(parts) == 1
        )
        if len(parts) > self.max_parts:
            self._remove_own_folders(still_read=parts)
            self._compact(spark, parts, on_rewrite)

    def merge_next(
        self,
        df: DataFrame,
        delete: Column | None = None,
        on_rewrite: RowFilter | None = None,
    ) -> None:
        """Merge as the next version. Use only for idempotent changes, since a retry applies them again."""
        self.merge(df, self.version(df.sparkSession) + 1, delete, on_rewrite)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``df``."""
        snapshot_part = _DeltaPart(0, version)
        self._write(self._marked(df, version), snapshot_part, is_large=True)
        self._remove_own_folders(
            still_read=[*self._parts(df.sparkSession, before=version), snapshot_part]
        )

    def _compact(
        self,
        spark: SparkSession,
        parts: Sequence[_DeltaPart],
        on_rewrite: RowFilter | None,
    ) -> None:
        sizes = [Folder(spark, self._path_of(part)).size() for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = self._newest_per_key(self._load(spark, parts[start:]))
        if start == 0:
            # Tombstones can only be dropped in a full compaction, when no older rows remain for them to mask.
            compacted_df = compacted_df.filter(~F.col("_deleted"))
            compacted_df = on_rewrite(compacted_df) if on_rewrite else compacted_df
        self._write(
            compacted_df, _DeltaPart(parts[start].first, parts[-1].last), is_large=True
        )

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), "_version").alias("row"))
            .select("row.*")
        )

    def _marked(
        self, df: DataFrame, version: int, delete: Column | None = None
    ) -> DataFrame:
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        return df.select(
            *self.columns,
            is_deleted.alias("_deleted"),
            F.lit(version).cast("bigint").alias("_version"),
        )

    def _load(self, spark: SparkSession, parts: Sequence[_DeltaPart]) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, _deleted boolean, _version bigint")
        return reader.parquet(*map(self._path_of, parts))

    def _write(self, df: DataFrame, part: _DeltaPart, is_large: bool) -> None:
        """Write a part. Only large parts are sorted globally; a single batch's changes do not justify the shuffle."""
        writer = (
            sorted_writer(df, [self.cluster_by, *self.keys], is_large)
            if self.cluster_by
            else df.write
        )
        if created_dir := Folder(df.sparkSession, self._path_of(part)).create_once(
            writer.parquet
        ):
            self._own_folders[part] = created_dir

    def _remove_own_folders(self, still_read: Sequence[_DeltaPart]) -> None:
        """Delete parts written by this run that an earlier compaction has superseded."""
        for part in self._own_folders.keys() - still_read:
            self._own_folders.pop(part).remove()

    def _path_of(self, part: _DeltaPart) -> str:
        return f"{self.path}/versions={part.first}-{part.last}"

    def _parts(
        self, spark: SparkSession, before: int | None = None
    ) -> list[_DeltaPart]:
        """Return the minimal set of parts covering all versions (below ``before``, if given), oldest first."""
        stored_parts = [
            _DeltaPart(*map(int, label.split("-")))
            for label in Folder(spark, self.path).labels("versions")
        ]
        selected_parts: list[_DeltaPart] = []
        for part in sorted(stored_parts, key=lambda part: (-part.last, part.first)):
            if before is None or part.last < before:
                selected_parts.insert(0, part)
                before = part.first
        return selected_parts
