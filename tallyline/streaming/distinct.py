"""Deduplication for streams with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.workers import distribute_library


def first_rows(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. State stores only the distinct keys.

    Streaming ``dropDuplicates`` shuffles every row, and a pre-aggregation would need its own state. Each task
    therefore deduplicates within its Arrow batches first, which reduces a hot key's rows by a factor of thousands.
    """
    distribute_library(stream.sparkSession)
    return stream.mapInArrow(
        partial(_deduplicate_batches, keys=list(keys)), stream.schema
    ).dropDuplicates(list(keys))


def distinct_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of the key columns once, in the micro-batch where it first appears."""
    return first_rows(stream.select(*keys), keys)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "_place", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("_place", "min")]
        )
        yield batch.take(first_indices["_place_min"].combine_chunks())
