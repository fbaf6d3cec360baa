"""Backlog processing in steps of bounded size, for jobs that require ordered input.

Source rate limits select files or topic partition ranges regardless of arrival order, so each micro-batch reads
all available data instead. An oversized batch is first staged by ranges of its ordering column, and each range
is then processed and committed as a separate step. A restarted job resumes from the interrupted step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.operators.ranges import find_range_index
from tallyline.operators.skew import array_literal
from tallyline.sinks.handover import BatchCheckpoint
from tallyline.sinks.tables import read_if_present


class BatchStep(NamedTuple):
    """A slice of a micro-batch, numbered consecutively across micro-batches. ``row_count`` is an estimate."""

    number: int
    rows: DataFrame
    row_count: int


class _SplitPlan(NamedTuple):
    first_step: int
    row_count: int
    cuts: list[int]


class BatchSplitter:
    """Splits micro-batches into steps of about ``max_rows`` by an integer column. Equal values share a step."""

    def __init__(self, path: str, order: str, max_rows: int):
        self._path = path
        self._order = order
        self._max_rows = max_rows
        self._plans = BatchCheckpoint(f"{path}/plans")
        self._finished = BatchCheckpoint(f"{path}/finished")

    def steps(self, batch: DataFrame, batch_id: int) -> Iterator[BatchStep]:
        """Yield the batch's uncommitted steps. Advancing commits the previous step; Spark commits the last one."""
        spark = batch.sparkSession
        first_step, row_count, bounds = self._plan(batch, batch_id)
        if not bounds:
            yield BatchStep(first_step, batch, row_count)
            return
        with_step = batch.withColumn(
            "step",
            first_step
            + find_range_index([[bound] for bound in bounds], batch[self._order]),
        )
        staging_dir = Folder(spark, f"{self._path}/staged/batch={batch_id}")
        created_dir = staging_dir.create_once(
            with_step.hint("rebalance", "step").write.partitionBy("step").parquet
        )
        last_step = first_step + len(bounds)
        for step in range(
            max(first_step, self._finished.last_batch(spark) + 1), last_step + 1
        ):
            step_df = read_if_present(
                spark, f"{staging_dir.path}/step={step}", batch.schema.toDDL()
            )
            yield BatchStep(step, step_df, row_count // (len(bounds) + 1))
            if step < last_step:
                self._finished.save(spark, step, note=None)
        if created_dir:
            created_dir.remove()

    def _plan(self, batch: DataFrame, batch_id: int) -> _SplitPlan:
        """Load or create the split plan. It is saved before any step runs, so replays match even if the limit changes."""
        spark = batch.sparkSession
        last_batch_id = self._plans.last_batch(spark)
        last_plan = (
            _SplitPlan(*self._plans.note_after(spark, last_batch_id))
            if last_batch_id >= 0
            else None
        )
        if last_batch_id == batch_id:
            return last_plan
        row_count = batch.count()
        plan = _SplitPlan(
            last_plan.first_step + len(last_plan.cuts) + 1 if last_plan else batch_id,
            row_count,
            cuts=[],
        )
        if (num_steps := math.ceil(row_count / self._max_rows)) > 1:
            probabilities = array_literal(
                [step / num_steps for step in range(1, num_steps)], "array<double>"
            )
            quantiles = batch.agg(
                F.approx_percentile(self._order, probabilities, 20 * num_steps)
            ).first()[0]
            plan = plan._replace(cuts=sorted(set(quantiles)))
        self._plans.save(spark, batch_id, plan)
        return plan
