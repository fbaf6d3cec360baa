"""Per-order state, merged from the change events of the live and archive tables.

In sequential terms, a change is skipped if it is a delete from the live table (the order only moved to
the archive) or if its ``update_time`` precedes the stored one. Otherwise its non-null fields overwrite
the stored fields. This needs no loop: a stale change never advances the stored time, so that time
is a running maximum, and the other fields are a forward fill over the accepted changes.

The result has one *step* (state transition) per change: the change's own columns, ``skipped`` (null,
``hot_delete`` or ``stale``), and each stored field before and after the change as ``old_*`` and ``new_*``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import DAY_MS
from tallyline.operators.changelog import (
    CHANGE_ORDER,
    is_from_live_table,
    scan_order_histories,
)
from tallyline.operators.scan import (
    BUCKET,
    Frame,
    RunningAggregate,
    OrderedScan,
    highest,
    nearest,
    row_number,
    total,
)
from tallyline.schemas import ORDER_FIELDS
from tallyline.workspace import Scratch

# How long the live ledger retains an order's state after its last accepted change.
STATE_TTL_MS = 7 * DAY_MS


def is_hot_delete() -> Column:
    return is_from_live_table() & F.col("op_type").eqNullSafe("DELETE")


def is_accepted() -> Column:
    return F.col("skipped").isNull()


def new_fields() -> list[Column]:
    """Return the ``new_*`` columns of a step, aliased without the prefix."""
    return [F.col(f"new_{field}").alias(field) for field in ORDER_FIELDS]


def compute_state_steps(changes: DataFrame) -> DataFrame:
    """Compute the state transition for each change, without state expiry."""
    return scan_order_histories(changes, merge_changes)


def build_state_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one numbered version per accepted change, valid until the next one arrives."""

    def add_version_columns(df: DataFrame, scan: OrderedScan) -> DataFrame:
        accepted = merge_changes(df, scan).filter(is_accepted())
        return scan.last_step(
            accepted,
            version_no=row_number(),
            valid_to_ms=nearest(F.col("arrival_ms"), Frame.AFTER),
        )

    return scan_order_histories(changes, add_version_columns).select(
        "id",
        "version_no",
        "src",
        *new_fields(),
        F.col("arrival_ms").alias("valid_from_ms"),
        "valid_to_ms",
    )


def last_accepted(*columns: Column) -> Column:
    """Aggregate an order's steps into a struct of ``columns`` as of its last accepted change."""
    return F.max_by(F.struct(*columns), F.when(is_accepted(), F.struct(*CHANGE_ORDER)))


def get_current_states(steps: DataFrame) -> DataFrame:
    """Return the latest state of every order that has an accepted change."""
    states = (
        steps.filter(is_accepted())
        .groupBy("id")
        .agg(last_accepted(*new_fields()).alias("state"))
    )
    return states.select("id", "state.*")


def merge_changes(
    changes: DataFrame,
    scan: OrderedScan,
    life: str | None = None,
    **extra: RunningAggregate,
) -> DataFrame:
    """Compute state transitions from deduplicated changes, keeping the partitioning for reuse by the same scan.

    ``life`` names a generation column that counts how often the order's state has expired so far. State from
    one generation is not visible in the next. ``extra`` aggregates may use ``skipped`` and need no additional pass.
    """

    def tag_with_generation(value: Column) -> Column:
        return (
            F.when(value.isNotNull(), F.struct(life, value.alias("value")))
            if life
            else value
        )

    def get_unexpired_value(column: str) -> Column:
        return (
            F.when(F.col(column)[life] == F.col(life), F.col(column)["value"])
            if life
            else F.col(column)
        )

    update_time = F.col("update_time")
    with_old_time = scan.step(
        changes,
        old_update_time=highest(
            tag_with_generation(F.when(~is_hot_delete(), update_time)), Frame.BEFORE
        ),
    )
    with_skip_reason = with_old_time.withColumn(
        "skipped",
        F.when(is_hot_delete(), "hot_delete").when(
            update_time < get_unexpired_value("old_update_time"), "stale"
        ),
    )
    accepted_values = {
        field: F.when(is_accepted(), F.col(field)) for field in ORDER_FIELDS
    }
    forward_fills = {
        f"old_{field}": nearest(tag_with_generation(value), Frame.BEFORE)
        for field, value in accepted_values.items()
    }
    del forward_fills["old_update_time"]
    filled = scan.step(with_skip_reason, **forward_fills, **extra)
    old_columns = {
        f"old_{field}": get_unexpired_value(f"old_{field}") for field in ORDER_FIELDS
    }
    old_columns["old_amount"] = F.coalesce(old_columns["old_amount"], F.lit(0))
    new_columns = {
        f"new_{field}": F.coalesce(accepted_values[field], old_columns[f"old_{field}"])
        for field in ORDER_FIELDS
    }
    return filled.withColumns(old_columns | new_columns)


def compute_expiring_state_steps(
    changes: DataFrame, scratch: Scratch, ttl_ms: int = STATE_TTL_MS
) -> DataFrame:
    """Compute state transitions, expiring an order's state ``ttl_ms`` after its last accepted change arrived."""
    return scan_order_histories(
        changes, lambda df, scan: merge_expiring_changes(df, scan, scratch, ttl_ms)
    )


def merge_expiring_changes(
    changes: DataFrame, scan: OrderedScan, scratch: Scratch, ttl_ms: int
) -> DataFrame:
    """Like ``merge_changes``, with TTL-based state expiry.

    Each step also records whether the state had ``expired`` when the change arrived, the ``idle_ms`` since
    the last accepted change, and the ``idle_status`` stored during that time.

    Expiry depends on which changes were accepted, and acceptance depends on where the state expired, so this
    iterates to a fixed point. Expiries are first predicted from the gaps between arrivals, then validated
    against the resulting steps. The few mispredicted orders are recomputed with the corrected prediction.
    Everything up to an order's first misprediction is exact and each pass fixes that misprediction, so the
    iteration converges to the sequential result without any task looping over an order's full history.
    """
    pending = scan.step(
        changes,
        _previous_ms=nearest(
            F.when(~is_hot_delete(), F.col("arrival_ms")), Frame.BEFORE
        ),
    )
    pending = pending.withColumn(
        "_guess", _is_expired(F.col("_previous_ms"), ttl_ms)
    ).drop("_previous_ms")
    converged_dfs = []
    while True:
        steps = scratch.keep(_compute_speculative_steps(pending, scan, ttl_ms))
        mispredictions = steps.filter(F.col("expired") != F.col("_guess"))
        if mispredictions.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs, steps).drop("_guess")
        mispredicted_orders = scratch.keep(
            mispredictions.select("id", F.lit(True).alias("_redo")).distinct()
        )
        flagged_steps = scan.hot.join(
            steps, mispredicted_orders, spread_by=["seq"], how="left"
        )
        converged_dfs.append(
            flagged_steps.filter(F.col("_redo").isNull()).drop("_redo")
        )
        pending = (
            flagged_steps.filter("_redo")
            .withColumn("_guess", F.col("expired"))
            .select(*pending.drop(BUCKET).columns)
        )
        if scan.cuts:
            # Re-plan: a bucketed scan reads its input several times, and the remaining orders rarely need bucketing.
            pending = scratch.keep(pending)
            scan = OrderedScan.plan(pending, ["id"], CHANGE_ORDER, scratch)


def _is_expired(last_accepted_ms: Column, ttl_ms: int) -> Column:
    return ~is_hot_delete() & F.coalesce(
        F.col("arrival_ms") - last_accepted_ms >= ttl_ms, F.lit(False)
    )


def _compute_speculative_steps(
    changes: DataFrame, scan: OrderedScan, ttl_ms: int
) -> DataFrame:
    """Merge the changes assuming the predicted expiries are correct, then recompute expiry from the result."""
    accepted_change = F.when(is_accepted(), F.struct("_life", "arrival_ms", "status"))
    steps = merge_changes(
        scan.step(changes, _life=total(F.col("_guess").cast("int"))),
        scan,
        life="_life",
        _last=nearest(accepted_change, Frame.BEFORE),
        _last_status=nearest(
            F.when(F.col("status").isNotNull(), accepted_change), Frame.BEFORE
        ),
    )
    expiry_columns = {
        "expired": _is_expired(F.col("_last.arrival_ms"), ttl_ms),
        "idle_ms": F.col("arrival_ms") - F.col("_last.arrival_ms"),
        "idle_status": F.when(
            F.col("_last._life") == F.col("_last_status._life"),
            F.col("_last_status.status"),
        ),
    }
    return steps.withColumns(expiry_columns).drop(
        "_life", "_last", "_last_status", BUCKET
    )
