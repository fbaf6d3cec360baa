"""Maintains the current row for each order by upserting CDC changes from both order tables into a state table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.folders import Folder
from tallyline.functions.times import DAY_MS, floor_to
from tallyline.operators.changelog import (
    CHANGE_ORDER,
    SNAPSHOT_SEQ,
    is_from_live_table,
    with_src_rank,
)
from tallyline.operators.order_state import (
    last_accepted,
    merge_changes,
    merge_expiring_changes,
    new_fields,
)
from tallyline.operators.scan import Frame, OrderedScan, highest
from tallyline.schemas import HOT, ORDER_FIELDS, ORDER_TABLE
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sources.order_tables import OrderSources, load_order_sources
from tallyline.streaming.released import EvictedStateStore
from tallyline.streaming.runtime import Run, create_drain_run
from tallyline.workspace import Scratch, cached, resolve_output_folder

SNAPSHOT_VERSION = 0

# An order's stored row is replayed in each batch as a change with this seq, which sorts before all real changes.
STORED_SEQ = SNAPSHOT_SEQ - 1

# State schema: the order's fields, the source and arrival time of its last accepted change, and its high-water marks
# (the latest arrival time of any of its changes, and the last seq from each feed), which never decrease.
_STATE = f"{ORDER_TABLE}, last_src string, accepted_ms bigint, touched_ms bigint, hot_seq bigint, cold_seq bigint"
_MARKS = ("touched_ms", "hot_seq", "cold_seq")


class OrderStateStore:
    """Persistent state of all orders, updated per batch with the same operators that backfills use.

    With ``ttl_ms``, an order's state counts as expired for a change that arrives that long after the last accepted
    one. Once a day, measured by the changes' arrival times, orders idle for that long are evicted from the active
    ``table``. Eviction timing does not affect results, because a change with an early enough timestamp to need
    evicted state can still look it up.
    """

    def __init__(self, path: str, ttl_ms: int | None = None):
        self.table = KeyedTable(path, _STATE, ["id"], cluster_by="id")
        self.ttl_ms = ttl_ms
        self._released = EvictedStateStore(f"{path}/_released", _STATE)

    def current(self, spark: SparkSession) -> DataFrame:
        return (
            self.table.read(spark)
            .filter(F.col("last_src").isNotNull())
            .select("id", *ORDER_FIELDS, "last_src")
        )

    def steps(self, changes: DataFrame, version: int, scratch: Scratch) -> DataFrame:
        """Return the state transitions for a batch, preceded by one at ``STORED_SEQ`` for each existing order."""
        new_changes = with_src_rank(changes).withColumns(
            {
                "touched_ms": F.col("arrival_ms"),
                "hot_seq": F.when(is_from_live_table(), F.col("seq")),
                "cold_seq": F.when(~is_from_live_table(), F.col("seq")),
            }
        )
        scan = OrderedScan.plan(new_changes, ["id"], CHANGE_ORDER, scratch)
        stored_state = self._stored(changes, version)
        restored_changes = with_src_rank(
            _state_to_changes(scratch.keep(stored_state) if scan.cuts else stored_state)
        )
        history = _drop_redeliveries(
            scan.without_mass_copies(new_changes).unionByName(restored_changes), scan
        )
        if self.ttl_ms is None or version == SNAPSHOT_VERSION:
            return merge_changes(history, scan)
        return merge_expiring_changes(history, scan, scratch, self.ttl_ms)

    def save(self, transitions: DataFrame, version: int) -> None:
        state_agg = last_accepted(
            *new_fields(),
            F.col("src").alias("last_src"),
            F.col("arrival_ms").alias("accepted_ms"),
        )
        states = _aggregate_order_state(transitions, state_agg)
        if (
            self.ttl_ms is None
            or version == SNAPSHOT_VERSION
            or (cutoff_ms := self._due_horizon(transitions, version)) is None
        ):
            self.table.merge(states, version)
            return
        is_idle = F.col("touched_ms") < cutoff_ms
        idle_states = (
            self.table.read(transitions.sparkSession, before=version)
            .filter(is_idle)
            .join(states, "id", "anti")
        )
        with cached(idle_states.unionByName(states)) as updates:
            self._released.add(updates.filter(is_idle), version, cutoff_ms)
            self.table.merge(updates, version, delete=is_idle)

    def _due_horizon(self, transitions: DataFrame, version: int) -> int | None:
        """Return the eviction cutoff, if due. Uses the median arrival time so late or outlier rows cannot skew it."""
        median_df = transitions.filter(F.col("seq") != STORED_SEQ).agg(
            F.approx_percentile("arrival_ms", 0.5, 100).alias("now")
        )
        cutoff_ms = median_df.select(
            floor_to(F.try_subtract("now", F.lit(self.ttl_ms)), DAY_MS)
        ).first()[0]
        return self._released.due_horizon(transitions.sparkSession, version, cutoff_ms)

    def _stored(self, changes: DataFrame, version: int) -> DataFrame:
        """Load the active and evicted state of the orders in ``changes``.

        A delete from the live table stores only high-water marks, so it does not mask earlier state.
        """
        active_state = self.table.read(
            changes.sparkSession, before=version, matching=changes.select("id")
        )
        evicted_state = (
            None
            if self.ttl_ms is None
            else self._released.recall(changes, version, self.ttl_ms)
        )
        if evicted_state is None:
            return active_state
        state_version = F.when(F.col("last_src").isNotNull(), F.col("version"))
        latest_state = F.max_by(
            F.struct(*ORDER_FIELDS, "last_src", "accepted_ms"), state_version
        )
        return _aggregate_order_state(
            active_state.withColumn("version", F.lit(version)).unionByName(
                evicted_state
            ),
            latest_state,
        )


def _aggregate_order_state(df: DataFrame, state_agg: Column) -> DataFrame:
    """Return one state row per order, from ``state_agg`` and the maximum of each high-water mark."""
    high_water_marks = [F.max(col_name).alias(col_name) for col_name in _MARKS]
    return (
        df.groupBy("id")
        .agg(state_agg.alias("state"), *high_water_marks)
        .select("id", "state.*", *_MARKS)
    )


def _drop_redeliveries(history: DataFrame, scan: OrderedScan) -> DataFrame:
    """Drop changes whose seq is at or below the highest already seen for their order and feed, in any batch."""
    with_marks = scan.step(
        history,
        hot_mark=highest(F.col("hot_seq"), Frame.BEFORE),
        cold_mark=highest(F.col("cold_seq"), Frame.BEFORE),
    )
    is_redelivery = F.coalesce(
        F.col("hot_seq") <= F.col("hot_mark"),
        F.col("cold_seq") <= F.col("cold_mark"),
        F.lit(False),
    )
    return with_marks.filter(~is_redelivery).drop("hot_mark", "cold_mark")


def _state_to_changes(stored_state: DataFrame) -> DataFrame:
    """Convert state rows to the changes that recreate them. An order with only a live-table delete stays a DELETE."""
    has_state = F.col("last_src").isNotNull()
    return stored_state.select(
        F.coalesce("last_src", F.lit(HOT)).alias("src"),
        F.lit(STORED_SEQ).alias("seq"),
        F.col("accepted_ms").alias("arrival_ms"),
        F.when(has_state, "INSERT").otherwise("DELETE").alias("op_type"),
        "id",
        *ORDER_FIELDS,
        *_MARKS,
    )


def start_cdc_stream(
    sources: OrderSources, apply_changes: Callable[[DataFrame, int], None], run: Run
) -> StreamingQuery:
    """Apply both snapshots once as version 0, then apply each batch from the two change feeds as the next version."""
    snapshot_marker = Folder(
        sources.snapshots.sparkSession, f"{run.progress}/snapshots_loaded"
    )
    if not snapshot_marker.exists():
        with cached(sources.snapshot_changes()) as changes:
            apply_changes(changes, SNAPSHOT_VERSION)
        snapshot_marker.create()
    return run.in_steps(
        sources.feed_changes(),
        "seq",
        lambda batch_df, batch_id: apply_changes(batch_df, batch_id + 1),
    )


def start(
    spark: SparkSession, sources: OrderSources, output: str, run: Run
) -> StreamingQuery:
    """Start the query that upserts into the table at ``output``. Orders are never removed from it."""
    run.claim(spark, output)
    state_store = OrderStateStore(output)

    def upsert(changes: DataFrame, version: int) -> None:
        with Scratch(spark) as scratch:
            state_store.save(state_store.steps(changes, version, scratch), version)

    return start_cdc_stream(sources, upsert, run)


def order_state_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the stored snapshots and change feeds, and return the resulting table of current orders."""
    output_dir = resolve_output_folder(spark, "order_state", output)
    sources = load_order_sources(spark, data_dir, streaming=True)
    start(
        spark, sources, f"{output_dir}/orders", create_drain_run(output_dir)
    ).awaitTermination()
    return OrderStateStore(f"{output_dir}/orders").current(spark)
