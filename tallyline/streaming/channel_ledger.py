"""Maintains revenue, success count and latency per channel from the live and archived order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import ledger
from tallyline.operators.order_state import STATE_TTL_MS
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.labelled import LabelledOutput, LabelledTables
from tallyline.sources.order_tables import OrderSources, load_order_sources
from tallyline.streaming.order_state import (
    SNAPSHOT_VERSION,
    STORED_SEQ,
    OrderStateStore,
    start_cdc_stream,
)
from tallyline.streaming.runtime import Run, run_concurrently, create_drain_run
from tallyline.workspace import Scratch, resolve_output_folder

_TOTALS = "channel string, " + ", ".join(
    f"{name} {data_type}" for name, (_, data_type) in ledger.TOTAL_COLUMNS.items()
)


class ChannelLedger:
    """Emits each change as ``event``, each journal entry as ``delta``, and the channel's running totals as ``agg``.

    An order's state expires ``ttl_ms`` after its last accepted change. The TTL is based on change arrival
    times, so a replay produces the same entries as the live run. Channel totals never expire.
    """

    def __init__(self, output: LabelledOutput, run: Run, ttl_ms: int = STATE_TTL_MS):
        self.output = output
        self.run = run
        self.orders = OrderStateStore(f"{run.progress}/orders", ttl_ms)
        self._totals = KeyedTable(
            f"{run.progress}/channel_totals", _TOTALS, ["channel"]
        )

    def start(self, spark: SparkSession, sources: OrderSources) -> StreamingQuery:
        self.run.claim(spark, *self.output.folders)
        return start_cdc_stream(sources, self._book, self.run)

    def totals(self, spark: SparkSession) -> DataFrame:
        return self._totals.read(spark).select("*", ledger.average_latency())

    def _book(self, changes: DataFrame, version: int) -> None:
        spark = changes.sparkSession
        is_new = F.col("seq") != STORED_SEQ
        with Scratch(spark) as scratch:
            transitions = self.orders.steps(changes, version, scratch)
            # For feed batches, the TTL expiry check has already materialized the transitions.
            transitions = ledger.with_deltas(
                scratch.keep(transitions)
                if version == SNAPSHOT_VERSION
                else transitions
            )
            entries = ledger.to_journal_entries(transitions.filter(is_new))
            journal = entries.unionByName(
                self._brought_forward(spark, version), allowMissingColumns=True
            )
            run_concurrently(
                spark,
                lambda: self.output.emit(
                    "event",
                    transitions.filter(is_new).select(*changes.columns),
                    version,
                ),
                lambda: self.output.emit("delta", entries, version),
                lambda: self.output.emit(
                    "agg",
                    ledger.compute_running_totals(journal).filter(is_new),
                    version,
                ),
                lambda: self._totals.merge(ledger.channel_totals(journal), version),
                lambda: self.orders.save(transitions, version),
            )

    def _brought_forward(self, spark: SparkSession, version: int) -> DataFrame:
        """Return the totals before ``version`` as one opening balance entry per channel."""
        return self._totals.read(spark, before=version).select(
            F.lit(STORED_SEQ).alias("seq"),
            F.lit(0).alias("id"),
            "channel",
            *[
                F.col(total_col).alias(delta_col)
                for total_col, (delta_col, _) in ledger.TOTAL_COLUMNS.items()
            ],
        )


def channel_ledger_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored snapshots and feeds into the ledger; return revenue, success count and latency per channel."""
    output_dir = resolve_output_folder(spark, "channel_ledger", output)
    job = ChannelLedger(
        LabelledTables(f"{output_dir}/ledger"), create_drain_run(output_dir)
    )
    job.start(
        spark, load_order_sources(spark, data_dir, streaming=True)
    ).awaitTermination()
    return job.totals(spark)
