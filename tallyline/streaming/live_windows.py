"""Per-user sliding payment windows using Spark's built-in watermark and state store.

This is the cheapest way to compute window totals on a stream, but the watermark only advances between
micro-batches, so whether a payment is late depends on batch boundaries. Use ``payment_risk`` when results must be
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.event_time import (
    WATERMARK_DELAY_MS,
    RISK_WINDOWS,
    SlidingWindows,
    finalize_windows,
    aggregate_payments,
)
from tallyline.session import scoped_settings
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import stream_table
from tallyline.streaming.runtime import (
    Run,
    multiplex_streams,
    create_drain_run,
    select_stream,
)
from tallyline.workspace import resolve_output_folder

WINDOWS = "user_id string, window_start bigint, window_end bigint, pay_count bigint, amount_sum double"

# Event times beyond this limit risk overflowing a timestamp, so those payments are not assigned to a window.
_MAX_TIME_MS = 9 * 10**15


def _has_valid_event_time() -> Column:
    return F.col("event_time").between(-_MAX_TIME_MS, _MAX_TIME_MS).eqNullSafe(True)


def invalid_time_payments(inputs: Sequence[DataFrame]) -> DataFrame:
    """Return payments with a null or out-of-range event time as quarantine rows."""
    payments = reduce(DataFrame.unionByName, inputs).filter(~_has_valid_event_time())
    payload = F.to_json(F.struct("*")).alias("payload")
    return payments.select(
        F.lit("payments").alias("topic"),
        "seq",
        F.lit("undatable").alias("reason"),
        payload,
    )


def closed_windows(
    inputs: Sequence[DataFrame],
    windows: SlidingWindows = RISK_WINDOWS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Return an append-mode stream that emits each user's window once, when the watermark passes its end."""
    event_ts = F.timestamp_millis("event_time")
    valid_inputs = [df.filter(_has_valid_event_time()) for df in inputs]
    watermarked = [
        df.withColumn("at", event_ts).withWatermark("at", f"{delay_ms} milliseconds")
        for df in valid_inputs
    ]
    window = F.window(
        "at", f"{windows.size_ms} milliseconds", f"{windows.slide_ms} milliseconds"
    )
    totals = aggregate_payments(
        reduce(DataFrame.unionByName, watermarked), "user_id", window
    )
    return finalize_windows(
        totals.withColumn("window_start", F.unix_millis("window.start")), windows
    )


def start(
    spark: SparkSession, inputs: Sequence[DataFrame], output: str, run: Run
) -> StreamingQuery:
    """Append closed windows to a table, using the maximum watermark across inputs so an idle input causes no delay.

    Payments whose event time cannot be represented as a timestamp are treated as invalid messages.
    """
    run.claim(spark, output, run.quarantine_table.path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run.set_aside(select_stream(batch, "undatable"), batch_id)
        if not (closed := select_stream(batch, "closed")).isEmpty():
            AppendTable(output, WINDOWS).append(closed, batch_id)

    with scoped_settings(spark, {"spark.sql.streaming.multipleWatermarkPolicy": "max"}):
        return run.for_each_batch(
            multiplex_streams(
                closed=closed_windows(inputs), undatable=invalid_time_payments(inputs)
            ),
            write_batch,
        )


def closed_window_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored payments using Spark's built-in watermark, and return the closed windows."""
    output_dir = resolve_output_folder(spark, "live_windows", output)
    payments = stream_table(spark, data_dir, "pay_events")
    start(
        spark, [payments], f"{output_dir}/windows", create_drain_run(output_dir)
    ).awaitTermination()
    return AppendTable(f"{output_dir}/windows", WINDOWS).read(spark)
