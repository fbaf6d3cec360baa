"""Exports every order in the order topic as a ``province,amount,ts`` text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.messages import ORDER_FORMAT, decode, get_valid_records
from tallyline.operators.orders import format_export_lines
from tallyline.sinks.open_files import POSITION_COLUMNS, OpenTextFiles, create_text_sink
from tallyline.sinks.roll_policy import ReplayClock, RollLimits, RollPolicy
from tallyline.sinks.text_files import RollingTextFiles
from tallyline.sources.topics import Topic, stored_topic
from tallyline.streaming.runtime import Run, create_drain_run, with_heartbeat
from tallyline.workspace import resolve_output_folder


def export_files(output: str) -> RollingTextFiles:
    return RollingTextFiles(output, "gmv")


def start(
    spark: SparkSession,
    source: Topic,
    output: str,
    run: Run,
    roll: RollPolicy | None = None,
) -> StreamingQuery:
    """Write the topic's valid orders to text files under ``output``.

    With a ``roll`` policy, files stay open across batches until it rolls them. Otherwise they roll after every batch.
    """
    sink = create_text_sink(export_files(output), run.progress, roll)
    run.claim(spark, sink.path, run.quarantine_table.path)

    def decode_messages(messages: DataFrame) -> DataFrame:
        return decode(messages, ORDER_FORMAT).select(
            *POSITION_COLUMNS, "is_valid", "payload", "province", "amount", "ts"
        )

    def write_batch(batch: DataFrame, step: int) -> None:
        run.set_aside_invalid(batch, ORDER_FORMAT, step)
        sink.write(
            format_export_lines(get_valid_records(batch), *POSITION_COLUMNS), step
        )

    stream = source.stream(spark)
    if roll and roll.needs_heartbeat:
        stream = with_heartbeat(stream)
    return run.in_steps(
        stream, source.step_order(by_partition=True), write_batch, decode_messages
    )


def finish(spark: SparkSession, output: str, run: Run) -> DataFrame:
    """Finalize any files still open after the input has ended, and list all rolled files."""
    sink = OpenTextFiles(export_files(output), run.progress, RollPolicy())
    sink.finish(spark)
    return sink.finished.read(spark)


def order_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every valid order in the stored topic as a text line, and return the exported lines."""
    output_dir = resolve_output_folder(spark, "order_export", output)
    start(
        spark,
        stored_topic(data_dir, "order_messages"),
        output_dir,
        create_drain_run(output_dir),
    ).awaitTermination()
    return export_files(output_dir).read(spark)


def export_file_rolling(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    speed: int = 1000,
    max_bytes: int = RollLimits.max_bytes,
    idle_ms: int = RollLimits.idle_ms,
    age_ms: int = RollLimits.age_ms,
) -> DataFrame:
    """Export the stored topic to rolling files, simulating a replay at ``speed`` times real time, and list the files."""
    output_dir = resolve_output_folder(spark, "rolling_export", output)
    run = create_drain_run(output_dir)
    roll_policy = RollPolicy(RollLimits(max_bytes, idle_ms, age_ms), ReplayClock(speed))
    start(
        spark, stored_topic(data_dir, "order_messages"), output_dir, run, roll_policy
    ).awaitTermination()
    order_num = F.col("line_count").alias("order_num")
    return finish(spark, output_dir, run).select(
        "partition_no",
        "first_seq",
        "last_seq",
        "opened_ms",
        order_num,
        "file_bytes",
        "close_reason",
    )
