"""Writes running totals per user and per province to text files, one line per order.

Each batch computes a running sum over its own orders, seeded with the previous batch's closing totals.
Spark's state store reports only the totals *after* a batch, and subtracting the batch from them is not exact in
floating point. The totals are therefore kept in a separate table, with one small row per user and per province.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.money import from_cents, to_cents
from tallyline.functions.text import double_text, join_fields
from tallyline.operators.messages import ORDER_FORMAT, decode, get_valid_records
from tallyline.operators.orders import sales
from tallyline.operators.scan import with_running_aggregates, total
from tallyline.operators.skew import key_hash
from tallyline.sinks.keyed_table import KeyedTable
from tallyline.sinks.open_files import (
    POSITION_COLUMNS,
    OpenTextFiles,
    TextSink,
    create_text_sink,
)
from tallyline.sinks.roll_policy import RollPolicy
from tallyline.sinks.tables import AppendTable
from tallyline.sinks.text_files import RollingTextFiles
from tallyline.sources.topics import Topic, stored_topic
from tallyline.streaming.runtime import (
    Run,
    run_concurrently,
    create_drain_run,
    with_heartbeat,
)
from tallyline.workspace import Scratch, resolve_output_folder

USER_SINK = "user_order"
PROVINCE_SINK = "province_gmv"

_GROUP = ("sink", "group_key")
_TOTALS = "sink string, group_key string, order_num bigint, cents double"
_BEFORE_ALL = -(2**63)


def start(
    spark: SparkSession,
    source: Topic,
    user_output: str,
    province_output: str,
    run: Run,
    roll: RollPolicy | None = None,
    keep_journal: bool = False,
) -> StreamingQuery:
    """Write ``userId,orderNum,amount`` and ``province,amount`` after each valid order with a positive amount.

    With a ``roll`` policy, files stay open across batches. With ``keep_journal``, every line is also stored as a
    typed row for ``read_journal``.
    """
    writer = _LineWriter(
        *[
            create_text_sink(files, run.progress, roll)
            for files in _files(user_output, province_output)
        ],
        KeyedTable(
            f"{run.progress}/totals",
            f"key_hash bigint, {_TOTALS}",
            ["key_hash", *_GROUP],
            "key_hash",
        ),
        _journal_table(run) if keep_journal else None,
        source.arrival_order,
        run,
    )
    run.claim(
        spark,
        writer.user_files.path,
        writer.province_files.path,
        run.quarantine_table.path,
    )

    def decode_orders(messages: DataFrame) -> DataFrame:
        return decode(messages, ORDER_FORMAT).select(
            *POSITION_COLUMNS, "is_valid", "payload", "user_id", "province", "amount"
        )

    stream = source.stream(spark)
    if roll and roll.needs_heartbeat:
        stream = with_heartbeat(stream)
    return run.in_steps(
        stream,
        source.step_order(by_partition=roll is not None),
        writer.write_batch,
        decode_orders,
    )


def finish(
    spark: SparkSession, user_output: str, province_output: str, run: Run
) -> None:
    """Finalize any files that are still open. Call this once the input has ended."""
    for files in _files(user_output, province_output):
        OpenTextFiles(files, run.progress, RollPolicy()).finish(spark)


def read_journal(spark: SparkSession, run: Run) -> DataFrame:
    """Return every written line as a typed row, with the ``seq`` of its source message."""
    order_num = F.when(F.col("sink") == USER_SINK, F.col("order_num")).alias(
        "order_num"
    )
    amount = from_cents(F.col("cents")).alias("amount")
    return (
        _journal_table(run)
        .read(spark)
        .select("sink", "seq", "group_key", order_num, amount)
    )


def _files(user_output: str, province_output: str) -> list[RollingTextFiles]:
    return [
        RollingTextFiles(user_output, USER_SINK),
        RollingTextFiles(province_output, PROVINCE_SINK),
    ]


def _journal_table(run: Run) -> AppendTable:
    return AppendTable(
        f"{run.progress}/journal",
        f"partition_no int, seq bigint, arrival_ms bigint, {_TOTALS}",
    )


@dataclass(frozen=True)
class _LineWriter:
    user_files: TextSink
    province_files: TextSink
    totals: KeyedTable
    journal: AppendTable | None
    order: Sequence[str]
    run: Run

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        self.run.set_aside_invalid(batch_df, ORDER_FORMAT, batch_id)
        entries = _to_journal_entries(batch_df)
        with Scratch(spark) as scratch:
            opening_totals = self.totals.read(
                spark,
                before=batch_id,
                matching=entries.select(key_hash(_GROUP).alias("key_hash")),
            )
            totals = _compute_running_totals(
                entries,
                scratch.keep(opening_totals) if batch_id else opening_totals,
                self.order,
            )
            totals = (
                self.journal.append(totals, batch_id)
                if self.journal
                else scratch.keep(totals)
            )
            run_concurrently(
                spark,
                lambda: self.user_files.write(
                    _format_lines(totals, USER_SINK, "group_key", "order_num"), batch_id
                ),
                lambda: self.province_files.write(
                    _format_lines(totals, PROVINCE_SINK, "group_key"), batch_id
                ),
                lambda: self.totals.merge(_get_closing_totals(totals), batch_id),
            )


def _to_journal_entries(decoded_df: DataFrame) -> DataFrame:
    """Explode each sale into two entries: one for its user's total and one for its province's total."""
    sales_by_sink = sales(get_valid_records(decoded_df)).withColumn(
        "sink", F.explode(F.lit([USER_SINK, PROVINCE_SINK]))
    )
    return sales_by_sink.select(
        *POSITION_COLUMNS,
        "sink",
        F.when(F.col("sink") == USER_SINK, F.col("user_id"))
        .otherwise(F.col("province"))
        .alias("group_key"),
        F.lit(1).alias("order_num"),
        to_cents(F.col("amount")).alias("cents"),
    )


def _compute_running_totals(
    entries: DataFrame, opening_totals: DataFrame, order: Sequence[str]
) -> DataFrame:
    seed_rows = opening_totals.drop("key_hash").withColumns(
        {column: F.lit(_BEFORE_ALL) for column in order}
    )
    history = entries.unionByName(seed_rows, allowMissingColumns=True)
    totals = with_running_aggregates(
        history,
        _GROUP,
        order,
        order_num=total(F.col("order_num")),
        cents=total(F.col("cents")),
    )
    return totals.filter(F.col("seq") != _BEFORE_ALL)


def _get_closing_totals(totals: DataFrame) -> DataFrame:
    closing_totals = totals.groupBy(*_GROUP).agg(
        F.max("order_num").alias("order_num"),
        F.max_by("cents", "order_num").alias("cents"),
    )
    return closing_totals.withColumn("key_hash", key_hash(_GROUP))


def _format_lines(totals: DataFrame, sink: str, *columns: str) -> DataFrame:
    line = join_fields(*map(F.col, columns), double_text(from_cents(F.col("cents"))))
    return totals.filter(F.col("sink") == sink).select(
        *POSITION_COLUMNS, line.alias("line")
    )


def order_totals_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write running totals per user and per province for the stored order topic, and return one row per line."""
    output_dir = resolve_output_folder(spark, "order_totals", output)
    run = create_drain_run(output_dir)
    start(
        spark,
        stored_topic(data_dir, "order_messages"),
        output_dir,
        output_dir,
        run,
        keep_journal=True,
    ).awaitTermination()
    return read_journal(spark, run)
