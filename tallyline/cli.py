"""Command-line interface to list jobs, run a job on stored tables, or run a streaming job."""

from __future__ import annotations

import ast
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.catalog import JOBS
from tallyline.plans.compaction import compact_export
from tallyline.schemas import COLD, HOT, ORDER_EVENTS, PAY_EVENTS, SCAN_CHUNKS
from tallyline.session import create_session
from tallyline.sinks.key_value import resolve_store
from tallyline.sinks.labelled import resolve_labelled_output
from tallyline.sinks.roll_policy import RollPolicy
from tallyline.sinks.tables import publish
from tallyline.sources.order_tables import (
    OrderSources,
    Snapshot,
    read_feed,
    read_snapshot,
    snapshot_from_chunks,
    stream_feed,
)
from tallyline.sources.tables import stream_parquet
from tallyline.sources.topics import Topic, resolve_topic
from tallyline.streaming import (
    changelog_sql,
    channel_latency,
    channel_ledger,
    hot_keys,
    hourly_gmv,
    live_windows,
    order_dedup,
    order_export,
    order_state,
    order_timeouts,
    order_totals,
    payment_matching,
    payment_risk,
    payment_sessions,
    shared_ip_alerts,
    status_board,
    table_replicas,
    topic_landing,
    user_order_count,
)
from tallyline.streaming.runtime import Run

_ARGUMENT_HELP = {
    "source": "kafka://host:port/topic, or a Parquet folder of messages",
    "orders": "Parquet folder of typed orders",
    "payments": "Parquet folder of typed payments",
    "hot-snapshot": "jdbc: URL or Parquet path of the live order table",
    "cold-snapshot": "jdbc: URL or Parquet path of the archived order table",
    "snapshot-ms": "when the snapshots were taken, in epoch milliseconds",
    "hot-feed": "kafka://host:port/topic of the live table's changes, or a Parquet folder of them",
    "cold-feed": "kafka://host:port/topic of the archive's changes, or a Parquet folder of them",
    "store": "redis://host:port (password in REDIS_PASSWORD), or a folder",
    "sql": "a statement on the streaming view merged_order_view",
    "output": "output folder",
    "user-output": "folder for the users' lines",
    "province-output": "folder for the provinces' lines",
}
_HOT_COLD_ARGUMENTS = "hot-snapshot cold-snapshot snapshot-ms hot-feed cold-feed"

# Jobs on typed rows whose results do not depend on row order, so their sources can safely be rate-limited.
_ORDER_INDEPENDENT_STREAMS = {
    changelog_sql,
    channel_latency,
    hourly_gmv,
    payment_matching,
    payment_sessions,
    shared_ip_alerts,
}


class _Launch:
    """Builds the sources and run configuration for a streaming job from its CLI arguments."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        drain = args.drain or args.input_ended
        limits = args.max_batch_rows, args.max_batch_bytes
        self.run = Run(
            args.progress,
            drain,
            args.interval,
            args.quarantine,
            args.stop_on_invalid,
            *limits,
        )
        self.roll = RollPolicy() if args.roll else None
        self._limits = (
            self.run.source_limits if args.module in _ORDER_INDEPENDENT_STREAMS else {}
        )

    def topic(self) -> Topic:
        return resolve_topic(self.args.source, self.args.kafka_options)

    def orders(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.args.orders, ORDER_EVENTS, **self._limits
        )

    def payments(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.args.payments, PAY_EVENTS, **self._limits
        )

    def feed(self, src: str) -> DataFrame:
        return stream_feed(
            self.spark,
            getattr(self.args, f"{src}_feed"),
            self.args.kafka_options,
            **self._limits,
        )

    def risk_monitor(self) -> payment_risk.RiskMonitor:
        return payment_risk.RiskMonitor(
            self.topic(), resolve_store(self.args.store), self.run
        )

    def totals_outputs(self) -> tuple[str, str]:
        return self.args.user_output, self.args.province_output

    def snapshot(self, src: str) -> Snapshot:
        snapshot_uri, feed_uri, position, chunks_path = (
            getattr(self.args, f"{src}_{name}")
            for name in ("snapshot", "feed", "position", "chunks")
        )
        snapshot_df = read_snapshot(
            self.spark, snapshot_uri, f"{src}_order", self.args.jdbc_options
        )
        if not chunks_path:
            return Snapshot(snapshot_df, position)
        chunks_df = self.spark.read.schema(SCAN_CHUNKS).parquet(chunks_path)
        feed_df = read_feed(self.spark, feed_uri, self.args.kafka_options)
        return snapshot_from_chunks(
            snapshot_df, chunks_df, feed_df, f"{self.run.progress}/{src}_snapshot"
        )

    def order_tables(self) -> OrderSources:
        tables = {src: (self.snapshot(src), self.feed(src)) for src in (HOT, COLD)}
        return OrderSources.of(tables, int(self.args.snapshot_ms))


# Maps each streaming job module to its required CLI arguments and a function that starts the query.
_STREAMS: dict[object, tuple[str, Callable[[_Launch], StreamingQuery]]] = {
    order_export: (
        "source output",
        lambda ctx: order_export.start(
            ctx.spark, ctx.topic(), ctx.args.output, ctx.run, ctx.roll
        ),
    ),
    order_totals: (
        "source user-output province-output",
        lambda ctx: order_totals.start(
            ctx.spark, ctx.topic(), *ctx.totals_outputs(), ctx.run, ctx.roll
        ),
    ),
    user_order_count: (
        "source store",
        lambda ctx: user_order_count.start(
            ctx.spark, ctx.topic(), resolve_store(ctx.args.store), ctx.run
        ),
    ),
    payment_risk: ("source store", lambda ctx: ctx.risk_monitor().start(ctx.spark)),
    channel_ledger: (
        f"{_HOT_COLD_ARGUMENTS} output",
        lambda ctx: channel_ledger.ChannelLedger(
            resolve_labelled_output(ctx.args.output), ctx.run
        ).start(ctx.spark, ctx.order_tables()),
    ),
    order_state: (
        f"{_HOT_COLD_ARGUMENTS} output",
        lambda ctx: order_state.start(
            ctx.spark, ctx.order_tables(), ctx.args.output, ctx.run
        ),
    ),
    table_replicas: (
        f"{_HOT_COLD_ARGUMENTS} output",
        lambda ctx: table_replicas.start(
            ctx.spark, ctx.order_tables(), ctx.args.output, ctx.run
        ),
    ),
    status_board: (
        f"{_HOT_COLD_ARGUMENTS} output",
        lambda ctx: status_board.StatusBoard(ctx.args.output, ctx.run).start(
            ctx.spark, ctx.order_tables()
        ),
    ),
    changelog_sql: (
        f"sql {_HOT_COLD_ARGUMENTS} output",
        lambda ctx: changelog_sql.start(
            ctx.spark, ctx.args.sql, ctx.order_tables(), ctx.args.output, ctx.run
        ),
    ),
    topic_landing: (
        "source output",
        lambda ctx: topic_landing.start(
            ctx.spark, ctx.topic(), ctx.args.output, ctx.run
        ),
    ),
    hot_keys: (
        "source output",
        lambda ctx: hot_keys.start(ctx.spark, ctx.topic(), ctx.args.output, ctx.run),
    ),
    order_dedup: (
        "orders output",
        lambda ctx: order_dedup.start(
            ctx.spark, ctx.orders(), ctx.args.output, ctx.run
        ),
    ),
    hourly_gmv: (
        "orders output",
        lambda ctx: hourly_gmv.start(ctx.spark, ctx.orders(), ctx.args.output, ctx.run),
    ),
    shared_ip_alerts: (
        "payments output",
        lambda ctx: shared_ip_alerts.start(
            ctx.spark, ctx.payments(), ctx.args.output, ctx.run
        ),
    ),
    live_windows: (
        "payments output",
        lambda ctx: live_windows.start(
            ctx.spark, [ctx.payments()], ctx.args.output, ctx.run
        ),
    ),
    payment_sessions: (
        "payments output",
        lambda ctx: payment_sessions.PaymentSessions(ctx.args.output, ctx.run).start(
            ctx.spark, ctx.payments()
        ),
    ),
    payment_matching: (
        "orders payments output",
        lambda ctx: payment_matching.PaymentMatcher(ctx.args.output, ctx.run).start(
            ctx.spark, ctx.orders(), ctx.payments()
        ),
    ),
    order_timeouts: (
        "hot-feed output",
        lambda ctx: order_timeouts.TimeoutMonitor(ctx.args.output, ctx.run).start(
            ctx.spark, ctx.feed(HOT)
        ),
    ),
    channel_latency: (
        "hot-feed output",
        lambda ctx: channel_latency.start(
            ctx.spark, ctx.feed(HOT), ctx.args.output, ctx.run
        ),
    ),
}

# Help text and flush function for each job that still has buffered output at end of input.
_FINALIZERS: dict[object, tuple[str, Callable[[_Launch], object]]] = {
    order_export: (
        "finish the open files",
        lambda ctx: order_export.finish(ctx.spark, ctx.args.output, ctx.run),
    ),
    order_totals: (
        "finish the open files",
        lambda ctx: order_totals.finish(ctx.spark, *ctx.totals_outputs(), ctx.run),
    ),
    payment_risk: (
        "judge the open windows",
        lambda ctx: ctx.risk_monitor().finish(ctx.spark),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    args.command(args)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _list_jobs(_: Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name}: {_get_doc_summary(job)}")


def _run_job(args: Namespace) -> None:
    parameters = dict(args.set)
    if args.output:
        parameters["output"] = args.output
    job = JOBS[args.job]
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(parameters) - set(accepted)):
        raise SystemExit(
            f"{args.job} does not take {', '.join(unknown)}; it takes: {', '.join(accepted) or 'nothing'}"
        )
    result = job(_get_or_create_session(), args.data, **parameters)
    if args.save:
        publish(result, args.save)
    else:
        result.show(truncate=False)


def _run_stream(args: Namespace) -> None:
    ctx = _Launch(_get_or_create_session(), args)
    args.start(ctx).awaitTermination()
    if args.input_ended:
        args.finish(ctx)


def _compact(args: Namespace) -> None:
    compact_export(_get_or_create_session(), args.export, args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="list the jobs that run on stored tables"
    ).set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on stored tables")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="where a job that writes tables puts them")
    run_parser.add_argument(
        "--save",
        help="publish the job's result as a table there, instead of showing its first rows",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="job parameter",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="add the order export's new text files to a typed table"
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument(
        "--export", required=True, help="output folder of the order_export job"
    )
    compact_parser.add_argument("--output", required=True, help="folder of the table")

    stream_subparsers = subparsers.add_parser(
        "stream", help="run a streaming job"
    ).add_subparsers(required=True, metavar="JOB")
    for module, (required_args, start) in _STREAMS.items():
        job_parser = stream_subparsers.add_parser(
            module.__name__.rpartition(".")[2], help=_get_doc_summary(module)
        )
        job_parser.set_defaults(
            command=_run_stream,
            module=module,
            start=start,
            input_ended=False,
            roll=False,
        )
        for name in required_args.split():
            job_parser.add_argument(
                f"--{name}", required=True, help=_ARGUMENT_HELP[name]
            )
        _add_run_arguments(job_parser)
        if _HOT_COLD_ARGUMENTS in required_args:
            _add_position_arguments(job_parser)
        if module in (order_export, order_totals):
            job_parser.add_argument(
                "--roll",
                action="store_true",
                help="keep files open for up to a minute across batches",
            )
        if module in _FINALIZERS:
            help_text, finish = _FINALIZERS[module]
            job_parser.add_argument(
                "--input-ended",
                action="store_true",
                help=f"drain, then also {help_text}",
            )
            job_parser.set_defaults(finish=finish)
    return parser


def _add_position_arguments(parser: ArgumentParser) -> None:
    for src in (HOT, COLD):
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            f"--{src}-position",
            type=int,
            default=0,
            help="the last feed seq that the snapshot holds",
        )
        group.add_argument(
            f"--{src}-chunks",
            help="Parquet table of the chunks in which the snapshot was read",
        )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--progress",
        required=True,
        help="shared folder for positions and state; reuse it to resume",
    )
    parser.add_argument(
        "--drain", action="store_true", help="process what has arrived, then stop"
    )
    parser.add_argument(
        "--interval",
        default=Run.interval,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--max-batch-rows",
        type=int,
        default=Run.max_batch_rows,
        help="rows per piece of a backlog",
    )
    parser.add_argument(
        "--max-batch-bytes",
        type=int,
        default=Run.max_batch_bytes,
        help="the same for unordered files",
    )
    parser.add_argument(
        "--quarantine",
        help="table for invalid messages (default: inside the progress folder)",
    )
    parser.add_argument(
        "--stop-on-invalid",
        action="store_true",
        help="fail on an invalid message instead",
    )
    parser.add_argument(
        "--kafka-options",
        type=_options_file,
        metavar="FILE",
        help="name=value lines for Kafka",
    )
    parser.add_argument(
        "--jdbc-options",
        type=_options_file,
        metavar="FILE",
        help="name=value lines for JDBC",
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, evaluating the value as a Python literal and falling back to a string."""
    name, _, raw_value = assignment.partition("=")
    try:
        return name, ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        return name, raw_value


def _options_file(path: str) -> dict[str, str]:
    """Read connector options from a file, which keeps credentials out of process lists and shell history."""
    entries = [
        line.partition("=")
        for line in Path(path).read_text().splitlines()
        if line.strip() and line[0] != "#"
    ]
    return {name.strip(): value.strip() for name, _, value in entries}
