"""The command line: `python -m rotorlens <command>`, or the same through spark-submit."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rotorlens import schemas
from rotorlens.functions.rules import AlertRule, SeverityRule
from rotorlens.jobs.archive import Archive, store_window_statistics
from rotorlens.jobs.backfill import backfill
from rotorlens.jobs.delivery import deliver_unread
from rotorlens.jobs.publishing import SEND_ORDER, as_messages, publish
from rotorlens.jobs.quarantine import quarantine
from rotorlens.models.bearing_fault import BearingFaultModel, labelled_readings
from rotorlens.operators import feed_checks, power_grid
from rotorlens.operators.feeds import FEEDS, Feed, build_feeds
from rotorlens.operators.lateness import WATERMARK_DELAY_SECONDS
from rotorlens.operators.vibration import compute_historical_baselines
from rotorlens.plans.catalog import discover_queries
from rotorlens.session import create_session
from rotorlens.sources.folders import Folder
from rotorlens.sources.kafka import KafkaTopic
from rotorlens.sources.locations import open_sink, open_source
from rotorlens.sources.message_log import EARLIEST, START_POSITIONS
from rotorlens.sources.tables import Tables
from rotorlens.streaming import scoring, trackers, upserts, windows
from rotorlens.streaming.feeds import (
    run_feeds_on_table,
    start_copy,
    start_feeds,
    start_sql_feed,
)
from rotorlens.streaming.job import SPAN_SECONDS, Job, RunningJob, await_all
from rotorlens.streaming.late_drops import start_audited_statistics
from rotorlens.streaming.schedule import start_alert_screening
from rotorlens.streaming.signal_groups import PARTITION_KEY_COLUMNS, start_signal_groups
from rotorlens.streaming.tracking import start_tracking

# Live jobs other than the four feeds. Each gets its locations, the data set's tables and the `--model` folder.
STREAMS: dict[str, Callable[[Job, Tables, str], RunningJob]] = {
    "copy": lambda job, tables, model: start_copy(job),
    "dedupe": lambda job, tables, model: windows.start_deduplication(job),
    "event-windows": lambda job, tables, model: windows.start_event_time_statistics(
        job
    ),
    "sliding-windows": lambda job, tables, model: windows.start_event_time_statistics(
        job, power_grid.SLIDING_WINDOW_SECONDS, power_grid.WINDOW_SECONDS
    ),
    "revised-windows": lambda job, tables, model: upserts.start_revised_statistics(job),
    "network-power": lambda job, tables, model: windows.start_network_power(
        job, tables.fleet, tables.ranges
    ),
    "turbine-state": lambda job, tables, model: upserts.start_turbine_state(job),
    "status-changes": lambda job, tables, model: start_tracking(
        job, trackers.StatusChangeTracker()
    ),
    "silences": lambda job, tables, model: start_tracking(
        job, trackers.InactivityTracker(tables.fleet)
    ),
    "incidents": lambda job, tables, model: windows.start_alert_incidents(job),
    "dispatch": lambda job, tables, model: start_tracking(
        job, trackers.AlertDispatchTracker(tables.fleet, tables.current_maintenance)
    ),
    "screen-alerts": lambda job, tables, model: start_alert_screening(
        job, tables.path("maintenance_periods")
    ),
    "fault-warnings": lambda job, tables, model: start_tracking(
        job, trackers.FaultWarningTracker()
    ),
    "rolling-baseline": lambda job, tables, model: start_tracking(
        job, trackers.RollingBaselineTracker(tables.ranges)
    ),
    "long-run-baseline": lambda job, tables, model: scoring.start_baseline_check(
        job, model, tables.ranges
    ),
    "fault-scores": lambda job, tables, model: scoring.start_fault_scoring(
        job, model, tables.ranges
    ),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        return _list()
    return options.command(spark or create_session(), options) or 0


def _list() -> int:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all as Parquet."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the live feeds, each under its topic's name in the sink."""
    await_all(start_feeds(_job(spark, options), _select_feeds(options)).values())


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the archived readings into the source log, close it, and publish the feeds up to their last windows."""
    run_feeds_on_table(
        _job(spark, options),
        Tables(spark, options.data).readings,
        _select_feeds(options),
    )


def _split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split the raw log into a keyed log for each group of signals."""
    await_all(
        [start_signal_groups(_job(spark, options), options.key, options.partitions)]
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish event-time windows, record the readings that come too late, and say how many did."""
    account = start_audited_statistics(
        _job(spark, options), options.window, options.delay
    ).finish()
    account.groupBy().sum("counted", "dropped").show()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a feed of one's own, written as a Spark SQL query over the view live_readings."""
    await_all([start_sql_feed(_job(spark, options), options.statement, options.clock)])


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the other live jobs."""
    await_all(
        [
            STREAMS[options.name](
                _job(spark, options), Tables(spark, options.data), options.model
            )
        ]
    )


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a topic's acceptance check; the exit status is 1 if it fails."""
    checks: dict[str, Callable[[DataFrame], feed_checks.Acceptance]] = {
        schemas.SIGNALS_TOPIC: feed_checks.verify_signal_topic,
        schemas.CONDITION_TOPIC: feed_checks.verify_condition_feed,
        schemas.POWER_TOPIC: feed_checks.verify_power_feed,
        schemas.ALERTS_TOPIC: lambda messages: feed_checks.verify_alert_feed(
            messages, Tables(spark, options.data).fleet
        ),
    }
    opener = open_source if options.topic == schemas.SIGNALS_TOPIC else open_sink
    opened = opener(spark, options.location, dict(options.option))
    acceptance = checks[options.topic](opened.messages())
    acceptance.checks.show()
    return 0 if acceptance.passed else 1


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the archived readings as keyed messages, to a log folder or a Kafka topic."""
    readings = Tables(spark, options.data).readings
    target = open_source(spark, options.output, dict(options.option))
    if isinstance(target, KafkaTopic):
        target.send(as_messages(readings.distinct()), *SEND_ORDER)
    else:
        publish(readings, options.output, options.partitions)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the four feeds of the archived readings as tables by day."""
    backfill(Tables(spark, options.data).readings, options.output, options.day)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the message log into the archive table, which is first made from the archived readings if missing."""
    tables = Tables(spark, options.data)
    Archive(spark, options.output).create(tables.readings).merge(tables.messages)


def _condense(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store ten-minute statistics per turbine as a table by day."""
    store_window_statistics(
        Tables(spark, options.data).plausible_readings, options.output
    )


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the valid and the invalid readings apart."""
    tables = Tables(spark, options.data)
    quarantine(tables.readings, tables.fleet, tables.ranges, options.output)


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deliver each reader group's unread messages and save its new positions."""
    tables = Tables(spark, options.data)
    deliver_unread(tables.messages, tables.commits, options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn from the archive what the live job of the same name takes as its --model."""
    tables = Tables(spark, options.data)
    folder = Folder(spark, options.output)
    if options.name == "fault-scores":
        BearingFaultModel.fit(
            labelled_readings(tables.plausible_readings, tables.reviews)
        ).save(folder)
    else:
        compute_historical_baselines(tables.plausible_readings).write.parquet(
            folder.path
        )


def _job(spark: SparkSession, options: argparse.Namespace) -> Job:
    pace = (
        "start",
        "every",
        "real_clock",
        "state_partitions",
        "end_of_input",
        "span_seconds",
    )
    settings = {name: getattr(options, name) for name in pace}
    return Job(
        spark,
        options.source,
        options.sink,
        options.progress,
        options=dict(options.option),
        **settings,
    )


def _select_feeds(options: argparse.Namespace) -> list[Feed]:
    severity = SeverityRule(
        **{name: getattr(options, name) for name in asdict(SeverityRule())}
    )
    feeds = build_feeds(severity, options.rule, options.window, options.slide)
    return [feed for feed in feeds if not options.only or feed.topic in options.only]


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data",
        default=".",
        help="folder of the data set's tables (default: the current one)",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="where to write")
    connection = argparse.ArgumentParser(add_help=False)
    connection.add_argument(
        "--option",
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
        help="for the source and sink, e.g. kafka.security.protocol=SSL; keep logins in a file and pass it as @FILE",
    )
    window = argparse.ArgumentParser(add_help=False)
    window.add_argument(
        "--window", type=int, default=power_grid.WINDOW_SECONDS, metavar="SECONDS"
    )
    feeds = argparse.ArgumentParser(add_help=False, parents=[window])
    feeds.add_argument(
        "--slide",
        type=int,
        metavar="SECONDS",
        help="start a power-grid window this often",
    )
    feeds.add_argument(
        "--only", action="append", choices=[feed.topic for feed in FEEDS]
    )
    feeds.add_argument(
        "--rule",
        type=pkgutil.resolve_name,
        default=AlertRule(),
        metavar="MODULE:NAME",
        help="alert by a function of turbine id, vibration, temperature and status, or by an AlertRule",
    )
    for name, limit in asdict(SeverityRule()).items():
        feeds.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=limit,
            help=f"(default: {limit})",
        )
    live = argparse.ArgumentParser(add_help=False, parents=[connection])
    live.add_argument(
        "--source", required=True, help="message log folder, or kafka://host:port/topic"
    )
    live.add_argument(
        "--sink",
        required=True,
        help="output folder; for the feeds also kafka://host:port",
    )
    live.add_argument(
        "--progress", required=True, help="folder for saved positions and state"
    )
    live.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=EARLIEST,
        help="where a new reader begins",
    )
    live.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "10 seconds"; else catch up and end',
    )
    live.add_argument(
        "--real-clock",
        action="store_true",
        help="use the time of processing, not of arrival",
    )
    live.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: shuffle partitions)",
    )
    live.add_argument(
        "--end-of-input",
        action="store_true",
        help="no more messages will come: publish open windows",
    )
    live.add_argument(
        "--span-seconds",
        type=int,
        default=SPAN_SECONDS,
        help="arrival time between watermark moves",
    )

    parser = argparse.ArgumentParser(
        prog="rotorlens",
        description="Wind-turbine telemetry analytics on Spark.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    add(_list)
    query = add(_query, data)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="new folder for the result")
    add(_feeds, live, feeds)
    add(_run, live, feeds, data)
    add(_audit, live, window).add_argument(
        "--delay", type=int, default=WATERMARK_DELAY_SECONDS, metavar="SECONDS"
    )
    split = add(_split, live)
    split.add_argument("--key", choices=PARTITION_KEY_COLUMNS, default="turbine")
    split.add_argument("--partitions", type=int, default=3)
    sql = add(_sql, live)
    sql.add_argument("statement")
    sql.add_argument(
        "--clock",
        choices=["event_time", "arrived_at"],
        default="event_time",
        help="column of windows",
    )
    stream = add(_stream, live, data)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--model", default="model", help="folder written by the train command"
    )
    verify = add(_verify, data, connection)
    verify.add_argument("topic", choices=feed_checks.REQUIRED_KEYS)
    verify.add_argument(
        "location", help="the topic's folder, or kafka://host:port/topic"
    )
    add(_publish, data, output, connection).add_argument(
        "--partitions", type=int, default=3
    )
    add(_backfill, data, output).add_argument(
        "--day", type=date.fromisoformat, help="replace this UTC day only"
    )
    add(_train, data, output).add_argument(
        "name", choices=["fault-scores", "long-run-baseline"]
    )
    for command in (_merge, _condense, _quarantine, _deliver):
        add(command, data, output)
    return parser
