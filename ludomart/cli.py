"""The command line: keep a warehouse of marts current, follow arriving files, or run a single job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ludomart.ingest.backlog import append_backlog
from ludomart.ingest.compaction import TARGET_FILE_BYTES, compact_log
from ludomart.plans.backfill import backfill_hourly_monitor
from ludomart.plans.erasure import erase_accounts
from ludomart.plans.incremental import apply_backlog
from ludomart.plans.invariants import check_marts
from ludomart.plans.publish import publish, refresh_database
from ludomart.plans.refresh import refresh_marts, resume_refresh
from ludomart.plans.reports import mart_totals
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.session import build_session
from ludomart.sources.database import Database, Dialect
from ludomart.sources.event_log import open_log
from ludomart.sources.payload import with_payload_fields
from ludomart.sources.table import Table, Warehouse
from ludomart.streaming import activity, lines, payments, players, sessions
from ludomart.streaming.inbox import read_event_stream, read_line_stream
from ludomart.streaming.sink import Sink

logger = logging.getLogger(__name__)

JOB_PACKAGES = (
    "marts",
    "plans",
    "ingest",
    "quality",
    "analytics",
    "sketches",
    "models",
)

LIVE_TABLES = {
    activity.HOURLY_TABLE: activity.follow_hourly_monitor,
    activity.DAILY_TABLE: activity.follow_daily_active,
    players.LIVE_USERS_TABLE: players.follow_user_data,
    players.PROGRESS_TABLE: players.follow_player_progress,
    sessions.SESSIONS_TABLE: sessions.follow_sessions,
    payments.OUTCOMES_TABLE: payments.follow_payment_outcomes,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job over a data folder, by name."""
    modules = [import_module(f"ludomart.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        return _list()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludomart").setLevel(logging.INFO)
    return (
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
        or 0
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all marts from the log."""
    warehouse = refresh_marts(
        spark, options.log, options.warehouse, _build_scope(options), options.namespace
    )
    mart_totals(warehouse.read).orderBy("mart").show(truncate=False)


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Complete a refresh that stopped."""
    resume_refresh(Warehouse(spark, options.warehouse))


def _update(spark: SparkSession, options: Namespace) -> None:
    """Append a backlog to the stored log and apply it to all marts, recomputing only its users."""
    backlog = open_log(spark, options.backlog)
    if options.log:
        append_backlog(backlog, Table(spark, options.log))
    else:
        logger.warning(
            "no --log to append to: the next refresh drops these events unless the log has them by then"
        )
    apply_backlog(backlog, Warehouse(spark, options.warehouse))


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase accounts from the stored log and all marts, and print the older folders that must be dropped too."""
    requests = spark.read.parquet(options.requests)
    log = Table(spark, options.log)
    for folder in erase_accounts(requests, log, Warehouse(spark, options.warehouse)):
        print(folder)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the stored log in files of a target size by event month, and print the folders that it replaced."""
    log = Table(spark, options.log)
    compact_log(log, options.file_bytes)
    for folder in log.superseded_folders():
        print(folder)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a range of dates of the hourly mart."""
    events = with_payload_fields(open_log(spark, options.log))
    backfill_hourly_monitor(
        events,
        Warehouse(spark, options.warehouse),
        *options.dates,
        _build_scope(options),
    )


def _check(spark: SparkSession, options: Namespace) -> int:
    """Check the marts against each other and the log; the status is 1 if a check fails."""
    verdict = check_marts(
        open_log(spark, options.log),
        Warehouse(spark, options.warehouse),
        _build_scope(options),
    )
    verdict.report.show(truncate=False)
    return 1 if verdict.failed else 0


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Replace the marts in a database, optionally after a refresh from its log table."""
    connection = json.loads(options.connection.read_text(encoding="utf-8"))
    database = Database(
        spark, **(connection | {"dialect": Dialect(**connection.get("dialect", {}))})
    )
    warehouse = Warehouse(spark, options.warehouse)
    if options.log_table:
        refresh_database(database, options.log_table, warehouse, _build_scope(options))
    else:
        publish(warehouse, database)


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table current from the files that arrive in a folder."""
    sink = Sink(Warehouse(spark, options.warehouse), options.every)
    if options.table == lines.LOADED_EVENTS_TABLE:
        query = lines.start_line_ingestion(read_line_stream(spark, options.inbox), sink)
    else:
        query = LIVE_TABLES[options.table](
            read_event_stream(spark, options.inbox), sink, _build_scope(options)
        )
    query.awaitTermination()


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run one job over a data folder."""
    job = jobs()[options.job]
    offered = {"scope": _build_scope(options), "out_dir": options.warehouse}
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(job).parameters
    }
    _write_or_show(job(spark, options.data, **taken), options)


def _read(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current rows of a stored table."""
    _write_or_show(Warehouse(spark, options.warehouse).read(options.table), options)


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that no current table uses, for a retention job to drop."""
    for table in Warehouse(spark, options.warehouse).tables():
        for folder in table.superseded_folders():
            print(folder)


def _list() -> int:
    """List the jobs that can be run."""
    for name, job in jobs().items():
        print(f"{name:32}{_get_doc_summary(job)}")
    return 0


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=40)


def _build_scope(options: Namespace) -> Scope:
    return Scope(
        options.start, options.end, options.lowest_version, options.excluded_version
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    log, warehouse, scope, output = (ArgumentParser(add_help=False) for _ in range(4))
    log.add_argument(
        "--log",
        required=True,
        help="the event log: a stored table, or plain Parquet if it is only read",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    scope.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=DEFAULT_SCOPE.start,
        help="first time, in UTC",
    )
    scope.add_argument(
        "--end",
        type=datetime.fromisoformat,
        default=DEFAULT_SCOPE.end,
        help="last time, included",
    )
    scope.add_argument(
        "--lowest-version",
        default=DEFAULT_SCOPE.lowest_version,
        help="compared as text",
    )
    scope.add_argument("--excluded-version", default=DEFAULT_SCOPE.excluded_version)
    output.add_argument(
        "--output",
        help="a new folder for all rows as Parquet; without it, the first are shown",
    )

    parser = ArgumentParser(prog="ludomart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"), help=_get_doc_summary(command), parents=shared
        )
        added.set_defaults(command=command)
        return added

    add(_refresh, log, warehouse, scope).add_argument(
        "--namespace", help="where to name the marts in Spark's catalog"
    )
    add(_resume, warehouse)
    update = add(_update, warehouse)
    update.add_argument("--backlog", required=True, help="new log rows, as Parquet")
    update.add_argument("--log", help="the stored log to append them to")
    add(_erase, log, warehouse).add_argument(
        "--requests", required=True, help="Parquet with each user_id to erase"
    )
    add(_compact, log).add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    backfill = add(_backfill, log, warehouse, scope)
    backfill.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        required=True,
        metavar=("FIRST", "LAST"),
    )
    add(_check, log, warehouse, scope)
    database = add(_publish, warehouse, scope)
    database.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="a JSON file with the url and options",
    )
    database.add_argument(
        "--log-table", help="the database's table to refresh from first"
    )
    follow = add(_follow, warehouse, scope)
    follow.add_argument("table", choices=[*LIVE_TABLES, lines.LOADED_EVENTS_TABLE])
    follow.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    follow.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, catch up once and end",
    )
    run = add(_run, scope, output)
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument(
        "--data",
        required=True,
        help="the folder of game_events.parquet and the other inputs",
    )
    run.add_argument(
        "--warehouse", help="the folder for the tables that the job stores"
    )
    add(_read, warehouse, output).add_argument("table")
    add(_superseded, warehouse)
    add(_list)
    return parser
