"""Ingestion jobs that read a data directory and write to the warehouse at ``out_dir`` (a new one by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.ingest.backlog import append_backlog, build_append_report
from ludomart.ingest.compaction import (
    BY_RECEIVED_DATE,
    TARGET_FILE_BYTES,
    compact_log,
    build_month_report,
)
from ludomart.ingest.lines import read_line_statuses, load_lines
from ludomart.ingest.repeats import deduplicate_events
from ludomart.sources.event_log import (
    read_backlog,
    read_lines,
    read_log,
    get_or_create_log_table,
)
from ludomart.sources.payload import parse_log
from ludomart.sources.table import Warehouse


def ingest_event_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid dump lines as events, quarantine invalid ones, and return the status of each line."""
    warehouse = Warehouse.at(spark, out_dir)
    load_lines(read_lines(spark, data_dir), warehouse)
    return read_line_statuses(warehouse)


def append_pending_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the backlog to the log table exactly once and return a reconciliation report by event date."""
    log = get_or_create_log_table(Warehouse.at(spark, out_dir), data_dir)
    backlog = read_backlog(spark, data_dir)
    version_before = log.version().number
    append_backlog(backlog, log)
    return build_append_report(backlog, log, version_before)


def compact_event_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the log table, initially partitioned by received date, into a few files per event month."""
    log = get_or_create_log_table(
        Warehouse.at(spark, out_dir), data_dir, BY_RECEIVED_DATE
    )
    compact_log(log, file_bytes)
    return build_month_report(log)


def typed_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the full log with its payloads parsed into typed columns."""
    return Warehouse.at(spark, out_dir).store(
        "typed_event_log", parse_log(read_log(spark, data_dir))
    )


def event_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the deduplicated log, including payloads, and return each event with its occurrence counts."""
    deduplicated = Warehouse.at(spark, out_dir).store(
        "cleaned_events", deduplicate_events(read_log(spark, data_dir))
    )
    return deduplicated.drop("parameters")
