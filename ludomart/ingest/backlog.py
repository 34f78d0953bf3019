"""Idempotent ingestion of backlogs that contain duplicates or events already in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import date_of
from ludomart.sources.table import Table


def find_existing_ids(backlog: DataFrame, log: DataFrame) -> DataFrame:
    """Return the backlog event IDs that already exist in the log.

    An anti join against the full log would shuffle all its IDs. IDs increase with arrival time,
    so filtering on the backlog's ID range prunes most row groups, and the semi join limits the result
    to the backlog's size. Backlogs can be arbitrarily large, so this uses a sort-merge join, not a broadcast.
    """
    backlog_ids = backlog.select("event_id")
    min_id, max_id = backlog_ids.selectExpr("min(event_id)", "max(event_id)").first()
    in_range = (
        "false" if min_id is None else f"event_id >= {min_id} AND event_id <= {max_id}"
    )
    return (
        log.select("event_id")
        .filter(in_range)
        .join(backlog_ids.hint("merge"), "event_id", "left_semi")
        .distinct()
    )


def get_new_rows(backlog: DataFrame, log: DataFrame) -> DataFrame:
    """Return the backlog rows whose event ID is not in the log, deduplicated by event ID."""
    return backlog.dropDuplicates(["event_id"]).join(
        find_existing_ids(backlog, log).hint("merge"), "event_id", "left_anti"
    )


def append_backlog(backlog: DataFrame, log: Table) -> None:
    """Append the new rows atomically. Idempotent, so retries and accidental reruns are safe."""
    version = log.version()
    log.append(get_new_rows(backlog, log.read(version.number)), onto=version)


def build_append_report(
    backlog: DataFrame, log: Table, version_before: int
) -> DataFrame:
    """Report log row counts before and after the append, and backlog rows by outcome, for each event date."""
    log_before = log.read(version_before)
    existing_ids = find_existing_ids(backlog, log_before).selectExpr(
        "event_id", "true AS known"
    )
    event_date = f"{date_of()} AS event_date"
    labeled_rows = (
        log_before.selectExpr(event_date, "'kept' AS kind")
        .union(log.appended_since(version_before).selectExpr(event_date, "'appended'"))
        .union(
            backlog.join(existing_ids, "event_id", "left").selectExpr(
                event_date, "IF(known, 'known', 'unknown')"
            )
        )
    )
    return labeled_rows.groupBy("event_date").agg(
        *aliased_columns(
            rows_before="count_if(kind = 'kept')",
            offered="count_if(kind IN ('known', 'unknown'))",
            already_stored="count_if(kind = 'known')",
            appended="count_if(kind = 'appended')",
            repeats="count_if(kind = 'unknown') - count_if(kind = 'appended')",
            rows_after="count_if(kind IN ('kept', 'appended'))",
        )
    )
