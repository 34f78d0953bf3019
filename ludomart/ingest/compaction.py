"""Compaction of the small files created by log appends into larger files, partitioned by event month."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.functions.times import date_of, month_start
from ludomart.sources.table import Table

TARGET_FILE_BYTES = 256 << 20

BY_RECEIVED_DATE = {"received_date": date_of("received_at")}
BY_EVENT_MONTH = {"event_month": month_start()}


def compact_log(log: Table, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the log into files of about ``file_bytes``, partitioned by event month, leaving rows unchanged.

    Rows with a null ``event_time`` get their own partition, and each month is sorted by event ID.
    Files are replaced atomically, and only if there was no concurrent append, so compaction is
    always safe to retry. Superseded files are deleted if this job also wrote them;
    files from earlier jobs are left to the retention job.
    """
    version = log.version()
    sort_keys = F.expr(month_start()), "event_id"
    num_files = max(ceil(log.size() / file_bytes), 1)
    sorted_df = (
        log.read(version.number)
        .repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    log.replace(sorted_df, version, BY_EVENT_MONTH, **version.notes)
    log.drop_own_superseded()


def read_month(log: Table, month: date | None) -> DataFrame:
    """Read one month of a compacted log with partition pruning; ``None`` selects rows with a null ``event_time``."""
    return log.read(
        partitions=(
            f"event_month = '{month.replace(day=1)}'"
            if month
            else "event_month IS NULL"
        )
    )


def build_month_report(log: Table) -> DataFrame:
    """Report row, event, user and file counts, payload bytes and the ``received_at`` range for each event month."""
    metrics = aliased_columns(
        row_count="count(*)",
        events="count(DISTINCT event_id)",
        users="count(DISTINCT user_id)",
        payload_bytes="coalesce(sum(octet_length(parameters)), 0)",
        first_received="min(received_at)",
        last_received="max(received_at)",
        files="count(DISTINCT file)",
    )
    return (
        log.read()
        .withColumn("file", F.input_file_name())
        .groupBy(*aliased_columns(month_start=month_start()))
        .agg(*metrics)
    )
