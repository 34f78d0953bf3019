"""Schemas and readers for the input tables.

A data directory contains ``game_events.parquet`` (the event log), ``pending_events.parquet`` (a backlog
not yet appended to the log), ``event_lines.parquet`` (raw lines from dump files) and
``erasure_requests.parquet`` (accounts to delete).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ludomart.sources.payload import with_payload_fields
from ludomart.sources.table import Table, Warehouse

LOG_SCHEMA = (
    "event_id BIGINT, user_id BIGINT, event_time TIMESTAMP_NTZ, event_name STRING, "
    "app_version STRING, parameters STRING, received_at TIMESTAMP_NTZ"
)
LOG_COLUMNS = tuple(column.split()[0] for column in LOG_SCHEMA.split(","))
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
REQUESTS_SCHEMA = "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP_NTZ"


def log_path(data_dir: str) -> str:
    """Return the path of the event log in ``data_dir``."""
    return f"{data_dir}/game_events.parquet"


def open_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the log at ``path``, either plain Parquet or an appendable :class:`Table`."""
    table = Table(spark, path)
    return (
        table.read() if table.exists() else spark.read.schema(LOG_SCHEMA).parquet(path)
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log from ``data_dir``."""
    return open_log(spark, log_path(data_dir))


def get_or_create_log_table(
    warehouse: Warehouse, data_dir: str, partition_spec: Mapping[str, str] | None = None
) -> Table:
    """Return the warehouse's appendable log table, copying the log from ``data_dir`` on first use."""
    table = warehouse.table("game_events")
    if not table.exists():
        table.replace(read_log(warehouse.spark, data_dir), layout=partition_spec)
    return table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log with typed payload fields. This is the ``events`` input to all reports."""
    return with_payload_fields(read_log(spark, data_dir))


def read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending events that have not been appended to the log yet."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir}/pending_events.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines from the dump files."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/event_lines.parquet")


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests to delete account data."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(
        f"{data_dir}/erasure_requests.parquet"
    )
