"""Ingestion of JSON lines into the log schema, with a quarantine table for invalid lines."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import json_values, aliased_columns
from ludomart.functions.times import timestamp_literal
from ludomart.sources.payload import EVENT_COLUMNS, with_payload_fields
from ludomart.sources.scratch import materialize
from ludomart.sources.table import Warehouse

LOADED = "loaded_events"
QUARANTINE = "quarantined_lines"

_TIME_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TIME_TEXT = f"regexp_extract({json_values.string('document', 'event_time')}, r'{_TIME_FORMAT}', 0)"

# Line schema: maps each log column to the expression that extracts it.
_LINE_FIELDS = {
    "event_id": json_values.unquoted_long("document", "event_id"),
    "user_id": json_values.unquoted_long("document", "user_id"),
    "event_time": f"try_cast({_TIME_TEXT} AS TIMESTAMP_NTZ)",
    "event_name": json_values.string("document", "event_name"),
    "app_version": json_values.text("as_spelt", "app_version"),
    "parameters": json_values.extract_raw_json("line", "document", "parameters"),
}

_STATUS = """CASE
    WHEN NOT is_object THEN 'not_json'
    WHEN event_id IS NULL OR user_id IS NULL THEN 'bad_id'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN event_name IS NULL OR event_name = '' THEN 'bad_name'
    ELSE 'ok'
END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the log columns and add a ``status``: ``ok`` or the first validation error."""
    return (
        json_values.with_parsed_json(
            lines, document="line", as_spelt=json_values.quote_numbers("line")
        )
        .select(
            *lines.columns,
            *aliased_columns(is_object="document IS NOT NULL", **_LINE_FIELDS),
        )
        .select(*lines.columns, *_LINE_FIELDS, *aliased_columns(status=_STATUS))
    )


def good_events(parsed: DataFrame) -> DataFrame:
    """Return valid lines as log rows, keeping their lineage columns and setting ``received_at`` to the current time."""
    now = timestamp_literal(datetime.now(UTC).replace(tzinfo=None, microsecond=0))
    return (
        parsed.filter("status = 'ok'")
        .drop("line", "status")
        .select("*", *aliased_columns(received_at=now))
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines, each with its rejection ``reason``."""
    return (
        parsed.filter("status != 'ok'")
        .drop(*_LINE_FIELDS)
        .withColumnRenamed("status", "reason")
    )


def load_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append each of ``lines`` (``line_id``, ``file_name``, ``line``) to the events table or the quarantine table.

    Lines already in either table are skipped, so reloading a file is idempotent,
    and a load interrupted between the two writes is completed by the next run.
    """
    selectors = {LOADED: good_events, QUARANTINE: bad_lines}
    versions = {name: warehouse.table(name).version() for name in selectors}
    for name, version in versions.items():
        if version.number:
            lines = lines.join(
                warehouse.table(name).read(version.number),
                ["file_name", "line_id"],
                "left_anti",
            )
    line_if_invalid = F.expr("IF(status = 'ok', NULL, line)")
    parsed = materialize(
        parse_lines(lines).withColumn("line", line_if_invalid), "parsed-lines"
    )
    for name, select_rows in selectors.items():
        warehouse.table(name).append(select_rows(parsed), onto=versions[name])


def read_line_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the status of every loaded line, with the event columns and platform for ``ok`` lines."""
    events = with_payload_fields(warehouse.read(LOADED))
    valid_df = events.selectExpr(
        "line_id", "'ok' AS status", *EVENT_COLUMNS, "platform"
    )
    quarantined_df = warehouse.read(QUARANTINE).selectExpr(
        "line_id", "reason AS status"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)
