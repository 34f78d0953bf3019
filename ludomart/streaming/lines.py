"""Streaming ingestion of dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.functions import aliased_columns
from ludomart.functions.times import date_of
from ludomart.ingest.lines import bad_lines, good_events, parse_lines
from ludomart.sources.table import Warehouse
from ludomart.streaming.sink import Sink, make_append_writer

LOADED_EVENTS_TABLE = "live_loaded_events"
QUARANTINE_TABLE = "live_quarantined_lines"


def start_line_ingestion(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Append valid lines to a log table and quarantine invalid lines with their rejection reason."""
    writers = {
        LOADED_EVENTS_TABLE: make_append_writer(good_events),
        QUARANTINE_TABLE: make_append_writer(bad_lines),
    }
    return sink.start(LOADED_EVENTS_TABLE, parse_lines(lines), writers)


def count_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Count the lines ingested so far: valid lines by date and event name, quarantined lines by reason."""
    valid_df = warehouse.read(LOADED_EVENTS_TABLE).select(
        *aliased_columns(status="'ok'", event_date=date_of()), "event_name"
    )
    quarantined_df = warehouse.read(QUARANTINE_TABLE).selectExpr("reason AS status")
    return (
        valid_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy(valid_df.columns)
        .agg(*aliased_columns(lines="count(*)"))
    )
