"""Deduplication of events that were stored or sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns

DEDUP_COLUMNS = ("user_id", "event_time", "event_name", "app_version", "parameters")


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Deduplicate events by content, keeping the lowest ``event_id`` and earliest ``received_at``.

    ``copies`` counts the event's rows and ``sends`` counts its distinct IDs. Content is compared byte for
    byte rather than by hash, and map-side aggregation collapses any number of duplicates.
    """
    aggregates = aliased_columns(
        event_id="min(event_id)",
        received_at="min(received_at)",
        copies="count(*)",
        sends="count(DISTINCT event_id)",
    )
    return (
        log.groupBy(*DEDUP_COLUMNS)
        .agg(*aggregates)
        .select("event_id", *DEDUP_COLUMNS, "received_at", "copies", "sends")
    )
