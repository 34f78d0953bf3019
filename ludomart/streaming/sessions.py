"""Streaming sessionization of play events using the two-gap rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludomart.functions import aliased_columns
from ludomart.functions.times import MINUTE, period_number, add_seconds
from ludomart.marts.sessions import (
    SESSION_GAP_MINUTES,
    build_activity_spans,
    build_all_sessions,
    merge_spans,
)
from ludomart.operators.joins import broadcast_if_few
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize
from ludomart.sources.table import Table
from ludomart.streaming.sink import (
    Sink,
    make_append_writer,
    weekly_partition_spec,
    read_weeks,
)

SPANS_TABLE = "live_activity_spans"
ALL_SESSIONS_TABLE = "live_sessions_of_any_length"
SESSIONS_TABLE = "live_sessions"

_SESSION_KEY = ["user_id", "session_number"]


def follow_sessions(
    events: DataFrame, sink: Sink, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Start a query that maintains all sessions with a positive duration, including open ones.

    Unlike with ``session_window``, a late event can split a session and renumber all later ones.
    However, it cannot invalidate a session start that precedes it. Each batch is therefore stored as
    half-hour spans, and its users are re-sessionized from their last unaffected session start. Only
    the weekly partitions covering those spans are read, and earlier sessions are not rewritten.
    """

    def write_all_sessions(table: Table, new_spans: DataFrame, batch_id: int) -> None:
        existing_sessions = (
            table.read() if table.exists() else build_all_sessions(new_spans).limit(0)
        )
        affected_keys, sessions = _recompute_affected_sessions(
            existing_sessions, sink.warehouse.table(SPANS_TABLE), new_spans
        )
        table.replace_keys(affected_keys, sessions, batch=batch_id)

    def write_nonzero_sessions(table: Table, _: DataFrame, batch_id: int) -> None:
        source = sink.warehouse.table(ALL_SESSIONS_TABLE)
        changes = source.last_merge() or source.read()
        table.replace_keys(
            changes.select(_SESSION_KEY),
            changes.filter("session_duration_seconds > 0"),
            batch=batch_id,
        )

    scoped_events = scope.apply(events).select("user_id", "event_time", "app_version")
    writers = {
        SPANS_TABLE: make_append_writer(layout=weekly_partition_spec("first_time")),
        ALL_SESSIONS_TABLE: write_all_sessions,
        SESSIONS_TABLE: write_nonzero_sessions,
    }
    return sink.start(
        SESSIONS_TABLE,
        scoped_events,
        writers,
        prepare=lambda batch: build_activity_spans(batch, scope),
    )


def _recompute_affected_sessions(
    existing_sessions: DataFrame, spans_table: Table, new_spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the existing sessions that ``new_spans`` may affect, and their replacement sessions."""
    first_new_spans = new_spans.groupBy("user_id").agg(
        *aliased_columns(first_new="min(span)")
    )
    start_span_expr = period_number(SESSION_GAP_MINUTES * MINUTE, "session_start")
    last_safe_expr = f"max(IF({start_span_expr} < first_new, session_number, 1)) OVER (PARTITION BY user_id)"
    user_sessions = existing_sessions.join(
        broadcast_if_few(first_new_spans), "user_id"
    ).select("*", *aliased_columns(last_safe=last_safe_expr))
    session_end_expr = add_seconds("session_start", "session_duration_seconds")
    affected_sessions = user_sessions.filter("session_number >= last_safe").select(
        *_SESSION_KEY,
        *aliased_columns(
            span=start_span_expr, start="session_start", stop=session_end_expr
        ),
    )
    new_periods = new_spans.select(
        "user_id", "span", *aliased_columns(start="first_time", stop="last_time")
    )
    periods = materialize(
        affected_sessions.unionByName(new_periods, allowMissingColumns=True),
        "reopened-sessions",
    )

    resume_points = periods.groupBy("user_id").agg(
        *aliased_columns(
            since="min(span)", earlier="coalesce(min(session_number), 1) - 1"
        )
    )
    resume_points = broadcast_if_few(resume_points)
    affected_spans = (
        read_weeks(spans_table, periods)
        .join(resume_points, "user_id")
        .filter("span >= since")
    )
    sessions = build_all_sessions(merge_spans(affected_spans)).join(
        resume_points, "user_id"
    )
    renumbered = sessions.withColumn(
        "session_number", F.expr("session_number + earlier")
    )
    return periods.select(_SESSION_KEY).dropna(), renumbered.select(
        existing_sessions.columns
    )
