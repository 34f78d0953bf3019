"""Sessionize events using the dashboards' two-gap rule.

An event's gap is the number of minute boundaries crossed since the user's previous event. The
first event starts a session. A later event starts one only if its gap is over 30 *and* the previous
event's gap is under 30, so an isolated event between two long gaps belongs to the same session as
the events that follow it.

Within a clock-aligned 30-minute bucket (a span), every gap is under 30, so only its first event can
start a session. The rule therefore needs only each span's first timestamp, last timestamp and event
count. These are aggregated map-side, and even the most active user has at most 48 spans per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import MINUTE, period_number, seconds_between
from ludomart.marts.users import select_user_profiles
from ludomart.scope import DEFAULT_SCOPE, Scope

SESSION_GAP_MINUTES = 30

_USER_SPAN_WINDOW = "OVER (PARTITION BY user_id ORDER BY span)"


def session_duration(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the duration, event count and user attributes of each session longer than 0 seconds."""
    sessions = build_all_sessions(build_activity_spans(events, scope)).filter(
        "session_duration_seconds > 0"
    )
    return sessions.join(select_user_profiles(users), "user_id").select(
        "user_id",
        "install_date",
        "platform",
        "country",
        "app_version",
        "utm_campaign",
        "session_number",
        "session_duration_seconds",
        "events_in_session",
    )


def build_activity_spans(events: DataFrame, scope: Scope) -> DataFrame:
    """Return the first timestamp, last timestamp and event count per user and 30-minute bucket."""
    spans = scope.apply(events).groupBy(
        "user_id", *aliased_columns(span=period_number(SESSION_GAP_MINUTES * MINUTE))
    )
    return spans.agg(
        *aliased_columns(
            first_time="min(event_time)", last_time="max(event_time)", events="count(*)"
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge :func:`build_activity_spans` results computed from separate parts of the event log."""
    aggregates = aliased_columns(
        first_time="min(first_time)", last_time="max(last_time)", events="sum(events)"
    )
    return spans.groupBy("user_id", "span").agg(*aggregates)


def build_all_sessions(spans: DataFrame) -> DataFrame:
    """Build sessions from merged spans, including zero-length ones, which dashboards hide but session numbering counts."""
    gap = f"{period_number(MINUTE, 'first_time')} - lag({period_number(MINUTE, 'last_time')}) {_USER_SPAN_WINDOW}"
    ends_on_short_gap = f"events > 1 OR gap < {SESSION_GAP_MINUTES}"
    is_session_start = f"gap IS NULL OR (gap > {SESSION_GAP_MINUTES} AND lag({ends_on_short_gap}) {_USER_SPAN_WINDOW})"
    aggregates = aliased_columns(
        session_start="min(first_time)",
        session_duration_seconds=seconds_between("min(first_time)", "max(last_time)"),
        events_in_session="sum(events)",
    )
    return (
        spans.selectExpr("*", f"{gap} AS gap")
        .selectExpr("*", f"{is_session_start} AS opens")
        .selectExpr("*", f"count_if(opens) {_USER_SPAN_WINDOW} AS session_number")
        .groupBy("user_id", "session_number")
        .agg(*aggregates)
    )
