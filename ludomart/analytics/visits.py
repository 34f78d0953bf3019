"""Session analytics: sessionization, session length percentiles and event paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import REVENUE, count_of, sums
from ludomart.functions.times import (
    MINUTE,
    epoch_seconds,
    month_start,
    period_number,
    seconds_between,
)
from ludomart.marts.sessions import build_activity_spans, build_all_sessions
from ludomart.marts.users import user_data
from ludomart.operators.percentiles import exact_percentiles
from ludomart.operators.running import (
    select_event_steps,
    last_before,
    next_value,
    with_running,
)
from ludomart.operators.slices import (
    deduplicate_in_window,
    measure_skew,
    choose_slice_seconds,
    with_overlapping_slices,
)
from ludomart.scope import DEFAULT_SCOPE, Scope

SESSION_TIMEOUT = 30 * MINUTE


def inactivity_sessions(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Split events into sessions at inactivity gaps of over 30 minutes, keeping single-event sessions.

    Such a gap cannot occur within a 30-minute bucket, so events are pre-aggregated per bucket and
    only the aggregates are sorted.
    """
    metrics = {
        "events": "count(*)",
        "battles": count_of("battle_finish"),
        "revenue": REVENUE,
    }
    window = "OVER (PARTITION BY user_id ORDER BY span)"
    gap_seconds = seconds_between(f"lag(last_time) {window}", "first_time")
    return (
        scope.apply(events)
        .groupBy("user_id", *aliased_columns(span=period_number(SESSION_TIMEOUT)))
        .agg(
            *aliased_columns(
                first_time="min(event_time)", last_time="max(event_time)", **metrics
            )
        )
        .select("*", *aliased_columns(pause=gap_seconds))
        .select(
            "*",
            *aliased_columns(
                session_number=f"count_if(pause IS NULL OR pause > {SESSION_TIMEOUT}) {window}"
            ),
        )
        .groupBy("user_id", "session_number")
        .agg(
            *aliased_columns(
                session_start="min(first_time)",
                session_end="max(last_time)",
                **sums(*metrics),
            )
        )
    )


def session_length_percentiles(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute exact duration percentiles for the session mart by month and platform; merged sessions skew its means."""
    group_cols = ["month_start", "platform"]
    sessions = (
        build_all_sessions(build_activity_spans(events, scope))
        .filter("session_duration_seconds > 0")
        .join(user_data(events, scope, ["platform"]), "user_id")
        .select("*", *aliased_columns(month_start=month_start("session_start")))
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    duration_stats = exact_percentiles(
        sessions, group_cols, "session_duration_seconds", percentiles
    )
    return duration_stats.selectExpr(
        *group_cols, "size AS sessions", *percentiles, "mean AS mean_seconds"
    )


def event_paths(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count occurrences, distinct users and exits for each sequence of three consecutive events in a session."""

    def in_same_session(earlier: str, later: str) -> str:
        return f"({seconds_between(earlier, later)} <= {SESSION_TIMEOUT})"

    exit_count = f"count_if({in_same_session('event_time', 'next_time')} IS NOT TRUE)"
    return (
        _with_adjacent_steps(
            select_event_steps(
                scope.apply(events).filter("event_name IS NOT NULL"), "event_name"
            )
        )
        .filter(
            f"{in_same_session('first_time', 'second_time')} AND {in_same_session('second_time', 'event_time')}"
        )
        .groupBy(
            "first_event", "second_event", *aliased_columns(third_event="event_name")
        )
        .agg(
            *aliased_columns(
                paths="count(*)", users="count(DISTINCT user_id)", exits=exit_count
            )
        )
    )


def _with_adjacent_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate steps and add the previous two steps and the next step's time (guaranteed only within a session).

    Uses a single pass over overlapping slices, falling back to two passes only if a burst of events causes skew.
    """
    slice_seconds = max(12 * choose_slice_seconds(steps), 4 * SESSION_TIMEOUT)
    skew = measure_skew(steps, slice_by=period_number(slice_seconds))
    if skew.crowded:
        lag1_exprs = {
            "second_event": last_before("event_name"),
            "second_time": last_before("event_time"),
        }
        lag2_exprs = {
            "first_event": last_before("second_event"),
            "first_time": last_before("second_time"),
        }
        step_pairs = with_running(
            steps,
            lag1_exprs | {"next_time": next_value("event_time")},
            distinct=True,
            load=skew,
        )
        return with_running(step_pairs, lag2_exprs, load=skew)

    window = "PARTITION BY user_id, slice ORDER BY event_time, event_id"
    adjacent_cols = aliased_columns(
        first_event=f"lag(event_name, 2) OVER ({window})",
        first_time=f"lag(event_time, 2) OVER ({window})",
        second_event=f"lag(event_name) OVER ({window})",
        second_time=f"lag(event_time) OVER ({window})",
        next_time=f"lead(event_time) OVER ({window})",
    )
    sliced = with_overlapping_slices(
        steps,
        epoch_seconds(),
        width=slice_seconds,
        look_back=2 * SESSION_TIMEOUT,
        look_ahead=SESSION_TIMEOUT,
    )
    return (
        deduplicate_in_window(sliced, window)
        .select("*", *adjacent_cols)
        .filter("owned")
    )
