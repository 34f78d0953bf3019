"""Game health metrics: peak concurrency, traffic anomalies and release health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ludomart.analytics.monetization import PAYMENT_TIMEOUT
from ludomart.functions import aliased_columns, quoted
from ludomart.functions.measures import is_event_in, safe_divide
from ludomart.functions.times import (
    DAY,
    HOUR,
    date_of,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    timestamp_literal,
    period_number,
    add_seconds,
    seconds_between,
)
from ludomart.operators.running import select_event_steps, next_value, with_running
from ludomart.operators.slices import with_overlapping_slices
from ludomart.scope import DEFAULT_SCOPE, Scope

ONLINE_SECONDS = 300
ANOMALY_EVENTS = ("login", "battle_finish", "payment_completed")
BASELINE_DAYS = 28


def peak_concurrent_users(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return peak concurrent users, the time of the peak and total online seconds for each date.

    A user counts as online for five minutes after each event. Events in the same five-minute bucket
    form one interval, truncated at the start of the user's next interval so they never overlap. Starts
    and ends are summed into a net change per second, so each date's running sum covers at most 86,400 rows.
    """
    event_second = epoch_seconds()
    periods = (
        scope.apply(events)
        .groupBy("user_id", *aliased_columns(period=period_number(ONLINE_SECONDS)))
        .agg(
            *aliased_columns(
                start=f"min({event_second})",
                expiry=f"max({event_second}) + {ONLINE_SECONDS}",
            )
        )
    )
    intervals = (
        with_overlapping_slices(periods, "start", width=DAY, look_ahead=ONLINE_SECONDS)
        .selectExpr(
            "*",
            "least(expiry, lead(start) OVER (PARTITION BY user_id, slice ORDER BY start)) AS stop",
        )
        .filter("owned")
    )
    boundary_deltas = (
        f"greatest(start - day * {DAY}, 0), 1, least(stop - day * {DAY}, {DAY}), -1"
    )
    peak_second = f"day * {DAY} + min(struct(-online, second)).second"
    return (
        intervals.selectExpr(
            "*",
            f"explode(sequence(floor(start / {DAY}), floor((stop - 1) / {DAY}))) AS day",
        )
        .selectExpr("day", f"stack(2, {boundary_deltas}) AS (second, change)")
        .groupBy("day", "second")
        .agg(*aliased_columns(change="sum(change)"))
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY day ORDER BY second) AS online"
        )
        .groupBy("day")
        .agg(
            *aliased_columns(
                date=date_of(from_epoch_seconds(f"day * {DAY}")),
                peak_users="max(online)",
                peak_time=from_epoch_seconds(peak_second),
                online_seconds="-sum(second * change)",
            )
        )
        .drop("day")
    )


def hourly_anomalies(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute z-scores of hourly login, battle and payment counts against the same hour of the previous 28 days.

    Hours with no events are filled with 0 so that outages are detected. Scores start once a full
    baseline is available, and are null where the baseline has zero variance.
    """
    first_hour = (scope.start + timedelta(seconds=HOUR - 1)).replace(
        minute=0, second=0, microsecond=0
    )
    num_hours = (scope.end - first_hour) // timedelta(hours=1)
    hour_spine = events.sparkSession.range(num_hours).selectExpr(
        f"{add_seconds(timestamp_literal(first_hour), f'id * {HOUR}')} AS time",
        f"explode(array({', '.join(map(quoted, ANOMALY_EVENTS))})) AS event_name",
    )
    grouped = (
        scope.apply(events)
        .filter(is_event_in(*ANOMALY_EVENTS))
        .groupBy(*aliased_columns(time=hour_start()), "event_name")
    )
    baseline_frame = f"ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    window = (
        f"OVER (PARTITION BY event_name, hour(time) ORDER BY time {baseline_frame})"
    )
    return (
        hour_spine.join(grouped.count(), ["time", "event_name"], "left")
        .selectExpr("time", "event_name", "coalesce(count, 0) AS events")
        .select(
            "*",
            *aliased_columns(
                baseline_mean=f"avg(events) {window}",
                baseline_sd=f"stddev_samp(events) {window}",
            ),
        )
        .filter(
            f"time >= {timestamp_literal(first_hour + timedelta(days=BASELINE_DAYS))}"
        )
        .selectExpr("*", "try_divide(events - baseline_mean, baseline_sd) AS z_score")
    )


def release_health(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the error-free user rate and the battle and payment completion rates for each app version.

    A battle or payment is complete if the user's next event in that category is the end event (within
    30 minutes for payments). Duplicates count once. Includes versions that the marts exclude as too old.
    """
    release_events = scope.in_window(events).filter(
        f"app_version != {quoted(scope.excluded_version)}"
    )
    steps = select_event_steps(
        release_events.filter(
            is_event_in(
                "battle_start", "battle_finish", "payment_started", "payment_completed"
            )
        ),
        "app_version",
        is_battle=is_event_in("battle_start", "battle_finish"),
        ends=is_event_in("battle_finish", "payment_completed"),
    )
    lead_exprs = {"later": next_value("struct(event_time, ends)")}
    starts = with_running(
        steps, lead_exprs, keys=["user_id", "is_battle"], distinct=True
    ).filter("NOT ends")
    within_timeout = f"is_battle OR {seconds_between('event_time', 'later.event_time')} <= {PAYMENT_TIMEOUT}"
    completed_flag = f"IF(later.ends AND ({within_timeout}), 1, 0)"
    completion_rates = starts.groupBy("app_version").agg(
        *aliased_columns(
            battles_finished=f"avg({completed_flag}) FILTER (WHERE is_battle)",
            payments_completed=f"avg({completed_flag}) FILTER (WHERE NOT is_battle)",
        )
    )
    error_free_rate = safe_divide("count_if(errors = 0)", "count(*)")
    return (
        release_events.select(
            "event_id",
            "app_version",
            "user_id",
            *aliased_columns(is_error="event_name = 'client_error'"),
        )
        .distinct()
        .groupBy("app_version", "user_id")
        .agg(*aliased_columns(events="count(*)", errors="count_if(is_error)"))
        .groupBy("app_version")
        .agg(
            *aliased_columns(
                users="count(*)",
                events="sum(events)",
                errors="sum(errors)",
                error_free_users=error_free_rate,
            )
        )
        .join(completion_rates, "app_version", "left")
    )
