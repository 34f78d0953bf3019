"""Player progression and drop-off metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_WIN, TUTORIAL_STEP, is_event_in, safe_divide
from ludomart.functions.times import WEEK, timestamp_literal, seconds_between
from ludomart.marts.users import user_data
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.percentiles import exact_percentiles
from ludomart.operators.running import (
    select_event_steps,
    max_before,
    next_value,
    running_count,
    with_running,
)
from ludomart.operators.slices import measure_skew
from ludomart.scope import DEFAULT_SCOPE, Scope

# A player who does not finish another battle within this time is considered to have quit battling.
CHURN_INACTIVITY_SECONDS = WEEK


def tutorial_dropoff(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count users per platform and tutorial step who logged the step, reached it or a later one, or dropped off there."""
    steps = (
        scope.apply(events)
        .filter(is_event_in("registered", "tutorial"))
        .select("user_id", *aliased_columns(step=TUTORIAL_STEP))
    )
    dropoff_count = "count_if(step = furthest)"
    return (
        with_optimizer_barrier(steps)
        .filter("step IS NOT NULL")
        .distinct()
        .selectExpr("*", "max(step) OVER (PARTITION BY user_id) AS furthest")
        .join(user_data(events, scope, ["platform"]), "user_id")
        .groupBy("platform", "step")
        .agg(
            *aliased_columns(
                users="count(*)",
                reached=f"sum({dropoff_count}) OVER (PARTITION BY platform ORDER BY step DESC)",
                stopped=dropoff_count,
            )
        )
        .select("*", *aliased_columns(drop_rate=safe_divide("stopped", "reached")))
    )


def scene_pacing(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute, per scene number, the users who unlocked it, the time and battles needed, and the users who stalled there.

    Time is measured from install; battles are counted from the previous unlock.
    """
    scoped_events = scope.apply(events)
    steps = select_event_steps(
        scoped_events.filter(is_event_in("scene_unlock", "battle_finish")),
        unlocks="event_name = 'scene_unlock'",
    )
    installs = scoped_events.groupBy("user_id").agg(
        *aliased_columns(install_time="min(event_time)")
    )
    unlock_metrics = (
        with_running(steps, {"unlocked": running_count("unlocks")}, lookup=installs)
        .groupBy(
            "user_id", *aliased_columns(scene="IF(unlocks, unlocked, unlocked + 1)")
        )
        .agg(
            *aliased_columns(
                seconds=f"max(IF(unlocks, {seconds_between('install_time', 'event_time')}, NULL))",
                battles="count_if(NOT unlocks)",
            )
        )
        .filter("seconds IS NOT NULL")
        .selectExpr(
            "scene",
            "stack(2, 'seconds', seconds, 'battles', battles) AS (effort, value)",
        )
    )
    percentiles = exact_percentiles(
        unlock_metrics, ["scene", "effort"], "value", {"median": 50, "p90": 90}
    )

    def scene_metric_expr(metric: str, column: str) -> str:
        return f"max(IF(scene = scene_number AND effort = '{metric}', {column}, NULL))"

    # Also emit each row under the previous scene, whose stalled count is its users minus this scene's users.
    return (
        percentiles.selectExpr("*", "explode(array(scene, scene - 1)) AS scene_number")
        .filter("scene_number > 0")
        .groupBy("scene_number")
        .agg(
            *aliased_columns(
                users="max(size)",
                median_seconds=scene_metric_expr("seconds", "median"),
                p90_seconds=scene_metric_expr("seconds", "p90"),
                median_battles=scene_metric_expr("battles", "median"),
                stalled="max(size) - max(IF(scene > scene_number, size, 0))",
            )
        )
    )


def losing_streak_quits(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute the quit rate (no further battle within a week) by losing streak length as of each battle.

    Battles in the last week of the reporting window are excluded, since the next battle may fall outside it.
    """
    battles = select_event_steps(
        scope.apply(events).filter("event_name = 'battle_finish'"), won=IS_WIN
    )
    skew_stats = measure_skew(battles)
    window_columns = {"number": running_count(), "next_time": next_value("event_time")}
    numbered_battles = with_running(
        battles, window_columns, distinct=True, load=skew_stats
    )
    with_last_win = with_running(
        numbered_battles,
        {"last_win": max_before("IF(won, number, NULL)")},
        load=skew_stats,
    )
    has_returned = (
        f"{seconds_between('event_time', 'next_time')} <= {CHURN_INACTIVITY_SECONDS}"
    )
    return (
        with_last_win.filter(
            f"event_time <= {timestamp_literal(scope.end - timedelta(seconds=CHURN_INACTIVITY_SECONDS))}"
        )
        .groupBy(*aliased_columns(streak="IF(won, 0, number - coalesce(last_win, 0))"))
        .agg(
            *aliased_columns(
                battles="count(*)",
                users="count(DISTINCT user_id)",
                quits=f"count_if(({has_returned}) IS NOT TRUE)",
            )
        )
        .select("*", *aliased_columns(quit_rate=safe_divide("quits", "battles")))
    )
