"""Player progression through the tutorial, scenes, photos and battles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_WIN, TUTORIAL_STEP, is_event_in, sums
from ludomart.functions.times import seconds_between
from ludomart.marts.users import DIMENSIONS, select_user_profiles, registered
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.running import (
    select_event_steps,
    max_before,
    running_count,
    with_running,
)
from ludomart.operators.slices import SkewStats, measure_skew
from ludomart.scope import DEFAULT_SCOPE, Scope

_DIMENSIONS_CAMPAIGN_LAST = ("platform", "country", "app_version", "utm_campaign")
_SECONDS_SINCE_PREVIOUS = (
    f"coalesce({seconds_between('previous_time', 'event_time')}, 0)"
)


def tutorial(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count registrations (step -1) and tutorial events per step; a step without a number is null."""
    return (
        scope.in_window(events)
        .filter(is_event_in("registered", "tutorial"))
        .groupBy(
            "user_id", *aliased_columns(step_name="event_name", step=TUTORIAL_STEP)
        )
        .count()
        .join(select_user_profiles(registered(users)), "user_id")
        .groupBy("install_date", *_DIMENSIONS_CAMPAIGN_LAST, "step_name", "step")
        .agg(*aliased_columns(**sums("count")))
    )


def scene_progression(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    load: SkewStats | None = None,
) -> DataFrame:
    """Compute elapsed seconds and battles won per user and unlocked scene."""
    return _unlock_progression(
        scope.apply(events),
        users,
        "scene_unlock",
        "scene_number",
        _DIMENSIONS_CAMPAIGN_LAST,
        load,
    )


def photo_progression(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    load: SkewStats | None = None,
) -> DataFrame:
    """Compute elapsed seconds and battles won per user and unlocked photo."""
    return _unlock_progression(
        scope.apply(events), users, "new_photo", "photo_number", DIMENSIONS, load
    )


def _unlock_progression(
    events: DataFrame,
    users: DataFrame,
    unlock_event: str,
    stage_col: str,
    dimensions: Sequence[str],
    load: SkewStats | None,
) -> DataFrame:
    """Group each user's wins and unlocks into stages that start at an unlock; wins before the first are stage 0."""
    progress_events = select_event_steps(
        events.filter(is_event_in("battle_finish", unlock_event)),
        unlocks="event_name != 'battle_finish'",
        won=IS_WIN,
    )
    events_with_stage = with_running(
        with_optimizer_barrier(progress_events).filter("unlocks OR won"),
        {
            stage_col: running_count("unlocks"),
            "previous_time": max_before("event_time"),
        },
        lookup=select_user_profiles(users),
        load=load or measure_skew(progress_events),
    )
    return events_with_stage.groupBy(
        "user_id", "install_date", *dimensions, stage_col
    ).agg(
        *aliased_columns(
            time_to_reach=f"sum({_SECONDS_SINCE_PREVIOUS})",
            battles="count_if(NOT unlocks)",
        )
    )


def battles_progression(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    load: SkewStats | None = None,
) -> DataFrame:
    """Count users who finished their n-th battle, and sum the seconds since their previous battle.

    Battle 0 includes all users, so that the funnel starts at install.
    """
    group_cols = ("install_date", *DIMENSIONS)
    battles = with_running(
        scope.apply(events)
        .filter("event_name = 'battle_finish'")
        .select("user_id", "event_time"),
        {"battle_number": running_count(), "previous_time": max_before("event_time")},
        order=["event_time"],
        lookup=select_user_profiles(users),
        load=load,
    )
    return (
        battles.selectExpr(
            *group_cols, "battle_number", f"{_SECONDS_SINCE_PREVIOUS} AS seconds"
        )
        .unionByName(
            select_user_profiles(users).selectExpr(
                *group_cols, "0L AS battle_number", "0L AS seconds"
            )
        )
        .groupBy(*group_cols, "battle_number")
        .agg(*aliased_columns(users="count(*)", time_to_reach="sum(seconds)"))
    )
