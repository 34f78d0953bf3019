"""Battle performance metrics for heroines and teams."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.functions.measures import (
    IS_WIN,
    TEAM,
    is_event_in,
    team_or_placeholder,
    safe_divide,
)
from ludomart.functions.times import seconds_between
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.itemsets import find_frequent_itemsets
from ludomart.operators.running import (
    select_event_steps,
    last_before,
    next_value,
    with_running,
)
from ludomart.operators.slices import SkewStats, measure_skew
from ludomart.scope import DEFAULT_SCOPE, Scope

MIN_LINEUP_SUPPORT = Fraction(1, 500)


def started_battles(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, skew_stats: SkewStats | None = None
) -> DataFrame:
    """Return deduplicated battle starts with their ``team``, ``finish_time`` and ``won`` flag.

    A finish matches a start only if it is the user's next battle event, with no time limit.
    ``finish_time`` and ``won`` are null for unmatched starts. Pass precomputed ``skew_stats``
    to avoid measuring skew again.
    """
    battle_events = select_event_steps(
        scope.apply(events).filter(is_event_in("battle_start", "battle_finish")),
        "app_version",
        starts="event_name = 'battle_start'",
        team=TEAM,
        won=f"IF(event_name = 'battle_finish', {IS_WIN}, NULL)",
    )
    outcome = next_value("struct(IF(starts, NULL, event_time) AS finish_time, won)")
    starts = with_running(
        battle_events, {"outcome": outcome}, distinct=True, load=skew_stats
    ).filter("starts")
    return starts.select(
        "user_id", "event_time", "event_id", "app_version", "team", "outcome.*"
    )


def finished_battles(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, skew_stats: SkewStats | None = None
) -> DataFrame:
    """Return the :func:`started_battles` that have a matching finish."""
    return started_battles(events, scope, skew_stats).filter("won IS NOT NULL")


def heroine_win_rates(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute picks, finished battles, win rate and mean duration per heroine and version; a missing team is ``_none``."""
    return (
        started_battles(events, scope)
        .selectExpr("*", f"explode({team_or_placeholder('team')}) AS heroine")
        .groupBy("heroine", "app_version")
        .agg(
            *aliased_columns(
                picks="count(*)",
                battles="count(won)",
                wins="count_if(won)",
                win_rate=safe_divide("count_if(won)", "count(won)"),
                mean_seconds=f"avg({seconds_between('event_time', 'finish_time')})",
            )
        )
    )


def heroine_picks(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return one row per finished battle and ``heroine`` on its team, with the ``level`` from her latest prior upgrade."""
    upgrades = scope.apply(events).filter("event_name = 'heroine_upgrade'")
    upgrades = with_optimizer_barrier(
        select_event_steps(upgrades, "final_level", heroine="item_id")
    ).dropna()
    skew_stats = measure_skew(
        scope.apply(events).filter(
            is_event_in("battle_start", "battle_finish", "heroine_upgrade")
        )
    )
    picks = finished_battles(events, scope, skew_stats).selectExpr(
        "*", "explode(team) AS heroine"
    )
    timeline = select_event_steps(picks, "heroine", "won").unionByName(
        upgrades, allowMissingColumns=True
    )
    window_columns = {"level": last_before("final_level")}
    with_level = with_running(
        timeline, window_columns, keys=["user_id", "heroine"], load=skew_stats
    )
    return with_level.filter("final_level IS NULL").drop("final_level")


def heroine_level_at_battle(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count battles, wins and users per heroine and level at battle time; the level is null before her first upgrade."""
    return (
        heroine_picks(events, scope)
        .groupBy("heroine", "level")
        .agg(
            *aliased_columns(
                battles="count(*)",
                wins="count_if(won)",
                users="count(DISTINCT user_id)",
            )
        )
    )


def frequent_lineups(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    min_support: Fraction = MIN_LINEUP_SUPPORT,
) -> DataFrame:
    """Find frequent heroine itemsets of any size, with their wins, support and lift.

    Lift is the itemset's support divided by its expected support if members were picked independently.
    """
    teams = (
        finished_battles(events, scope)
        .groupBy(*aliased_columns(items="sort_array(team)"))
        .agg(*aliased_columns(battles="count(*)", wins="count_if(won)"))
        .filter("size(items) > 0")
    )
    lineups = find_frequent_itemsets(
        teams, ["battles", "wins"], min_support
    ).withColumnRenamed("itemset", "heroines")
    singleton_support = lineups.filter("size(heroines) = 1").selectExpr(
        "heroines[0] AS member", "support AS own_support"
    )
    return (
        lineups.selectExpr("*", "explode(heroines) AS member")
        .join(singleton_support, "member")
        .groupBy(*lineups.columns)
        .agg((F.col("support") / F.product("own_support")).alias("lift"))
    )
