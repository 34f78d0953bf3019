"""Teams, upgrades and battle outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import TEAM, team_or_placeholder
from ludomart.marts.users import DIMENSIONS, registered
from ludomart.operators.running import select_event_steps, running_count, with_running
from ludomart.operators.slices import SkewStats
from ludomart.scope import DEFAULT_SCOPE, Scope

# From the third battle on, a battle runs until one side has won ten rounds.
FIRST_FULL_BATTLE = 3
ROUNDS_TO_DECIDE = 10


def heroines_by_battle(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    load: SkewStats | None = None,
) -> DataFrame:
    """Count users who picked each heroine in their n-th started battle; a missing team counts as ``_none``."""
    battle_starts = select_event_steps(
        scope.apply(events).filter("event_name = 'battle_start'"), team=TEAM
    )
    numbered_battles = with_running(
        battle_starts, {"battle_number": running_count()}, lookup=users, load=load
    )
    return (
        numbered_battles.selectExpr(
            *DIMENSIONS,
            "battle_number",
            f"explode({team_or_placeholder('team')}) AS heroine",
        )
        .groupBy(*DIMENSIONS, "battle_number", "heroine")
        .agg(*aliased_columns(users="count(*)"))
    )


def heroines_upgrades(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count registered users (not events, despite the column name) who upgraded each heroine to each level."""
    return (
        scope.in_window(events)
        .filter("event_name = 'heroine_upgrade'")
        .selectExpr("user_id", "final_level", "item_id AS heroine")
        .distinct()
        .join(registered(users), "user_id")
        .groupBy(*DIMENSIONS, "final_level", "heroine")
        .agg(*aliased_columns(upgrades="count(*)"))
    )


def battle_stat(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    load: SkewStats | None = None,
) -> DataFrame:
    """Count registered users' battles by battle number, result and whether the player left early."""
    battles_df = finished_battles(events, users, scope, load)
    return battles_df.groupBy(*DIMENSIONS, "battle_number", "result", "leaved").agg(
        *aliased_columns(battles="count(*)")
    )


def finished_battles(
    events: DataFrame,
    users: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    load: SkewStats | None = None,
) -> DataFrame:
    """Return registered users' finished battles with the battle number, round counts and user attributes.

    ``leaved`` is 1 for a full-length battle that ended before either side won the required number of rounds.
    """
    round_results = "coalesce(round_results, array())"
    battle_finishes = select_event_steps(
        scope.in_window(events).filter("event_name = 'battle_finish'"),
        "result",
        rounds=f"size({round_results})",
        wins=f"size({round_results}) - size(array_remove({round_results}, true))",
        loses=f"size({round_results}) - size(array_remove({round_results}, false))",
    )
    numbered_battles = with_running(
        battle_finishes,
        {"battle_number": running_count()},
        lookup=registered(users),
        load=load,
    )
    left_early = f"battle_number >= {FIRST_FULL_BATTLE} AND greatest(wins, loses) < {ROUNDS_TO_DECIDE}"
    return numbered_battles.selectExpr("*", f"CAST({left_early} AS INT) AS leaved")
