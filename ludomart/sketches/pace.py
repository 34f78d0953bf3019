"""Approximate percentiles of the time between a player's battles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import seconds_between
from ludomart.operators.running import select_event_steps, max_before, with_running
from ludomart.scope import DEFAULT_SCOPE, Scope

PERCENTILES = (50, 90, 99)

# The relative rank error of each percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def estimate_battle_pace(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Estimate percentiles of ``seconds`` between a player's finished battles, by the later battle's app version."""
    finish_events = scope.apply(events).filter("event_name = 'battle_finish'")
    battles = with_running(
        select_event_steps(finish_events, "app_version"),
        {"previous": max_before("event_time")},
    )
    fractions_expr = (
        f"array({', '.join(str(percentile / 100) for percentile in PERCENTILES)})"
    )
    quantiles_expr = f"approx_percentile({seconds_between('previous', 'event_time')}, {fractions_expr}, {RANK_ACCURACY})"
    percentile_pairs_expr = (
        f"arrays_zip(array({', '.join(map(str, PERCENTILES))}), quantiles)"
    )
    return (
        battles.filter("previous IS NOT NULL")
        .groupBy("app_version")
        .agg(*aliased_columns(deltas="count(*)", quantiles=quantiles_expr))
        .selectExpr("*", f"inline({percentile_pairs_expr}) AS (percentile, seconds)")
        .select("app_version", "percentile", "deltas", "seconds")
    )
