"""Frequent item estimation with a fixed number of counters (Misra-Gries, as implemented by ``approx_top_k``).

Regardless of row order, the estimation error is less than ``2.7 * rows / counters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import week_start
from ludomart.marts.users import MODE_ATTRIBUTES, value_or_default
from ludomart.scope import DEFAULT_SCOPE, Scope

VALUE_COUNTERS = 24
USER_COUNTERS = 1536

# Midway between 1% of a week's events, which must be reported, and 0.5%, which must not be.
# With the counters above, the error in an estimated share is less than 0.18%.
HEAVY_HITTER_THRESHOLD = 0.0075
_TOP_K = 200


def estimate_dominant_values(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each user's most frequent platform and country, and count their events. A majority value is always found."""

    def approx_mode(column: str) -> str:
        top_values = f"approx_top_k({column}, 1, {VALUE_COUNTERS}) FILTER (WHERE {column} IS NOT NULL)"
        # The sketch returns no item if all values are infrequent; fall back to any non-null value.
        return f"coalesce(get({top_values}, 0).item, first({column}, true))"

    mode_exprs = {
        name: value_or_default(name, approx_mode(column))
        for name, column in MODE_ATTRIBUTES.items()
    }
    return (
        scope.apply(events)
        .groupBy("user_id")
        .agg(*aliased_columns(**mode_exprs, events="count(*)"))
    )


def find_heavy_hitters(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return accounts with about 1% or more of a week's events, with their estimated event counts."""
    return (
        scope.apply(events)
        .groupBy(*aliased_columns(week_start=week_start()))
        .agg(
            *aliased_columns(
                leaders=f"approx_top_k(user_id, {_TOP_K}, {USER_COUNTERS})",
                week_events="count(*)",
            )
        )
        .selectExpr("week_start", "inline(leaders) AS (user_id, events)", "week_events")
        .filter(f"events >= {HEAVY_HITTER_THRESHOLD} * week_events")
    )
