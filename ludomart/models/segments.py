"""Player segmentation with k-means.

MLlib's k-means uses a single initialization, which depends on partitioning and can converge to a poor
local optimum. This module seeds several initializations by hash, iterates them together, and runs the
best to convergence. Each iteration is one aggregation over the distinct feature vectors, weighted by player count.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import count_of
from ludomart.functions.times import date_of
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

NUM_SEGMENTS = 5

# Convergence threshold: stop once at most this fraction of players would change segment.
MAX_REASSIGNED_FRACTION = 0.005

NUM_INITIALIZATIONS = 16
TRIAL_ITERATIONS = 4

_FEATURE_AGGREGATES = {
    "active_days": f"count(DISTINCT {date_of()})",
    "battles": count_of("battle_finish"),
    "upgrades": count_of("heroine_upgrade"),
    "payments": count_of("payment_completed"),
}

Centroids = list[list[float]]


class _ClusteringResult(NamedTuple):
    """Result of one iteration: cluster means, sum of squared distances, and number of reassigned players."""

    means: Centroids
    cost: float
    moved: int


def segment_players(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's active days, battles, upgrades, payments and ``segment`` (0 is the least engaged).

    The counts are log-transformed and scaled to unit standard deviation before clustering.
    """
    players = materialize(
        scope.apply(events)
        .groupBy("user_id")
        .agg(*aliased_columns(**_FEATURE_AGGREGATES)),
        "habits",
    )
    num_users, *stddevs = players.selectExpr(
        "count(*)",
        *(f"stddev_pop(log1p({feature}))" for feature in _FEATURE_AGGREGATES),
    ).first()
    if not num_users:
        return players.selectExpr("*", "0 AS segment")
    scaled = [
        f"log1p({feature}) * {1 / stddev if stddev else 0:.12g}D"
        for feature, stddev in zip(_FEATURE_AGGREGATES, stddevs)
    ]
    points = players.select("*", *aliased_columns(point=f"array({', '.join(scaled)})"))
    weighted_points = materialize(
        points.groupBy(*_FEATURE_AGGREGATES, "point").agg(
            *aliased_columns(weight="count(*)")
        ),
        "kinds-of-player",
    )
    centroids = _refine_centroids(
        weighted_points,
        _select_best_initialization(weighted_points, num_segments),
        MAX_REASSIGNED_FRACTION * num_users,
    )
    return points.select(
        *players.columns,
        *aliased_columns(
            segment=f"{_nearest_centroid_expr(_to_sql_literal(sorted(centroids, key=sum)))}.segment"
        ),
    )


def _to_sql_literal(values: list | float) -> str:
    """Format nested lists as a SQL literal, rounding away floating-point noise caused by summation order."""
    return (
        f"array({', '.join(map(_to_sql_literal, values))})"
        if isinstance(values, list)
        else f"{values:.9g}D"
    )


def _nearest_centroid_expr(centroids_expr: str) -> str:
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)"
        for axis in range(len(_FEATURE_AGGREGATES))
    )
    return f"array_min(transform({centroids_expr}, (centre, segment) -> struct({squared_distance} AS distance, segment)))"


def _init_centroids(weighted_points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Run all k-means++ initializations at once, sampling by weight times squared distance to the nearest centroid."""
    centroid_sets: list[Centroids] = [[] for _ in range(NUM_INITIALIZATIONS)]
    for num_chosen in range(min(num_clusters, weighted_points.count())):
        uniform_expr = f"(shiftrightunsigned(xxhash64(start, {num_chosen}, {', '.join(_FEATURE_AGGREGATES)}), 11) + 0.5D) / pow(2, 53)"
        weight_expr = (
            f"weight * {_nearest_centroid_expr(f'{_to_sql_literal(centroid_sets)}[start]')}.distance"
            if num_chosen
            else "weight"
        )
        by_init = weighted_points.select(
            "*",
            *aliased_columns(start=f"explode(sequence(0, {NUM_INITIALIZATIONS - 1}))"),
        ).groupBy("start")
        for init_index, point in by_init.agg(
            *aliased_columns(
                winner=f"max_by(point, try_divide({weight_expr}, -ln({uniform_expr})))"
            )
        ).collect():
            centroid_sets[init_index].append(point)
    return centroid_sets


def _run_lloyd_step(
    weighted_points: DataFrame,
    centroid_sets: list[Centroids],
    earlier: Centroids | None = None,
) -> list[_ClusteringResult]:
    """Run one iteration of Lloyd's algorithm for each centroid set. Empty clusters are omitted from the means."""
    exploded = weighted_points.selectExpr(
        "*", f"posexplode({_to_sql_literal(centroid_sets)}) AS (start, centres)"
    )
    assigned = exploded.selectExpr(
        "*", f"inline(array({_nearest_centroid_expr('centres')}))"
    )
    mean_expr = ", ".join(
        f"sum(weight * point[{axis}]) / sum(weight)"
        for axis in range(len(_FEATURE_AGGREGATES))
    )
    reassigned_expr = (
        f"sum(IF(segment = {_nearest_centroid_expr(_to_sql_literal(earlier))}.segment, 0, weight))"
        if earlier
        else "0"
    )
    aggregates = aliased_columns(
        mean=f"array({mean_expr})", cost="sum(weight * distance)", moved=reassigned_expr
    )
    stats_by_init = defaultdict(list)
    for cluster in sorted(
        assigned.groupBy("start", "segment").agg(*aggregates).collect()
    ):
        stats_by_init[cluster.start].append((cluster.mean, cluster.cost, cluster.moved))
    transposed = (zip(*stats) for stats in stats_by_init.values())
    return [
        _ClusteringResult(list(means), float(f"{sum(costs):.9g}"), sum(reassigned))
        for means, costs, reassigned in transposed
    ]


def _select_best_initialization(
    weighted_points: DataFrame, num_clusters: int
) -> Centroids:
    """Return the lowest-cost centroids with no empty cluster found during the trial iterations."""
    centroid_sets, candidates = _init_centroids(weighted_points, num_clusters), []
    for _ in range(TRIAL_ITERATIONS):
        valid = [
            (centroids, result)
            for centroids, result in zip(
                centroid_sets, _run_lloyd_step(weighted_points, centroid_sets)
            )
            if len(result.means) == len(centroids)
        ]
        candidates += [(result.cost, centroids) for centroids, result in valid]
        centroid_sets = [result.means for _, result in valid] or centroid_sets
    return min(candidates)[1]


def _refine_centroids(
    weighted_points: DataFrame, centroids: Centroids, max_reassigned: float
) -> Centroids:
    """Update the centroids until the next step would reassign at most ``max_reassigned`` players or empty a cluster."""
    (result,) = _run_lloyd_step(weighted_points, [centroids])
    while True:
        (next_result,) = _run_lloyd_step(
            weighted_points, [result.means], earlier=centroids
        )
        if next_result.moved <= max_reassigned or len(next_result.means) < len(
            centroids
        ):
            return centroids
        centroids, result = result.means, next_result
