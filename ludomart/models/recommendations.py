"""Recommend the heroines a player is likely to use next."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import TEAM
from ludomart.operators.prefix import hash_range_expr, with_prefix_sum
from ludomart.operators.skew import join_spread
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

NUM_RECOMMENDATIONS = 3

# Minimum roster size for a player's most recently adopted heroine to be held out.
MIN_ROSTER_SIZE = 3

NUM_LATENT_FACTORS = 6
PAIRS_PER_BLOCK = 2_000_000


def recommend_heroines(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    top_k: int = NUM_RECOMMENDATIONS,
    num_factors: int = NUM_LATENT_FACTORS,
) -> DataFrame:
    """Rank each player's unused heroines, holding out the most recently adopted one as ``hidden_heroine``.

    Implicit-feedback ALS factorises the player-heroine training pairs into ``num_factors`` latent
    factors. This scores every heroine for every player without a self-join on the rosters.
    """
    rosters = materialize(_build_rosters(events, scope), "rosters")
    players = _with_key_index(
        rosters.groupBy("user_id").agg(
            *aliased_columns(size="count(*)", last="max(debut).heroine")
        ),
        "user_id",
    )
    players = players.select(
        "user_id",
        "size",
        *aliased_columns(
            player="number", hidden_heroine=f"IF(size >= {MIN_ROSTER_SIZE}, last, NULL)"
        ),
    )
    train_rosters = join_spread(rosters, players, "user_id", "heroine").filter(
        "heroine IS DISTINCT FROM hidden_heroine"
    )
    heroines = _with_key_index(train_rosters.groupBy("heroine").count(), "heroine")
    ratings = join_spread(
        train_rosters, heroines, "heroine", "user_id", counts=heroines
    )
    ratings = materialize(
        ratings.selectExpr("player", "number", "1F AS rating"), "known-pairs"
    )

    # Over-fetch by at least the roster size so that enough candidates remain after excluding known heroines.
    depth_expr = f"int(pow(4, ceil(log(4, size + {top_k}))))"
    test_players = players.filter("hidden_heroine IS NOT NULL").select(
        "*", *aliased_columns(depth=depth_expr)
    )
    depths = [row.depth for row in test_players.select("depth").distinct().collect()]
    if not depths:
        return test_players.selectExpr(
            "user_id", "0 AS rank", "hidden_heroine AS heroine", "hidden_heroine"
        )
    num_blocks = ratings.count() // PAIRS_PER_BLOCK + 2
    als_params = {
        "rank": num_factors,
        "regParam": 1.0,
        "alpha": 5.0,
        "maxIter": 8,
        "seed": 0,
    }
    model = (
        ALS(userCol="player", itemCol="number", implicitPrefs=True, **als_params)
        .setNumBlocks(num_blocks)
        .fit(ratings)
    )
    candidate_dfs = (
        model.recommendForUserSubset(test_players.filter(f"depth = {depth}"), depth)
        for depth in depths
    )
    recommendations = (
        reduce(DataFrame.union, candidate_dfs)
        .selectExpr("player", "inline(recommendations)")
        .join(ratings, ["player", "number"], "left_anti")
        .select(
            "*",
            *aliased_columns(
                rank="row_number() OVER (PARTITION BY player ORDER BY rating DESC, number)"
            ),
        )
        .filter(f"rank <= {top_k}")
        .join(test_players, "player")
    )
    with_names = join_spread(
        materialize(recommendations, "suggestions"),
        heroines.drop("count"),
        "number",
        "player",
    )
    return with_names.select("user_id", "rank", "heroine", "hidden_heroine")


def _build_rosters(events: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per user and heroine, with a ``debut`` struct that sorts by first use."""
    return (
        scope.apply(events)
        .filter("event_name = 'battle_start'")
        .selectExpr("user_id", "event_time", "event_id", f"explode({TEAM}) AS heroine")
        .groupBy("user_id", "heroine")
        .agg(*aliased_columns(debut="min(struct(event_time, event_id, heroine))"))
    )


def _with_key_index(df: DataFrame, key: str) -> DataFrame:
    """Add ``number``, a deterministic zero-based index for each ``key``, and materialize the result."""
    key_hash = f"xxhash64({key})"
    ranked = with_prefix_sum(
        df,
        "number",
        stretch=hash_range_expr(df.sparkSession, key_hash),
        order=[key_hash, key],
    )
    return materialize(
        ranked.selectExpr(*df.columns, "int(number) AS number"), "numbers"
    )
