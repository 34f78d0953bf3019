"""Job entry points that fit models to the event log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.models import (
    bootstrap,
    forecast,
    newcomers,
    outcomes,
    purchase_paths,
    ratings,
    recommendations,
    segments,
)
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.event_log import read_events


def ab_revenue_bootstrap(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each test arm's revenue per user."""
    return bootstrap.bootstrap_revenue_intervals(read_events(spark, data_dir), scope)


def purchase_reach_probability(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the probability of reaching a first purchase from each game state."""
    return purchase_paths.compute_purchase_probabilities(
        read_events(spark, data_dir), scope
    )


def heroine_strength_ratings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fit heroine and player ratings jointly, so that heroine strength is adjusted for player skill."""
    return ratings.fit_strength_ratings(read_events(spark, data_dir), scope)


def player_segments(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group players into five segments by activity, battle, upgrade and payment frequency."""
    return segments.segment_players(read_events(spark, data_dir), scope)


def churn_prediction(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict churn after the first week from each player's first three days of activity."""
    return newcomers.predict_churn(read_events(spark, data_dir), scope)


def revenue_prediction(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict revenue for the rest of the first month from each player's first three days of activity."""
    return newcomers.predict_revenue(read_events(spark, data_dir), scope)


def battle_outcome_prediction(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict each battle's win probability from information available at its start."""
    return outcomes.predict_battles(read_events(spark, data_dir), scope)


def heroine_recommendation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return three recommended heroines per player, along with the one they most recently adopted."""
    return recommendations.recommend_heroines(read_events(spark, data_dir), scope)


def dau_forecast(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return a two-week forecast of daily active users per country, along with the actual counts."""
    return forecast.forecast_dau(read_events(spark, data_dir), scope)
