"""Approximate analytics jobs. Sketches are stored in the warehouse at ``out_dir`` (a new one by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sketches import audience, frequent, pace
from ludomart.sources.event_log import read_events, read_log
from ludomart.sources.table import Warehouse


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store one sketch per date and app version, then use them to estimate active users per period."""
    sketches = audience.build_daily_sketches(read_log(spark, data_dir), scope)
    return audience.active_users(
        Warehouse.at(spark, out_dir).store("daily_user_sketches", sketches), scope
    )


def approx_month_overlap(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Store one sketch per month, then use them to estimate the user overlap for each pair of months."""
    sketches = audience.build_monthly_sketches(read_log(spark, data_dir), scope)
    return audience.estimate_month_overlap(
        Warehouse.at(spark, out_dir).store("monthly_user_sketches", sketches), scope
    )


def approx_dominant_values(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each user's most frequent platform and country without counting every value."""
    return frequent.estimate_dominant_values(read_events(spark, data_dir), scope)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find heavy hitters (users with a large share of a week's events) without counting every user."""
    return frequent.find_heavy_hitters(read_log(spark, data_dir), scope)


def approx_battle_pace_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate percentiles of the time between a player's battles, per app version."""
    return pace.estimate_battle_pace(read_log(spark, data_dir), scope)
