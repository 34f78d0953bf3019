"""Job entry points that run each analysis on the event log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.analytics import (
    attribution,
    audience,
    cohorts,
    experiments,
    heroines,
    monetization,
    pacing,
    timeline,
    traffic,
    visits,
)
from ludomart.marts.users import user_data
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.event_log import read_events, read_log
from ludomart.sources.table import Warehouse


def active_users_cube(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monthly active users and revenue per user for every combination of dashboard filters."""
    return audience.active_users_cube(read_events(spark, data_dir), scope)


def rolling_active_users(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count exact distinct users over the trailing 7 and 30 days for every date and platform."""
    return audience.rolling_active_users(read_events(spark, data_dir), scope)


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count new, retained, resurrected and churned users per week and campaign."""
    return audience.weekly_growth_accounting(read_events(spark, data_dir), scope)


def version_adoption(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Track each client version's daily users, their share, and how many switched to it."""
    return audience.version_adoption(read_events(spark, data_dir), scope)


def peak_concurrent_users(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute daily peak concurrent users at one-second resolution, for capacity planning."""
    return traffic.peak_concurrent_users(read_events(spark, data_dir), scope)


def hourly_anomalies(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute anomaly scores for hourly logins, battles and payments against a trailing four-week baseline."""
    return traffic.hourly_anomalies(read_events(spark, data_dir), scope)


def release_health(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare client versions by errors and by battle and payment completion."""
    return traffic.release_health(read_events(spark, data_dir), scope)


def retention_rates(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure day 1 to day 30 retention per weekly cohort and campaign, for complete days only."""
    return cohorts.retention_rates(read_events(spark, data_dir), scope)


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute cumulative revenue per install (LTV) by days since install, per monthly cohort and campaign."""
    return cohorts.cohort_lifetime_value(read_events(spark, data_dir), scope)


def player_survival(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate player survival curves per campaign, censoring players who may still be active."""
    return cohorts.player_survival(read_events(spark, data_dir), scope)


def ab_test_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the arms of the no-jokers A/B test on revenue, battles and return rate."""
    return experiments.ab_test_summary(read_events(spark, data_dir), scope)


def ab_assignment_balance(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Check the no-jokers A/B test for sample ratio mismatch by campaign, platform, country and version."""
    return experiments.assignment_balance(
        user_data(read_events(spark, data_dir), scope)
    )


def first_purchase_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the funnel from registration to first purchase per campaign, with a one-week conversion window."""
    return monetization.first_purchase_funnel(read_events(spark, data_dir), scope)


def payment_conversion(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure payment conversion rate and time to completion per date and platform."""
    return monetization.payment_conversion(read_events(spark, data_dir), scope)


def top_payers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank the top ten payers by revenue per month and campaign."""
    return monetization.top_payers(read_events(spark, data_dir), scope)


def repeat_purchases(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the repeat purchase rate and time to next purchase per purchase number."""
    return monetization.repeat_purchases(read_events(spark, data_dir), scope)


def inactivity_sessions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sessionize events, starting a new session after more than 30 minutes of inactivity."""
    return visits.inactivity_sessions(read_events(spark, data_dir), scope)


def session_length_percentiles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute exact session length percentiles per month and platform from the session mart."""
    return visits.session_length_percentiles(read_events(spark, data_dir), scope)


def event_paths(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count three-step event paths and how often each ends a session."""
    return visits.event_paths(read_events(spark, data_dir), scope)


def tutorial_dropoff(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure drop-off per tutorial step and platform."""
    return pacing.tutorial_dropoff(read_events(spark, data_dir), scope)


def scene_pacing(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the time and number of battles needed to unlock each scene."""
    return pacing.scene_pacing(read_events(spark, data_dir), scope)


def losing_streak_quits(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the rate at which players stop battling, by losing streak length."""
    return pacing.losing_streak_quits(read_events(spark, data_dir), scope)


def heroine_win_rates(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each heroine's picks, win rate and battle duration per version."""
    return heroines.heroine_win_rates(read_events(spark, data_dir), scope)


def heroine_level_at_battle(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report battles and wins by each heroine's level at battle time."""
    return heroines.heroine_level_at_battle(read_events(spark, data_dir), scope)


def frequent_lineups(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Mine frequent itemsets of heroines picked for the same team."""
    return heroines.frequent_lineups(read_events(spark, data_dir), scope)


def campaign_attribution(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Attribute monthly revenue to campaigns using first-touch, last-touch and linear models."""
    return attribution.campaign_attribution(read_events(spark, data_dir), scope)


def user_attribute_history(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build an SCD Type 2 history of each user's platform, country and client version."""
    return timeline.attribute_history(read_events(spark, data_dir), scope)


def player_timeline_export(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all player timelines to files that are globally sorted when read in filename order."""
    timeline_df = timeline.player_timeline(read_log(spark, data_dir), scope)
    return Warehouse.at(spark, out_dir).store("player_timeline", timeline_df)
