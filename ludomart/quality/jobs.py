"""Data quality jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.marts.users import user_data
from ludomart.quality import accounts, arrival, campaigns, coverage, payloads
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.event_log import read_backlog, read_events, read_log


def scope_filter_audit(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count dropped events by version and reason, and flag versions misclassified by lexicographic comparison."""
    return coverage.audit_scope_filter(read_log(spark, data_dir), scope)


def daily_hourly_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Reconcile the daily and hourly marts for each date."""
    return coverage.reconcile_daily_and_hourly(read_events(spark, data_dir), scope)


def stale_user_join(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Attribute backlog events using a stale user table built from the log alone."""
    users = user_data(read_events(spark, data_dir), scope)
    return coverage.attribute_fresh_events(read_backlog(spark, data_dir), users, scope)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload field and JSON type per event name, and when each was first and last received."""
    return payloads.profile_payload_fields(read_log(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order events per received date."""
    return arrival.late_arrival_profile(read_log(spark, data_dir))


def burst_accounts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find shared or scripted accounts by their peak event counts per minute, hour and day."""
    return accounts.find_burst_accounts(read_events(spark, data_dir), scope)


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with device clock skew and estimate their offsets."""
    return arrival.estimate_clock_offsets(read_log(spark, data_dir))


def campaign_spellings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find campaigns that the marts split because their names have multiple variants."""
    return campaigns.find_campaign_name_variants(
        user_data(read_events(spark, data_dir), scope, ["utm_campaign"])
    )
