"""Cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import days_since_install, hour_start
from ludomart.marts.users import select_user_profiles
from ludomart.scope import DEFAULT_SCOPE, Scope

_GROUP_KEYS = (
    "install_date",
    "day",
    "platform",
    "country",
    "app_version",
    "utm_campaign",
)
COHORT_KEYS = ("install_date", "utm_campaign")

# The dashboard's retention denominator: the size of the cohort's largest group, not the cohort's total user count.
COHORT_SIZE = f"max(retained_users) OVER (PARTITION BY {', '.join(COHORT_KEYS)})"


def retention_dashboard(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count active users per ``day`` since install, in 24-hour windows from the start of the install hour."""
    return (
        active_days(events, scope)
        .join(select_user_profiles(users), "user_id")
        .groupBy(*_GROUP_KEYS)
        .agg(*aliased_columns(retained_users="count(*)"))
        .select(
            *_GROUP_KEYS, *aliased_columns(cohort_size=COHORT_SIZE), "retained_users"
        )
    )


def active_days(events: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per user and ``day`` since install on which the user was active."""
    active_hours = (
        scope.apply(events)
        .select("user_id", *aliased_columns(hour=hour_start()))
        .distinct()
    )
    return (
        active_hours.selectExpr(
            "*", "min(hour) OVER (PARTITION BY user_id) AS install_time"
        )
        .select("user_id", *aliased_columns(day=days_since_install("hour")))
        .distinct()
    )
