"""Cohort retention, lifetime value and survival analysis by campaign."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_PAYMENT, REVENUE, safe_divide
from ludomart.functions.times import (
    DAY,
    date_literal,
    date_of,
    days_since_install,
    hour_start,
    timestamp_literal,
    month_start,
    seconds_between,
    week_start,
)
from ludomart.marts.retention import active_days
from ludomart.marts.users import user_data
from ludomart.scope import DEFAULT_SCOPE, Scope

RETENTION_DAYS = (1, 3, 7, 14, 30)

# A player counts as churned after this many full days of inactivity before the end of the reporting window.
CHURN_INACTIVITY_DAYS = 14


def retention_rates(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute day 1, 3, 7, 14 and 30 retention per install week and campaign, relative to the true cohort size.

    A user is included for day N only if that day ended within the reporting window. ``retained_users``
    were active on exactly that day, ``returned_users`` on that day or later.
    """
    days_sql = ", ".join(map(str, RETENTION_DAYS))
    observed_seconds = seconds_between(
        hour_start("install_time"), timestamp_literal(scope.end)
    )
    return (
        active_days(events, scope)
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                last_day="max(day)",
                days_seen=f"collect_list(day) FILTER (WHERE day IN ({days_sql}))",
            )
        )
        .join(user_data(events, scope, ["utm_campaign"]), "user_id")
        .selectExpr("*", f"explode(array({days_sql})) AS day")
        .filter(f"(day + 1) * {DAY} <= {observed_seconds}")
        .groupBy(
            *aliased_columns(install_week=week_start("install_time")),
            "utm_campaign",
            "day",
        )
        .agg(
            *aliased_columns(
                cohort_users="count(*)",
                retained_users="count_if(array_contains(days_seen, day))",
                returned_users="count_if(last_day >= day)",
            )
        )
        .select(
            "*",
            *aliased_columns(retention=safe_divide("retained_users", "cohort_users")),
        )
    )


def cohort_lifetime_value(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute cumulative payers and revenue per install (LTV) by days since install, per install month and campaign.

    Days range from 0 to the cohort's last active day, with gaps filled.
    """
    cohort_keys = ("install_month", "utm_campaign")
    daily_activity = (
        scope.apply(events)
        .groupBy("user_id", *aliased_columns(hour=hour_start()))
        .agg(*aliased_columns(pays=f"bool_or({IS_PAYMENT})", revenue=REVENUE))
        .selectExpr(
            "*",
            "hour = min(IF(pays, hour, NULL)) OVER (PARTITION BY user_id) AS first_pays",
        )
        .join(user_data(events, scope, ["utm_campaign"]), "user_id")
        .groupBy(
            "utm_campaign",
            *aliased_columns(
                install_month=month_start("install_time"),
                age=days_since_install("hour"),
            ),
        )
        .agg(
            *aliased_columns(
                installs=f"count_if(hour = {hour_start('install_time')})",
                new_payers="count_if(first_pays)",
                revenue="sum(revenue)",
            )
        )
    )
    age_window = f"OVER (PARTITION BY {', '.join(cohort_keys)} ORDER BY age)"
    window_columns = aliased_columns(
        cohort_users=f"sum(installs) {age_window}",
        payers=f"sum(new_payers) {age_window}",
        cumulative_revenue=f"sum(revenue) {age_window}",
        quiet_until=f"coalesce(lead(age) {age_window} - 1, age)",
    )
    return (
        daily_activity.select("*", *window_columns)
        .selectExpr("*", "explode(sequence(age, quiet_until)) AS day")
        .withColumn("revenue", F.expr("IF(day = age, revenue, 0)"))
        .select(
            *cohort_keys,
            "day",
            "cohort_users",
            "payers",
            "revenue",
            "cumulative_revenue",
        )
        .select(
            "*", *aliased_columns(ltv=safe_divide("cumulative_revenue", "cohort_users"))
        )
    )


def player_survival(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per campaign, with lifetime in days from first to last activity.

    Players seen in the last two weeks of the reporting window may still be active, so they are right-censored.
    """
    last_churn_date = date_literal(
        scope.end - timedelta(days=CHURN_INACTIVITY_DAYS + 1)
    )
    lifetime_window = Window.partitionBy("utm_campaign").orderBy("lifetime_days")
    at_risk = "sum(churned + censored) OVER (PARTITION BY utm_campaign ORDER BY lifetime_days DESC)"
    return (
        scope.apply(events)
        .groupBy("user_id")
        .agg(*aliased_columns(last_date=date_of("max(event_time)")))
        .join(user_data(events, scope, ["utm_campaign"]), "user_id")
        .groupBy(
            "utm_campaign",
            *aliased_columns(
                lifetime_days=f"datediff(last_date, {date_of('install_time')})"
            ),
        )
        .agg(
            *aliased_columns(
                churned=f"count_if(last_date <= {last_churn_date})",
                censored=f"count_if(last_date > {last_churn_date})",
            )
        )
        .select(
            "utm_campaign",
            "lifetime_days",
            *aliased_columns(at_risk=at_risk),
            "churned",
            "censored",
        )
        .withColumn(
            "survival", F.product(F.expr("1 - churned / at_risk")).over(lifetime_window)
        )
    )
