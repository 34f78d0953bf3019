"""Active users and revenue by hour, day, week and month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import REVENUE, count_of, sums
from ludomart.functions.times import date_of, hour_start, month_start, week_start
from ludomart.marts.users import DIMENSIONS, select_user_profiles, registered
from ludomart.scope import DEFAULT_SCOPE, Scope

# Events that have their own count column in the hourly mart.
MONITORED_EVENTS = (
    "login",
    "battle_start",
    "battle_finish",
    "heroine_upgrade",
    "new_video",
    "new_photo",
    "battlepass_gain",
    "payment_started",
    "payment_completed",
)

_TOTALS = {
    "payments": count_of("payment_completed"),
    "total_revenue": REVENUE,
    "total_events": "count(*)",
}
HOURLY_TOTALS = _TOTALS | {name: count_of(name) for name in MONITORED_EVENTS}


def dau_dashboard(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate active registered users, payers, revenue and events by date and registration version.

    ``installs`` counts users who installed on that date, and ``logins`` counts how many of them
    logged in on any date.
    """
    logged_in = f"bool_or(event_name = 'login' AND {scope.covers_version()})"
    user_days = (
        scope.in_window(events)
        .groupBy("user_id", *aliased_columns(date=date_of()))
        .agg(*aliased_columns(**_TOTALS, logged_in=logged_in))
        .selectExpr(
            "*", "bool_or(logged_in) OVER (PARTITION BY user_id) AS ever_logged_in"
        )
    )
    measures = aliased_columns(
        dau="count(*)",
        paying_users="count_if(payments > 0)",
        **sums(*_TOTALS),
        installs="count_if(date = install_date)",
        logins="count_if(date = install_date AND ever_logged_in)",
    )
    return (
        user_days.join(select_user_profiles(registered(users)), "user_id")
        .groupBy("date", *DIMENSIONS)
        .agg(*measures)
    )


def mau_dashboard(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count active users per calendar month. A user counts once under each version used in that month."""
    user_months = scope.apply(events).select(
        "user_id", "app_version", *aliased_columns(month_start=month_start())
    )
    return _count_by_active_version(user_months.distinct(), users, "month_start", "mau")


def wau_dashboard(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count active users per week, starting Monday. A user counts once, under the version used most in that week."""
    user_weeks = (
        scope.apply(events)
        .groupBy("user_id", "app_version", *aliased_columns(week_start=week_start()))
        .agg(*aliased_columns(uses="count(*)"))
        .repartition(
            "user_id"
        )  # Reuse one shuffle for both the version aggregation and the join.
        .groupBy("user_id", "week_start")
        .agg(
            *aliased_columns(app_version="min(struct(-uses, app_version)).app_version")
        )
    )
    return _count_by_active_version(user_weeks, users, "week_start", "wau")


def _count_by_active_version(
    active: DataFrame, users: DataFrame, period_col: str, measure_col: str
) -> DataFrame:
    return (
        active.join(users.drop("app_version"), "user_id")
        .groupBy(period_col, "platform", "country", "app_version", "utm_campaign")
        .agg(*aliased_columns(**{measure_col: "count(*)"}))
    )


def sticky_factor_dashboard(dau_df: DataFrame, mau_df: DataFrame) -> DataFrame:
    """Compute DAU as a percentage of MAU, rounded half to even to two decimal places.

    DAU is grouped by registration version and MAU by active version, so the percentage
    can exceed 100. It is infinite when the registration version has no active users that month.
    """
    # Round in whole basis points so that ties are represented exactly; rounding to 0.01 would miss them.
    percentage = "IF(mau IS NULL, double('Infinity'), rint(dau * 10000 / mau) / 100)"
    return (
        dau_df.select(
            "date",
            *DIMENSIONS,
            "dau",
            *aliased_columns(month_start=month_start("date")),
        )
        .join(mau_df, ["month_start", *DIMENSIONS], "left")
        .select(
            "date",
            *DIMENSIONS,
            "dau",
            *aliased_columns(mau="coalesce(mau, 0)", sticky_dau_mau=percentage),
        )
    )


def hourly_tech_monitor(
    events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate users, payers, revenue and monitored event counts by hour, platform and active version."""
    user_hours = scope.apply(events).groupBy(
        "user_id", "app_version", *aliased_columns(time=hour_start())
    )
    return roll_up_user_hours(
        user_hours.agg(*aliased_columns(**HOURLY_TOTALS)),
        users,
        active="true",
        paying="payments > 0",
    )


def roll_up_user_hours(
    user_hours: DataFrame, users: DataFrame, active: str, paying: str
) -> DataFrame:
    """Roll up totals per user, hour and version into the hourly mart.

    ``active`` and ``paying`` are SQL predicates for the rows that count as active and paying users.
    Users missing from ``users`` get an empty platform.
    """
    return (
        user_hours.join(users.select("user_id", "platform"), "user_id", "left")
        .groupBy(
            "time", *aliased_columns(platform="coalesce(platform, '')"), "app_version"
        )
        .agg(
            *aliased_columns(
                active_users=f"count_if({active})",
                paying_users=f"count_if({paying})",
                **sums(*HOURLY_TOTALS),
            )
        )
    )
