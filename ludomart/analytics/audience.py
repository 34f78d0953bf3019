"""Active user, growth accounting and version adoption metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_PAYMENT, REVENUE, safe_divide, sums
from ludomart.functions.times import date_literal, date_of, month_start, week_start
from ludomart.marts.users import user_data
from ludomart.scope import DEFAULT_SCOPE, Scope

_FILTER_COLUMNS = ("utm_campaign", "platform", "country")
_TRAILING_DAYS = {"dau": 1, "users_7d": 7, "users_30d": 30}


def active_users_cube(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute monthly active users, payers, ARPU and ARPPU for every filter combination; null means all values.

    Each user has one value per attribute, so the cube sums the finest-grain aggregates instead of
    running a distinct count for each of the eight grouping sets.
    """
    base_aggregates = (
        scope.apply(events)
        .groupBy("user_id", *aliased_columns(month_start=month_start()))
        .agg(*aliased_columns(pays=f"bool_or({IS_PAYMENT})", revenue=REVENUE))
        .join(user_data(events, scope, _FILTER_COLUMNS), "user_id")
        .groupBy("month_start", *_FILTER_COLUMNS)
        .agg(
            *aliased_columns(
                active_users="count(*)",
                paying_users="count_if(pays)",
                revenue="sum(revenue)",
            )
        )
    )
    return (
        base_aggregates.cube("month_start", *_FILTER_COLUMNS)
        .agg(*aliased_columns(**sums("active_users", "paying_users", "revenue")))
        .filter("month_start IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                arpu=safe_divide("revenue", "active_users"),
                arppu=safe_divide("revenue", "paying_users"),
            ),
        )
    )


def rolling_active_users(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count exact distinct users over trailing 1, 7 and 30-day windows per date and platform.

    Each active date emits a +1 delta, then a -1 when it leaves the window or on the user's next
    active date, whichever comes first. The counts are running sums of these deltas, which avoids
    exploding each active date into thirty rows.
    """
    first_date = date_literal(scope.start)
    last_date = date_literal(scope.end)
    deltas = [f"struct({first_date} AS date, 0 AS span, 0 AS change)"]
    for window_days in _TRAILING_DAYS.values():
        deltas.append(f"struct(date, {window_days} AS span, 1 AS change)")
        deltas.append(
            f"struct(least(date + {window_days}, next_date) AS date, {window_days} AS span, -1 AS change)"
        )
    date_window = "OVER (PARTITION BY platform ORDER BY date)"
    return (
        scope.apply(events)
        .select("user_id", *aliased_columns(date=date_of()))
        .distinct()
        .selectExpr(
            "*", "lead(date) OVER (PARTITION BY user_id ORDER BY date) AS next_date"
        )
        .join(user_data(events, scope, ["platform"]), "user_id")
        .selectExpr("platform", f"inline(array({', '.join(deltas)}))")
        .filter(f"date <= {last_date}")
        .groupBy("platform", "date")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(IF(span = {window_days}, change, 0))"
                    for name, window_days in _TRAILING_DAYS.items()
                }
            )
        )
        .select(
            "platform",
            *aliased_columns(
                unchanged_dates=f"sequence(date, coalesce(lead(date) {date_window} - 1, {last_date}))"
            ),
            *aliased_columns(
                **{name: f"sum({name}) {date_window}" for name in _TRAILING_DAYS}
            ),
        )
        .selectExpr("explode(unchanged_dates) AS date", "platform", *_TRAILING_DAYS)
        .select("*", *aliased_columns(stickiness=safe_divide("dau", "users_30d")))
    )


def weekly_growth_accounting(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count new, retained, resurrected and churned users week over week, per campaign."""
    week_window = "OVER (PARTITION BY user_id ORDER BY week)"
    active_status = "CASE WHEN previous IS NULL THEN 'new' WHEN previous = week - 7 THEN 'retained' ELSE 'resurrected' END"
    churn_status = "IF(following <=> week + 7, NULL, 'churned')"
    statuses = ("new", "retained", "resurrected", "churned")
    return (
        scope.apply(events)
        .select("user_id", *aliased_columns(week=week_start()))
        .distinct()
        .select(
            "*",
            *aliased_columns(
                previous=f"lag(week) {week_window}",
                following=f"lead(week) {week_window}",
            ),
        )
        .join(user_data(events, scope, ["utm_campaign"]), "user_id")
        .selectExpr(
            "utm_campaign",
            f"stack(2, week, {active_status}, week + 7, {churn_status}) AS (week_start, kind)",
        )
        .filter(f"kind IS NOT NULL AND week_start <= {date_literal(scope.end)}")
        .groupBy("week_start", "utm_campaign")
        .agg(
            *aliased_columns(
                **{
                    f"{status}_users": f"count_if(kind = '{status}')"
                    for status in statuses
                }
            )
        )
    )


def version_adoption(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count users per date and end-of-day app version, with their share and how many switched or were first seen."""
    return (
        scope.apply(events)
        .groupBy("user_id", *aliased_columns(date=date_of()))
        .agg(
            *aliased_columns(
                app_version="max_by(app_version, struct(event_time, event_id))"
            )
        )
        .selectExpr(
            "*",
            "lag(app_version) OVER (PARTITION BY user_id ORDER BY date) AS previous",
        )
        .groupBy("date", "app_version")
        .agg(
            *aliased_columns(
                users="count(*)",
                share="count(*) / sum(count(*)) OVER (PARTITION BY date)",
                switched_in="count_if(previous != app_version)",
                first_seen="count_if(previous IS NULL)",
            )
        )
    )
