"""Audits of the rows that the marts' filters and joins keep, drop or misattribute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.functions.measures import REVENUE, money_sum
from ludomart.functions.times import date_of
from ludomart.marts.users import DIMENSIONS, select_user_profiles
from ludomart.scope import DEFAULT_SCOPE, Scope


def audit_scope_filter(log: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count users and events per app version, breaking events down by the first scope filter they fail.

    ``misjudged`` flags three-part versions for which numeric and lexicographic comparison against
    the minimum version give different results.
    """
    outcomes = ("no_user", "outside_window", "version_dropped", "kept")
    outcome_expr = f"""CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN {scope.covers_time()} IS NOT TRUE THEN 'outside_window'
        WHEN {scope.covers_version()} IS NOT TRUE THEN 'version_dropped'
        ELSE 'kept'
    END"""
    min_version = quoted(scope.lowest_version)
    ordering_mismatch = f"({_version_sort_key('app_version')} >= {_version_sort_key(min_version)}) != (app_version >= {min_version})"
    outcome_counts = {outcome: f"count_if(fate = '{outcome}')" for outcome in outcomes}
    return (
        log.select("app_version", "user_id", *aliased_columns(fate=outcome_expr))
        .groupBy("app_version")
        .agg(
            *aliased_columns(
                events="count(*)", **outcome_counts, users="count(DISTINCT user_id)"
            )
        )
        .select(
            "*",
            *aliased_columns(
                misjudged=rf"IF(app_version RLIKE r'\A[0-9]+\.[0-9]+\.[0-9]+\z', {ordering_mismatch}, NULL)"
            ),
        )
    )


def _version_sort_key(version: str) -> str:
    """Build a numeric sort key. To avoid overflow, parts compare by length, then digits, without leading zeros."""
    digits = "trim(LEADING '0' FROM part)"
    return f"transform(split({version}, '[.]'), part -> struct(length({digits}), {digits}))"


def reconcile_daily_and_hourly(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Break down the difference between the daily and hourly marts for each date.

    Only the hourly mart counts ``unregistered_events``, from users who never registered. Only the
    daily mart counts ``off_version_events``, which registered users sent from out-of-scope versions.
    """
    return (
        scope.in_window(events)
        .groupBy(
            "user_id",
            *aliased_columns(
                date=date_of(), hourly=f"{scope.covers_version()} IS TRUE"
            ),
        )
        .agg(
            *aliased_columns(
                events="count(*)",
                revenue=REVENUE,
                registers="bool_or(event_name <=> 'registered')",
            )
        )
        .selectExpr(
            "*", "bool_or(hourly AND registers) OVER (PARTITION BY user_id) AS daily"
        )
        .filter("hourly OR daily")
        .groupBy("date")
        .agg(
            *aliased_columns(
                hourly_events="sum(IF(hourly, events, 0))",
                daily_events="sum(IF(daily, events, 0))",
                unregistered_events="sum(IF(daily, 0, events))",
                off_version_events="sum(IF(hourly, 0, events))",
                hourly_revenue=money_sum("IF(hourly, revenue, NULL)"),
                daily_revenue=money_sum("IF(daily, revenue, NULL)"),
            )
        )
    )


def attribute_fresh_events(
    new_events: DataFrame, users: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count users and events in ``new_events``, grouped by attributes from a stale user table.

    Unmatched users default to 1970-01-01 and empty attributes, a sentinel that no known user has.
    """
    defaults = {"install_date": "DATE '1970-01-01'"} | dict.fromkeys(DIMENSIONS, "''")
    return (
        scope.apply(new_events)
        .groupBy("user_id")
        .count()
        .join(select_user_profiles(users), "user_id", "left")
        .groupBy(
            *aliased_columns(
                **{
                    column: f"coalesce({column}, {default})"
                    for column, default in defaults.items()
                }
            )
        )
        .agg(*aliased_columns(users="count(*)", events="sum(count)"))
    )
