"""Approximate distinct user counts per period, and overlap between months, from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import date_literal, date_of, month_start, week_start
from ludomart.scope import DEFAULT_SCOPE, Scope

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
REGISTER_BITS = 14

# Theta sketches of 2^16 hashes: at most 512 KB, exact up to that many users and within 0.4% beyond.
SAMPLE_BITS = 16


def build_daily_sketches(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user IDs for each date and app version."""
    grouped_events = scope.apply(events).groupBy(
        *aliased_columns(date=date_of()), "app_version"
    )
    return grouped_events.agg(
        *aliased_columns(sketch=f"hll_sketch_agg(user_id, {REGISTER_BITS})")
    )


def active_users(sketches: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Estimate daily, weekly, monthly and total users from :func:`build_daily_sketches`; a null version means all."""
    first_date = date_literal(scope.start)
    period_starts = {
        "day": "date",
        "week": week_start("date"),
        "month": month_start("date"),
        "all": first_date,
    }
    period_structs = ", ".join(
        f"struct('{period}' AS period, {start} AS period_start)"
        for period, start in period_starts.items()
    )
    return (
        sketches.selectExpr(
            "date", "sketch", "explode(array(app_version, NULL)) AS app_version"
        )
        .selectExpr("*", f"inline(array({period_structs}))")
        .groupBy("period", "period_start", "app_version")
        .agg(*aliased_columns(users="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def build_monthly_sketches(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build a Theta ``sketch`` of user IDs for each ``month``, to support set intersection.

    Sketches are pre-aggregated by date, so no single task has to merge a whole month's partial sketches.
    """
    return (
        scope.apply(events)
        .groupBy(*aliased_columns(date=date_of()))
        .agg(*aliased_columns(sketch=f"theta_sketch_agg(user_id, {SAMPLE_BITS})"))
        .groupBy(*aliased_columns(month=month_start("date")))
        .agg(*aliased_columns(sketch=f"theta_union_agg(sketch, {SAMPLE_BITS})"))
    )


def estimate_month_overlap(
    sketches: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate user union and intersection sizes for each pair of in-scope months from :func:`build_monthly_sketches`."""
    months_expr = f"explode(sequence(month, greatest(month, {date_literal(scope.end)}), INTERVAL 1 MONTH))"
    union_size = f"theta_sketch_estimate(theta_union(earlier, later, {SAMPLE_BITS}))"
    intersection_size = "theta_sketch_estimate(theta_intersection(earlier, later))"
    return (
        sketches.select(
            *aliased_columns(
                first_month="month", earlier="sketch", second_month=months_expr
            )
        )
        .filter("first_month < second_month")
        .join(
            sketches.selectExpr("month AS second_month", "sketch AS later"),
            "second_month",
        )
        .select(
            "first_month",
            "second_month",
            *aliased_columns(
                either_users=union_size,
                both_users=f"least({intersection_size}, {union_size})",
            ),
        )
    )
