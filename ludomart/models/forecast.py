"""Forecast daily active users (DAU) per country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import date_literal, date_of
from ludomart.marts.users import value_or_default
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize

LAST_KNOWN_DATE = date(2026, 11, 8)
HORIZON_DAYS = 14

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.75

# The DAU at which a country's own last-week count and the pooled estimate get equal weight.
CREDIBLE_USERS = 100


def forecast_dau(
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    cutoff_date: date = LAST_KNOWN_DATE,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the ``forecast`` and actual ``dau`` per country for the ``horizon`` days after ``cutoff_date``.

    The seasonal naive forecast (last week's DAU on the same weekday) is noisy for small countries, so
    it is shrunk towards a pooled estimate: last week's total across all countries, allocated by
    historical country and weekday shares. Larger countries put more weight on their own count.
    """
    origin = date_literal(cutoff_date)
    daily_users = materialize(
        scope.apply(events)
        .filter(f"{date_of()} <= {date_literal(cutoff_date + timedelta(days=horizon))}")
        .groupBy(
            *aliased_columns(
                country=value_or_default("country", "country"),
                day=f"datediff({date_of()}, {origin})",
            )
        )
        .agg(*aliased_columns(dau="count(DISTINCT user_id)")),
        "daily-users",
    )
    weighted_history = (
        f"sum(dau * pow({WEEKLY_DECAY}, -day DIV 7)) FILTER (WHERE day <= 0)"
    )
    pooled_estimate = f"history * array({', '.join(f'{factor}D' for factor in _compute_weekday_factors(daily_users, weighted_history))})[pmod(day, 7)]"
    last_week_dau = "coalesce(try_element_at(recent, -pmod(-day, 7)), 0)"
    return (
        daily_users.groupBy("country")
        .agg(
            *aliased_columns(
                history=weighted_history,
                recent="map_from_entries(collect_list(struct(day, dau)) FILTER (WHERE day > -7))",
            )
        )
        .filter("history IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS day")
        .select("*", *aliased_columns(pooled=pooled_estimate))
        .select(
            "country",
            *aliased_columns(
                date=f"{origin} + day",
                dau="coalesce(try_element_at(recent, day), 0)",
                forecast=f"pooled + ({last_week_dau} - pooled) * pooled / (pooled + {CREDIBLE_USERS})",
            ),
        )
    )


def _compute_weekday_factors(
    daily_users: DataFrame, weighted_history: str
) -> list[float]:
    """Return the expected DAU per unit of a country's weighted history, for each weekday."""
    aggregates = aliased_columns(
        history=weighted_history, last_week="sum(IF(day > -7, dau, 0))"
    )
    weekday_rows = (
        daily_users.filter("day <= 0")
        .groupBy(*aliased_columns(weekday="pmod(day, 7)"))
        .agg(*aggregates)
        .collect()
    )
    history_total = sum(row.history for row in weekday_rows)
    last_week_total = sum(row.last_week for row in weekday_rows)
    factors = {
        row.weekday: last_week_total * row.history / history_total**2
        for row in weekday_rows
        if last_week_total
    }
    return [factors.get(weekday, 0.0) for weekday in range(7)]
