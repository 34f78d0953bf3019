"""Backfill the hourly mart for a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ludomart.functions.times import date_literal, date_of
from ludomart.marts.activity import hourly_tech_monitor
from ludomart.marts.users import user_data
from ludomart.operators.joins import filter_events_by_users
from ludomart.plans.runs import exclusive_run
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.scratch import materialize
from ludomart.sources.table import Warehouse

HOURLY_MART = "hourly_tech_monitor"


def backfill_hourly_monitor(
    events: DataFrame,
    warehouse: Warehouse,
    first_date: date,
    last_date: date,
    scope: Scope = DEFAULT_SCOPE,
) -> None:
    """Recompute the hourly rows for ``first_date`` through ``last_date`` (inclusive) from ``events``.

    Platforms are derived from the whole scope, but only for the users active in the range. Rows and
    files for all other hours are untouched. Because the mart then mixes two versions of the log, it
    is marked to be rebuilt, rather than patched, by the next update.
    """

    def in_range_expr(time_col: str) -> str:
        return f"{date_of(time_col)} BETWEEN {date_literal(first_date)} AND {date_literal(last_date)}"

    range_events = events.filter(in_range_expr("event_time"))
    active_user_ids = materialize(
        scope.apply(range_events).select("user_id").distinct(), "active-ids"
    )
    user_events = filter_events_by_users(active_user_ids, scope.apply(events))
    hourly_metrics = hourly_tech_monitor(
        range_events, user_data(user_events, scope, ["platform"]), scope
    )
    with exclusive_run(warehouse) as run_number:
        table = warehouse.table(HOURLY_MART)
        existing_hours = (
            table.read().filter(in_range_expr("time")).select("time").distinct()
        )
        table.replace_keys(
            existing_hours, hourly_metrics, run=run_number, events_version=None
        )
