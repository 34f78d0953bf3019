"""Jobs that rebuild a single mart directly from the event log in a data directory.

Each job overwrites its table in the warehouse at ``out_dir`` (by default a new warehouse in the shared working
directory) and returns the stored rows. To build all marts, a refresh is cheaper: it parses the log
and builds the user table only once.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from ludomart.marts import battles, users
from ludomart.marts.catalog import (
    EVENTS,
    USERS,
    Mart,
    select_marts,
    store_in_dependency_order,
)
from ludomart.plans.runs import exclusive_run
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.event_log import read_events
from ludomart.sources.table import Warehouse


def _rebuild(
    mart_name: str,
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    out_dir: str | None,
) -> DataFrame:
    """Rebuild a mart after its dependencies. A user table with a single consumer is column-pruned and not stored."""
    warehouse = Warehouse.at(spark, out_dir)
    *dependencies, target_mart = select_marts(mart_name)
    tables = {EVENTS: read_events(spark, data_dir)}
    if [mart.name for mart in dependencies] == [USERS]:
        tables[USERS], dependencies = (
            users.user_data(tables[EVENTS], scope, target_mart.attributes),
            [],
        )

    def store_mart(mart: Mart) -> None:
        tables[mart.name] = warehouse.store(
            mart.name, mart.in_order(mart.rows(tables.get, scope))
        )

    # A new warehouse is private to this run, so only a caller-provided one needs a lock.
    with exclusive_run(warehouse) if out_dir else nullcontext():
        store_in_dependency_order(spark, [*dependencies, target_mart], store_mart)
    return tables[mart_name]


def user_data(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the user table: install time, platform, country, campaign, A/B test group and version."""
    return _rebuild("user_data", spark, data_dir, scope, out_dir)


def dau_dashboard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the daily mart of active users, payers, revenue, events, installs and logins."""
    return _rebuild("dau_dashboard", spark, data_dir, scope, out_dir)


def mau_dashboard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of monthly active users by active version."""
    return _rebuild("mau_dashboard", spark, data_dir, scope, out_dir)


def wau_dashboard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of weekly active users by most-used version."""
    return _rebuild("wau_dashboard", spark, data_dir, scope, out_dir)


def sticky_factor_dashboard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the DAU and MAU marts, then derive the stickiness mart from the stored tables."""
    return _rebuild("sticky_factor_dashboard", spark, data_dir, scope, out_dir)


def retention_dashboard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of active users by day since install."""
    return _rebuild("retention_dashboard", spark, data_dir, scope, out_dir)


def hourly_tech_monitor(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the hourly health monitoring mart."""
    return _rebuild("hourly_tech_monitor", spark, data_dir, scope, out_dir)


def session_duration(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of play sessions."""
    return _rebuild("session_duration", spark, data_dir, scope, out_dir)


def tutorial(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of registrations and tutorial events per step."""
    return _rebuild("tutorial", spark, data_dir, scope, out_dir)


def scene_progression(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of elapsed time and wins per unlocked scene."""
    return _rebuild("scene_progression", spark, data_dir, scope, out_dir)


def photo_progression(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of elapsed time and wins per unlocked photo."""
    return _rebuild("photo_progression", spark, data_dir, scope, out_dir)


def battles_progression(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the funnel of users by the number of battles they finished."""
    return _rebuild("battles_progression", spark, data_dir, scope, out_dir)


def heroines_by_battle(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of heroine picks by battle number."""
    return _rebuild("heroines_by_battle", spark, data_dir, scope, out_dir)


def heroines_upgrades(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of users per heroine and level reached."""
    return _rebuild("heroines_upgrades", spark, data_dir, scope, out_dir)


def battle_stat(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the mart of battle results and early exits."""
    return _rebuild("battle_stat", spark, data_dir, scope, out_dir)


def battle_round_facts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the fact rows underlying ``battle_stat``: one per finished battle, with its round counts."""
    events = read_events(spark, data_dir)
    battles_df = battles.finished_battles(
        events, users.user_data(events, scope, ["app_version"]), scope
    )
    return battles_df.select(
        "user_id",
        "battle_number",
        "event_time",
        "result",
        "rounds",
        "wins",
        "loses",
        "leaved",
    )
