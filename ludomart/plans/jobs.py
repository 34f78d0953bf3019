"""Full refresh and incremental update jobs over a data directory.

Each job uses the warehouse at ``out_dir``, or a new one by default. Jobs that apply the backlog
first build the marts from the log alone, unless they already exist in the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ludomart.ingest.backlog import append_backlog, get_new_rows
from ludomart.marts.catalog import MARTS, USERS, Mart, select_marts
from ludomart.marts.jobs import hourly_tech_monitor
from ludomart.plans import reports
from ludomart.plans.backfill import HOURLY_MART, backfill_hourly_monitor
from ludomart.plans.drill import refresh_and_fail_at
from ludomart.plans.erasure import erase_accounts
from ludomart.plans.incremental import apply_backlog
from ludomart.plans.invariants import CHECKED_MARTS, check_marts
from ludomart.plans.refresh import (
    has_snapshot,
    refresh,
    refresh_marts,
    resume_refresh,
    served_as,
)
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.event_log import (
    log_path,
    read_backlog,
    read_erasure_requests,
    read_log,
    get_or_create_log_table,
)
from ludomart.sources.payload import with_payload_fields
from ludomart.sources.scratch import materialize
from ludomart.sources.table import Table, Warehouse


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild all fifteen marts from the log, and report each mart's row count and control total."""
    warehouse = refresh_marts(
        spark, log_path(data_dir), Warehouse.at(spark, out_dir).path, scope
    )
    return reports.mart_totals(warehouse.read)


def refresh_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate a refresh failure at the session mart, resume, and report which run built each mart."""
    warehouse = Warehouse.at(spark, out_dir)
    refresh_and_fail_at("session_duration", read_log(spark, data_dir), warehouse, scope)
    resume_refresh(warehouse)
    return reports.build_history(warehouse)


def refresh_next_hour(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Append the backlog to the stored log, run a full refresh, and report how much of each mart changed."""
    warehouse = Warehouse.at(spark, out_dir)
    log_table = get_or_create_log_table(warehouse, data_dir)
    _ensure_marts_built(MARTS, log_table, warehouse, scope)
    before = {mart.name: warehouse.read(mart.name) for mart in MARTS}
    append_backlog(read_backlog(spark, data_dir), log_table)
    refresh(log_table, warehouse, scope)
    return reports.restatement(before, {name: warehouse.read(name) for name in before})


def mart_invariants(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the stored marts against each other and against the log."""
    warehouse = Warehouse.at(spark, out_dir)
    log = read_log(spark, data_dir)
    _ensure_marts_built(select_marts(*CHECKED_MARTS), log, warehouse, scope)
    return check_marts(log, warehouse, scope).report


def refresh_all_marts_incremental(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the backlog to all fifteen marts, and report each mart's row count and control total."""
    return reports.mart_totals(
        _run_incremental_update(MARTS, spark, data_dir, scope, out_dir).read
    )


def user_data_upsert(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the backlog into the user table, and mark each user as inserted, updated or unchanged."""
    warehouse = Warehouse.at(spark, out_dir)
    marts = select_marts(USERS)
    _ensure_marts_built(marts, read_log(spark, data_dir), warehouse, scope)
    before = warehouse.read(USERS)
    apply_backlog(read_backlog(spark, data_dir), warehouse, marts)
    return reports.user_changes(before, warehouse.read(USERS))


def dau_dashboard_incremental(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the backlog to the user table and the daily mart, and return the full daily mart."""
    return _run_incremental_update(
        select_marts("dau_dashboard"), spark, data_dir, scope, out_dir
    ).read("dau_dashboard")


def session_duration_incremental(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the backlog to the user table and the session mart, and return the full session mart."""
    return _run_incremental_update(
        select_marts("session_duration"), spark, data_dir, scope, out_dir
    ).read("session_duration")


def hourly_monitor_backfill(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
    first_date: date = date(2026, 12, 20),
    last_date: date = date(2026, 12, 27),
) -> DataFrame:
    """Backfill a date range of the hourly mart, including backlog events, and return the full mart."""
    warehouse = Warehouse.at(spark, out_dir)
    if not warehouse.table(HOURLY_MART).exists():
        hourly_tech_monitor(spark, data_dir, scope, warehouse.path)
    log = read_log(spark, data_dir)
    events = with_payload_fields(
        log.unionByName(get_new_rows(read_backlog(spark, data_dir), log))
    )
    backfill_hourly_monitor(events, warehouse, first_date, last_date, scope)
    return warehouse.read(HOURLY_MART)


def serve_marts_by_name(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Register the marts in a catalog namespace (new by default) and query their totals before and after an update."""
    namespace = namespace or f"marts_{uuid4().hex}"
    warehouse = served_as(namespace, Warehouse.at(spark, out_dir))

    def snapshot_totals(state: str) -> DataFrame:
        return materialize(
            reports.served_totals(spark, namespace).selectExpr(
                f"'{state}' AS state", "*"
            ),
            state,
        )

    refresh(read_log(spark, data_dir), warehouse, scope)
    refreshed_totals = snapshot_totals("refreshed")
    apply_backlog(read_backlog(spark, data_dir), warehouse)
    return refreshed_totals.union(snapshot_totals("updated"))


def erase_users(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply erasure requests to the stored log and all marts, and report row counts and totals before and after."""
    warehouse = Warehouse.at(spark, out_dir)
    log_table = get_or_create_log_table(warehouse, data_dir)

    def snapshot_totals(suffix: str) -> DataFrame:
        totals = reports.table_totals(log_table.read(), warehouse)
        return materialize(
            totals.toDF("table_name", f"rows_{suffix}", f"total_{suffix}"), "totals"
        )

    _ensure_marts_built(MARTS, log_table.read(), warehouse, scope)
    before = snapshot_totals("before")
    erase_accounts(read_erasure_requests(spark, data_dir), log_table, warehouse)
    comparison = before.join(snapshot_totals("after"), "table_name")
    return comparison.select(
        "table_name", "rows_before", "rows_after", "total_before", "total_after"
    )


def _ensure_marts_built(
    marts: Sequence[Mart], log: DataFrame | Table, warehouse: Warehouse, scope: Scope
) -> None:
    if has_snapshot(warehouse, scope, marts):
        resume_refresh(warehouse, marts)
    else:
        refresh(log, warehouse, scope, marts)


def _run_incremental_update(
    marts: Sequence[Mart],
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    out_dir: str | None,
) -> Warehouse:
    warehouse = Warehouse.at(spark, out_dir)
    _ensure_marts_built(marts, read_log(spark, data_dir), warehouse, scope)
    apply_backlog(read_backlog(spark, data_dir), warehouse, marts)
    return warehouse
