"""Tests for full refreshes, restarts, retries, locking and data quality checks."""

from __future__ import annotations

import re
import time
from dataclasses import replace

import pytest

from ludomart import Scope
from ludomart.cli import main
from ludomart.marts.catalog import EVENTS, MARTS, USERS, Mart, select_marts
from ludomart.marts.users import user_data
from ludomart.plans.invariants import REPORT_TABLE
from ludomart.plans.runs import DEFAULT_RETRY_POLICY, RunInProgressError, exclusive_run
from ludomart.sources.event_log import log_path, read_log
from ludomart.sources.files import Journal
from ludomart.sources.payload import EVENT_COLUMNS, parse_log
from tests.support import (
    assert_matches_definition,
    run_concurrently,
    collect_sorted_tuples,
)

NO_DELAY_RETRY_POLICY = replace(DEFAULT_RETRY_POLICY, pause_seconds=0)


def make_flaky_mart(source: str, name: str, failures: int = 0) -> Mart:
    """Create a lightweight mart whose build fails `failures` times before succeeding."""
    remaining_failures = iter(range(failures))

    def build(df, scope):
        if next(remaining_failures, None) is not None:
            raise ConnectionError(name)
        return (scope.apply(df) if source == EVENTS else df).select("event_id")

    return Mart(name, build, "1", reads=(source,))


@pytest.fixture
def log(spark, dirty_dir):
    return read_log(spark, dirty_dir)


def test_refresh_builds_correct_marts_and_check_detects_corruption(
    dirty_dir, warehouse
):
    path_args = ["--log", log_path(dirty_dir), "--warehouse", warehouse.path]
    assert main(["refresh", *path_args]) == 0
    run_concurrently(
        lambda mart: assert_matches_definition(
            warehouse.read(mart.name), mart.name, dirty_dir
        ),
        MARTS,
    )
    warehouse.store(
        "wau_dashboard", warehouse.read("wau_dashboard").filter("platform != 'ios'")
    )
    assert main(["check", *path_args]) == 1
    assert collect_sorted_tuples(
        warehouse.read(REPORT_TABLE).filter("NOT holds"), "check_name"
    ) == [("weekly_users",)]


def test_select_marts_returns_dependency_order():
    names = [mart.name for mart in select_marts("sticky_factor_dashboard")]
    assert names == [USERS, "dau_dashboard", "mau_dashboard", "sticky_factor_dashboard"]
    with pytest.raises(KeyError):
        select_marts("yau_dashboard")


@pytest.mark.parametrize(
    "mart", [mart for mart in MARTS if USERS in mart.reads], ids=lambda mart: mart.name
)
def test_mart_requires_only_declared_columns(log, mart):
    events = parse_log(log)
    inputs = {
        EVENTS: events.select(*EVENT_COLUMNS, *mart.fields),
        USERS: user_data(events, attributes=mart.attributes),
    }
    assert set(mart.additive) <= set(mart.rows(inputs.get, Scope()).columns)


def test_lease_of_killed_run_expires(spark, warehouse):
    Journal(spark, f"{warehouse.path}/_runs").write(
        1, {"run": 1, "state": "running", "expires": time.time() - 1}
    )
    with exclusive_run(warehouse) as run_id:
        assert run_id == 2


def test_run_cannot_commit_after_losing_lease(spark, warehouse):
    with pytest.raises(RunInProgressError), exclusive_run(warehouse):
        Journal(spark, f"{warehouse.path}/_runs").write(
            2, {"run": 2, "state": "running", "expires": time.time() + 60}
        )
        warehouse.store("scores", spark.range(1))
    assert not warehouse.table("scores").exists()


def test_single_mart_rebuild_is_rejected_during_another_run(
    spark, dirty_dir, warehouse
):
    with exclusive_run(warehouse), pytest.raises(RunInProgressError):
        main(["run", USERS, "--data", dirty_dir, "--warehouse", warehouse.path])
