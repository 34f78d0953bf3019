"""Reconciliation checks of the stored marts against each other and against the log."""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.functions.times import week_start
from ludomart.marts.catalog import USERS
from ludomart.marts.users import registered
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.table import Warehouse

logger = logging.getLogger(__name__)

REPORT_TABLE = "mart_invariants"


class ControlTotal(NamedTuple):
    """The sum of an expression over a stored mart or an aggregate of the log."""

    source: str
    of: str


class ValidationResult(NamedTuple):
    """A report with both totals for every check, and the names of the failed checks."""

    report: DataFrame
    failed: list[str]


_USER_WEEKS = "user weeks in the log"
_BATTLERS = "registered battlers in the log"

# Pairs of control totals that must be equal.
CHECKS = {
    "battle_zero": (
        ControlTotal(USERS, "1"),
        ControlTotal("battles_progression", "IF(battle_number = 0, users, 0)"),
    ),
    "day_zero": (
        ControlTotal(USERS, "1"),
        ControlTotal("retention_dashboard", "IF(day = 0, retained_users, 0)"),
    ),
    "installs": (
        ControlTotal(USERS, "IF(app_version != '', 1, 0)"),
        ControlTotal("dau_dashboard", "installs"),
    ),
    "sticky_rows": (
        ControlTotal("dau_dashboard", "1"),
        ControlTotal("sticky_factor_dashboard", "1"),
    ),
    "weekly_users": (
        ControlTotal(_USER_WEEKS, "1"),
        ControlTotal("wau_dashboard", "wau"),
    ),
    "hourly_events": (
        ControlTotal(_USER_WEEKS, "count"),
        ControlTotal("hourly_tech_monitor", "total_events"),
    ),
    "won_battles": (
        ControlTotal("scene_progression", "battles"),
        ControlTotal("photo_progression", "battles"),
    ),
    "finished_battles": (
        ControlTotal(_BATTLERS, "count"),
        ControlTotal("battle_stat", "battles"),
    ),
}

CHECKED_MARTS = sorted(
    {total.source for pair in CHECKS.values() for total in pair}
    - {_USER_WEEKS, _BATTLERS}
)


def check_marts(
    log: DataFrame, warehouse: Warehouse, scope: Scope = DEFAULT_SCOPE
) -> ValidationResult:
    """Run all checks, write the report to the warehouse, and log an error if any fail."""
    report = warehouse.store(REPORT_TABLE, _compute_check_values(log, warehouse, scope))
    failed_checks = sorted(
        row.check_name for row in report.filter("NOT holds").collect()
    )
    if failed_checks:
        logger.error(
            "the marts in %s fail these checks: %s",
            warehouse.path,
            ", ".join(failed_checks),
        )
    return ValidationResult(report, failed_checks)


def _compute_check_values(
    log: DataFrame, warehouse: Warehouse, scope: Scope
) -> DataFrame:
    sources = {name: warehouse.read(name) for name in CHECKED_MARTS}
    battle_counts = (
        scope.in_window(log)
        .filter("event_name = 'battle_finish'")
        .groupBy("user_id")
        .count()
    )
    sources[_BATTLERS] = battle_counts.join(
        registered(sources[USERS]), "user_id", "left_semi"
    )
    sources[_USER_WEEKS] = (
        scope.apply(log).groupBy("user_id", *aliased_columns(week=week_start())).count()
    )
    return (
        reduce(
            DataFrame.union,
            (_compute_source_totals(name, df) for name, df in sources.items()),
        )
        .groupBy("check_name")
        .agg(
            *aliased_columns(
                left_value="max(IF(side = 0, value, NULL))",
                right_value="max(IF(side = 1, value, NULL))",
            )
        )
        .selectExpr("*", "left_value = right_value AS holds")
    )


def _compute_source_totals(source: str, df: DataFrame) -> DataFrame:
    """Compute all control totals for one source in a single pass."""
    total_exprs = [
        f"struct({quoted(check_name)} AS check_name, {side} AS side, coalesce(sum({total.of}), 0) AS value)"
        for check_name, pair in CHECKS.items()
        for side, total in enumerate(pair)
        if total.source == source
    ]
    return df.agg(
        *aliased_columns(totals=f"array({', '.join(total_exprs)})")
    ).selectExpr("inline(totals)")
