"""Incremental loads and backfills match a full rebuild without double counting."""

from __future__ import annotations
from ludomart.marts.catalog import MARTS
from ludomart.plans.jobs import hourly_monitor_backfill
from tests.dirty_data import BACKLOG, LOG
from tests.support import assert_matches_definition


def test_backfill_is_idempotent(spark, dirty_dir, warehouse):
    hourly_monitor_backfill(spark, dirty_dir, out_dir=warehouse.path)
    rerun_df = hourly_monitor_backfill(spark, dirty_dir, out_dir=warehouse.path)
    assert_matches_definition(rerun_df, "hourly_monitor_backfill", dirty_dir)
