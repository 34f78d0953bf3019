"""Tests for query plan properties that determine whether a job scales to a large event log."""

from __future__ import annotations

import re

import pytest

from ludomart import DEFAULT_SCOPE
from ludomart.analytics import audience, heroines, monetization
from ludomart.ingest.backlog import get_new_rows
from ludomart.marts.catalog import EVENTS, MARTS, USERS
from ludomart.marts.users import user_data
from ludomart.operators.running import select_event_steps, running_count, with_running
from ludomart.session import default_settings
from ludomart.sources.event_log import read_backlog, read_events, read_log
from ludomart.sources.payload import IS_PLAIN
from ludomart.sources.scratch import materialize
from tests.dirty_data import HOT_USER
from tests.support import sample_dir

# Simulate a large log, where nothing is small enough for broadcast joins or partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def tables(spark, dirty_dir):
    """Yield the mart inputs in a session with AQE disabled, so final plans are available without execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with default_settings(
        session, LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        events = read_events(session, dirty_dir)
        yield {EVENTS: events, USERS: materialize(user_data(events), "users")}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_log_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*game_events.*", plan)


@pytest.mark.parametrize(
    "mart", [mart for mart in MARTS if EVENTS in mart.reads], ids=lambda mart: mart.name
)
def test_mart_scans_log_once_with_time_filter_pushdown(tables, plan_of, mart):
    plan = plan_of(mart.rows(tables.get, DEFAULT_SCOPE))
    (scan,) = find_log_scans(plan)
    assert "GreaterThanOrEqual(event_time" in scan and "received_at" not in scan
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python", plan)
    assert not re.search("Filter .*parameters", plan)


def test_unused_payload_column_is_pruned(tables, plan_of):
    (scan,) = find_log_scans(plan_of(audience.version_adoption(tables[EVENTS])))
    assert "parameters" not in scan


def test_most_flat_payloads_skip_json_parser(spark):
    flat_events = read_events(spark, sample_dir("sf0.01")).where(
        "event_name != 'registered'"
    )
    (fast_path_ratio,) = flat_events.selectExpr(f"avg(INT({IS_PLAIN}))").first()
    assert fast_path_ratio > 0.95


@pytest.mark.parametrize(
    ("report", "scans"), [(heroines.heroine_win_rates, 1), (monetization.top_payers, 2)]
)
def test_reused_dataframes_do_not_rescan_log(tables, plan_of, report, scans):
    assert len(find_log_scans(plan_of(report(tables[EVENTS])))) == scans


def test_hot_user_events_are_distributed_across_all_partitions(tables):
    steps = select_event_steps(DEFAULT_SCOPE.apply(tables[EVENTS]))
    numbered_df = with_running(steps, {"number": running_count()}, lookup=tables[USERS])
    partitions_pdf = numbered_df.selectExpr(
        "user_id", "number", "spark_partition_id() AS task"
    ).toPandas()
    partition_shares = partitions_pdf.task[
        partitions_pdf.user_id == HOT_USER
    ].value_counts(normalize=True)
    assert len(partition_shares) == 8 and partition_shares.max() < 0.3


@pytest.mark.parametrize(
    "mart", [mart for mart in MARTS if USERS in mart.reads], ids=lambda mart: mart.name
)
def test_mart_does_not_broadcast_user_table(spark, dirty_dir, plan_of, mart):
    events = read_events(spark, dirty_dir)
    assert "Broadcast" not in plan_of(
        mart.rows({EVENTS: events, USERS: user_data(events)}.get, DEFAULT_SCOPE)
    )


def test_backlog_ids_are_not_broadcast(spark, dirty_dir, plan_of):
    assert "Broadcast" not in plan_of(
        get_new_rows(read_backlog(spark, dirty_dir), read_log(spark, dirty_dir))
    )
