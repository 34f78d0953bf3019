"""Jobs stay correct and parallel when most rows are one user's burst within seconds or duplicates of a few events."""

from __future__ import annotations

from random import Random

import pytest

from ludomart import DEFAULT_SCOPE
from ludomart.cli import jobs
from ludomart.operators import slices
from ludomart.sources.event_log import read_log
from tests.dirty_data import HOT_USER, LOG
from tests.support import (
    assert_matches_definition,
    make_event,
    run_concurrently,
    collect_sorted_tuples,
    write_data_dir,
)

SEQUENCE_JOBS = (
    "scene_progression",
    "battles_progression",
    "event_paths",
    "first_purchase_funnel",
    "payment_conversion",
    "losing_streak_quits",
    "heroine_level_at_battle",
    "late_arrival_profile",
    "player_timeline_export",
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(slices, "HARMLESS_ROWS", 100)
    monkeypatch.setattr(slices, "ROWS_PER_RANK_SLICE", 64)


@pytest.fixture(scope="module")
def burst_dir(tmp_path_factory):
    random = Random(9)
    burst = [
        make_event(
            HOT_USER,
            random.randrange(3),
            row["event_name"],
            event_id=event_id,
            raw=row["parameters"],
        )
        for event_id, row in enumerate(LOG, 10**6)
    ]
    duplicates = [make_event(HOT_USER, 1, "scene_unlock", event_id=2 * 10**6)] * len(
        LOG
    )
    return write_data_dir(
        tmp_path_factory.mktemp("burst"), [*LOG, *burst, *burst[:20] * 30, *duplicates]
    )


def test_measure_skew_distinguishes_burst_from_hot_user(spark, dirty_dir, burst_dir):
    assert slices.measure_skew(DEFAULT_SCOPE.apply(read_log(spark, burst_dir))).crowded
    assert not slices.measure_skew(
        DEFAULT_SCOPE.apply(read_log(spark, dirty_dir))
    ).crowded


def test_only_hot_user_is_sliced(spark, dirty_dir):
    events_df = DEFAULT_SCOPE.apply(read_log(spark, dirty_dir))
    assert set(
        collect_sorted_tuples(
            events_df.filter(slices.measure_skew(events_df).busy), "user_id"
        )
    ) == {(HOT_USER,)}


def test_duplicate_rows_are_spread_across_rank_slices(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_RANK_SLICE", 1 << 30)
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "id DIV 8000 AS event_id"
    )
    assert (
        slices.with_rank_slices(duplicates_df, ["event_id"], "slice")
        .select("slice")
        .distinct()
        .count()
        >= 6
    )


def test_sequence_jobs_match_sql_definitions(spark, burst_dir):
    run_concurrently(
        lambda name: assert_matches_definition(
            jobs()[name](spark, burst_dir), name, burst_dir
        ),
        SEQUENCE_JOBS,
    )
