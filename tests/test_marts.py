"""Tests for mart business rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import inf
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ludomart.analytics.jobs import player_timeline_export
from ludomart.marts import activity, battles, jobs, progression, retention, sessions
from ludomart.marts.users import DIMENSIONS, user_data
from ludomart.session import default_settings
from tests.support import NOON, make_event, collect_sorted_tuples


@pytest.fixture
def mart(events_of):
    """Return a helper that builds a mart from event log rows and collects the given columns."""

    def build_mart(mart_fn, rows, *columns):
        events = events_of(rows)
        return collect_sorted_tuples(mart_fn(events, user_data(events)), *columns)

    return build_mart


def test_platform_is_most_frequent_value_with_ties_broken_by_smallest(events_of):
    platforms_by_user = {
        1: ["ios", "web", "web", None, None, None],
        2: ["b", "a"],
        3: ["", "", "ios"],
        4: [None],
        5: ["é", "z"],
    }
    users = user_data(
        events_of(
            [
                make_event(user, platform=value)
                for user, values in platforms_by_user.items()
                for value in values
            ]
        )
    )
    assert collect_sorted_tuples(users, "user_id", "platform") == [
        (1, "web"),
        (2, "a"),
        (3, "other"),
        (4, "other"),
        (5, "z"),
    ]


def test_registration_attributes_use_first_non_null_value(events_of):
    rows = [
        make_event(
            1, 0, "login", "0.35.0", get_request={"utm_campaign": "not a registration"}
        ),
        make_event(1, 10, "registered", "0.32.0", ab_tests={"no_jokers": "on"}),
        make_event(
            1,
            20,
            "registered",
            event_id=-1,
            get_request={"utm_campaign": "a"},
            ab_tests={"no_jokers": "off"},
        ),
        make_event(1, 20, "registered", event_id=-2, get_request={"utm_campaign": "b"}),
        make_event(2, 0, "login"),
    ]
    users = user_data(events_of(rows))
    assert collect_sorted_tuples(
        users, "user_id", "install_time", "utm_campaign", "ab_jockers", "app_version"
    ) == [
        (1, NOON, "b", "on", "0.32.0"),
        (2, NOON, "other", "other", ""),
    ]


def test_daily_mart_filters_by_user_version_and_hourly_mart_by_event_version(mart):
    rows = [
        make_event(1, 0, "registered"),
        make_event(1, 1, "login", "dashboards_test"),
        make_event(1, 2, "payment_completed", None, amount=4.99999),
        make_event(2, 3, "login"),
    ]
    columns = ("total_events", "paying_users", "total_revenue")
    assert mart(
        activity.dau_dashboard, rows, "dau", *columns, "installs", "logins"
    ) == [(1, 3, 1, Decimal("4.9999"), 1, 0)]
    assert mart(activity.hourly_tech_monitor, rows, "active_users", *columns) == [
        (2, 2, 0, 0)
    ]


def test_mau_counts_user_under_every_version_and_wau_under_one(mart):
    rows = [
        make_event(1, version=version)
        for version in ("0.31.0", "0.32.0", "0.32.0", "0.33.0", "0.33.0")
    ]
    assert mart(activity.mau_dashboard, rows, "app_version", "mau") == [
        ("0.31.0", 1),
        ("0.32.0", 1),
        ("0.33.0", 1),
    ]
    assert mart(activity.wau_dashboard, rows, "app_version", "wau") == [("0.32.0", 1)]


def test_stickiness_rounds_half_to_even_and_is_infinite_for_zero_mau(spark):
    def make_metric_df(date_col, metric_col, values):
        rows = [
            {
                date_col: date(2026, month, 1),
                **dict.fromkeys(DIMENSIONS, "x"),
                metric_col: value,
            }
            for month, value in enumerate(values, 1)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    daily = make_metric_df("date", "dau", [1, 3, 201, 3, 5])
    monthly = make_metric_df("month_start", "mau", [32, 32, 20000, 2])
    assert collect_sorted_tuples(
        activity.sticky_factor_dashboard(daily, monthly), "dau", "mau", "sticky_dau_mau"
    ) == [
        (1, 32, 3.12),
        (3, 2, 150.0),
        (3, 32, 9.38),
        (5, 0, inf),
        (201, 20000, 1.0),
    ]


def test_retention_days_start_at_install_hour_and_cohort_size_is_max_group_size(mart):
    rows = [
        make_event(user, "2026-02-02 10:30:00", platform="web") for user in (1, 2, 3)
    ]
    rows += [make_event(4, "2026-02-02 20:00:00", platform="ios")]
    rows += [make_event(1, "2026-02-03 09:59:59"), make_event(2, "2026-02-03 10:05:00")]
    assert mart(
        retention.retention_dashboard,
        rows,
        "day",
        "platform",
        "retained_users",
        "cohort_size",
    ) == [
        (0, "ios", 1, 3),
        (0, "web", 3, 3),
        (1, "web", 1, 3),
    ]


def test_session_starts_when_long_gap_follows_short_gap(mart):
    event_times_by_user = {
        1: "10:00:00 10:10:00 11:00:00 12:00:00 12:05:00 13:00:00",
        2: "10:00:00 11:00:00",
        3: "10:00:00 10:05:59 10:36:00 10:36:30",
        4: "10:00:00 10:05:00 10:35:59",
        5: "10:00:00 10:30:00 11:05:00",
        6: "10:00:00 10:00:00 11:00:00 11:00:09",
    }
    rows = [
        make_event(user, f"2026-03-02 {time}")
        for user, times in event_times_by_user.items()
        for time in times.split()
    ]
    columns = (
        "user_id",
        "session_number",
        "session_duration_seconds",
        "events_in_session",
    )
    assert mart(sessions.session_duration, rows, *columns) == [
        (1, 1, 600, 2),
        (1, 2, 3900, 3),
        (2, 1, 3600, 2),
        (3, 1, 359, 2),
        (3, 2, 30, 2),
        (4, 1, 2159, 3),
        (5, 1, 3900, 3),
        (6, 2, 9, 2),
    ]


def test_tutorial_step_is_the_last_number_between_underscores(mart):
    steps = [
        "a_010_b_02_c",
        "a_1_2_",
        "a_000_b",
        "x\n_007_y",
        "nope",
        "a_5",
        "a_99999999999_b",
        None,
    ]
    rows = [
        make_event(1, name="registered"),
        *(make_event(1, name="tutorial", step=step) for step in steps),
    ]
    assert mart(progression.tutorial, rows, "step", "count") == [
        (None, 4),
        (-1, 1),
        (0, 1),
        (2, 2),
        (7, 1),
    ]


def test_unlock_event_is_attributed_to_unlocked_scene(mart):
    rows = [
        make_event(1, offset, "battle_finish", result="win")
        for offset in (0, 100, 4000)
    ]
    rows += [
        make_event(1, 60, "scene_unlock"),
        make_event(1, 4040, "scene_unlock"),
        make_event(1, 70, "battle_finish", result="Win"),
    ]
    assert mart(
        progression.scene_progression, rows, "scene_number", "time_to_reach", "battles"
    ) == [
        (0, 0, 1),
        (1, 4000, 2),
        (2, 40, 0),
    ]


def test_battle_zero_includes_all_users(mart):
    rows = [
        make_event(1, 0, "battle_finish"),
        make_event(1, 5000, "battle_finish"),
        make_event(2, 9, "battle_finish"),
        make_event(3),
    ]
    assert mart(
        progression.battles_progression, rows, "battle_number", "users", "time_to_reach"
    ) == [
        (0, 3, 0),
        (1, 2, 0),
        (2, 1, 5000),
    ]


def test_battle_without_heroines_uses_none_placeholder(mart):
    teams = [None, [], [None], ["a", "b", "a", None]]
    rows = [
        make_event(1, offset, "battle_start", heroines=team)
        for offset, team in enumerate(teams)
    ]
    assert mart(
        battles.heroines_by_battle, rows, "battle_number", "heroine", "users"
    ) == [
        (1, "_none", 1),
        (2, "_none", 1),
        (3, "_none", 1),
        (4, "a", 1),
        (4, "b", 1),
    ]


def test_upgrades_count_distinct_registered_users(mart):
    rows = [
        make_event(user, name="heroine_upgrade", id="a", final_level=2)
        for user in (1, 1, 2)
    ]
    rows += [make_event(1, name="registered"), make_event(1, name="heroine_upgrade")]
    assert mart(
        battles.heroines_upgrades, rows, "heroine", "final_level", "upgrades"
    ) == [(None, None, 1), ("a", 2, 1)]


def test_early_exit_is_flagged_only_from_third_battle(mart):
    round_results = [
        [],
        [],
        [True] * 10,
        [True, False] * 9 + [None],
        [False] * 10,
        None,
    ]
    rows = [
        make_event(1, offset, "battle_finish", round_results=results)
        for offset, results in enumerate(round_results)
    ]
    outcomes = mart(
        battles.battle_stat,
        [make_event(1, name="registered"), *rows],
        "battle_number",
        "leaved",
    )
    assert outcomes == [(1, 0), (2, 0), (3, 0), (4, 1), (5, 0), (6, 1)]


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (
            jobs.mau_dashboard,
            "mau_dashboard",
            "month_start utm_campaign platform country -app_version",
        ),
        (jobs.scene_progression, "scene_progression", "user_id scene_number"),
        (player_timeline_export, "player_timeline", "position"),
    ],
)
def test_output_is_globally_sorted_when_read_in_filename_order(
    spark, dirty_dir, warehouse, job, table, order
):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job(spark, dirty_dir, out_dir=warehouse.path)
    files = sorted(Path(warehouse.table(table).path).glob("data/*/*.parquet"))
    output = pa.concat_tables(map(pq.read_table, files))
    sort_keys = [
        (name.lstrip("-"), "descending" if name.startswith("-") else "ascending")
        for name in order.split()
    ]
    assert len(files) > 1
    assert output == output.sort_by(sort_keys)
