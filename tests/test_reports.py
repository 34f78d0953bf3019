"""Boundary tests for report logic, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ludomart.analytics import (
    attribution,
    audience,
    cohorts,
    experiments,
    heroines,
    jobs,
    monetization,
    pacing,
    timeline,
    traffic,
    visits,
)
from ludomart.functions.times import DAY, WEEK
from ludomart.marts.users import user_data
from ludomart.quality import accounts, arrival, campaigns, coverage
from tests.support import to_datetime, make_event, collect_sorted_tuples, write_data_dir

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given log rows."""
    return lambda job, rows: job(spark, write_data_dir(tmp_path / "data", rows))


def make_payment(user_id, ts, amount):
    return make_event(user_id, ts, "payment_completed", amount=amount)


def make_registration(user_id, ts=0, campaign=None, arm=None, **payload):
    return make_event(
        user_id,
        ts,
        "registered",
        get_request={"utm_campaign": campaign},
        ab_tests={"no_jokers": arm},
        **payload,
    )


def test_payment_converts_when_next_step_is_completion_within_timeout(events_of):
    steps = [
        (0, "started"),
        (5, "started"),
        (1805, "completed"),
        (1806, "completed"),
        (2000, "started"),
    ]
    rows = [
        make_event(1, ts, f"payment_{step}")
        for ts, step in [*steps, (3801, "completed")]
    ]
    logins = [make_event(1, platform="web"), make_event(1, platform="web")] + [
        make_event(1, platform="ios")
    ] * 3
    result = monetization.payment_conversion(events_of(rows * 2 + logins))
    assert collect_sorted_tuples(result.drop("date")) == [("web", 3, 1, 2, 1 / 3, 1800)]


def test_gap_of_exactly_30_minutes_does_not_end_session(events_of):
    sessions = visits.inactivity_sessions(
        events_of([make_event(1, ts) for ts in (0, 1800, 3601)])
    )
    assert collect_sorted_tuples(sessions, "session_number", "events") == [
        (1, 2),
        (2, 1),
    ]


def test_peak_concurrency_counts_user_once_and_spans_midnight(events_of):
    rows = [
        make_event(1, "2026-03-02 23:58:00"),
        make_event(1, "2026-03-03 00:01:00"),
        make_event(2, "2026-03-03 00:06:00"),
    ]
    assert collect_sorted_tuples(traffic.peak_concurrent_users(events_of(rows))) == [
        (date(2026, 3, 2), 1, datetime(2026, 3, 2, 23, 58), 120),
        (date(2026, 3, 3), 1, datetime(2026, 3, 3), 660),
    ]


def test_user_leaves_rolling_window_after_seven_days(events_of):
    counts = audience.rolling_active_users(
        events_of([make_event(1, 0), make_event(1, 3 * DAY)])
    )
    assert collect_sorted_tuples(
        counts.selectExpr("count(*)", "sum(dau)", "sum(users_7d)", "max(users_30d)")
    ) == [(335, 2, 10, 1)]


def test_survival_curve_censors_recently_active_players(events_of):
    activity_ranges = {
        1: ("12-17", "12-17"),
        2: ("12-18", "12-18"),
        3: ("12-10", "12-15"),
        4: ("12-10", "12-30"),
    }
    rows = [
        make_event(user_id, f"2026-{day}")
        for user_id, days in activity_ranges.items()
        for day in days
    ]
    curve = cohorts.player_survival(events_of(rows)).drop("utm_campaign")
    assert collect_sorted_tuples(curve) == [
        (0, 4, 1, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (20, 1, 0, 1, 0.375),
    ]


def test_heroine_level_at_battle_uses_latest_level_not_highest(events_of):
    def make_battle(ts):
        return [
            make_event(1, ts, "battle_start", heroines=["a"]),
            make_event(1, ts + 1, "battle_finish", result="win"),
        ]

    upgrades = [
        make_event(1, ts, "heroine_upgrade", id="a", final_level=level)
        for ts, level in [(5, 9), (6, 2), (7, "x")]
    ]
    result = heroines.heroine_level_at_battle(
        events_of([*make_battle(0), *upgrades, *make_battle(DAY)])
    )
    assert collect_sorted_tuples(result, "level", "battles", "wins") == [
        (None, 1, 1),
        (2, 1, 1),
    ]


def test_win_resets_losing_streak_and_gap_over_one_week_counts_as_quit(events_of):
    results = {0: "lose", 1: None, 1 + WEEK: "win", 2 + 2 * WEEK: "lose"}
    rows = [
        make_event(1, ts, "battle_finish", result=result)
        for ts, result in results.items()
    ]
    streaks = pacing.losing_streak_quits(events_of(rows))
    assert collect_sorted_tuples(streaks, "streak", "battles", "quits") == [
        (0, 1, 1),
        (1, 2, 1),
        (2, 1, 0),
    ]


def test_repeat_purchases_exclude_refunds_duplicates_and_resent_payments(events_of):
    rows = [
        make_event(1, ts, "payment_completed", amount=amount)
        for ts, amount in [(0, 2), (5, -2), (9, 3)]
    ]
    resent_payments = [
        make_event(2, 0, "payment_completed", amount=1) for _ in range(2)
    ]
    result = monetization.repeat_purchases(events_of(rows + resent_payments * 2))
    assert collect_sorted_tuples(result) == [
        (1, 2, 3, 1, 0.5, 9),
        (2, 1, 3, 0, 0, None),
    ]


def test_events_60_seconds_apart_are_not_in_same_burst_window(events_of):
    rows = [
        make_event(1, ts, country=country)
        for ts, country in [(0, "US"), (60, "us"), (119, ""), (3600, None)]
    ]
    assert collect_sorted_tuples(accounts.find_burst_accounts(events_of(rows))) == [
        (1, 4, 2, 3, 4, 2)
    ]


def test_late_uploads_are_not_reported_as_clock_offsets(events_of):
    delays = {
        "mostly late": [1, 9000, 9000, 9000, 9000],
        "always late, by chance amounts": [900, 5000, DAY],
        "too seldom seen": [3600, 3600],
        "just tolerable": [300, 300, 300],
        "fast": [-3600, -3599, -3540, DAY],
        "slow": [301, 302, 303],
    }
    rows = [
        make_event(user_id, day * DAY, received=day * DAY + delay)
        for user_id, user_delays in enumerate(delays.values())
        for day, delay in enumerate(user_delays)
    ]
    late_batch = [make_event(9, ts, received=7200) for ts in range(5)]
    assert collect_sorted_tuples(
        arrival.estimate_clock_offsets(events_of(rows + late_batch))
    ) == [(4, 4, 3600), (5, 3, -301)]


def test_campaign_variants_normalize_case_and_unicode_form_but_keep_accents(events_of):
    composed = "caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    decomposed = "cafe\N{COMBINING ACUTE ACCENT}"
    names = [composed, composed, decomposed, f" {composed.upper()}", "cafe"]
    rows = [
        make_event(user_id, name="registered", get_request={"utm_campaign": name})
        for user_id, name in enumerate(names)
    ]
    assert collect_sorted_tuples(
        campaigns.find_campaign_name_variants(user_data(events_of(rows)))
    ) == [
        (names[3], 1, composed, 4),
        (decomposed, 1, composed, 4),
        (composed, 2, composed, 4),
    ]


def test_audit_flags_versions_misclassified_by_lexicographic_order(events_of):
    expected_flags = {
        "0.30.10": True,
        "0.30.3": False,
        "0.31": None,
        "0.4.0": True,
        f"0.1{'0' * 30}.0": True,
    }
    audit = coverage.audit_scope_filter(
        events_of([make_event(1, version=version) for version in expected_flags])
    )
    assert (
        dict(collect_sorted_tuples(audit, "app_version", "misjudged")) == expected_flags
    )


def test_release_health_ignores_unmatched_and_duplicate_completions_and_includes_old_releases(
    events_of,
):
    steps = [
        "battle_finish",
        "battle_start",
        "battle_start",
        "client_error",
        "battle_finish",
        "battle_finish",
    ]
    rows = [make_event(1, ts, name, "0.30.10") for ts, name in enumerate(steps)]
    payment_steps = [
        (0, "started"),
        (1800, "completed"),
        (2000, "started"),
        (3801, "completed"),
    ]
    rows += [
        make_event(2, ts, f"payment_{step}", "0.30.10") for ts, step in payment_steps
    ] + [make_event(3, version="dashboards_test")]
    assert collect_sorted_tuples(traffic.release_health(events_of(rows * 2))) == [
        ("0.30.10", 2, 10, 1, 0.5, 0.5, 0.5)
    ]


def test_payment_is_attributed_across_prior_touchpoints(events_of):
    rows = [
        make_payment(1, 0, 5),
        make_registration(1, 0, "a"),
        make_registration(1, 1, "b"),
        make_registration(1, 2, ""),
    ]
    rows += [
        make_payment(1, 3, 8),
        make_registration(1, 40 * DAY, "b"),
        make_payment(1, 41 * DAY, -3),
        make_registration(1, 42 * DAY, "c"),
    ]
    assert collect_sorted_tuples(
        attribution.campaign_attribution(events_of(rows * 2))
    ) == [
        (MARCH, "a", 1, 8, 0, 4),
        (MARCH, "b", 1, 0, 8, 4),
        (MARCH, "other", 1, 5, 5, 5),
        (APRIL, "a", 1, -3, 0, -1),
        (APRIL, "b", 1, 0, -3, -2),
    ]


def test_validity_period_ends_when_attribute_changes(events_of):
    reported_platforms = [
        (0, None),
        (1, "other"),
        (2, "ios"),
        (3, ""),
        (4, "web"),
        (4, "ios"),
    ]
    rows = [
        make_event(1, ts, platform=platform) for ts, platform in reported_platforms
    ] + [make_event(1, 9, version="0.32.0")]
    history = timeline.attribute_history(events_of(rows * 2))
    assert collect_sorted_tuples(
        history, "period_number", "platform", "valid_to", "events"
    ) == [
        (1, "other", to_datetime(2), 2),
        (2, "ios", to_datetime(4), 2),
        (3, "web", to_datetime(4), 1),
        (4, "ios", to_datetime(9), 1),
        (5, "ios", None, 1),
    ]


def test_assignment_balance_counts_only_on_and_off_arms(events_of):
    arms = ["on", "on", "on", "off", "On", None]
    users = user_data(
        events_of(
            [make_registration(user_id, arm=arm) for user_id, arm in enumerate(arms)]
        )
    )
    assert collect_sorted_tuples(
        experiments.assignment_balance(users).filter("attribute = 'all'")
    ) == [("all", None, 3, 1, 1.0)]


def test_ab_summary_uses_welch_t_statistic_and_arm_from_first_registration(report):
    rows = [
        make_registration(user_id, arm=arm)
        for user_id, arm in enumerate(["on", "on", "off", "off", ""])
    ]
    rows += [
        make_registration(0, 1, arm="off"),
        make_payment(0, 2, 8),
        make_payment(2, 2, 6),
    ]
    assert collect_sorted_tuples(
        report(jobs.ab_test_summary, rows).filter("metric = 'revenue'").drop("metric")
    ) == [
        ("off", 2, 3, 18, None),
        ("on", 2, 4, 32, 0.2),
        ("other", 1, 0, None, None),
    ]


def test_cube_counts_distinct_users_per_cell_and_includes_zero_revenue_payers(report):
    rows = [
        make_event(1, platform="web"),
        make_event(1, platform="ios"),
        make_payment(1, 1, "free"),
        make_event(3, platform="tv"),
    ]
    cube = report(
        jobs.active_users_cube,
        [
            *rows,
            make_payment(2, "2026-03-31 23:59:59", 6),
            make_payment(2, "2026-04-01", 50),
        ],
    )
    cells = cube.filter(
        "month_start = '2026-03-01' AND utm_campaign IS NULL AND country IS NULL"
    )
    assert collect_sorted_tuples(
        cells, "platform", "active_users", "paying_users", "arpu", "arppu"
    ) == [
        (None, 3, 2, 2, 3),
        ("ios", 1, 1, 0, 0),
        ("other", 1, 1, 6, 6),
        ("tv", 1, 0, 0, None),
    ]


def test_growth_accounting_starts_weeks_on_monday_and_omits_churn_after_window(report):
    timestamps = ["2026-12-06 23:59:59", "2026-12-07", "2026-12-28"]
    assert collect_sorted_tuples(
        report(
            jobs.weekly_growth_accounting, [make_event(1, ts) for ts in timestamps]
        ).drop("utm_campaign")
    ) == [
        (date(2026, 11, 30), 1, 0, 0, 0),
        (date(2026, 12, 7), 0, 1, 0, 0),
        (date(2026, 12, 14), 0, 0, 0, 1),
        (date(2026, 12, 28), 0, 0, 1, 0),
    ]


def test_version_adoption_uses_last_event_per_day_and_counts_downgrade_as_switch(
    report,
):
    version_usage = [
        (1, 0, "0.33"),
        (1, 0, "0.32"),
        (1, 9 * DAY, "0.31"),
        (2, 9 * DAY, "0.32"),
    ]
    adoption = report(
        jobs.version_adoption,
        [
            make_event(user_id, ts, version=version)
            for user_id, ts, version in version_usage
        ],
    )
    counts = [row[1:] for row in collect_sorted_tuples(adoption)]
    assert counts == [
        ("0.32", 1, 1, 0, 1),
        ("0.31", 1, 0.5, 1, 0),
        ("0.32", 1, 0.5, 0, 1),
    ]


def test_retention_day_starts_at_install_hour_and_must_be_complete(report):
    visits_by_user = {
        1: ["12-30 00:59", "12-31 00:00"],
        2: ["12-30 01:00"],
        3: ["12-29 00:00", "12-31 00:00"],
    }
    rows = [
        make_event(user_id, f"2026-{ts}")
        for user_id, timestamps in visits_by_user.items()
        for ts in timestamps
    ]
    assert collect_sorted_tuples(report(jobs.retention_rates, rows)) == [
        (date(2026, 12, 28), "other", 1, 2, 1, 2, 0.5)
    ]


def test_lifetime_value_fills_days_without_payments_and_subtracts_refunds(report):
    rows = [
        make_event(1, 3599),
        make_payment(1, DAY - 1, 10),
        make_payment(1, 2 * DAY, -4),
        make_event(2, 0),
    ]
    curve = report(jobs.cohort_lifetime_value, rows).drop(
        "install_month", "utm_campaign"
    )
    assert collect_sorted_tuples(curve) == [
        (0, 2, 1, 10, 10, 5),
        (1, 2, 1, 0, 10, 5),
        (2, 2, 1, -4, 6, 3),
    ]


def test_top_payers_breaks_ties_by_lowest_id_and_computes_share_over_all_payers(report):
    rows = [make_payment(user_id, 0, 1) for user_id in range(1, 12)] + [
        make_payment(20, 0, 9),
        make_payment(0, 0, 5),
        make_payment(0, 1, -7),
    ]
    top_payers = collect_sorted_tuples(
        report(jobs.top_payers, rows), "rank", "user_id", "share"
    )
    assert top_payers == [
        (1, 20, 0.45),
        *((user_id + 1, user_id, 0.05) for user_id in range(1, 10)),
    ]


def test_anomaly_baseline_uses_same_hour_of_previous_28_days(report):
    rows = [make_event(1, "2026-03-01 10:59:59")] * 28 + [
        make_event(1, "2026-03-29 10:00")
    ] * 3
    scored_df = report(jobs.hourly_anomalies, rows).filter("z_score IS NOT NULL")
    hourly_rows = collect_sorted_tuples(
        scored_df, "time", "events", "baseline_mean", "z_score"
    )
    assert hourly_rows[0] == (
        datetime(2026, 3, 2, 10),
        0,
        1,
        pytest.approx(-1 / 28**0.5),
    )
    assert hourly_rows[27] == (
        datetime(2026, 3, 29, 10),
        3,
        1,
        pytest.approx(2 / 28**0.5),
    )
    assert (hourly_rows[28][2], len(hourly_rows)) == (3 / 28, 56)


def test_event_paths_allow_30_minute_gaps_and_skip_null_event_names(report):
    steps = [(0, "a"), (1, None), (1800, ""), (3600, "c"), (5400, "d"), (7201, "e")]
    paths = report(
        jobs.event_paths, [make_event(1, ts, name) for ts, name in steps] * 2
    )
    assert collect_sorted_tuples(paths) == [
        ("", "c", "d", 1, 1, 1),
        ("a", "", "c", 1, 1, 0),
    ]


def test_skipped_tutorial_step_counts_as_reached(report):
    steps = [(1, "t_1_x"), (1, "t_1_x"), (2, "t_1_x_3_y"), (3, "none")]
    rows = [
        make_event(user_id, name="tutorial", step=step) for user_id, step in steps
    ] + [make_registration(3)]
    dropoff = report(jobs.tutorial_dropoff, rows).drop("platform")
    assert collect_sorted_tuples(dropoff) == [
        (-1, 1, 3, 1, 1 / 3),
        (1, 1, 2, 1, 0.5),
        (3, 1, 1, 1, 1),
    ]


def test_pacing_uses_lower_median_and_counts_battles_since_last_unlock(report):
    steps = [
        (1, 0, "login"),
        (1, 10, "battle_finish"),
        (1, 10, "scene_unlock"),
        (1, 10, "battle_finish"),
    ]
    steps += [
        (1, 11, "battle_finish"),
        (1, 50, "scene_unlock"),
        (2, 0, "login"),
        (2, 30, "scene_unlock"),
    ]
    assert collect_sorted_tuples(
        report(jobs.scene_pacing, [make_event(*step) for step in steps])
    ) == [
        (1, 2, 10, 30, 0, 1),
        (2, 1, 50, 50, 2, 1),
    ]


def test_battle_finish_matches_only_immediately_preceding_start(events_of):
    starts = [
        make_event(1, ts, "battle_start", heroines=team)
        for ts, team in [(0, ["a"]), (1, ["a", "a"]), (2 * DAY, [])]
    ]
    finishes = [
        make_event(1, DAY + offset, "battle_finish", result=result)
        for offset, result in [(1, "Win"), (2, "win")]
    ]
    rates = heroines.heroine_win_rates(events_of(starts * 2 + finishes)).drop(
        "app_version"
    )
    assert collect_sorted_tuples(rates) == [
        ("_none", 1, 0, 0, None, None),
        ("a", 2, 1, 0, 0, DAY),
    ]


def test_delay_buckets_include_upper_bound(events_of):
    delays = [-1, 0, 0, 60, 61, 3600, 3601, DAY, DAY + 1]
    rows = [
        make_event(1 if delay >= 0 else 2, -delay, received=0) for delay in delays
    ] + [make_event(1, None, received=0)]
    profile = arrival.late_arrival_profile(events_of(rows)).drop("received_date")
    assert collect_sorted_tuples(profile) == [(10, 1, 1, 3, 2, 2, 1, 6, DAY + 1)]


def test_unmatched_user_gets_empty_attributes_instead_of_other(events_of):
    users = user_data(events_of([make_event(1), make_event(2, version="0.1")]))
    fresh_events = events_of(
        [make_event(1)] * 2
        + [make_event(2), make_event(3), make_event(3, version="0.1"), make_event(None)]
    )
    attributed_df = coverage.attribute_fresh_events(fresh_events, users)
    assert collect_sorted_tuples(
        attributed_df, "install_date", "platform", "users", "events"
    ) == [
        (date(1970, 1, 1), "", 2, 2),
        (date(2026, 3, 2), "other", 1, 2),
    ]
