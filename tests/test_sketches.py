"""Tests that estimates stay within their error bounds, even when the data far exceeds sketch capacity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import duckdb
import pytest

from ludomart.sketches import frequent, jobs
from tests.dirty_data import LOG
from tests.support import (
    make_event,
    query_duckdb,
    collect_sorted_tuples,
    write_data_dir,
)


@pytest.fixture(scope="module", params=["dirty", "crowded"])
def data_dir(request, dirty_dir, tmp_path_factory):
    """Provide the dirty log, or a six-week log of 200,000 users with a few near the heavy-hitter threshold."""
    if request.param == "dirty":
        return dirty_dir
    output_dir = write_data_dir(tmp_path_factory.mktemp("crowded"))
    duckdb.sql("""SELECT n AS event_id,
                  CASE WHEN n % 3 = 0 THEN -1 WHEN n % 61 = 0 THEN -2 WHEN n % 149 = 0 THEN -3
                       ELSE (hash(n) % 200000)::BIGINT END AS user_id,
                  TIMESTAMP '2026-03-10' + to_seconds(6 * n) AS event_time, 'battle_finish' AS event_name,
                  '0.3' || (1 + n % 2) AS app_version, '{}' AS parameters, event_time AS received_at
           FROM range(600000) numbers(n)""").write_parquet(
        f"{output_dir}/game_events.parquet"
    )
    return output_dir


def test_active_users_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period,
               CASE period WHEN 'all' THEN DATE '2026-02-01' ELSE date_trunc(period, event_time)::DATE END AS day,
               app_version, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS period FROM {{scoped_events}})
        GROUP BY period, day, ROLLUP (app_version)"""
    estimates = collect_sorted_tuples(jobs.approx_active_users(spark, data_dir))
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimates, collect_sorted_tuples(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_month_overlaps_are_within_three_percent(spark, data_dir):
    monthly_sql = "SELECT date_trunc('month', event_time)::DATE, list(DISTINCT user_id) FROM {{scoped_events}} GROUP BY 1"
    users_by_month = {
        month: set(users)
        for month, users in collect_sorted_tuples(query_duckdb(data_dir, monthly_sql))
    }
    overlaps = collect_sorted_tuples(jobs.approx_month_overlap(spark, data_dir))
    assert [row[:2] for row in overlaps] == list(combinations(users_by_month, 2))
    for month_a, month_b, approx_union, approx_intersection in overlaps:
        exact_union = len(users_by_month[month_a] | users_by_month[month_b])
        exact_intersection = len(users_by_month[month_a] & users_by_month[month_b])
        assert max(
            abs(approx_union - exact_union),
            abs(approx_intersection - exact_intersection),
        ) <= max(0.03 * exact_union, 2)
        assert 0 <= approx_intersection <= approx_union


def test_heavy_hitters_are_reported_and_low_volume_users_are_not(spark, data_dir):
    weekly_sql = """SELECT date_trunc('week', event_time)::DATE AS week, user_id, count(*) AS events,
                       sum(count(*)) OVER (PARTITION BY week)::BIGINT FROM {{scoped_events}} GROUP BY 1, 2"""
    exact_counts = {
        (week, user_id): counts
        for week, user_id, *counts in collect_sorted_tuples(
            query_duckdb(data_dir, weekly_sql)
        )
    }
    estimates = {
        (week, user_id): counts
        for week, user_id, *counts in collect_sorted_tuples(
            jobs.approx_heavy_users(spark, data_dir)
        )
    }
    assert {
        key
        for key, (event_count, total) in exact_counts.items()
        if 100 * event_count >= total
    } <= set(estimates)
    for key, (estimate, reported_total) in estimates.items():
        event_count, total = exact_counts[key]
        assert reported_total == total
        assert 200 * abs(estimate - event_count) <= total <= 200 * event_count


def test_pace_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    lag_sql = (
        "lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id)"
    )
    battles_sql = "{{scoped_events}} WHERE event_name = 'battle_finish'"
    gaps_sql = f"""SELECT app_version, list(wait) FROM (SELECT *, epoch(event_time - {lag_sql}) AS wait FROM {battles_sql})
                WHERE wait IS NOT NULL GROUP BY 1"""
    gaps_by_version = dict(collect_sorted_tuples(query_duckdb(data_dir, gaps_sql)))
    estimates = collect_sorted_tuples(
        jobs.approx_battle_pace_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == [
        (v, p, len(gaps_by_version[v])) for v in gaps_by_version for p in (50, 90, 99)
    ]
    for version, percentile, count, seconds in estimates:
        assert seconds in gaps_by_version[version]
        assert (
            100 * sum(gap < seconds for gap in gaps_by_version[version])
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(gap <= seconds for gap in gaps_by_version[version])
            >= (percentile - 1) * count
        )


def test_narrow_majority_is_found_when_cardinality_exceeds_counters(spark, tmp_path):
    rare_values = [f"rare {i}" for i in range(20 * frequent.VALUE_COUNTERS)]
    platforms_by_user = {
        1001: ["z"] * 1481 + ["a"] * 1000 + rare_values,
        1002: rare_values,
        1003: ["", "", "a", None, None, None],
        1004: [None],
    }
    rows = [
        make_event(user_id, platform=value)
        for user_id, values in platforms_by_user.items()
        for value in values
    ] + LOG
    Random(6).shuffle(rows)
    data_dir = write_data_dir(tmp_path, rows)
    exact_rows = collect_sorted_tuples(
        query_duckdb(
            data_dir,
            "SELECT user_id, list(platform), list(country) FROM {{scoped_events}} GROUP BY 1",
        )
    )

    def get_allowed_values(values) -> set[str]:
        counts = Counter(value or "other" for value in values if value is not None)
        return (
            {value for value in counts if 2 * counts[value] > counts.total()}
            or set(counts)
            or {"other"}
        )

    estimates = collect_sorted_tuples(jobs.approx_dominant_values(spark, data_dir))
    for (user_id, platform, country, event_count), (
        exact_user_id,
        platforms,
        countries,
    ) in zip(estimates, exact_rows, strict=True):
        assert (user_id, event_count) == (exact_user_id, len(platforms))
        assert platform in get_allowed_values(
            platforms
        ) and country in get_allowed_values(countries)
