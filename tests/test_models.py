"""Tests for models: brute-force comparisons where there is a unique solution, held-out accuracy otherwise."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from ludomart.cli import jobs as all_jobs
from ludomart.models import (
    bootstrap,
    jobs,
    newcomers,
    outcomes,
    purchase_paths,
    ratings,
    recommendations,
    segments,
)
from ludomart.sources.event_log import read_events
from tests.support import (
    assert_same_rows,
    make_event,
    query_duckdb,
    sample_dir,
    run_concurrently,
    collect_sorted_tuples,
    write_data_dir,
)

SCORED_USERS = """FROM (SELECT *, epoch(event_time - install_time) / 3600 AS hours FROM {{attributed_events}})
                  WHERE install_date BETWEEN '2026-09-01' AND '2026-11-30' GROUP BY user_id"""


@pytest.fixture(scope="module")
def large_sample():
    return sample_dir("sf0.1")


def test_models_and_sketches_return_no_rows_without_valid_events(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [make_event(None), make_event(1, None)])
    estimation_jobs = [
        job
        for job in all_jobs().values()
        if job.__module__.split(".")[1] in ("models", "sketches")
    ]
    assert run_concurrently(
        lambda job: job(spark, data_dir).collect(), estimation_jobs
    ) == [[]] * len(estimation_jobs)


def test_ratings_match_dense_logistic_regression(spark, dirty_dir):
    battles = collect_sorted_tuples(
        query_duckdb(
            dirty_dir,
            "SELECT user_id, team, won FROM {{started_battles}} WHERE won IS NOT NULL",
        )
    )
    participants_by_battle = [
        {(user, None), *((None, heroine) for heroine in team)}
        for user, team, _ in battles
    ]
    entities = list(set().union(*participants_by_battle))
    design_matrix = np.array(
        [
            [entity in participants for entity in entities]
            for participants in participants_by_battle
        ],
        dtype=float,
    )
    labels = np.array([won for *_, won in battles])
    coefficients = np.zeros(len(entities))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(len(entities))
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + coefficients
        )

    result = collect_sorted_tuples(
        ratings.fit_strength_ratings(read_events(spark, dirty_dir), tolerance=1e-8)
    )
    assert len(result) == len(entities)
    assert {row[:2]: row[2] for row in result} == dict(
        zip(entities, design_matrix.sum(axis=0))
    )
    assert {row[:2]: row[3] for row in result} == pytest.approx(
        dict(zip(entities, np.exp(coefficients))), rel=1e-7
    )


def test_ratings_do_not_materialize_per_iteration(spark, dirty_dir, monkeypatch):
    materialize_spy = Mock(wraps=ratings.materialize)
    monkeypatch.setattr(ratings, "materialize", materialize_spy)
    assert ratings.fit_strength_ratings(read_events(spark, dirty_dir)).count() > 10
    assert materialize_spy.call_count == 2


@pytest.mark.parametrize("limit", ["MAX_SHARED_RATINGS", "MAX_LINEUPS_IN_ROW"])
def test_ratings_are_unchanged_when_heroine_or_lineup_limit_is_exceeded(
    spark, dirty_dir, monkeypatch, limit
):
    def fit_ratings():
        rows = collect_sorted_tuples(
            ratings.fit_strength_ratings(read_events(spark, dirty_dir), tolerance=1e-8)
        )
        return {row[:3]: row[3] for row in rows}

    baseline = fit_ratings()
    monkeypatch.setattr(ratings, limit, 2)
    assert fit_ratings() == pytest.approx(baseline, rel=1e-7)


def test_players_are_rated_without_any_heroines(events_of):
    rows = [
        make_event(1, 0, f"battle_{step}", result=result)
        for result in ("win", "lose")
        for step in ("start", "finish")
    ]
    assert collect_sorted_tuples(ratings.fit_strength_ratings(events_of(rows))) == [
        (1, None, 2, 1.0)
    ]


@pytest.mark.parametrize(
    ("max_bypasses", "other_names"), [(purchase_paths.MAX_ELIMINATIONS, 0), (12, 2000)]
)
def test_purchase_probabilities_match_exact_markov_chain_solution(
    events_of, max_bypasses, other_names
):
    rng = Random(7)
    event_names = (
        ["login"] * 6
        + ["battle_start"] * 6
        + ["scene_unlock"] * 6
        + ["", None, "payment_completed"]
    )
    histories = [rng.choices(event_names, k=rng.randint(1, 40)) for _ in range(60)] + [
        ["scene_unlock", "login"] * 20
    ]
    random_walks = [
        [f"custom_{rng.randrange(other_names)}" for _ in range(30)]
        for _ in range(other_names // 10)
    ]
    histories += [
        walk + rng.choice([[], ["scene_unlock"], ["payment_completed"]])
        for walk in random_walks
    ]
    rows = [
        make_event(user, 1000 * i, name)
        for user, history in enumerate(histories)
        for i, name in enumerate(history)
    ]

    visit_counts = Counter()
    transition_counts = Counter()
    for history in histories:
        path = [name for name in history if name is not None]
        path = (
            path[: path.index("payment_completed") + 1]
            if "payment_completed" in path
            else path
        )
        states = [
            (name, path[: i + 1].count("scene_unlock")) for i, name in enumerate(path)
        ]
        visit_counts.update(states)
        transition_counts.update(pairwise(states))
    states = sorted(visit_counts)
    transition_matrix = np.array(
        [
            [
                transition_counts[source, target] / visit_counts[source]
                for target in states
            ]
            for source in states
        ]
    )
    expected = np.linalg.solve(
        np.eye(len(states)) - transition_matrix,
        [name == "payment_completed" for name, _ in states],
    )

    result = collect_sorted_tuples(
        purchase_paths.compute_purchase_probabilities(
            events_of(rows + rows[:50]), max_bypasses=max_bypasses
        )
    )
    assert [row[:3] for row in result] == [
        (*state, visit_counts[state]) for state in states
    ]
    assert [row[3] for row in result] == pytest.approx(expected, abs=1e-12)
    assert [row[3] == 0 for row in result] == [
        abs(probability) < 1e-14 for probability in expected
    ]


def test_bootstrap_intervals_match_naive_resampling(events_of):
    rng = np.random.default_rng(8)
    revenue_by_arm = {
        "on": rng.lognormal(1, 1.5, 400).round(2),
        "off": np.array([50.0] * 2 + [0] * 98),
        "tiny": np.ones(99),
    }
    rows = []
    for user, (arm, amount) in enumerate(
        (arm, amount) for arm, amounts in revenue_by_arm.items() for amount in amounts
    ):
        rows += [make_event(user, name="registered", ab_tests={"no_jokers": arm})]
        rows += (
            [make_event(user, name="payment_completed", amount=amount)]
            if amount
            else []
        )
    events = events_of(rows)

    result = collect_sorted_tuples(
        bootstrap.bootstrap_revenue_intervals(events, shard_size=50)
    )
    assert result == collect_sorted_tuples(
        bootstrap.bootstrap_revenue_intervals(events.repartition(5), shard_size=50)
    )
    assert result.pop() == ("tiny", 99, 1.0, None, None)
    assert [row[:3] for row in result] == [
        ("off", 100, 1.0),
        ("on", 400, pytest.approx(revenue_by_arm["on"].mean())),
    ]
    for arm, user_count, _, ci_lower, ci_upper in result:
        means = rng.choice(revenue_by_arm[arm], (40_000, user_count)).mean(axis=1)
        lower_min, lower_max, upper_min, upper_max = np.quantile(
            means, [0.01, 0.05, 0.95, 0.99]
        )
        assert lower_min <= ci_lower <= lower_max and upper_min <= ci_upper <= upper_max


def test_segmentation_converges_to_near_optimal_cost(spark, large_sample):
    result = jobs.player_segments(spark, large_sample).toArrow()
    features_sql = """SELECT user_id, count(DISTINCT event_time::DATE), count(*) FILTER (event_name = 'battle_finish'),
                       count(*) FILTER (event_name = 'heroine_upgrade'),
                       count(*) FILTER (event_name = 'payment_completed')
                FROM {{scoped_events}} GROUP BY 1"""
    assert_same_rows(result.drop("segment"), query_duckdb(large_sample, features_sql))
    points = np.log1p(np.column_stack(result.columns[1:5]))
    points /= points.std(axis=0)

    def compute_squared_distances(labels):
        return np.square(
            points[:, None] - pd.DataFrame(points).groupby(labels).mean().to_numpy()
        ).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = (
            np.square(points[:, None] - np.random.default_rng(seed).choice(points, 5))
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(25):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    segment_ids = result["segment"].to_numpy()
    assert set(segment_ids) == set(range(5))
    assert (
        compute_squared_distances(segment_ids).argmin(axis=1) == segment_ids
    ).mean() >= 0.99
    assert np.choose(
        segment_ids, compute_squared_distances(segment_ids).T
    ).sum() <= 1.05 * min(map(compute_kmeans_cost, range(10)))


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(events_of):
    events = events_of(
        [make_event(1), make_event(2), make_event(3, name="battle_finish")]
    )
    assert collect_sorted_tuples(
        segments.segment_players(events), "user_id", "segment"
    ) == [(1, 0), (2, 0), (3, 1)]


def test_churn_prediction_meets_auc_threshold_on_held_out_cohorts(spark, large_sample):
    result = jobs.churn_prediction(spark, large_sample).toArrow()
    churn_sql = (
        f"SELECT user_id, NOT bool_or(hours >= 168 AND hours < 720) {SCORED_USERS}"
    )
    assert_same_rows(result.drop("probability"), query_duckdb(large_sample, churn_sql))
    scored = result.to_pandas()
    churned_scores, retained_scores = (
        scored.probability[scored.churned == label].to_numpy()
        for label in (True, False)
    )
    assert scored.probability.between(0, 1).all()
    assert (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.65


def test_revenue_prediction_ranks_top_spenders_and_approximates_total(
    spark, large_sample
):
    result = jobs.revenue_prediction(spark, large_sample).toArrow()
    revenue_sql = f"SELECT user_id, coalesce(sum(paid) FILTER (hours >= 72 AND hours < 720), 0) {SCORED_USERS}"
    assert_same_rows(
        result.drop("predicted_revenue"), query_duckdb(large_sample, revenue_sql)
    )
    scored = result.sort_by(
        [("predicted_revenue", "descending"), ("user_id", "ascending")]
    ).to_pandas()
    actual = scored.revenue.astype(float)
    assert scored.predicted_revenue.min() >= 0
    assert actual.head(len(scored) // 5).sum() >= 0.4 * actual.sum()
    assert 0.5 <= scored.predicted_revenue.sum() / actual.sum() <= 2


def test_battle_predictions_beat_win_rate_baseline(spark, large_sample):
    result = jobs.battle_outcome_prediction(spark, large_sample).toArrow()
    labeled_battles_sql = "FROM {{started_battles}} WHERE won IS NOT NULL"
    held_out_sql = f"SELECT event_id, user_id, won {labeled_battles_sql} AND event_time >= '2026-10-01'"
    assert_same_rows(
        result.drop("probability"), query_duckdb(large_sample, held_out_sql)
    )
    ((win_rate,),) = collect_sorted_tuples(
        query_duckdb(
            large_sample,
            f"SELECT avg(won::INTEGER) {labeled_battles_sql} AND finish_time < '2026-10-01'",
        )
    )

    def log_loss(probability):
        return -np.log(np.where(result["won"], probability, 1 - probability)).mean()

    assert log_loss(result["probability"].to_numpy()) <= 0.95 * log_loss(win_rate)


def test_recommendations_beat_popularity_baseline(spark):
    data_dir = sample_dir("sf0.01")
    rosters_sql = """SELECT user_id, list(heroine ORDER BY debut, heroine) FROM (
                      SELECT user_id, heroine, min((event_time, event_id)) AS debut
                      FROM (SELECT *, unnest(heroines) AS heroine FROM {{scoped_events}})
                      WHERE event_name = 'battle_start' AND heroine IS NOT NULL GROUP BY ALL) GROUP BY 1"""
    rosters = dict(collect_sorted_tuples(query_duckdb(data_dir, rosters_sql)))
    held_out = {
        user: roster.pop() for user, roster in rosters.items() if len(roster) >= 3
    }
    popularity = Counter(
        sorted(heroine for roster in rosters.values() for heroine in roster)
    )
    candidates = {
        user: [
            heroine
            for heroine, _ in popularity.most_common()
            if heroine not in rosters[user]
        ]
        for user in held_out
    }

    result = collect_sorted_tuples(
        jobs.heroine_recommendation(spark, data_dir),
        "user_id",
        "hidden_heroine",
        "rank",
        "heroine",
    )
    expected_ranks = [
        (user, held_out[user], rank)
        for user in held_out
        for rank in (1, 2, 3)
        if rank <= len(candidates[user])
    ]
    assert [row[:3] for row in result] == expected_ranks
    recommended = {
        user: {row[3] for row in rows}
        for user, rows in groupby(result, key=lambda row: row[0])
    }
    assert sum(
        len(recommended[user] & set(candidates[user])) for user in held_out
    ) == len(expected_ranks)
    hits = sum(held_out[user] in recommended[user] for user in held_out)
    assert hits >= 1.3 * sum(
        held_out[user] in candidates[user][:3] for user in held_out
    )


def test_recommends_only_training_set_heroines_even_without_cooccurrences(
    spark, tmp_path
):
    teams = {1: ["a", "b", "secret"], 2: ["c"], 3: ["d", None]}
    battle_starts = [
        make_event(user, name="battle_start", heroines=team)
        for user, team in teams.items()
    ]
    data_dir = write_data_dir(tmp_path, battle_starts)
    result = jobs.heroine_recommendation(spark, data_dir).toArrow()
    assert collect_sorted_tuples(result, "user_id", "rank", "hidden_heroine") == [
        (1, 1, "secret"),
        (1, 2, "secret"),
    ]
    assert collect_sorted_tuples(result, "heroine") == [("c",), ("d",)]


def test_cooccurrences_include_heroines_at_end_of_long_rosters(events_of):
    rosters = [[f"{prefix}{i:02}" for i in range(30)] for prefix in "xyz"]
    rows = [
        make_event(user, 0, "battle_start", heroines=rosters[user % 3])
        for user in range(30)
    ]
    rows += [
        make_event(user, 1, "battle_start", heroines=["latest"]) for user in range(31)
    ]
    rows += [make_event(30, 0, "battle_start", heroines=rosters[2][:27])]
    recommended = recommendations.recommend_heroines(events_of(rows)).where(
        "user_id = 30"
    )
    assert collect_sorted_tuples(recommended, "heroine") == [
        ("z27",),
        ("z28",),
        ("z29",),
    ]


def test_battle_predictions_use_rare_heroines_at_high_cardinality(events_of):
    heroine_outcomes = [(f"h{i}", i % 2) for i in range(1100)] * 4 + [
        ("rare_loser", 0),
        ("rare_winner", 1),
    ] * 3
    battles = [("2026-03-01", *battle) for battle in heroine_outcomes] + [
        ("2026-11-01", *battle) for battle in heroine_outcomes[-2:]
    ]
    rows = [
        make_event(
            user, event_time, name, heroines=[heroine], result=["lose", "win"][won]
        )
        for user, (event_time, heroine, won) in enumerate(battles)
        for name in ("battle_start", "battle_finish")
    ]
    (_, loser_score), (_, winner_score) = collect_sorted_tuples(
        outcomes.predict_battles(events_of(rows)), "won", "probability"
    )
    assert loser_score < 1 / 3 and winner_score > 2 / 3


def test_feature_window_ends_exactly_72_hours_after_install(events_of):
    install_offset, hour = 3599, 3600
    amount_by_offset = {
        install_offset: 0,
        install_offset + 72 * hour - 1: 1,
        install_offset + 72 * hour: 20,
        install_offset + 720 * hour: 300,
    }
    result = newcomers.first_months(
        events_of(
            [
                make_event(
                    1, offset, "payment_completed", amount=amount_by_offset[offset]
                )
                for offset in amount_by_offset
            ]
        )
    )
    assert collect_sorted_tuples(
        result, "payment_completed", "spent", "revenue", "churned"
    ) == [(2, 1, 20, True)]


def test_outlier_among_thousands_of_distinct_points_gets_own_segment(spark):
    feature_vectors = [(n % 50, n // 50, 0) for n in range(2500)] + [(0, 0, 9)]
    counts = spark.createDataFrame(
        [(user, *features) for user, features in enumerate(feature_vectors)],
        ["user_id", "a", "b", "c"],
    )
    event_name_by_col = {
        "a": "battle_finish",
        "b": "heroine_upgrade",
        "c": "payment_completed",
    }
    event_names_expr = " || ".join(
        f"array_repeat('{name}', int({count_col}))"
        for count_col, name in event_name_by_col.items()
    )
    event_time_expr = "TIMESTAMP_NTZ '2026-03-01 00:00:00' AS event_time"
    events = counts.selectExpr(
        "user_id",
        event_time_expr,
        "'0.31.0' AS app_version",
        f"explode({event_names_expr}) AS event_name",
    )
    assignments = collect_sorted_tuples(
        segments.segment_players(events), "payments", "segment"
    )
    assert Counter(segment for _, segment in assignments)[assignments[-1][1]] == 1


def test_dau_forecast_is_no_worse_than_seasonal_naive_baseline(spark, large_sample):
    dau_sql = """SELECT coalesce(nullif(country, ''), 'other'), event_time::DATE, count(DISTINCT user_id)
               FROM {{scoped_events}} GROUP BY ALL"""
    actual = defaultdict(
        int,
        {
            (country, day): user_count
            for country, day, user_count in collect_sorted_tuples(
                query_duckdb(large_sample, dau_sql)
            )
        },
    )
    forecast_origin = datetime(2026, 11, 8).date()
    countries = sorted({country for country, day in actual if day <= forecast_origin})
    forecast_keys = [
        (country, forecast_origin + timedelta(days))
        for country in countries
        for days in range(1, 15)
    ]

    result = collect_sorted_tuples(jobs.dau_forecast(spark, large_sample))
    assert [row[:3] for row in result] == [(*key, actual[key]) for key in forecast_keys]
    baseline = [
        actual[country, forecast_origin - timedelta((forecast_origin - day).days % 7)]
        for country, day in forecast_keys
    ]
    _, _, dau, forecast = map(np.array, zip(*result))
    assert forecast.min() >= 0
    assert np.abs(forecast - dau).sum() <= np.abs(baseline - dau).sum()


@pytest.mark.parametrize(
    ("job", "columns", "future"),
    [
        (
            jobs.churn_prediction,
            "user_id probability",
            "hours >= 72 AND install_time >= '2026-08-01'",
        ),
        (
            jobs.revenue_prediction,
            "user_id predicted_revenue",
            "hours >= 72 AND install_time >= '2026-08-01'",
        ),
        (jobs.dau_forecast, "country date forecast", "event_time >= '2026-11-09'"),
        (
            jobs.battle_outcome_prediction,
            "event_id probability",
            "event_time >= '2026-11-09'",
        ),
    ],
)
def test_predictions_have_no_future_data_leakage(spark, tmp_path, job, columns, future):
    full_data_dir = sample_dir("sf0.01")
    events_with_age_sql = "(SELECT *, epoch(event_time - install_time) / 3600 AS hours FROM {{attributed_events}})"
    truncated_events = query_duckdb(
        full_data_dir,
        f"FROM game_events WHERE event_id NOT IN (SELECT event_id FROM {events_with_age_sql} WHERE {future})",
    )

    def collect_predictions(data_dir):
        return {
            tuple(key): value
            for *key, value in collect_sorted_tuples(
                job(spark, data_dir), *columns.split()
            )
        }

    full_predictions, truncated_predictions = run_concurrently(
        collect_predictions,
        [full_data_dir, write_data_dir(tmp_path, truncated_events.to_pylist())],
    )
    assert truncated_predictions and truncated_predictions == pytest.approx(
        {key: full_predictions[key] for key in truncated_predictions}
    )
