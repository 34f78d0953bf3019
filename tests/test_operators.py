"""Tests that skew-resistant operators match their naive, single-task reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import pyarrow as pa
import pytest

from ludomart.operators import running, slices
from ludomart.operators.funnel import build_ordered_funnel
from ludomart.operators.itemsets import find_frequent_itemsets
from ludomart.operators.joins import filter_events_by_users
from ludomart.operators.percentiles import exact_percentiles
from ludomart.operators.prefix import with_prefix_sum, with_rank
from ludomart.operators.skew import join_spread
from ludomart.operators.slices import (
    SkewStats,
    choose_slice_seconds,
    with_overlapping_slices,
    with_quantile_slices,
)
from tests.support import assert_same_rows, make_event, collect_sorted_tuples

USER_WINDOW = "PARTITION BY user_id ORDER BY event_time, event_id"
PRECEDING_WINDOW = f"{USER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_WINDOW = f"{USER_WINDOW} ROWS UNBOUNDED PRECEDING"


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    "load",
    [
        SkewStats(crowded=True),
        SkewStats(crowded=False),
        SkewStats(False, busy="user_id = 1"),
    ],
)
@pytest.mark.parametrize("distinct", [False, True])
def test_running_aggregates_match_per_user_window_functions(
    events_of, monkeypatch, distinct, load
):
    monkeypatch.setattr(slices, "ROWS_PER_RANK_SLICE", 4)
    rng = Random(1)
    rows = [
        make_event(
            rng.choice([1, 1, 2, 3]),
            600 * rng.randrange(150),
            "heroine_upgrade",
            final_level=level,
        )
        for level in rng.choices([None, None, None, 1, 5, 9], k=300)
    ]
    steps = running.select_event_steps(
        events_of([*rows, *rows[:40], make_event(4)]), "final_level"
    )
    aggregates = {
        "number": running.running_count(),
        "total": running.grand_total("final_level"),
        "highest": running.max_before("final_level"),
        "latest": running.last_before("final_level"),
        "next_time": running.next_value("event_time"),
    }
    expected = (steps.distinct() if distinct else steps).selectExpr(
        "*",
        f"count(*) OVER ({CUMULATIVE_WINDOW}) AS number",
        "sum(final_level) OVER (PARTITION BY user_id) AS total",
        f"max(final_level) OVER ({PRECEDING_WINDOW}) AS highest",
        f"last(final_level, true) OVER ({PRECEDING_WINDOW}) AS latest",
        f"lead(event_time) OVER ({USER_WINDOW}) AS next_time",
    )
    assert_same_rows(
        running.with_running(steps, aggregates, distinct=distinct, load=load), expected
    )


@pytest.mark.parametrize(
    ("partitions", "seconds"), [(8, 3600), (10_000, 394), (1_000_000, 60)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(spark, partitions, seconds):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    assert choose_slice_seconds(session.range(1)) == seconds


def test_overlapping_slices_assign_exactly_one_owner_per_row(spark):
    sliced = with_overlapping_slices(
        make_df(spark, at=[-1, 0, 50, 95, 100]),
        "at",
        width=100,
        look_back=5,
        look_ahead=1,
    )
    assert collect_sorted_tuples(sliced.filter("owned"), "at", "slice") == [
        (-1, -1),
        (0, 0),
        (50, 0),
        (95, 0),
        (100, 1),
    ]
    assert collect_sorted_tuples(sliced.filter("NOT owned"), "at", "slice") == [
        (-1, 0),
        (0, -1),
        (95, 1),
        (100, 0),
    ]


def test_quantile_slices_are_ordered_and_balanced(spark):
    sliced = collect_sorted_tuples(
        with_quantile_slices(make_df(spark, id=[i**4 for i in range(3200)]), "id")
    )
    slice_ids = [slice_id for _, slice_id in sliced]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= 2 * 3200 / 32


def test_percentiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "one": [7],
        "ties": [1, 1, 1, 2],
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(501)],
    }
    names, values = zip(
        *((name, value) for name, values in groups.items() for value in values)
    )
    result = exact_percentiles(
        make_df(spark, name=names, value=values),
        ["name"],
        "value",
        {"p50": 50, "p99": 99},
    )
    assert collect_sorted_tuples(result, "name", "size", "p50", "p99") == [
        (
            name,
            len(values),
            *(
                sorted(values)[ceil(percentile * len(values) / 100) - 1]
                for percentile in (50, 99)
            ),
        )
        for name, values in groups.items()
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(4)
    baskets = [sorted(rng.sample("abcdefghi", rng.randint(1, 8))) for _ in range(60)]
    weights = [rng.randint(1, 5) for _ in baskets]
    support_counts = Counter()
    for basket, weight in zip(baskets, weights):
        support_counts.update(
            {
                subset: weight
                for size in range(1, 9)
                for subset in combinations(basket, size)
            }
        )
    itemsets = find_frequent_itemsets(
        make_df(spark, items=baskets, weight=weights), ["weight"], Fraction(1, 10)
    )
    expected = sorted(
        (list(subset), weight)
        for subset, weight in support_counts.items()
        if 10 * weight >= sum(weights)
    )
    assert collect_sorted_tuples(itemsets, "itemset", "weight") == expected


def test_frequent_itemsets_prune_infrequent_items_from_large_basket(spark):
    large_basket = ["a", *sorted(f"x{i}" for i in range(200))]
    itemsets = find_frequent_itemsets(
        make_df(spark, items=[large_basket, ["a", "b"]], weight=[1, 99]),
        ["weight"],
        Fraction(1, 10),
    )
    assert collect_sorted_tuples(itemsets, "itemset", "weight") == [
        (["a"], 100),
        (["a", "b"], 99),
        (["b"], 99),
    ]


def test_funnel_matches_sequential_scan_per_user(events_of):
    rng = Random(5)
    stages = ["a", "b", "c", "d"]
    rows = [
        make_event(rng.randrange(60), 300 * rng.randrange(50), rng.choice(stages))
        for _ in range(1500)
    ]
    stage_times_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["event_time"], row["event_id"])):
        times = stage_times_by_user[row["user_id"]]
        within_window = (
            not times or (row["event_time"] - times[0]).total_seconds() <= 6000
        )
        if stages.index(row["event_name"]) == len(times) and within_window:
            times.append(row["event_time"])
    assert collect_sorted_tuples(
        build_ordered_funnel(events_of(rows), stages, 6000)
    ) == sorted(
        (user, stage, (time - times[0]).total_seconds())
        for user, times in stage_times_by_user.items()
        for stage, time in enumerate(times, 1)
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_user_filter_keeps_all_matching_events_with_and_without_broadcast(
    spark, events_of, max_broadcast
):
    rows = [make_event(user, 2000 * step) for user in (1, 2, 3) for step in range(5)]
    events = events_of(rows + rows[:2])
    filtered = filter_events_by_users(
        make_df(spark, user_id=[1, 3, 9]), events, max_broadcast
    )
    assert collect_sorted_tuples(filtered, "event_id") == collect_sorted_tuples(
        events.filter("user_id != 2"), "event_id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_and_splits_hot_key(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(6000).selectExpr(
        "id", "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END AS key"
    )
    lookup_df = session.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    joined = join_spread(skewed_df, lookup_df, "key", "id", how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    key_partition_counts = Counter(
        collect_sorted_tuples(joined.selectExpr("key", "spark_partition_id()"))
    )
    assert max(key_partition_counts.values()) < key_partition_counts.total() / 3


def test_ranks_and_prefix_sums_match_window_functions(spark):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS team", "id * 7 % 11 AS amount"
    )
    prefix_sums = with_prefix_sum(
        df, "before", group=["team"], stretch="id DIV 16", order=["id"], amount="amount"
    )
    assert_same_rows(
        prefix_sums,
        df.selectExpr("*", "sum(amount) OVER (PARTITION BY team ORDER BY id) - amount"),
    )
    ranked = with_rank(df, "rank", ["amount", "-id"])
    assert_same_rows(
        ranked, df.selectExpr("*", "row_number() OVER (ORDER BY amount, id DESC) - 1")
    )
