"""Test packed hash occurrence lookups against a brute-force reference implementation."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from ludomart.llm import holders
from ludomart.llm.holders import OccurrenceLookup, buckets_for
from ludomart.operators.skew import join_spread


def build_packs(spark, lookup, rows, **role_flags):
    def extract_entries(batches):
        return (
            {name: batch[name].to_numpy() for name in batch.schema.names}
            for batch in batches
        )

    return lookup.packs(
        spark.createDataFrame(rows, "hash bigint, doc_id bigint, place int"),
        extract_entries,
        **role_flags,
    )


def entries(seed, hot_hashes):
    """Generate entries with rare hashes, hashes that are hot in every block, and one hot in a single block."""
    rng = Random(seed)
    hashes = [
        rng.choice([rng.randrange(-900, 900), rng.choice(hot_hashes)])
        for _ in range(3000)
    ]
    rows = [
        (hash_value, rng.randrange(-40, 40) << 57, rng.randrange(100))
        for hash_value in [*hashes, *[5000] * 100]
    ]
    return [(5000, -(1 << 63), 3), (5000, (1 << 63) - 1, 4), *rows[:50], *rows]


def compute_expected_counts(query_rows, indexed_rows):
    by_hash = defaultdict(list)
    for hash_value, doc_id, position in indexed_rows:
        by_hash[hash_value].append((doc_id, -position))
    stats = {
        hash_value: (min(matches)[0], -min(matches)[1], max(matches)[0], len(matches))
        for hash_value, matches in by_hash.items()
    }
    return [(*row, *stats[row[0]]) for row in query_rows if row[0] in stats]


def test_lookup_aggregates_all_occurrences_for_each_query(spark):
    lookup = OccurrenceLookup(7)
    query_rows = entries(0, [-(1 << 63), 1001])
    indexed_rows = entries(1, [-(1 << 63), 1002])
    packs = build_packs(spark, lookup, query_rows, holds=False).union(
        build_packs(spark, lookup, indexed_rows, asks=False)
    )
    results = lookup.answers(
        packs, lambda matches: matches["source"] < matches["doc_id"]
    )
    assert sorted(map(tuple, results.collect())) == sorted(
        row
        for row in compute_expected_counts(query_rows, indexed_rows)
        if row[3] < row[1]
    )


def test_results_are_deduplicated_per_document(spark):
    lookup = OccurrenceLookup(300)
    rows = entries(2, [(1 << 63) - 1, 0])
    expected = defaultdict(set)
    for (
        hash_value,
        doc_id,
        _,
        source_id,
        source_position,
        last_id,
        _,
    ) in compute_expected_counts(rows, rows):
        if source_id < last_id:
            expected[doc_id].add((hash_value, source_id, source_position))
    packs = build_packs(spark, lookup, rows)
    fields = ("hash", "source", "source_place")
    results = lookup.answers_by_document(
        packs, lambda matches: matches["source"] < matches["last"], *fields
    ).collect()
    actual = [
        (doc_id, sorted(map(tuple, np.frombuffer(packed, np.int64).reshape(-1, 3))))
        for doc_id, packed in results
    ]
    assert sorted(actual) == sorted(
        (doc_id, sorted(matches)) for doc_id, matches in expected.items()
    )


@pytest.mark.parametrize("asks", [True, False])
def test_hot_hash_does_not_skew_buckets(spark, asks):
    lookup = OccurrenceLookup(32)
    packs = build_packs(
        spark, lookup, [(7, doc_id, 0) for doc_id in range(160_000)], asks=asks
    )
    sizes = packs.selectExpr(
        "bucket", f"length(entries) DIV {lookup.layout.itemsize} AS size"
    ).groupBy("bucket")
    assert max(size for _, size in sizes.sum("size").collect()) < 2 * 160_000 / 32


def test_hot_hash_lookup_avoids_joining_one_row_per_entry(spark, monkeypatch):
    lookup, join_row_counts = OccurrenceLookup(32), []

    def join_spy(*args, **kwargs):
        joined = join_spread(*args, **kwargs)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(holders, "join_spread", join_spy)
    packs = build_packs(spark, lookup, [(7, doc_id, 0) for doc_id in range(20_000)])
    assert (
        lookup.answers(
            packs, lambda matches: matches["source"] < matches["doc_id"]
        ).count()
        == 19_999
    )
    assert max(join_row_counts) <= 32


def test_bucket_count_scales_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(holders, "_TEXT_BYTES_PER_BUCKET", 10)
    text_dfs = [
        spark.range(count).selectExpr("'ten bytes.' AS text") for count in (1000, 3000)
    ]
    assert list(map(buckets_for, text_dfs)) == [1000, 3000]
