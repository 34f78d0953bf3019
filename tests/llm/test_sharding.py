"""Shard assignment is proportional to weight, and layout changes move only the necessary rows."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from zlib import crc32

import pytest

from ludomart.llm.__main__ import main
from ludomart.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    with_slots,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_records
from tests.support import collect_sorted_tuples

ROWS = 40_000


def places(spark, layout):
    return [
        shard
        for _, shard in collect_sorted_tuples(
            assign_shards(spark.range(ROWS), layout, "id"), "id", "shard"
        )
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(0, "east", "a", 1),
        Shard(1, "east", "a", 3),
        Shard(2, "east", "b", 2),
        Shard(3, "west", "a", 4),
    ]
    rows_per_shard = Counter(places(spark, [*layout, Shard(4, "west", "b", 0)]))
    assert rows_per_shard == pytest.approx(
        {shard.number: ROWS * shard.weight / 10 for shard in layout}, rel=0.05
    )


def test_increasing_weight_moves_rows_only_into_that_region_rack_or_shard(spark):
    layout = build_uniform_layout(24)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    moves = {
        move
        for move in zip(places(spark, layout), places(spark, reweighted_layout))
        if move[0] != move[1]
    }
    assert moves
    for old, new in moves:
        assert new < 8 if old >= 8 else new < 4 if old >= 4 else new == 0


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    destinations = [
        new
        for old, new in zip(
            places(spark, build_uniform_layout(16)),
            places(spark, build_uniform_layout(17)),
        )
        if old != new
    ]
    assert set(destinations) == {16} and len(destinations) == pytest.approx(
        ROWS / 17, rel=0.1
    )


def test_edge_case_documents_get_contiguous_slots(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS * 30), (None, "no id"), (3, "x"), (3, "another")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        ["shard_placements", "--data", str(tmp_path), "--output", f"{tmp_path}/placed"]
    )
    placements = collect_records(spark.read.parquet(f"{tmp_path}/placed"))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    sizes_and_checksums = Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in placements
    )
    assert sizes_and_checksums == Counter(
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded
    )
    assert all(row["grown_shard"] in (row["shard"], 16) for row in placements)
    rows_per_shard = Counter(row["shard"] for row in placements)
    expected_slots = [
        (shard, slot) for shard in range(16) for slot in range(rows_per_shard[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in placements) == expected_slots


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = corpus.with_colliding_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS * 5))
    )
    slotted_df = with_slots(
        assign_shards(docs_df, build_uniform_layout(3, shards_per_rack=1))
    )
    write_shards(slotted_df, f"{tmp_path}/shards")
    assert (tmp_path / "shards/region=region-1/rack=rack-2/shard=2").is_dir()
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_tuples(
        stored_df, *slotted_df.columns
    ) == collect_sorted_tuples(slotted_df)
    corpus.assert_colliding_columns_preserved(collect_records(stored_df))


def test_accepts_empty_input_but_rejects_empty_layout(spark):
    assert (
        with_slots(
            assign_shards(documents(spark, []), build_uniform_layout(2))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), [])
