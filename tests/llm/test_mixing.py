"""Test mixing targets against a reference implementation, and source proportions throughout the schedule."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from ludomart.llm import jobs
from ludomart.llm.mixing import MixConfig, mix_sources
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records, split_words
from tests.support import collect_sorted_tuples


def make_docs_with_source(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(3)


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle(jobs.WEIGHT_CYCLE),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_sources_meet_targets_using_each_document_at_most_twice(spark):
    sources = ["hot"] * 6 + ["B", "a", "é", "🙂", "\uffff", "", None]
    rows = [
        (doc_id, "word " * (doc_id * 37 % 211), sources[doc_id % 13])
        for doc_id in range(20, 620)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (15, None, "mute"),
        (None, "a b", "B"),
    ]
    rows += [(16, "long " * 20_000, "hot")]
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)

    usage = (
        jobs.build_weighted_mix(make_docs_with_source(spark, rows + rows[:5]))
        .usage()
        .toArrow()
    )
    by_id = {doc_id: (text, source) for doc_id, text, source in rows}
    for row in usage.to_pylist():
        text, source = by_id.pop(row["doc_id"])
        assert (row["size"], row["source_size"]) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert not by_id and dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert collect_sorted_tuples(
        jobs.build_weighted_mix(
            make_docs_with_source(spark, rows[::-1]).repartition(5)
        ).usage()
    ) == collect_sorted_tuples(usage)


@pytest.fixture(scope="module")
def small_mix(spark):
    docs = make_docs_with_source(
        spark,
        [
            (doc_id, "w " * (5 + doc_id % 30), "abcd"[doc_id % 4])
            for doc_id in range(1200)
        ],
    )
    weights = spark.createDataFrame(
        [("a", 6), ("b", 3), ("c", 1), ("absent", 9)], "source string, weight int"
    )
    return docs, mix_sources(docs, weights, MixConfig(budget=0.75, block_words=16))


def test_blocks_are_fixed_size_and_interleaved_proportionally(small_mix):
    slots, word_usage = defaultdict(list), Counter()
    for piece in sorted(
        collect_records(small_mix[1].pieces),
        key=lambda piece: (piece["slot"], piece["offset"]),
    ):
        assert piece["offset"] == sum(
            previous["n_words"] for previous in slots[piece["slot"]]
        )
        slots[piece["slot"]].append(piece)
        word_usage.update(
            (piece["key"]["doc_id"], piece["epoch"], piece["first_word"] + n)
            for n in range(piece["n_words"])
        )
    assert set(word_usage.values()) == {1}
    for source, share in {"a": 0.6, "b": 0.3, "c": 0.1, "d": 0}.items():
        source_blocks = [
            pieces for pieces in slots.values() if pieces[0]["source"] == source
        ]
        assert [pieces[0]["block"] for pieces in source_blocks] == list(
            range(len(source_blocks))
        )
        assert all(
            sum(piece["n_words"] for piece in pieces) == 16
            for pieces in source_blocks[:-1]
        )
        assert (
            np.abs(
                np.cumsum(
                    [
                        (pieces[0]["source"] == source) - share
                        for pieces in slots.values()
                    ]
                )
            ).max()
            < 4
        )


def test_whole_document_counts_match_rounded_usage(small_mix):
    docs, mix = small_mix
    rows = collect_records(
        mix.whole_documents(corpus.with_colliding_columns(docs), slot_column="slot")
    )
    expected_counts = {
        doc_id: int(sampled_words / size + 0.5)
        for doc_id, size, sampled_words in collect_sorted_tuples(
            mix.usage(), "doc_id", "size", "taken"
        )
    }
    assert Counter(row["doc_id"] for row in rows) == Counter(expected_counts) and set(
        expected_counts.values()
    ) == {0, 1, 2}
    corpus.assert_colliding_columns_preserved(rows)


def test_blocks_reconstruct_documents_in_order(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" \n".join(corpus.generate_words(seed, 3 * seed)) for seed in range(30)),
    ]
    docs = make_docs_with_source(
        spark,
        [(doc_id, text, ["a", None][doc_id % 2]) for doc_id, text in enumerate(texts)]
        * 2,
    )
    weights = spark.createDataFrame([("a", 1), (None, 1)], "source string, weight int")
    mix = mix_sources(docs, weights, MixConfig(budget=2, block_words=16))
    words_by_doc = defaultdict(list)
    blocks = collect_records(
        mix.blocks(corpus.with_colliding_columns(docs), separator=" ¶ ")
    )
    for block in sorted(blocks, key=lambda block: block["slot"]):
        for doc_id, part in zip(
            block["doc_ids"], block["text"].split(" ¶ "), strict=True
        ):
            assert part in texts[doc_id]
            words_by_doc[doc_id] += split_words(part)
    assert words_by_doc == {
        doc_id: 2 * split_words(text)
        for doc_id, text in enumerate(texts)
        if split_words(text)
    }
    assert sum(block["n_words"] != 16 for block in blocks) <= 2


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.build_weighted_mix(empty_docs := make_docs_with_source(spark, []))
    assert mix.usage().collect() == mix.blocks(empty_docs).collect() == []
