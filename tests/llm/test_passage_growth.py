"""Passages with many variants across documents: join sizes stay linear and no match is missed."""

from __future__ import annotations

from random import Random

import numpy as np

from ludomart.llm import passages
from ludomart.llm.passages import PassageSearch, select_probe_positions, similar_runs
from ludomart.operators.skew import join_spread
from tests.llm.corpus import generate_words
from tests.llm.test_passages import get_cuts_by_doc_id


def test_join_sizes_are_not_quadratic_in_variant_count(spark, monkeypatch):
    # Synthetic texts: variants of one passage, and long repetitions of a few words.
    random = Random(0)
    base = generate_words(0, 150)
    texts = []
    join_sizes = []
    for variant in range(400):
        texts.append(
            [
                f"edit{variant}x{pos}" if random.random() < 0.03 else word
                for pos, word in enumerate(base)
            ]
        )
        texts.append(
            [
                word
                for word in random.sample(base[:12], 4)
                for _ in range(random.randint(10, 60))
            ]
        )

    def join_spy(*args, **kwargs):
        joined_df = join_spread(*args, **kwargs)
        join_sizes.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(passages, "join_spread", join_spy)
    assert len(get_cuts_by_doc_id(spark, texts)) > 600
    assert max(join_sizes) < 2 * sum(map(len, texts))


def test_finds_only_match_among_many_candidates(spark, monkeypatch):
    # Synthetic edits: a text with two words replaced by one is too far from the original, but matches a text without both.
    base, expected = generate_words(0, 620), {}
    texts = [[f"own{doc_id}", *base, f"end{doc_id}"] for doc_id in range(100)]
    for start in range(0, 600, 60):
        before = base[start : start + 25]
        after = base[start + 27 : start + 52]
        texts += [[*before, *after], [*before, f"edit{start}", *after]]
        expected[len(texts) - 1] = [(0, 51, len(texts) - 2)]
    monkeypatch.setattr(passages, "_TILE_BYTES", 2000)
    cuts = get_cuts_by_doc_id(spark, texts)
    assert {doc_id: cuts.get(doc_id) for doc_id in expected} == expected


def test_probes_of_repetitive_text_are_distinct_and_cover_every_match():
    config = PassageSearch()
    random = np.random.default_rng(0)
    match_count = 0
    for _ in range(300):
        target = np.repeat(random.integers(0, 15, 12), random.choice([1, 1, 5, 50], 12))
        counts = random.integers(0, 20, 15)[target]
        probes = target[list(select_probe_positions(counts, config, target))]
        assert len(probes) == len(set(probes))
        assert not list(
            similar_runs(
                target, target[(counts > 0) & ~np.isin(target, probes)], config
            )
        )
        match_count += any(similar_runs(target, target[counts > 0], config))
    assert match_count > 200
