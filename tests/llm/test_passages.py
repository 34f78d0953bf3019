"""Check compact windows against brute-force min-hashes, and passage removal against injected and sample duplicates."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ludomart.llm import jobs
from ludomart.llm.batches import find_item_indices, mix64
from ludomart.llm.compact_windows import (
    compact_windows,
    distinct_windows,
    joint_signatures,
    shingle_hashes,
    windows_by_function,
)
from ludomart.llm.passages import (
    PassageSearch,
    select_probe_positions,
    remove_repeated_passages,
    similar_runs,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_records,
    split_words,
)
from tests.support import sample_dir


def runs(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def extract_cuts(row):
    return [
        (cut["first_word"], cut["n_words"], cut["source_id"]) for cut in row["passages"]
    ]


def get_cuts_by_doc_id(spark, texts):
    rows = collect_records(
        remove_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    )
    return {row["doc_id"]: extract_cuts(row) for row in rows if row["passages"]}


def test_shingle_hashes_are_equal_iff_words_are_equal():
    random = Random(0)
    vocabulary = ["a", "B", "b", "é", "ab"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random.choice(" \n\t").join(random.choices(vocabulary, k=60))
            for _ in range(40)
        ),
    ]
    hashes, bounds = shingle_hashes(pa.array(["cut off", *texts])[1:], 3)
    shingles = [
        runs(split_words((text or "").encode().lower().decode()), 3) for text in texts
    ]
    assert np.diff(bounds).tolist() == [len(doc_shingles) for doc_shingles in shingles]
    all_shingles = sum(shingles, [])
    assert (
        len(set(zip(all_shingles, hashes.tolist())))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


def test_windows_cover_each_passage_min_hash_once():
    texts = [
        " ".join(generate_words(0, 300)),
        None,
        "tie " * 200,
        " ".join(generate_words(1, 13)),
        " ".join(generate_words(2, 14)),
        "a b c " * 50,
    ]
    shingles, bounds = shingle_hashes(pa.array(texts), 5)
    permuted = shingles * (mix64(np.array([1], np.uint64)) | 1)
    starts = [
        start for low, high in zip(bounds, bounds[1:]) for start in range(low, high - 9)
    ]
    windows = compact_windows(shingles, bounds, width=10, hashes=1)
    window_ranges = zip(
        windows.signature.view(np.uint64), windows.first_start, windows.last_start
    )
    actual = sorted(
        (start, signature)
        for signature, first, last in window_ranges
        for start in range(first, last + 1)
    )
    assert actual == [(start, permuted[start : start + 10].min()) for start in starts]
    assert len(windows.center) < len(starts) / 4


def test_distinct_windows_keeps_one_window_per_text_and_signature():
    texts = [
        " ".join(generate_words(0, 40) * 5),
        None,
        "tie " * 200,
        "tie " * 100,
        " ".join(generate_words(0, 40)),
        "too short",
    ]
    shingles, bounds = shingle_hashes(pa.array(texts), 5)
    windows = compact_windows(shingles, bounds, width=10, hashes=3)
    deduplicated = distinct_windows(windows, bounds)
    assert set(zip(*deduplicated)) < set(zip(*windows))
    expected = set(zip(find_item_indices(bounds, windows.center), windows.signature))
    assert sorted(
        zip(find_item_indices(bounds, deduplicated.center), deduplicated.signature)
    ) == sorted(expected)


@pytest.mark.parametrize("first_eligible", [0, 24])
def test_joint_signatures_cover_all_large_enough_min_hash_subsets(first_eligible):
    shingles, bounds = shingle_hashes(
        pa.array([" ".join(generate_words(0, 40))] * 2), 5
    )
    starts = np.array([0, 1, 2, 20, 26, bounds[1] + 26])
    expected = set()
    eligible = np.arange(len(shingles)) >= first_eligible
    for start in starts:
        permuted = [
            shingles[start : start + 10] * (seed | 1)
            for seed in mix64(np.arange(1, 4, dtype=np.uint64))
        ]
        for subset in [*combinations(permuted, 2), permuted]:
            if all(eligible[start + hashes.argmin()] for hashes in subset):
                expected.add(
                    (
                        sum(int(hashes.min()) for hashes in subset) % 2**64,
                        start + subset[0].argmin(),
                    )
                )
    signatures, centers = joint_signatures(
        windows_by_function(shingles, bounds, 10, 3), starts, eligible, 2
    )
    assert set(zip(signatures.view(np.uint64).tolist(), centers)) == expected


def test_distant_repeated_phrase_in_source_does_not_lower_similarity():
    source = np.concatenate([np.arange(1000), np.arange(110, 115)])
    target = np.concatenate(
        [[-1, -2], np.arange(100, 150), [-3], np.arange(151, 200), [-4]]
    )
    assert list(similar_runs(target, source, PassageSearch())) == [(2, 102, 99 / 101)]


@pytest.mark.parametrize(
    ("changed", "run"), [(10, (0, 90, 80 / 100)), (11, (5, 68, 56 / 70))]
)
def test_similarity_threshold_is_inclusive(changed, run):
    target = np.arange(90)
    target[4 : 8 * changed : 8] *= -1
    assert list(similar_runs(target, np.arange(90), PassageSearch())) == [run]


@pytest.mark.parametrize(("length", "found"), [(54, [(0, 54, 48 / 60)]), (53, [])])
def test_one_shingle_below_threshold_does_not_match(length, found):
    target = np.arange(length)
    target[24:30] *= -1
    assert list(similar_runs(target, np.arange(length), PassageSearch())) == found


@pytest.fixture(scope="module")
def planted(spark):
    """Return texts with injected duplicates, keyed by id, and the rows after passage removal."""
    exact = generate_words(1, 50)
    near = generate_words(2, 300)
    hot = generate_words(3, 60)
    short = generate_words(4, 49)
    edited = [f"edit{pos}" if pos % 48 == 24 else word for pos, word in enumerate(near)]
    texts = {
        20: generate_words(20, 30)
        + exact
        + generate_words(21, 70)
        + near
        + generate_words(22, 70)
        + short,
        21: generate_words(23, 11)
        + [word.upper() for word in exact]
        + generate_words(24, 5),
        22: generate_words(25, 100) + edited + generate_words(26, 100),
        23: generate_words(27, 100) + short + generate_words(28, 100),
        24: generate_words(29, 80) * 3,
        25: exact,
        **{
            doc_id: [*generate_words(doc_id, 6), f"own{doc_id}", *hot, f"end{doc_id}"]
            for doc_id in range(1000, 1300)
        },
    }
    # Each half of the passage appears in an earlier document, so all of its signatures first occur there.
    for doc_id in range(100, 160, 4):
        passage = generate_words(5000 + doc_id, 52)
        for offset, part in enumerate([passage[:30], passage[22:], passage, passage]):
            texts[doc_id + offset] = (
                generate_words(doc_id + offset, 60)
                + part
                + generate_words(7000 + doc_id + offset, 60)
            )
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()} | dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    rows = [*texts.items(), (21, texts[21]), (24, texts[24]), (None, texts[20])]
    return texts, collect_records(
        remove_repeated_passages(corpus.with_colliding_columns(documents(spark, rows)))
    )


def test_removes_exact_duplicate_passages_from_all_but_first_document(planted):
    by_id = {row["doc_id"]: row for row in planted[1]}
    assert extract_cuts(by_id[21]) == [(11, 50, 20)]
    assert by_id[21]["text"] == " ".join(generate_words(23, 11) + generate_words(24, 5))
    assert (by_id[25]["text"], by_id[25]["removed_words"]) == ("", 50)
    assert all(
        extract_cuts(by_id[doc_id]) == [(7, 60, 1000)] for doc_id in range(1001, 1300)
    )


def test_finds_near_duplicate_without_fifty_consecutive_matching_words(planted):
    (row,) = (row for row in planted[1] if row["doc_id"] == 22)
    assert extract_cuts(row) == [(100, 300, 20)]
    assert row["passages"][0]["similarity"] == pytest.approx((296 - 30) / (296 + 30))


def test_fragments_in_earlier_documents_do_not_mask_exact_duplicate(planted):
    by_id = {row["doc_id"]: row for row in planted[1]}
    assert all(
        extract_cuts(by_id[doc_id]) == [(60, 52, doc_id - 1)]
        for doc_id in range(103, 160, 4)
    )


@pytest.mark.parametrize("holders", [1, 5])
def test_fragments_in_earlier_documents_do_not_mask_near_duplicate(spark, holders):
    rows, expected = [], {}
    for seed in range(30):
        passage = generate_words(5000 + seed, 90)
        fragments = [passage[start : start + 30] for start in range(0, 80, 20)]
        for part in [
            *fragments * holders,
            passage,
            [*passage[:45], "inserted", *passage[45:]],
        ]:
            doc_id = len(rows)
            words = [
                *generate_words(doc_id, 59),
                f"own{doc_id}",
                *part,
                f"end{doc_id}",
                *generate_words(7000 + doc_id, 60),
            ]
            rows.append((doc_id, " ".join(words)))
        expected[doc_id] = [(60, 91, doc_id - 1)]
    result = collect_records(remove_repeated_passages(documents(spark, rows)))
    assert {
        row["doc_id"]: extract_cuts(row) for row in result if row["passages"]
    } == expected


def test_frequent_short_boilerplate_does_not_mask_near_duplicate(spark):
    # The boilerplate and its edited copies are synthetic.
    boilerplate = generate_words(9000, 45)
    expected = {}
    texts = [
        [*generate_words(doc_id, 20), f"own{doc_id}", *boilerplate, f"end{doc_id}"]
        for doc_id in range(300)
    ]
    for seed in range(40):
        passage = [*boilerplate, f"more{seed}", *generate_words(5000 + seed, 14)]
        texts += [passage, replace_words_at(passage, {48})]
        expected[len(texts) - 1] = [(0, 60, len(texts) - 2)]
    assert get_cuts_by_doc_id(spark, texts) == expected


@pytest.fixture(scope="module")
def chains(spark):
    # Synthetic edits: each text is similar to the previous one, but the third is not similar to the first.
    texts = [
        replace_words_at(generate_words(seed, 70), positions)
        for seed in range(20)
        for positions in ((), {30}, {30, 40})
    ]
    return get_cuts_by_doc_id(spark, texts)


XFAIL_NO_MINHASH_CANDIDATE = pytest.mark.xfail(
    strict=True,
    reason="none of its passages shares three min-hashes, so none is examined",
)


@pytest.mark.parametrize(
    "number",
    [*range(23), pytest.param(23, marks=XFAIL_NO_MINHASH_CANDIDATE), *range(24, 60)],
)
def test_removed_passage_still_counts_as_source(chains, number):
    assert chains.get(number) == ([(0, 70, number - 1)] if number % 3 else None)


def test_fragments_elsewhere_in_source_do_not_mask_near_duplicate(spark):
    # Synthetic sources that quote each part of a passage several times, before and after the passage itself.
    texts = []
    for seed in range(20):
        passage = generate_words(6000 + seed, 90)
        quotes = []
        for index, start in enumerate([*range(0, 80, 20)] * 4):
            quotes.append(
                [
                    *passage[start : start + 30],
                    *generate_words(10_000 + 100 * seed + index, 120),
                ]
            )
        source = [
            *sum(quotes[:12], []),
            *passage,
            *generate_words(8000 + seed, 120),
            *sum(quotes[12:], []),
        ]
        texts += [source, [*passage[:45], "inserted", *passage[45:]]]
    assert get_cuts_by_doc_id(spark, texts) == {
        doc_id: [(0, 91, doc_id - 1)] for doc_id in range(1, 40, 2)
    }


def test_every_match_contains_a_probe_shingle():
    config = PassageSearch()
    random = np.random.default_rng(0)
    match_count = 0
    for size in random.integers(46, 120, 100):
        target = np.arange(size)
        probes = list(select_probe_positions(random.integers(1, 50, size), config))
        assert not list(similar_runs(target, np.delete(target, probes), config))
        for _ in range(20):
            source = np.delete(target, random.integers(0, size, size // 5))
            if list(similar_runs(target, source, config)):
                match_count += 1
                assert np.isin(probes, source).any()
    assert match_count > 500


def test_frequent_line_below_min_passage_length_is_not_probed():
    counts = np.array([1000] * 41 + [2] * 3 + [0] * 5 + [2] * 7)
    assert set(counts[list(select_probe_positions(counts, PassageSearch()))]) == {2}


def test_other_documents_are_unchanged(planted):
    texts, rows = planted
    changed_ids = {21, 22, 25, *range(1001, 1300), *range(103, 160, 4)}
    assert len(rows) == len(texts) + 3
    for row in rows:
        if row["doc_id"] not in changed_ids:
            assert (row["text"], row["removed_words"], row["passages"]) == (
                texts.get(row["doc_id"], texts[20]),
                0,
                [],
            )
    corpus.assert_colliding_columns_preserved(rows)


def test_removes_all_duplicates_and_nothing_else_from_sample(spark):
    texts = {row["doc_id"]: row["text"] for row in corpus.load_sample_rows("documents")}
    seen_shingles = set()
    retained_hashes = set()
    removed_words = 0
    for row in sorted(
        collect_records(jobs.deduplicated_passages(spark, sample_dir("sf0.01"))),
        key=lambda row: row["doc_id"],
    ):
        original = split_words(texts.pop(row["doc_id"]))
        words = [word.encode().lower() for word in original]
        removed_positions = {
            pos
            for first, count, _ in extract_cuts(row)
            for pos in range(first, first + count)
        }
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(original) if pos not in removed_positions
        ]
        for first, count, _ in extract_cuts(row):
            assert (
                np.mean(
                    [
                        ngram in seen_shingles
                        for ngram in runs(words[first : first + count], 5)
                    ]
                )
                >= 0.8
            )
        intact_hashes = {
            hash(ngram)
            for start, ngram in enumerate(runs(words, 50))
            if removed_positions.isdisjoint(range(start, start + 50))
        }
        assert retained_hashes.isdisjoint(intact_hashes)
        retained_hashes |= intact_hashes
        seen_shingles.update(runs(words, 5))
        removed_words += row["removed_words"]
    assert removed_words and not texts


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_config_rejects_more_votes_than_hashes():
    with pytest.raises(ValueError):
        PassageSearch(hashes=2, votes=3)


def replace_words_at(words, positions):
    return [
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def test_no_similar_passage_remains_between_matched_runs():
    config = PassageSearch()
    for seed in range(200):
        words = generate_words(seed, 400)
        edited = replace_words_at(
            words, set(np.cumsum(Random(seed).choices(range(15, 50), k=30)).tolist())
        )
        target, source = np.split(
            shingle_hashes(pa.array([" ".join(edited), " ".join(words)]), 5)[0], 2
        )
        is_removed = np.zeros(len(target), bool)
        for start, stop, similarity in similar_runs(target, source, config):
            target_set = set(target[start:stop])
            source_set = set(source[start:stop])
            assert (
                stop - start >= config.width
                and similarity
                == len(target_set & source_set) / len(target_set | source_set)
                >= 0.8
            )
            is_removed[start:stop] = True
        common = np.flatnonzero(target == source)
        first, last = np.triu_indices(len(common))
        overlap = last - first + 1
        length = common[last] - common[first] + 1
        removed_before = np.append(0, is_removed.cumsum())
        is_intact = removed_before[common[last] + 1] == removed_before[common[first]]
        assert not (
            is_intact
            & (length >= config.width)
            & (overlap / (2 * length - overlap) >= 0.8)
        ).any(), seed


def test_removes_near_duplicate_followed_by_less_similar_text(spark):
    words = generate_words(0, 500)
    edited = replace_words_at(words, {48, 96, *range(144, 500, 24)})
    rows = collect_records(
        remove_repeated_passages(
            documents(spark, [(1, " ".join(words)), (2, " ".join(edited))])
        )
    )
    assert {row["doc_id"]: extract_cuts(row) for row in rows} == {
        1: [],
        2: [(0, 192, 1)],
    }
