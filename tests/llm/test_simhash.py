"""Check SimHash fingerprints, Hamming radius search and near-duplicate groups against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ludomart.llm import jobs, near_duplicates
from ludomart.llm.components import connected_components
from ludomart.llm.fingerprints import (
    fingerprint_documents,
    find_pairs_within_radius,
    with_neighbour_counts,
)
from ludomart.llm.near_duplicates import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import sample_dir, collect_sorted_tuples

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text, shingle_size=4, weight_fn=lambda term: 1):
    words = split_words((text or "").encode().lower().decode())
    terms = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(term.encode(), 42) for term in terms], np.uint64
    )
    signs = 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
    return sum(
        1 << bit
        for bit, total in enumerate(np.array([*map(weight_fn, terms)], int) @ signs)
        if total > 0
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(fingerprints, radius=4):
    return find_component_roots(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ),
    )


def clouds(seed):
    """Generate distinct fingerprints: one dense cluster, several sparse clusters and boundary values."""
    random = Random(seed)
    values = {0, 1, UINT64_MASK, 1 << 63}
    for size, bits in [(300, random.sample(range(64), 14)), *[(12, range(64))] * 30]:
        centre = random.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in random.sample(bits, random.randint(0, 5)))
            for _ in range(size)
        }
    return random.sample(sorted(values), len(values))


def make_fingerprints_df(spark, values, id_column):
    signed = np.array(values, np.uint64).view(np.int64)
    return spark.createDataFrame(
        pa.table({id_column: range(len(values)), "fingerprint": signed})
    )


def test_weighted_simhash_matches_reference_without_python_udfs(spark):
    texts = [text for text in EDGE_CASE_TEXTS if (text or "").isascii()] + [
        " ".join(generate_words(0, 5000))
    ]
    fingerprints_df = fingerprint_documents(
        corpus.with_colliding_columns(documents(spark, [*enumerate(texts)] * 2))
    )
    actual = [
        value & UINT64_MASK
        for _, value in collect_sorted_tuples(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert actual == [reference_simhash(text, 3, len) for text in texts]
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "crowded_above"),
    [(3, 6, 500), (3, 6, 4), (5, 7, 20), (0, 1, 1)],
)
def test_radius_search_finds_every_pair_once(spark, radius, blocks, crowded_above):
    values = clouds(radius)
    actual = collect_sorted_tuples(
        find_pairs_within_radius(
            make_fingerprints_df(spark, values * 2, "doc_id"),
            radius,
            blocks,
            crowded_above,
        )
    )
    expected = [
        pair
        for pair in combinations(sorted(values), 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]
    assert (
        sorted(tuple(sorted(value & UINT64_MASK for value in pair)) for pair in actual)
        == expected
    )


def test_neighbour_counts_include_exact_duplicates(spark):
    values = [0] * 300 + [0b111, 0b1111, UINT64_MASK]
    counts = collect_sorted_tuples(
        with_neighbour_counts(make_fingerprints_df(spark, values, "doc_id")),
        "doc_id",
        "neighbours",
    )
    assert [neighbours for _, neighbours in counts] == [300] * 300 + [301, 1, 0]


@pytest.mark.parametrize(
    ("distance", "segments", "tile_rows"),
    [(4, 3, 1000), (4, 3, 16), (4, 2, 50), (2, 4, 50)],
)
def test_hamming_links_match_brute_force_components(
    spark, distance, segments, tile_rows
):
    values = clouds(segments)
    edges = collect_sorted_tuples(
        hamming_links(
            make_fingerprints_df(spark, values, "node"), distance, segments, tile_rows
        )
    )
    assert find_component_roots(range(len(values)), edges) == cluster_fingerprints(
        dict(enumerate(values)), distance
    )


def test_splitting_cluster_into_tiny_tiles_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "WIDEST_GRID", 1)
    values = clouds(7)
    edges = collect_sorted_tuples(
        hamming_links(make_fingerprints_df(spark, values, "node"), 2, 2, 1)
    )
    assert find_component_roots(range(len(values)), edges) == cluster_fingerprints(
        dict(enumerate(values)), 2
    )


def test_tile_row_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_links_in_tiles = near_duplicates._links_in_tiles
    tile_row_counts = []

    def links_in_tiles_spy(tiles, distance):
        tile_row_counts.append(tiles.count())
        return original_links_in_tiles(tiles, distance)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", links_in_tiles_spy)
    values = [*range(1 << 12), 0b1111 << 12, 0b11111 << 16]
    edges = collect_sorted_tuples(
        hamming_links(make_fingerprints_df(spark, values, "node"), 4, 3, 50)
    )
    assert set(edges) == {(0, node) for node in range(1, len(values) - 1)}
    assert sum(tile_row_counts) < 20 * len(values)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    random = Random(3)
    chain = random.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 1400) for leaf in range(1000, 1400))]
    edges += [random.sample(range(2000, 2200), 2) for _ in range(150)]
    components_df = connected_components(
        spark.createDataFrame(
            [sorted(edge) for edge in edges], "low bigint, high bigint"
        )
    )
    assert dict(collect_sorted_tuples(components_df)) == find_component_roots(
        {node for edge in edges for node in edge}, edges
    )


def test_sample_groups_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in corpus.load_sample_rows("documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in cluster_fingerprints(fingerprints).items()
    )
    assert (
        collect_sorted_tuples(
            jobs.near_duplicate_components(spark, sample_dir("sf0.01"))
        )
        == expected
    )


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    long_doc_words = generate_words(1, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join([*long_doc_words, "more"]).upper(),
        *["a hot text of many copies"] * 300,
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "x"), (None, "this one has no id")]
    deduplicated = corpus.collect_records(
        drop_near_duplicates(corpus.with_colliding_columns(documents(spark, rows)))
    )
    root_ids = set(
        cluster_fingerprints(
            {doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)}
        ).values()
    )
    assert root_ids == {0, *range(3, 11), 12}
    expected = [*((doc_id, texts[doc_id]) for doc_id in root_ids), rows[-1]]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated), key=repr
    ) == sorted(expected, key=repr)
    corpus.assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        near_duplicate_groups(empty_df).collect()
        == with_neighbour_counts(fingerprint_documents(empty_df)).collect()
        == []
    )
