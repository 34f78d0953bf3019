"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each with its own hash table. Two fingerprints within a small
Hamming distance must be even closer in at least one segment, so each fingerprint probes a small
Hamming ball around each of its segments, and candidates are verified against the full distance.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.llm.batches import ranges, split_by_size
from ludomart.llm.components import connected_components
from ludomart.llm.documents import ascii_lower, nest_rows, document_key, unnest_rows
from ludomart.llm.fingerprints import (
    ALL_BITS,
    bit_blocks,
    bit_masks,
    fingerprint_documents,
)
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize

# Three segments have 21 bits each. Above this many fingerprints, their random collisions cost more
# than probing the larger Hamming balls that two segments require.
THREE_SEGMENT_LIMIT = 1 << 29
COMPARISON_BATCH_SIZE = 1 << 20
# A bucket whose grid exceeds this many tiles in both dimensions holds a dense cluster of near-duplicates.
WIDEST_GRID = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    tile_rows: int = 1000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    after ASCII lowercasing. Fingerprints are linked if their Hamming distance is at most ``max_distance``.
    Text with too few words is treated as one shingle. Text that is null or has no words gets fingerprint 0
    and is linked like any other. Duplicate input rows produce one output row. A row with a null id creates
    no edges: it joins the component of the documents with an identical fingerprint, if there are any.

    ``segments`` and ``tile_rows`` only affect performance. Exact duplicates are processed as one node.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words, "1", ascii_lower("text")),
        "fingerprints",
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(node="min(doc_id)", count="count(*)")
        ),
        "values",
    )
    segments = segments or (3 if nodes.count() <= THREE_SEGMENT_LIMIT else 2)
    edges = hamming_links(
        nodes.filter("node IS NOT NULL"), max_distance, segments, tile_rows
    )
    labels = nodes.join(connected_components(edges), "node", "left")
    labels = labels.select(
        "fingerprint", *aliased_columns(component_id="coalesce(root, node)")
    )
    labelled = join_spread(
        fingerprints, labels, "fingerprint", "doc_id, text_hash", counts=nodes
    )
    return labelled.select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per near-duplicate group: the document with the smallest id, with all its columns.

    A row with a null id is kept unless a document with a non-null id has the same fingerprint.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter("doc_id <=> component_id").select(
        *aliased_columns(key=document_key("text_hash"))
    )
    return unnest_rows(
        nest_rows(docs).join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def hamming_links(
    nodes: DataFrame, max_distance: int, segments: int, tile_rows: int
) -> DataFrame:
    """Return edges ``low < high`` with the same connected components as all pairs within ``max_distance``.

    ``nodes`` has one row per ``fingerprint``, with its ``node``. A skewed bucket with many entries or
    probes is split into a grid of tiles, which are distributed across tasks. Each task reduces its
    verified pairs to a spanning forest, so it never emits every pair in a cluster of near-duplicates.

    Dense clusters also avoid an all-pairs comparison. They are first hash-partitioned into single tiles,
    whose edges connect most of the cluster. A second pass compares only the pairs with an endpoint
    outside the largest component.
    """
    bucket_rows = _build_bucket_rows(nodes, max_distance, segments)
    skewed_buckets = materialize(
        _compute_tile_grids(bucket_rows, tile_rows).filter("across > 1 OR down > 1"),
        "crowded-buckets",
    )
    bucket_rows = join_spread(
        bucket_rows, skewed_buckets, "bucket", "node", "left", counts=skewed_buckets
    )
    is_dense = f"least(across, down) > {WIDEST_GRID}"
    if skewed_buckets.filter(is_dense).isEmpty():
        return _links_in_tiles(_replicate_to_tiles(bucket_rows), max_distance)

    salted_bucket = (
        "xxhash64(bucket, pmod(xxhash64(bucket, fingerprint), greatest(across, down)))"
    )
    salted_grid = {axis: f"if({is_dense}, 1, {axis})" for axis in ("across", "down")}
    salted_rows = bucket_rows.select(
        "node",
        "fingerprint",
        "probe",
        *aliased_columns(
            bucket=f"if({is_dense}, {salted_bucket}, bucket)", **salted_grid
        ),
    )
    components = connected_components(
        _links_in_tiles(_replicate_to_tiles(salted_rows), max_distance)
    )
    dense_rows = bucket_rows.filter(is_dense).join(components, "node", "left")
    dense_rows = materialize(
        dense_rows.select(
            "bucket",
            "fingerprint",
            "probe",
            *aliased_columns(node="coalesce(root, node)"),
        ),
        "clouds",
    )
    cross_component_edges = _links_in_tiles(
        _replicate_to_tiles(_split_by_dominant_node(dense_rows, tile_rows)),
        max_distance,
    )
    return cross_component_edges.union(
        components.filter("root < node").select("root", "node")
    )


def _build_bucket_rows(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Emit each ``node`` and ``fingerprint`` for every ``bucket`` that indexes it, and as a ``probe`` for every one it queries."""
    masks, flips = zip(*segment_probe_masks(max_distance, segments))
    entries = nodes.selectExpr(
        "node", "fingerprint", f"explode({bit_masks(set(masks))}) AS mask", "0L AS flip"
    )
    probe_masks_expr = (
        f"inline(arrays_zip({bit_masks(masks)}, {bit_masks(flips)})) AS (mask, flip)"
    )
    # An edge only needs to be found from one endpoint, so probe only equal or smaller segment values.
    probes = nodes.selectExpr("node", "fingerprint", probe_masks_expr).filter(
        "(fingerprint ^ flip) <= fingerprint"
    )
    rows = entries.selectExpr("*", "false AS probe").union(
        probes.selectExpr("*", "true")
    )
    return rows.select(
        "node",
        "fingerprint",
        "probe",
        *aliased_columns(bucket="xxhash64(mask, (fingerprint & mask) ^ flip)"),
    )


def _compute_tile_grids(bucket_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Compute each ``bucket``'s row ``count`` and grid size in tiles: ``across`` for entries, ``down`` for probes."""
    grid_columns = aliased_columns(
        across=f"ceil(count_if(NOT probe) / {tile_rows})",
        down=f"ceil(count_if(probe) / {tile_rows})",
    )
    return bucket_rows.groupBy("bucket").agg(
        *aliased_columns(count="count(*)"), *grid_columns
    )


def _split_by_dominant_node(bucket_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Split each bucket in two, with new tile grids, to skip pairs where both rows have its most frequent ``node``."""
    node_counts = bucket_rows.groupBy("bucket", "node").count().groupBy("bucket")
    dominant_nodes = materialize(
        node_counts.agg(
            *aliased_columns(
                largest="max(struct(count, node)).node", count="sum(count)"
            )
        ),
        "largest",
    )
    # Probes from the dominant node are compared only with other nodes' entries; all other probes, with every entry.
    sub_buckets_expr = "if(probe, array(node = largest), if(node = largest, array(false), array(false, true)))"
    split_rows = (
        join_spread(
            bucket_rows, dominant_nodes, "bucket", "fingerprint", counts=dominant_nodes
        )
        .select("*", *aliased_columns(from_inside=f"explode({sub_buckets_expr})"))
        .select(
            "node",
            "fingerprint",
            "probe",
            *aliased_columns(bucket="xxhash64(bucket, from_inside)"),
        )
    )
    grids = materialize(_compute_tile_grids(split_rows, tile_rows), "grids")
    return join_spread(
        split_rows,
        grids.filter("across > 0 AND down > 0"),
        "bucket",
        "fingerprint",
        counts=grids,
    )


def _replicate_to_tiles(bucket_rows: DataFrame) -> DataFrame:
    """Replicate each probe to every ``tile`` in one row of its bucket's grid, and each entry to every tile in one column."""
    across = "greatest(across, 1)"
    down = "greatest(down, 1)"
    return (
        bucket_rows.selectExpr(
            "*", f"explode(sequence(0L, if(probe, {across}, {down}) - 1)) AS each"
        )
        .selectExpr(
            "*", f"pmod(xxhash64(fingerprint), if(probe, {down}, {across})) AS own"
        )
        .select(
            *aliased_columns(
                tile="xxhash64(bucket, if(probe, each, own), if(probe, own, each))",
                node="bigint(node)",
            ),
            "fingerprint",
            "probe",
        )
    )


def _links_in_tiles(tiles: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "low bigint, high bigint")
    )


def segment_probe_masks(max_distance: int, segments: int) -> Iterator[tuple[int, int]]:
    """Yield a (segment mask, bits to flip) pair for every probe within each segment's search radius.

    The sum of (radius + 1) over all segments exceeds ``max_distance``, so by the pigeonhole principle
    a matching pair is within the search radius of at least one segment.
    """
    radius, remainder = divmod(max_distance, segments)
    for segment_index, mask in enumerate(bit_blocks(ALL_BITS, segments)):
        bits = bit_blocks(mask, mask.bit_count())
        for num_flips in range(radius + (segment_index <= remainder)):
            yield from (
                (mask, sum(flipped_bits))
                for flipped_bits in combinations(bits, num_flips)
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        carryover = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from carryover


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's probes with its entries, and link each node to the smallest node in its component."""
    tiles, fingerprints, is_probe = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "fingerprint", "probe")
    )
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    probes = np.flatnonzero(is_probe)
    entries = np.flatnonzero(~is_probe)
    entry_offsets = np.searchsorted(tiles[entries], tiles[probes])
    candidate_counts = (
        np.searchsorted(tiles[entries], tiles[probes], "right") - entry_offsets
    )
    roots = np.arange(len(nodes))
    for start, stop in split_by_size(candidate_counts, COMPARISON_BATCH_SIZE):
        probe_indices = np.repeat(probes[start:stop], candidate_counts[start:stop])
        entry_indices = entries[
            ranges(entry_offsets[start:stop], candidate_counts[start:stop])
        ]
        is_match = (
            np.bitwise_count(
                (fingerprints[probe_indices] ^ fingerprints[entry_indices]).view(
                    np.uint64
                )
            )
            <= max_distance
        )
        roots = _union_roots(
            roots,
            node_indices[probe_indices[is_match]],
            node_indices[entry_indices[is_match]],
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"low": nodes[roots[has_parent]], "high": nodes[has_parent]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair under the smaller root and return the updated ``roots``."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
