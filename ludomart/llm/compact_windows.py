"""Compute min-hashes for all passages of a text without enumerating them (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's shingle hashes, each node is the minimum hash of its subtree's span.
That span is a *compact window*: every passage within it that contains the node has the node as its
min-hash. Only nodes whose span fits a whole passage are needed, about two per passage length.
These are exactly the minima of the shortest passages, so they can be found without building the full tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludomart.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    find_item_indices,
    ranges,
    mix64,
    get_utf8_buffers,
)

_ODD_64 = 0x9E3779B97F4A7C15
_ODD_32 = 0x9E3779B9
_LOW_32 = (1 << 32) - 1
# Input block size, chosen so that a block's polynomial terms fit in the CPU cache.
_CACHED_BYTES = 1 << 14
_IS_NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_BYTE_HASHES = (
    mix64(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + 1)
    * _IS_NON_WHITESPACE
)


class Windows(NamedTuple):
    """Compact windows: each min-hash, its position, and the range of start positions of its shortest passages."""

    signature: np.ndarray
    center: np.ndarray
    first_start: np.ndarray
    last_start: np.ndarray

    def take(self, indexer: np.ndarray) -> Windows:
        """Select windows by index array or boolean mask."""
        return Windows(*(field[indexer] for field in self))


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts, ignoring ASCII case, and the offsets of each text."""
    data, byte_offsets = get_utf8_buffers(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(_IS_NON_WHITESPACE.tobytes()), bool
    )
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[byte_offsets] = False
    word_starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    # Compute a polynomial hash of each word's bytes, normalized to position 0. Whitespace contributes zero.
    terms = np.empty(len(data), np.uint64)
    powers = _powers(_ODD_64, len(data))
    for start in range(0, len(data), _CACHED_BYTES):
        block = slice(start, start + _CACHED_BYTES)
        np.multiply(_BYTE_HASHES.take(data[block]), powers[block], out=terms[block])
    word_hashes = mix64(
        np.add.reduceat(terms, word_starts)
        * _powers(pow(_ODD_64, -1, 1 << 64), len(data))[word_starts]
    )

    rolling_hashes = word_hashes
    for position in range(1, shingle_words):
        rolling_hashes = rolling_hashes[:-1] * _ODD_64 + word_hashes[position:]
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    shingle_counts = np.maximum(np.diff(word_offsets) - shingle_words + 1, 0)
    return mix64(
        rolling_hashes[ranges(word_offsets[:-1], shingle_counts)]
    ), sizes_to_offsets(shingle_counts)


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, 1 << max(count, SLICE_BYTES).bit_length())[:count]


@lru_cache(maxsize=2)
def _power_table(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def compact_windows(
    shingles: np.ndarray, offsets: np.ndarray, width: int, hashes: int
) -> Windows:
    """Return every text's compact windows of at least ``width`` shingles, across ``hashes`` hash functions."""
    return Windows(
        *map(
            np.concatenate, zip(*windows_by_function(shingles, offsets, width, hashes))
        )
    )


def windows_by_function(
    shingles: np.ndarray, offsets: np.ndarray, width: int, hashes: int
) -> Iterator[Windows]:
    """Yield the windows for each hash function; their start ranges cover each ``width``-shingle passage exactly once."""
    sizes = np.diff(offsets)
    positions = np.arange(len(shingles)) - np.repeat(offsets[:-1], sizes)
    remaining = (np.repeat(sizes - width, sizes) - positions)[
        : max(len(shingles) - width + 1, 0)
    ]
    in_bounds = remaining >= 0
    is_text_start = positions[: len(remaining)] == 0
    permuted_positions = _permute_positions(positions)
    for seed in mix64(np.arange(1, hashes + 1, dtype=np.uint64)) | 1:
        min_keys = _rolling_min(_pack_keys(shingles * seed, permuted_positions), width)
        is_window_start = is_text_start.copy()
        is_window_start[1:] |= min_keys[1:] != min_keys[:-1]
        first_start = np.flatnonzero(is_window_start & in_bounds)
        last_start = np.minimum(
            np.append(first_start, len(remaining))[1:] - 1,
            first_start + remaining[first_start],
        )
        center = (
            first_start
            - positions[first_start]
            + ((min_keys[first_start] * pow(_ODD_32, -1, 1 << 32)) & _LOW_32).astype(
                np.int64
            )
        )
        yield Windows(
            (shingles[center] * seed).view(np.int64), center, first_start, last_start
        )


def distinct_windows(windows: Windows, offsets: np.ndarray) -> Windows:
    """Deduplicate :func:`compact_windows` by text and signature, keeping the first in the tree's level order."""
    text_indices = find_item_indices(offsets, windows.center)
    dedup_keys = windows.signature.view(np.uint64) + mix64(
        text_indices.astype(np.uint64)
    )
    is_tree_start = windows.first_start == offsets[text_indices]
    order = np.argsort(dedup_keys)
    tree_ids = np.cumsum(is_tree_start)
    tree_has_duplicates = np.isin(
        tree_ids, tree_ids[order[1:][np.diff(dedup_keys[order]) == 0]], kind="table"
    )
    nodes = np.flatnonzero(tree_has_duplicates)
    keys = _pack_keys(
        windows.signature[nodes].view(np.uint64),
        _permute_positions(windows.center[nodes] - offsets[text_indices[nodes]]),
    )
    nodes = nodes[
        _level_order(keys, np.append(np.flatnonzero(is_tree_start[nodes]), len(nodes)))
    ]
    _, first_indices = np.unique(dedup_keys[nodes], True)
    return windows.take(
        np.append(np.flatnonzero(~tree_has_duplicates), nodes[first_indices])
    )


def joint_signatures(
    windows_per_hash: Iterable[Windows],
    starts: np.ndarray,
    eligible: np.ndarray,
    min_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash and position for each combination of at least ``min_size`` min-hashes of the passages at ``starts``.

    Only the min-hashes of ``eligible`` shingles are combined.
    """
    sorted_windows = (
        windows.take(np.argsort(windows.first_start)) for windows in windows_per_hash
    )
    covering_windows = [
        windows.take(find_item_indices(windows.first_start, starts))
        for windows in sorted_windows
    ]
    signatures, centers = [], []
    for size in range(min_size, len(covering_windows) + 1):
        for combination in combinations(covering_windows, size):
            signature = sum(windows.signature for windows in combination)
            center = combination[0].center
            all_eligible = np.all(
                [eligible[windows.center] for windows in combination], axis=0
            )
            signature = signature[all_eligible]
            center = center[all_eligible]
            is_new = (np.diff(signature, prepend=0) != 0) | (
                np.diff(center, prepend=-1) != 0
            )
            signatures.append(signature[is_new])
            centers.append(center[is_new])
    return np.concatenate(signatures), np.concatenate(centers)


def _permute_positions(positions: np.ndarray) -> np.ndarray:
    return (positions.astype(np.uint64) * _ODD_32) & _LOW_32


def _pack_keys(hashes: np.ndarray, permuted_positions: np.ndarray) -> np.ndarray:
    """Overwrite the low 32 bits in place with positions, permuted so that equal shingles form a balanced tree."""
    hashes &= _LOW_32 << 32
    hashes |= permuted_positions
    return hashes


def _rolling_min(keys: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum over ``width`` keys by repeatedly doubling the window size."""
    covered = 1
    while step := min(covered, width - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys


def _level_order(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return node indices in level order, traversing the Cartesian trees of ``keys`` split at ``offsets`` together."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys) + 1, np.int64)
    ranks[order] = np.arange(len(keys))
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [order[:0]]
    while len(spans := spans[spans[:, 1] > spans[:, 0]]):
        left, right = spans.T
        center = order[np.minimum.reduceat(ranks[: right[-1] + 1], spans.ravel())[::2]]
        levels.append(center)
        spans = np.column_stack([left, center, center + 1, right]).reshape(-1, 2)
    return np.concatenate(levels)
