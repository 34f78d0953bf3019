"""Helpers for viewing Arrow batches as NumPy arrays and slicing them to limit task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is below ``limit``."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [
            *np.flatnonzero(np.diff(start_offsets // limit, prepend=-1)).tolist(),
            len(sizes),
        ]
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of roughly ``limit`` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (slice(start, stop) for start, stop in split_by_size(sizes, limit))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly :data:`SLICE_BYTES` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column])
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position, given the items' ``offsets``."""
    return np.searchsorted(offsets, positions, "right") - 1


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert the sizes of contiguous items to offsets, from 0 through the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def interval_coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals that cover each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    )[:size]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_tuple_lists(column: pa.ListArray) -> list[list[tuple]]:
    """Convert an Arrow array of struct lists to lists of tuples, treating null lists as empty."""
    rows = list(zip(*(field.to_pylist() for field in column.flatten().flatten())))
    offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return [rows[start:stop] for start, stop in pairwise(offsets.tolist())]


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))],
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
