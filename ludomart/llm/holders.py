"""Look up other occurrences of a hash when each document has hundreds of hashes.

Most hashes occur only once, so a row per hash would cost far more than the lookup itself. Entries are
shuffled by bucket as packed binary rows instead, and only matches are unpacked into individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ludomart.functions import aliased_columns
from ludomart.llm.batches import to_binary_array, mix64, slice_batches, get_utf8_buffers
from ludomart.operators.skew import join_spread
from ludomart.session import shuffle_partitions
from ludomart.sources.scratch import materialize

Entries = Mapping[str, np.ndarray]
Condition = Callable[[Entries], np.ndarray]

_TEXT_BYTES_PER_BUCKET = 1 << 22
_BUCKETS_PER_TASK = 4
_BLOCK_ENTRIES = 1 << 18
# A hash with more than _CROWD entries in a block is a hot key, salted across all buckets in runs of _CROWD_RUN.
_CROWD, _CROWD_RUN = 32, 256
_SILENT, _ASKS, _DELEGATE, _WAITS = range(4)
_OCCURRENCE_FIELDS = {
    "source": np.int64,
    "source_place": np.int32,
    "last": np.int64,
    "count": np.int64,
}
_PACKED_SCHEMA = "bucket bigint, entries binary"
_ID_LIMITS = np.iinfo(np.int64)


def buckets_for(texts: DataFrame) -> int:
    """Return a bucket count that keeps each hash bucket of ``texts`` small, even with few tasks."""
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    return max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        _BUCKETS_PER_TASK * shuffle_partitions(texts.sparkSession),
    )


class OccurrenceLookup:
    """Hash lookup over entries with a ``hash``, a ``doc_id``, a position (``place``) and ``extra`` integer fields."""

    def __init__(self, num_buckets: int, **extra: type) -> None:
        self.buckets = num_buckets
        self.fields = {"hash": np.int64, "doc_id": np.int64, "place": np.int32} | extra
        self.layout = np.dtype(
            [*self.fields.items(), ("weight", np.int32), ("role", np.int8)]
        )
        self.answer = np.dtype([*self.fields.items(), *_OCCURRENCE_FIELDS.items()])

    def packs(
        self,
        df: DataFrame,
        extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
        holds: bool = True,
        asks: bool = True,
    ) -> DataFrame:
        """Extract entries from ``df`` and pack them by ``bucket``. Missing fields default to 0.

        Entries count as occurrences of their hash if ``holds`` is set, and as lookup queries if ``asks`` is set.
        """

        def build_records(columns: Entries) -> np.ndarray:
            entries = np.zeros(len(columns["hash"]), self.layout)
            for name in self.fields.keys() & columns.keys():
                entries[name] = columns[name]
            entries["weight"], entries["role"] = holds, _ASKS if asks else _SILENT
            return entries

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rebatch_records(map(build_records, extract_entries(batches))):
                deferred, unsalted = _split_hot_keys(block)
                run_starts = np.arange(len(deferred)) // _CROWD_RUN * _CROWD_RUN
                keys = np.append(
                    deferred["hash"] + deferred["doc_id"][run_starts] + run_starts,
                    unsalted["hash"],
                )
                yield _pack_by_bucket(
                    _concat_records([deferred, unsalted]), keys, self.buckets
                )

        return df.mapInArrow(pack, _PACKED_SCHEMA)

    def answers(self, packed_df: DataFrame, wanted: Condition) -> DataFrame:
        """Return the query entries whose hash occurs in another entry, with occurrence stats, filtered by ``wanted``.

        The stats are the occurrence ``count``, the lowest and highest document IDs (``source`` and
        ``last``), and the last position in the source document (``source_place``).
        """

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entries in self._completed(batches, wanted):
                yield pa.record_batch(
                    {name: entries[name].copy() for name in self.answer.names}
                )

        return self._answered(packed_df, wanted).mapInArrow(
            unpack,
            from_arrow_schema(_to_arrow_schema(self.fields | _OCCURRENCE_FIELDS)),
        )

    def answers_by_document(
        self, packed_df: DataFrame, wanted: Condition, *fields: str
    ) -> DataFrame:
        """Return the distinct :meth:`answers` per ``doc_id``, with ``fields`` packed into ``entries`` as int64."""
        layout = np.dtype([(name, np.int64) for name in ("doc_id", *fields)])

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rebatch_records(
                _to_records(entries, layout)
                for entries in self._completed(batches, wanted)
            ):
                yield _pack_by_bucket(block, block["doc_id"], self.buckets)

        def group_by_document(bucket: pa.Table) -> pa.Table:
            values = _unpack_records(bucket, np.int64).reshape(-1, len(layout))
            values = values[np.lexsort(values.T[::-1])]
            values = values[np.append(True, (values[1:] != values[:-1]).any(1))]
            run_starts, _ = _find_equal_runs(values[:, 0])
            entries = to_binary_array(
                np.append(run_starts, len(values)) * len(fields), values[:, 1:].ravel()
            )
            return pa.table({"doc_id": values[run_starts, 0], "entries": entries})

        repacked_df = self._answered(packed_df, wanted).mapInArrow(
            repack, _PACKED_SCHEMA
        )
        return repacked_df.groupBy("bucket").applyInArrow(
            group_by_document, "doc_id bigint, entries binary"
        )

    def _answered(self, packed_df: DataFrame, wanted: Condition) -> DataFrame:
        """Return packed ``entries`` with occurrence stats. For hot keys, the stats are in separate columns."""
        schema = pa.schema(
            [
                *_to_arrow_schema(
                    {"role": np.int8, "hash": np.int64} | _OCCURRENCE_FIELDS
                ),
                ("entries", pa.binary()),
            ]
        )

        def resolve_bucket(bucket: pa.Table) -> pa.Table:
            stats = _with_occurrence_stats(_unpack_records(bucket, self.layout))
            role = stats["role"]
            has_match = stats["count"] > 0
            masks = (
                (role == _ASKS) & has_match & wanted(stats),
                (role == _DELEGATE) & has_match,
                role == _WAITS,
            )
            resolved, delegates, deferred = (
                _to_records(
                    {name: stats[name][indices] for name in self.answer.names},
                    self.answer,
                )
                for indices in map(np.flatnonzero, masks)
            )
            rows = [{"role": _ASKS, "entries": resolved.tobytes()}]
            for delegate in delegates[_find_equal_runs(delegates["hash"])[0]]:
                rows.append(
                    {"role": _DELEGATE}
                    | {name: delegate[name] for name in ("hash", *_OCCURRENCE_FIELDS)}
                )
            for hot_entries in np.split(
                deferred, _find_equal_runs(deferred["hash"])[0]
            )[1:]:
                rows.append(
                    {
                        "role": _WAITS,
                        "hash": hot_entries["hash"][0],
                        "entries": hot_entries.tobytes(),
                    }
                )
            return pa.Table.from_pylist(rows, schema)

        results_df = materialize(
            packed_df.groupBy("bucket").applyInArrow(
                resolve_bucket, from_arrow_schema(schema)
            ),
            "answers",
        )
        delegates_df = results_df.where(f"role = {_DELEGATE}").select(
            "hash", *_OCCURRENCE_FIELDS
        )
        deferred_df = results_df.where(f"role = {_WAITS}").select("hash", "entries")
        counts_df = deferred_df.groupBy("hash").agg(
            *aliased_columns(count=f"sum(length(entries)) DIV {self.answer.itemsize}")
        )
        hot_entries_df = join_spread(
            deferred_df, delegates_df, "hash", "entries", counts=counts_df
        ).drop("hash")
        return (
            results_df.where(f"role = {_ASKS}")
            .select("entries")
            .unionByName(hot_entries_df, allowMissingColumns=True)
        )

    def _completed(
        self, batches: Iterator[pa.RecordBatch], wanted: Condition
    ) -> Iterator[np.ndarray]:
        """Unpack the rows of :meth:`_answered`, fill in hot-key stats and yield the records that satisfy ``wanted``."""
        for batch in slice_batches(batches, "entries"):
            data, offsets = get_utf8_buffers(batch["entries"])
            entries = data.copy().view(self.answer)
            entry_counts = np.diff(offsets) // self.answer.itemsize
            is_hot_key = np.asarray(batch["count"].is_valid())
            deferred_indices = np.flatnonzero(np.repeat(is_hot_key, entry_counts))
            for name in _OCCURRENCE_FIELDS:
                entries[name][deferred_indices] = np.repeat(
                    batch[name].drop_null().to_numpy(), entry_counts[is_hot_key]
                )
            yield entries.compress(wanted(entries))


def _to_arrow_schema(dtypes: Mapping[str, type]) -> pa.Schema:
    return pa.schema(
        {name: pa.from_numpy_dtype(dtype) for name, dtype in dtypes.items()}
    )


def _to_records(columns: Entries | np.ndarray, layout: np.dtype) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays([columns[name] for name in layout.names], layout)
    )


def _rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine record arrays into blocks large enough to pack efficiently."""
    block, size = [], 0
    for part in parts:
        block.append(part)
        size += len(part)
        if size >= _BLOCK_ENTRIES:
            yield _concat_records(block)
            block, size = [], 0
    if size:
        yield _concat_records(block)


def _pack_by_bucket(
    block: np.ndarray, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition ``block`` by ``keys`` and return one packed row per non-empty bucket."""
    bucket_ids = (mix64(keys.astype(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, _ = _find_equal_runs(bucket_ids[order])
    entries = to_binary_array(np.append(run_starts, len(block)), block.take(order))
    return pa.record_batch(
        {"bucket": bucket_ids[order[run_starts]].astype(np.int64), "entries": entries}
    )


def _unpack_records(packed: pa.Table, layout: np.dtype) -> np.ndarray:
    return get_utf8_buffers(packed["entries"].combine_chunks())[0].view(layout)


def _split_hot_keys(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split ``block`` into deferred hot-key queries, which can go to any bucket, and entries bucketed by hash.

    For a hot key, only copies of the first and last entries are bucketed by hash, as delegates carrying
    the key's total weight. A salted join later attaches their stats to the deferred queries.
    """
    hashes = np.ascontiguousarray(block["hash"])
    sorted_hashes = np.sort(hashes)
    hot_keys = np.unique(
        sorted_hashes[_CROWD:][sorted_hashes[_CROWD:] == sorted_hashes[:-_CROWD]]
    )
    if not len(hot_keys):
        return block[:0], block
    is_hot_key = hot_keys.take(np.searchsorted(hot_keys, hashes), mode="clip") == hashes
    hot_entries = block.compress(is_hot_key)
    hot_entries = hot_entries.take(
        np.lexsort((-hot_entries["place"], hot_entries["doc_id"], hot_entries["hash"]))
    )
    run_starts, run_lengths = _find_equal_runs(hot_entries["hash"])
    delegates = hot_entries.take(
        np.concatenate([run_starts, run_starts + run_lengths - 1])
    )
    delegates["weight"][: len(run_starts)] *= run_lengths - 1
    delegates["role"][delegates["role"] == _ASKS] = _DELEGATE
    deferred = hot_entries.compress(hot_entries["role"] == _ASKS)
    deferred["weight"], deferred["role"] = 0, _WAITS
    return deferred, _concat_records([delegates, block.compress(~is_hot_key)])


def _with_occurrence_stats(entries: np.ndarray) -> Entries:
    """Add occurrence stats to a bucket's ``entries``, dropping non-deferred entries whose hash is unique."""
    hashes = np.ascontiguousarray(entries["hash"])
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    entries = entries.take(
        order[
            np.append(equals_next, False)
            | np.append(False, equals_next)
            | (entries["role"] == _WAITS)[order]
        ]
    )
    run_starts, run_lengths = _find_equal_runs(entries["hash"])

    def aggregate_by_hash(
        ufunc: np.ufunc, field: str, mask: np.ndarray, identity: int
    ) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(
                np.where(mask, entries[field], identity), run_starts, dtype=np.int64
            ),
            run_lengths,
        )

    is_occurrence = entries["weight"] > 0
    source = aggregate_by_hash(np.minimum, "doc_id", is_occurrence, _ID_LIMITS.max)
    return {name: entries[name] for name in entries.dtype.names} | {
        "source": source,
        "source_place": aggregate_by_hash(
            np.maximum, "place", is_occurrence & (entries["doc_id"] == source), 0
        ),
        "last": aggregate_by_hash(np.maximum, "doc_id", is_occurrence, _ID_LIMITS.min),
        "count": aggregate_by_hash(np.add, "weight", is_occurrence, 0),
    }


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal ``values``."""
    run_starts = np.flatnonzero(
        np.append(True, values[1:] != values[:-1])[: len(values)]
    )
    return run_starts, np.diff(run_starts, append=len(values))


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)
