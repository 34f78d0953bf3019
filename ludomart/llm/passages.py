"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce each text to the signatures of its compact windows, and use Spark to find the signatures
   that occur in multiple documents.
2. Treat the shared windows of a text as intervals. A region where the intervals of enough hash
   functions overlap is a *candidate span*.
3. Join each candidate span with the matching interval of every document in which one of its
   signatures first occurs, and compute their similarity from the shingles. A passage that occurs in
   millions of documents therefore costs one comparison per document rather than one per pair.
4. The earliest document may share only a fragment and mask the real match. Candidate passages that
   have not been removed are therefore rematched against each other: by every large enough combination
   of their min-hashes, which finds the source that agrees on the most hashes, and by exact match.
5. Compare each passage that is still intact with the earlier candidate spans that could be similar:
   those containing one of its rarest shingles, earliest first. Stop when no other source could remove
   another word, or when all have been compared. Steps 3 and 4 only reduce the input to this step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.llm.batches import (
    sizes_to_offsets,
    interval_coverage,
    to_list_array,
    find_item_indices,
    ranges,
    split_by_size,
    mix64,
    slice_batches,
    to_struct_array,
    find_true_runs,
    to_tuple_lists,
    get_utf8_buffers,
)
from ludomart.llm.compact_windows import (
    compact_windows,
    distinct_windows,
    joint_signatures,
    shingle_hashes,
    windows_by_function,
)
from ludomart.llm.documents import nest_rows, document_key, unnest_rows
from ludomart.llm.holders import Entries, OccurrenceLookup, buckets_for
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize, materialize_step, materialized

_KEY_SCHEMA = "key struct<doc_id: bigint, content: bigint>"
_CANDIDATE_TYPE = "struct<source: bigint, own_start: bigint, own_stop: bigint, source_start: bigint, source_stop: bigint>"
_MATCH_TYPE = "struct<start: bigint, stop: bigint, source: bigint, similarity: double, loose_ends: array<bigint>>"
_EXTENT_FIELDS = dict.fromkeys(("start", "stop", "source"), pa.int64())
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        _EXTENT_FIELDS
        | {"similarity": pa.float64(), "loose_ends": pa.list_(pa.int64())}
    )
)
_SPAN_SCHEMA = "start bigint, shingles binary, borrowed binary"
_SPAN_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "shingles": pa.binary(), "borrowed": pa.binary()}
)
_REMAINDER_SCHEMA = "start bigint, left binary, passages binary"
_REMAINDER_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "left": pa.binary(), "passages": pa.binary()}
)
_GAP_SCHEMA = "start bigint, shingles binary"
_GAPS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "shingles": pa.binary()}))
_RUN_SCHEMA = f"{_GAP_SCHEMA}, counts binary, uncut binary"
_RUNS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64()}
        | dict.fromkeys(("shingles", "counts", "uncut"), pa.binary())
    )
)
_PROBE_TYPE = "struct<shingle: bigint, offset: bigint, last_offset: bigint>"
_PROBES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("shingle", "offset", "last_offset"), pa.int64()))
)
# Maximum sources per shingle that a run is compared with in each early pass. The final pass has no limit.
_MAX_SOURCES_BY_PASS = (8, 64)
_TILE_BYTES = 1 << 20
_MAX_CELLS_PER_BATCH = 1 << 16
_LOW_BITS = (1 << 18) - 1
_HASH_BYTES = 8
_EPSILON = 1e-6


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and MinHash settings for the repeated passage search.

    A repeated passage has at least ``min_words`` words, and the Jaccard similarity of its shingles to an
    earlier passage is at least ``similarity``. It becomes a candidate if ``votes`` of its ``hashes`` min-hashes
    occur elsewhere. Recall is 100% for exact duplicates and, by default, 98% at the minimum length and similarity.
    Each additional hash doubles the number of combinations used to rematch the remaining passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 3

    def __post_init__(self) -> None:
        in_range = (
            1 <= self.votes <= self.hashes,
            1 <= self.shingle_words < self.min_words,
            0 < self.similarity <= 1,
        )
        if not all(in_range):
            raise ValueError(f"no passage can be found by {self}")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def fewest_common(self) -> int:
        """Number of shingles that a minimum-length passage must share with its match."""
        return math.floor(self.width * self.similarity)

    @property
    def slack(self) -> float:
        """Maximum fraction by which a source passage can be longer than the passage it matches."""
        return 1 / self.similarity - 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove repeated passages from ``text``, keeping every row and adding ``removed_words`` and ``passages``.

    A passage is kept in the document with the smallest id. ``passages`` lists the removed spans in order:
    ``first_word`` (zero-based), ``n_words``, the ``source_id`` of an earlier document containing it, and the
    lowest ``similarity`` among the matches merged into it. Each word is removed with its trailing whitespace;
    all other text is unchanged. Matching ignores ASCII case and differences in whitespace.

    No sequence of ``min_words`` input words remains in two documents. Repeats within a document are kept,
    and rows with the same id count as one document. Rows with a null text or id pass through unchanged.
    """
    sorted_cuts_sql = (
        "sort_array(collect_list(struct(first_word, n_words, source_id, similarity)))"
    )
    cuts = (
        find_repeated_passages(docs, search)
        .groupBy("key")
        .agg(*aliased_columns(cuts=sorted_cuts_sql, total="sum(n_words)"))
    )
    # The lambda binds the split text, which would otherwise be split again for each gap.
    remaining_text_sql = r"""transform(array(regexp_extract_all(row.text, r'\s*\S+\s*', 0)), pieces -> concat_ws('', flatten(
        zip_with(
            concat(array(0), transform(cuts, cut -> cut.first_word + cut.n_words)),
            concat(cuts.first_word, array(size(pieces))),
            (start, stop) -> slice(pieces, start + 1, stop - start)))))[0]"""
    return unnest_rows(
        nest_rows(docs).join(cuts, "key", "left"),
        text=f"if(cuts IS NULL, row.text, {remaining_text_sql})",
        removed_words="coalesce(total, 0)",
        passages="coalesce(cuts, array())",
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per span to remove: document ``key``, ``first_word``, ``n_words``, ``source_id``, ``similarity``."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *aliased_columns(doc_id="bigint(doc_id)"), "text"
    )
    matches = _materialize_step(_matches, texts, search)
    word_spans = matches.select(
        "key",
        "start",
        "source",
        "similarity",
        *aliased_columns(stop=f"stop + {search.shingle_words - 1}"),
    )
    window_spec = "PARTITION BY key ORDER BY start, stop"
    max_previous_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_spans = word_spans.select(
        "*", *aliased_columns(opens=f"coalesce(start > {max_previous_stop}, true)")
    )
    grouped_spans = flagged_spans.select(
        "*", *aliased_columns(stretch=f"count_if(opens) OVER ({window_spec})")
    ).groupBy("key", "stretch")
    extent_cols = aliased_columns(
        first_word="int(min(start))", n_words="int(max(stop) - min(start))"
    )
    return grouped_spans.agg(
        *extent_cols,
        *aliased_columns(source_id="min(source)", similarity="min(similarity)"),
    ).drop("stretch")


def _materialize_step(
    step: Callable[..., DataFrame], df: DataFrame, *args
) -> DataFrame:
    """Apply ``step`` to ``df``, materialize the result and clean up its intermediate data."""
    return materialize_step(
        df.sparkSession, partial(step, df, *args), step.__name__.strip("_")
    )


def _matches(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Return all matches as ``key``, ``start``, ``stop``, ``source`` and ``similarity``."""
    buckets = buckets_for(texts)
    shared_signatures = _materialize_step(_shared_signatures, texts, search, buckets)
    with materialized(
        _find_candidate_spans(texts, shared_signatures, search), "suspects"
    ) as candidate_spans:
        candidate_matches = candidate_spans.selectExpr("key", "start", "inline(claims)")
        unmatched = candidate_spans.drop("claims").select(
            "*", *aliased_columns(matches=f"CAST(array() AS array<{_MATCH_TYPE}>)")
        )
        verified = materialize(
            _verify_candidates(unmatched, candidate_matches, search), "verified"
        )
        source_spans = materialize(_deduplicate_spans(candidate_spans), "offers")
    exact_matches = _materialize_step(_verbatim, verified, search, buckets)
    rematched = _materialize_step(
        _rematched, _select_unresolved(verified), search, buckets
    )
    resolved = verified.filter("unsettled IS NULL").drop("rest")
    matches = (
        resolved.union(rematched)
        .selectExpr("key", "inline(matches)")
        .drop("loose_ends")
    )
    return reduce(
        DataFrame.union,
        _search_exhaustively(
            _select_unresolved(rematched), source_spans, search, buckets
        ),
        matches.union(exact_matches),
    )


def _signatures(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[Entries]:
    """Yield the distinct signatures of each ``doc_id``, as a ``hash`` and one of its positions (``place``)."""
    for batch in slice_batches(batches):
        shingles, bounds = shingle_hashes(batch["text"], search.shingle_words)
        windows = distinct_windows(
            compact_windows(shingles, bounds, search.width, search.hashes), bounds
        )
        row_idx = find_item_indices(bounds, windows.center)
        positions = windows.center - bounds[row_idx]
        yield {
            "hash": windows.signature,
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "place": positions,
        }


def _held_earlier(found: Entries) -> np.ndarray:
    return found["source"] < found["doc_id"]


def _held_by_several(found: Entries) -> np.ndarray:
    return found["source"] < found["last"]


def _shared_signatures(
    texts: DataFrame, search: PassageSearch, buckets: int
) -> DataFrame:
    """Return the ``shared`` signatures of each ``doc_id`` that has enough of them to form a candidate span.

    Signatures are packed as triples: the signature, the first document containing it, and its position there.
    """
    lookup = OccurrenceLookup(buckets)
    signatures = lookup.packs(texts, partial(_signatures, search=search))
    shared_by_doc = lookup.answers_by_document(
        signatures, _held_by_several, "hash", "source", "source_place"
    )
    return shared_by_doc.filter(
        f"length(entries) >= {3 * _HASH_BYTES * search.votes}"
    ).withColumnRenamed("entries", "shared")


def _find_candidate_spans(
    texts: DataFrame, shared: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the candidate spans: ``key``, ``start``, packed ``shingles`` and candidate matches (``claims``).

    ``borrowed`` has one byte per shingle: the number of its signatures that occur in an earlier document.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = shingle_hashes(batch["text"], search.shingle_words)
            windows = compact_windows(shingles, bounds, search.width, search.hashes)
            signatures, sources, source_positions = (
                get_utf8_buffers(batch["shared"])[0].view(np.int64).reshape(-1, 3).T
            )
            order = np.argsort(signatures)
            entry_idx = order.take(
                np.searchsorted(signatures[order], windows.signature), mode="clip"
            )
            is_shared = signatures[entry_idx] == windows.signature
            windows = windows.take(is_shared)
            entry_idx = entry_idx[is_shared]

            votes = interval_coverage(
                windows.first_start, windows.last_start + 1, len(shingles)
            )
            starts, start_stops = find_true_runs(votes >= search.votes)
            row_idx, stops = (
                find_item_indices(bounds, starts),
                start_stops + search.width - 1,
            )
            # A duplicate can extend past its votes, so widen each span to cover every passage overlapping a candidate.
            starts = np.maximum(starts - search.width + 1, bounds[row_idx])
            stops = np.minimum(stops + search.width - 1, bounds[row_idx + 1])
            # Merge overlapping spans. Spans from different texts never overlap.
            is_new_span = starts >= np.append(0, stops)[:-1]
            row_idx, starts, stops = (
                row_idx[is_new_span],
                starts[is_new_span],
                stops[np.roll(is_new_span, -1)],
            )

            has_earlier_source = (
                sources[entry_idx]
                < batch["key"]
                .field("doc_id")
                .to_numpy()[find_item_indices(bounds, windows.center)]
            )
            anchors = (
                windows.center[has_earlier_source],
                sources[entry_idx[has_earlier_source]],
                source_positions[entry_idx[has_earlier_source]],
            )
            shared_votes = np.bincount(
                windows.center[has_earlier_source], minlength=len(shingles)
            ).astype(np.uint8)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "start": starts - bounds[row_idx],
                    "shingles": pa.array(
                        [shingles[a:b].tobytes() for a, b in zip(starts, stops)],
                        pa.binary(),
                    ),
                    "borrowed": pa.array(
                        [shared_votes[a:b].tobytes() for a, b in zip(starts, stops)],
                        pa.binary(),
                    ),
                    "claims": _build_candidate_matches(
                        starts, stops, *anchors, search.width
                    ),
                }
            )

    joined = (
        texts.join(shared, "doc_id")
        .select("*", *aliased_columns(key=document_key()))
        .dropDuplicates(["doc_id", "key"])
    )
    return joined.drop("doc_id").mapInArrow(
        extract_spans, f"{_KEY_SCHEMA}, {_SPAN_SCHEMA}, claims array<{_CANDIDATE_TYPE}>"
    )


def _build_candidate_matches(
    starts: np.ndarray,
    stops: np.ndarray,
    centers: np.ndarray,
    sources: np.ndarray,
    places: np.ndarray,
    width: int,
) -> pa.ListArray:
    """For each span, group the signatures that are close together both in the span and in one earlier document."""
    span_idx = find_item_indices(starts, centers)
    in_span = np.flatnonzero(centers < np.append(stops, 0)[span_idx])
    order = in_span[
        np.lexsort(
            (places[in_span], centers[in_span], sources[in_span], span_idx[in_span])
        )
    ]
    span_idx = span_idx[order]
    centers = centers[order]
    sources = sources[order]
    places = places[order]
    is_new_group = np.ones(len(order), bool)
    far_apart = np.maximum(np.diff(centers), np.abs(np.diff(places))) > 2 * width
    is_new_group[1:] = (
        (np.diff(span_idx) != 0) | (sources[1:] != sources[:-1]) | far_apart
    )
    group_starts = np.flatnonzero(is_new_group)
    span_offsets = centers - starts[span_idx]
    candidate_matches = to_struct_array(
        source=sources[group_starts],
        own_start=np.maximum(span_offsets[group_starts] - width, 0),
        own_stop=np.maximum.reduceat(span_offsets, group_starts) + width,
        source_start=np.minimum.reduceat(places, group_starts) - width,
        source_stop=np.maximum.reduceat(places, group_starts) + width,
    )
    return to_list_array(
        np.searchsorted(span_idx[group_starts], np.arange(len(starts) + 1)),
        candidate_matches,
    )


def _rematched(stretches: DataFrame, search: PassageSearch, buckets: int) -> DataFrame:
    """Rematch the spans against each other, returning ``key``, ``matches`` and ``unsettled``."""
    candidate_matches = materialize(
        _find_joint_signature_candidates(stretches.drop("matches"), search, buckets),
        "claims",
    )
    return _verify_candidates(stretches, candidate_matches, search).drop("rest")


def _find_joint_signature_candidates(
    stretches: DataFrame, search: PassageSearch, buckets: int
) -> DataFrame:
    """Pair passages that have enough votes with the earliest span sharing each combination of their min-hashes."""

    def compute_joint_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Entries]:
        for batch in slice_batches(batches, "shingles"):
            shingles = [
                np.frombuffer(packed, np.uint64)
                for packed in batch["shingles"].to_pylist()
            ]
            bounds = sizes_to_offsets([len(span) for span in shingles])
            shared_votes = np.frombuffer(
                b"".join(batch["borrowed"].to_pylist()), np.uint8
            )
            starts = ranges(bounds[:-1], np.diff(bounds) - search.width + 1)
            starts = starts[
                _rolling_sum(shared_votes, search.width)[starts] >= search.votes
            ]
            by_function = windows_by_function(
                np.concatenate(shingles), bounds, search.width, search.hashes
            )
            signatures, centers = joint_signatures(
                by_function, starts, shared_votes > 0, search.votes
            )
            row_idx = find_item_indices(bounds, centers)
            key = {
                name: batch["key"].field(name).to_numpy()[row_idx]
                for name in ("doc_id", "content")
            }
            start = batch["start"].to_numpy()[row_idx]
            yield key | {
                "hash": signatures,
                "start": start,
                "place": start + centers - bounds[row_idx],
            }

    lookup = OccurrenceLookup(buckets, content=np.int64, start=np.int32)
    position_cols = aliased_columns(
        key=document_key("content"),
        start="bigint(start)",
        offset="bigint(place - start)",
    )
    duplicates = lookup.answers(
        lookup.packs(stretches, compute_joint_signatures), _held_earlier
    )
    duplicates = duplicates.select(
        *position_cols,
        "place",
        "source",
        *aliased_columns(source_place="bigint(source_place)"),
    )
    # Signatures with about the same shift between the two documents belong to one passage.
    shift_bucket = aliased_columns(
        shift=f"floor((place - source_place) / {search.width})"
    )
    extent_cols = aliased_columns(
        own_start=f"greatest(min(offset) - {search.width}, 0)",
        own_stop=f"max(offset) + {search.width}",
        source_start=f"min(source_place) - {search.width}",
        source_stop=f"max(source_place) + {search.width}",
    )
    return (
        duplicates.groupBy("key", "start", "source", *shift_bucket)
        .agg(*extent_cols)
        .drop("shift")
    )


def _verify_candidates(
    candidate_spans: DataFrame, claims: DataFrame, search: PassageSearch
) -> DataFrame:
    """Verify candidate matches, returning each span's ``key``, ``matches`` and remaining minimum-length passages (``rest``).

    In ``rest``, ``passages`` holds their hashes and ``left`` marks their positions, with one flag per position from ``start``.
    A span's existing ``matches`` are preserved.
    ``unsettled`` holds the span if a passage with enough votes is still intact or a match may be truncated.
    """
    stop = f"start + length(shingles) DIV {_HASH_BYTES}"
    source_spans = candidate_spans.select(
        *aliased_columns(source="key.doc_id", offer_start="start", offer_stop=stop),
        "shingles",
    )
    overlap_start = "greatest(source_start, offer_start)"
    overlap_stop = "least(source_stop, offer_stop)"
    excerpt = _slice_shingles(
        f"({overlap_start} - offer_start)", f"({overlap_stop} - offer_start)"
    )
    source_excerpts = (
        join_spread(claims, source_spans, "source", "key, start")
        .filter(
            f"{overlap_stop} - {overlap_start} >= {search.width * search.similarity}"
        )
        .select(
            "key",
            "start",
            *aliased_columns(
                excerpt=f"struct(source, own_start, own_stop, {excerpt} AS shingles)"
            ),
        )
        .groupBy("key", "start")
        .agg(*aliased_columns(excerpts="collect_list(excerpt)"))
    )

    def verify_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            matches, remainders, unresolved = [], [], []
            columns = (
                batch.select(["start", "shingles", "borrowed"]).to_pydict().values()
            )
            list_columns = to_tuple_lists(batch["matches"]), to_tuple_lists(
                batch["excerpts"]
            )
            for start, packed, shared_votes, existing_matches, excerpts in zip(
                *columns, *list_columns
            ):
                shingles = np.frombuffer(packed, np.int64)
                new_matches, unmatched_counts, is_truncated = _compare_span(
                    shingles, excerpts, search
                )
                unresolved_votes = _mask_shared_votes(
                    unmatched_counts >= (1 if is_truncated else search.width),
                    shared_votes,
                    search,
                )
                unresolved.append(
                    (start, packed, unresolved_votes.tobytes())
                    if unresolved_votes.any()
                    else None
                )
                new_matches = [
                    (start + a, start + b, *other_fields)
                    for a, b, *other_fields in new_matches
                ]
                matches.append(existing_matches + new_matches)
                is_remaining = unmatched_counts > 0
                remainders.append(
                    (
                        start,
                        is_remaining.tobytes(),
                        _rolling_sum(shingles, search.width)[is_remaining].tobytes(),
                    )
                )
            results = (
                batch["key"],
                pa.array(matches, _MATCHES_ARROW_TYPE),
                pa.array(remainders, _REMAINDER_ARROW_TYPE),
                pa.array(unresolved, _SPAN_ARROW_TYPE),
            )
            yield pa.record_batch(
                list(results), ["key", "matches", "rest", "unsettled"]
            )

    remaining_fields = (
        f"rest struct<{_REMAINDER_SCHEMA}>, unsettled struct<{_SPAN_SCHEMA}>"
    )
    with_excerpts = candidate_spans.join(source_excerpts, ["key", "start"], "left")
    return with_excerpts.mapInArrow(
        verify_spans, f"{_KEY_SCHEMA}, matches array<{_MATCH_TYPE}>, {remaining_fields}"
    )


def _select_unresolved(verified: DataFrame) -> DataFrame:
    return verified.filter("unsettled IS NOT NULL").select(
        "key", "unsettled.*", "matches"
    )


def _compare_span(
    shingles: np.ndarray, excerpts: list[tuple], search: PassageSearch
) -> tuple[list, np.ndarray, bool]:
    """Return a span's matches, the unmatched shingle count of each minimum-length passage, and a truncation flag.

    A match counts as truncated if it ends near the edge of the compared range and no other match continues it.
    Each match lists its ends near such an edge (``loose_ends``), as the span positions where it may continue.
    """
    matches = []
    open_ends = []
    uncovered = np.ones(len(shingles), bool)
    edge_margin = search.width * (1 - search.similarity) + 1
    for source, begin, end, source_shingles in excerpts:
        for a, b, similarity in similar_runs(
            shingles[begin:end], np.frombuffer(source_shingles, np.int64), search
        ):
            start, stop = begin + a, begin + b
            uncovered[start:stop] = False
            match_open_ends = []
            if begin > 0 and start - begin < edge_margin:
                match_open_ends.append(start - 1)
            if end < len(shingles) and end - stop < edge_margin:
                match_open_ends.append(stop)
            matches.append((start, stop, source, similarity, match_open_ends))
            open_ends += match_open_ends
    return matches, _rolling_sum(uncovered, search.width), uncovered[open_ends].any()


def _mask_shared_votes(
    passages: np.ndarray, borrowed: bytes, search: PassageSearch
) -> np.ndarray:
    """Return the votes in ``borrowed``, zeroed outside the flagged minimum-length ``passages`` that have enough votes."""
    counts = np.frombuffer(borrowed, np.uint8)
    if not np.count_nonzero(counts) or not np.count_nonzero(passages):
        return np.zeros(len(counts), np.uint8)
    starts = np.flatnonzero(
        passages & (_rolling_sum(counts, search.width) >= search.votes)
    )
    return counts * (interval_coverage(starts, starts + search.width, len(counts)) > 0)


def similar_runs(
    own: np.ndarray, theirs: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, stop, similarity)`` for each passage in the shingles ``own`` that is similar to part of ``theirs``.

    A passage starts and ends on a shared shingle, so adjacent original words are not removed with it. It is
    aligned with ``theirs`` at the median shift of its shared shingles, since a few may also occur elsewhere there.
    If a whole run is below the similarity threshold, the parts of it that meet the threshold are yielded.
    """
    if len(own) >= search.width and own.tobytes() in theirs.tobytes():
        yield 0, len(own), 1.0
        return
    if not len(theirs):
        return
    order = theirs.argsort(kind="stable")
    sorted_source = theirs[order]
    nearest_idx = sorted_source.searchsorted(own, "right") - 1
    is_shared = sorted_source[nearest_idx] == own
    if np.count_nonzero(is_shared) < search.fewest_common:
        return
    source_positions = np.where(is_shared, order[nearest_idx], -1)
    has_repeats = _has_duplicates(sorted_source) or _has_duplicates(np.sort(own))

    def compute_jaccard(start: int, stop: int) -> float:
        (offsets,) = is_shared[start:stop].nonzero()
        matched_positions = source_positions[start:stop][offsets]
        median_shift = int(
            np.sort(matched_positions - offsets)[(len(matched_positions) - 1) // 2]
        )
        low = max(median_shift - search.width, 0)
        high = median_shift + stop - start + search.width
        if not has_repeats:
            # Without repeated shingles, both set sizes can be computed from their endpoints.
            matched_positions.sort()
            matched_positions = matched_positions[
                slice(*matched_positions.searchsorted((low, high)))
            ]
            return len(matched_positions) / int(
                stop
                - start
                + matched_positions[-1]
                - matched_positions[0]
                + 1
                - len(matched_positions)
            )
        passage = set(own[start:stop].tolist())
        source_window = theirs[low:high].tolist()
        shared_flags = bytes(map(passage.__contains__, source_window))
        source_passage = set(
            source_window[shared_flags.find(1) : shared_flags.rfind(1) + 1]
        )
        intersection_size = len(passage & source_passage)
        return intersection_size / (
            len(passage) + len(source_passage) - intersection_size
        )

    for start, stop in _find_dense_runs(is_shared, search):
        if (similarity := compute_jaccard(start, stop)) >= search.similarity:
            yield start, stop, similarity
            continue
        for begin, end in _find_similar_parts(source_positions[start:stop], search):
            if (
                similarity := compute_jaccard(start + begin, start + end)
            ) >= search.similarity:
                yield start + begin, start + end, similarity


def _has_duplicates(ordered: np.ndarray) -> bool:
    return np.count_nonzero(ordered[1:] == ordered[:-1]) > 0


def _find_dense_runs(
    is_shared: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int]]:
    """Yield the runs where shared shingles are dense enough for a passage. Coverage is monotonic in ``is_shared``."""
    (dense_starts,) = (
        _rolling_sum(is_shared, search.width) >= search.fewest_common
    ).nonzero()
    if not len(dense_starts):
        return
    flags = is_shared.tobytes()
    is_gap = dense_starts[1:] - dense_starts[:-1] > search.width
    for first, last in zip(
        [dense_starts[0], *dense_starts[1:][is_gap]],
        [*dense_starts[:-1][is_gap], dense_starts[-1]],
    ):
        start = flags.find(1, first)
        stop = flags.rfind(1, first, last + search.width) + 1
        if stop - start >= search.width:
            yield start, stop


def _find_similar_parts(
    places: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int]]:
    """Yield, from left to right, the longest parts of a run with few enough edits to be a match.

    ``places`` holds the source position of each of the run's shingles, or -1 if it is absent.
    """
    shared_idx = np.flatnonzero(places >= 0)
    unmatched_counts = np.diff(shared_idx) - 1 + np.abs(np.diff(places[shared_idx]) - 1)
    # Shared shingles raise the score and unmatched ones on either side lower it; a part needs a non-negative total.
    match_weight = 1 - search.similarity
    cumulative_score = match_weight * np.arange(
        len(shared_idx)
    ) - search.similarity * sizes_to_offsets(unmatched_counts)
    suffix_max = np.maximum.accumulate(cumulative_score[::-1])[::-1]
    stops = (
        shared_idx[
            np.searchsorted(
                -suffix_max, match_weight - cumulative_score + _EPSILON, "right"
            )
            - 1
        ]
        + 1
    )
    is_valid_start = np.append(True, unmatched_counts > 0) & (
        stops - shared_idx >= search.width
    )
    previous_stop = 0
    for start, stop in zip(shared_idx[is_valid_start], stops[is_valid_start]):
        if start >= previous_stop:
            yield start, stop
            previous_stop = stop


def _rolling_sum(values: np.ndarray, width: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    values.cumsum(dtype=np.int64, out=sums[1:])
    return sums[width:] - sums[: max(len(sums) - width, 0)]


def _verbatim(verified: DataFrame, search: PassageSearch, buckets: int) -> DataFrame:
    """Return matches for the remaining passages that are identical to a remaining passage in an earlier document."""

    def unpack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in slice_batches(batches, "passages"):
            is_remaining, bounds = get_utf8_buffers(batch["left"])
            hashes, byte_bounds = get_utf8_buffers(batch["passages"])
            repeat_per_hash = partial(
                np.repeat, repeats=np.diff(byte_bounds) // _HASH_BYTES
            )
            positions = np.flatnonzero(is_remaining) + repeat_per_hash(
                batch["start"].to_numpy() - bounds[:-1]
            )
            key = {
                name: repeat_per_hash(batch[name].to_numpy())
                for name in ("doc_id", "content")
            }
            yield key | {"hash": hashes.view(np.int64), "place": positions}

    lookup = OccurrenceLookup(buckets, content=np.int64)
    duplicates = lookup.answers(
        lookup.packs(verified.select("key.*", "rest.*"), unpack_passages), _held_earlier
    )
    extent_cols = aliased_columns(
        start="bigint(place)", stop=f"bigint(place) + {search.width}"
    )
    return duplicates.select(
        *aliased_columns(key=document_key("content")),
        *extent_cols,
        "source",
        *aliased_columns(similarity="1D"),
    )


def _deduplicate_spans(candidate_spans: DataFrame) -> DataFrame:
    """Deduplicate spans by ``shingles``, adding a span id (``offer``) and the first and last document (``source``, ``last``)."""
    distinct_spans = candidate_spans.groupBy("shingles").agg(
        *aliased_columns(source="min(key.doc_id)", last="max(key.doc_id)")
    )
    return distinct_spans.select("*", *aliased_columns(offer="xxhash64(shingles)"))


def _search_exhaustively(
    stretches: DataFrame, offers: DataFrame, search: PassageSearch, buckets: int
) -> Iterator[DataFrame]:
    """Yield matches between the intact passages in ``stretches`` and any part of the earlier source spans in ``offers``.

    One match is enough to remove a word, so a passage with thousands of matches is compared with only the earliest few.
    """
    runs = _materialize_step(_borrowed_runs, stretches, offers, search, buckets)
    if runs.isEmpty():
        return
    occurrences = _materialize_step(_places, runs, offers, search, buckets)
    # Spark also applies the rank limit before the shuffle, so no task receives every occurrence of a frequent shingle.
    ranked = occurrences.select(
        "*",
        *aliased_columns(
            rank="row_number() OVER (PARTITION BY shingle ORDER BY source, offer, place)"
        ),
    )
    ranked = materialize(
        ranked.filter(f"rank <= {max(_MAX_SOURCES_BY_PASS)}"), "earliest-places"
    )
    for max_sources in _MAX_SOURCES_BY_PASS:
        runs = materialize(_with_probes(runs, search, max_sources), "runs")
        if runs.isEmpty():
            return
        matches = _materialize_step(
            _earliest_matches, runs, ranked, offers, max_sources, search
        )
        yield matches.drop("run")
        cuts = matches.groupBy("run").agg(
            *aliased_columns(cuts="collect_set(array(start, stop))")
        )
        runs = runs.drop("probes").join(cuts, "run", "left")
    runs = materialize(_with_probes(runs, search), "runs")
    if not runs.isEmpty():
        yield _materialize_step(_all_matches, runs, occurrences, offers, search)


def _places(
    runs: DataFrame, offers: DataFrame, search: PassageSearch, buckets: int
) -> DataFrame:
    """Locate each ``shingle`` of ``runs`` in the source spans: ``offer``, ``source``, ``place`` and ``last_place``."""
    lookup = OccurrenceLookup(buckets, last_place=np.int32, offer=np.int64)
    extract_entries = partial(_shingle_spans, width=search.width)
    run_entries = lookup.packs(runs.select("shingles"), extract_entries, asks=False)
    source_entries = lookup.packs(
        offers.selectExpr("source AS doc_id", "offer", "shingles"),
        extract_entries,
        holds=False,
    )
    occurrences = lookup.answers(
        run_entries.union(source_entries), lambda found: found["count"] > 0
    )
    extent_cols = aliased_columns(
        place="bigint(place)", last_place="bigint(last_place)"
    )
    return occurrences.select(
        *aliased_columns(shingle="hash", source="doc_id"), "offer", *extent_cols
    )


def _explode_probes(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "run",
        "key.doc_id",
        f"length(shingles) DIV {_HASH_BYTES} AS size",
        "inline(probes)",
    )


def _slice_shingles(start: str, stop: str) -> str:
    return f"substring(shingles, {_HASH_BYTES} * {start} + 1, {_HASH_BYTES} * ({stop} - {start}))"


def _earliest_matches(
    runs: DataFrame,
    ranked: DataFrame,
    offers: DataFrame,
    holders: int,
    search: PassageSearch,
) -> DataFrame:
    """Match each ``run`` against the earliest sources of its probes, up to ``holders`` per probe."""
    earliest = ranked.filter(f"rank <= {holders}")
    padding = f"bigint(ceil(size * {search.slack}D))"
    extent_cols = aliased_columns(
        first=f"greatest(lowest - {padding}, 0)", stop=f"highest + size + {padding}"
    )
    candidate_matches = (
        join_spread(_explode_probes(runs), earliest, "shingle", "run")
        .filter("source < doc_id")
        .groupBy(
            "run",
            "size",
            "offer",
            *aliased_columns(shift=f"floor((place - offset) / {search.width})"),
        )
        .agg(
            *aliased_columns(
                lowest="min(place - last_offset)", highest="max(last_place - offset)"
            )
        )
    )
    candidate_matches = materialize(
        candidate_matches.select("run", "offer", "lowest", "highest", *extent_cols),
        "earliest-claims",
    )
    excerpt = aliased_columns(theirs=_slice_shingles("first", "stop"))
    source_excerpts = join_spread(candidate_matches, offers, "offer", "run").select(
        *candidate_matches.columns, "source", *excerpt
    )
    run_side = runs.select("run", "key", "start", "shingles")
    pairs = join_spread(
        source_excerpts,
        run_side,
        "run",
        "source",
        counts=candidate_matches.groupBy("run").count(),
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "theirs"):
            matches = []
            columns = batch.select(
                ["start", "source", "shingles", "theirs", "first", "lowest", "highest"]
            )
            for (
                start,
                source,
                run_shingles,
                source_shingles,
                excerpt_start,
                min_shift,
                max_shift,
            ) in zip(*columns.to_pydict().values()):
                shingle_arrays = np.frombuffer(run_shingles, np.int64), np.frombuffer(
                    source_shingles, np.int64
                )
                aligned_runs = _find_aligned_runs(
                    *shingle_arrays,
                    excerpt_start,
                    range(min_shift, max_shift + 1),
                    search,
                )
                matches.append(
                    [
                        (start + a, start + b, source, similarity, [])
                        for a, b, similarity in aligned_runs
                    ]
                )
            yield batch.select(["run", "key"]).append_column(
                "matches", pa.array(matches, _MATCHES_ARROW_TYPE)
            )

    verified = pairs.mapInArrow(
        verify_pairs, f"run bigint, {_KEY_SCHEMA}, matches array<{_MATCH_TYPE}>"
    )
    return verified.selectExpr("run", "key", "inline(matches)").drop("loose_ends")


def _find_aligned_runs(
    own: np.ndarray,
    theirs: np.ndarray,
    first: int,
    shifts: Iterable[int],
    search: PassageSearch,
) -> set[tuple[int, int, float]]:
    """Return the :func:`similar_runs` of ``own`` when aligned with a source span at any of the ascending ``shifts``.

    ``theirs`` holds the shingles of that source span starting at position ``first``.
    """
    matches, padding, width, extents = (
        set(),
        math.ceil(len(own) * search.slack),
        search.width,
        [],
    )
    for _, shift_group in groupby(shifts, lambda shift: shift // width):
        shift_group = list(shift_group)
        extents.append(
            (
                max(shift_group[0] - first - padding, 0),
                shift_group[-1] - first + len(own) + padding,
            )
        )
    if len(extents) > 1:
        # Excerpts that differ only outside their first and last shared shingle give the same runs.
        shared_idx = np.flatnonzero(_find_positions(np.sort(own), theirs) >= 0)
        extents = sorted(
            {
                (shared_idx[a], shared_idx[b - 1] + 1)
                for a, b in np.searchsorted(shared_idx, extents)
                if a < b
            }
        )
    for begin, end in extents:
        matches.update(similar_runs(own, theirs[begin:end], search))
        if any(stop - start == len(own) for start, stop, _ in matches):
            break
    return matches


def _all_matches(
    runs: DataFrame, places: DataFrame, offers: DataFrame, search: PassageSearch
) -> DataFrame:
    """Match ``runs`` against every source containing one of their probes, without producing a row per pair.

    Probes with the same earliest source form a ``family``, such as the probes of many variants of one text.
    A family's runs and source spans are partitioned into tiles of bounded size, so that each pair shares one tile.
    """
    context_sizes = (
        _explode_probes(runs)
        .groupBy("shingle")
        .agg(*aliased_columns(reach=f"bigint(max(size) / {search.similarity}D) + 2"))
    )
    places = materialize(
        join_spread(places, context_sizes, "shingle", "offer, place"), "probed-places"
    )
    families = materialize(
        places.groupBy("shingle").agg(
            *aliased_columns(family="min(source)", count="count(*)")
        ),
        "families",
    )
    source_side = (
        join_spread(places, families, "shingle", "offer, place", counts=families)
        .groupBy("family", "offer")
        .agg(
            *aliased_columns(
                start="greatest(min(place - reach), 0)", stop="max(last_place + reach)"
            )
        )
        .join(offers, "offer")
        .select(
            "family",
            "source",
            "start",
            *aliased_columns(member="offer", shingles=_slice_shingles("start", "stop")),
        )
    )
    run_side = (
        join_spread(_explode_probes(runs), families, "shingle", "run")
        .groupBy("family", "run")
        .agg(
            *aliased_columns(
                probes="collect_list(struct(shingle, offset, last_offset))"
            )
        )
        .join(runs.drop("probes", "counts"), "run")
        .withColumnRenamed("run", "member")
    )
    members = materialize(
        run_side.unionByName(source_side, allowMissingColumns=True), "members"
    )
    block_count_sql = f"bigint(ceil(sum(length(shingles)) FILTER (WHERE {{}}) / {_TILE_BYTES}))".format
    grid_size_cols = aliased_columns(
        high=block_count_sql("source IS NULL"),
        wide=block_count_sql("source IS NOT NULL"),
        count="count(*)",
    )
    grids = members.groupBy("family").agg(*grid_size_cols)
    row_tiles = (
        "transform(sequence(0, wide - 1), across -> pmod(member, high) * wide + across)"
    )
    column_tiles = (
        "transform(sequence(0, high - 1), down -> down * wide + pmod(member, wide))"
    )
    tile = aliased_columns(
        tile=f"explode(IF(source IS NULL, {row_tiles}, {column_tiles}))"
    )
    tiles = join_spread(members, grids, "family", "member", counts=grids).select(
        *members.columns, *tile
    )

    def match_tile(table: pa.Table) -> pa.Table:
        run_rows = table.filter(table["source"].is_null())
        source_rows = table.filter(table["source"].is_valid())
        if not len(run_rows) or not len(source_rows):
            return pa.table(
                {
                    "key": run_rows["key"][:0],
                    "matches": pa.array([], _MATCHES_ARROW_TYPE),
                }
            )
        tile_sources = _TileSources(source_rows, search)
        matches = [list(tile_sources.matches(run)) for run in run_rows.to_pylist()]
        return pa.table(
            {"key": run_rows["key"], "matches": pa.array(matches, _MATCHES_ARROW_TYPE)}
        )

    tile_matches = tiles.groupBy("family", "tile").applyInArrow(
        match_tile, f"{_KEY_SCHEMA}, matches array<{_MATCH_TYPE}>"
    )
    return tile_matches.selectExpr("key", "inline(matches)").drop("loose_ends")


class _TileSources:
    """Index of a tile's source spans. A vectorized prefilter limits each run's comparisons to spans that could match."""

    def __init__(self, offers: pa.Table, search: PassageSearch) -> None:
        offers = offers.sort_by([("source", "ascending"), ("member", "ascending")])
        self.search = search
        self.sources = offers["source"].to_numpy()
        self.starts = offers["start"].to_pylist()
        self.shingles = [
            np.frombuffer(packed, np.int64) for packed in offers["shingles"].to_pylist()
        ]
        row_idx = np.repeat(
            np.arange(len(offers)), [len(span) for span in self.shingles]
        )
        self.kinds, shingle_ids = np.unique_inverse(np.concatenate(self.shingles))
        self.entries, self.places, entry_idx, entry_counts = np.unique_all(
            shingle_ids * len(offers) + row_idx
        )
        self.repeats_before = sizes_to_offsets(entry_counts[entry_idx] > 1)

    def matches(self, run: dict) -> Iterator[tuple]:
        """Yield a run's matches with the earlier sources that contain one of its probes and could remove more words."""
        run_shingles = np.frombuffer(run["shingles"], np.int64)
        start = run["start"]
        num_sources = len(self.sources)
        constraints = _find_previous_occurrences(run_shingles), _find_nearest_ends(
            np.frombuffer(run["uncut"], bool), self.search
        )
        shingle_keys = _find_positions(self.kinds, run_shingles) * num_sources
        probe_keys = (
            _find_positions(
                self.kinds, np.array([probe["shingle"] for probe in run["probes"]])
            )
            * num_sources
        )
        low, high = np.searchsorted(
            self.entries, [probe_keys, probe_keys + num_sources]
        )
        candidates = np.unique(self.entries[ranges(low, high - low)] % num_sources)
        candidates = candidates[self.sources[candidates] < run["key"]["doc_id"]]
        for begin, end in split_by_size(
            np.full(len(candidates), len(run_shingles)), _MAX_CELLS_PER_BATCH
        ):
            entry_idx = _find_positions(
                self.entries, shingle_keys[:, None] + candidates[begin:end]
            )
            for source_idx in candidates[begin:end][
                self._promising(
                    np.where(entry_idx >= 0, self.places[entry_idx], -1), *constraints
                )
            ]:
                source_shingles = self.shingles[source_idx]
                excerpt_start = self.starts[source_idx]
                shifts = (
                    excerpt_start
                    + _find_candidate_offsets(
                        run["probes"], len(run_shingles), source_shingles
                    )
                ).tolist()
                for a, b, similarity in _find_aligned_runs(
                    run_shingles, source_shingles, excerpt_start, shifts, self.search
                ):
                    yield start + a, start + b, self.sources[source_idx], similarity, []

    def _promising(
        self, places: np.ndarray, previous: np.ndarray, nearest_ends: np.ndarray
    ) -> list[int]:
        """Return the columns of ``places`` that could match. Each holds the run's shingle positions in one source, or -1."""
        search = self.search
        is_shared = places >= 0
        offsets = np.arange(len(places))[:, None]

        def masked_min_max(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return values.min(0, initial=values.max(), where=is_shared), values.max(
                0, initial=values.min(), where=is_shared
            )

        (first, last), (min_shift, max_shift) = masked_min_max(places), masked_min_max(
            places - offsets
        )
        # Without repeated or misaligned shingles, a part's similarity follows from its endpoints and shared shingle count.
        is_simple = (self.repeats_before[first] == self.repeats_before[last + 1]) & (
            max_shift - min_shift <= search.width
        )
        is_simple &= (previous < 0).all()
        cumulative_score = (1 + search.similarity) * is_shared.cumsum(
            0
        ) - search.similarity * (offsets + places)
        suffix_max = np.maximum.accumulate(
            np.where(is_shared, cumulative_score, -np.inf)[::-1]
        )[::-1]
        is_valid_start = nearest_ends < len(places)
        best_score = (
            suffix_max[nearest_ends[is_valid_start]]
            - cumulative_score[is_valid_start]
            + 1
            - search.similarity
        )
        similar_columns = np.flatnonzero(
            is_simple & (is_shared[is_valid_start] & (best_score >= -_EPSILON)).any(0)
        )
        # Sources with the same shingles at the same relative positions give the same matches, so keep only the earliest.
        layouts = np.where(
            is_shared[:, similar_columns],
            places[:, similar_columns] - first[similar_columns],
            -1,
        ).T
        earliest_by_layout = {
            layout.tobytes(): column
            for layout, column in zip(layouts[::-1], similar_columns[::-1])
        }

        @cache
        def has_candidate_passage(flags: bytes) -> bool:
            return any(
                _find_candidate_passages(
                    np.frombuffer(flags, bool), previous, nearest_ends, search
                )
            )

        other_columns = [
            column
            for column in np.flatnonzero(~is_simple)
            if has_candidate_passage(is_shared[:, column].tobytes())
        ]
        return [*earliest_by_layout.values(), *other_columns]


def _find_positions(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in the sorted array ``ordered``, or -1 if it is absent."""
    positions = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[positions] == values, positions, -1)


def _find_candidate_offsets(
    probes: list[dict], size: int, theirs: np.ndarray
) -> np.ndarray:
    """Return the start offsets in ``theirs`` (possibly negative) implied by the ``probes`` of a run of length ``size``."""
    probe_hits = [
        (size + np.flatnonzero(theirs == probe["shingle"]), probe) for probe in probes
    ]
    min_starts = np.concatenate(
        [positions - probe["last_offset"] for positions, probe in probe_hits]
    )
    max_starts = np.concatenate(
        [positions - probe["offset"] for positions, probe in probe_hits]
    )
    return (
        np.flatnonzero(
            interval_coverage(min_starts, max_starts + 1, size + len(theirs))
        )
        - size
    )


def _shingle_spans(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Entries]:
    """Unpack ``shingles`` into entries with a ``hash``, its position (``place``) and the other input columns.

    Repeats of a shingle at most ``width`` positions apart are collapsed into one entry that ends at ``last_place``.
    """
    for batch in slice_batches(batches, "shingles"):
        data, bounds = get_utf8_buffers(batch["shingles"])
        shingles = np.frombuffer(data.tobytes(), np.int64)
        sizes = np.diff(bounds) // _HASH_BYTES
        row_idx, positions = np.repeat(np.arange(len(sizes)), sizes), ranges(
            np.zeros_like(sizes), sizes
        )
        # Only the few shingles whose low bits collide need to be sorted.
        low_bits = (shingles + row_idx) & _LOW_BITS
        order = np.flatnonzero(np.bincount(low_bits)[low_bits] > 1)
        order = order[np.argsort(shingles[order], kind="stable")]
        last_positions = positions.copy()
        is_repeat = (
            (np.diff(shingles[order]) == 0)
            & (np.diff(row_idx[order]) == 0)
            & (np.diff(order) <= width)
        )
        group_starts, group_ends = find_true_runs(is_repeat)
        last_positions[order[1:][is_repeat]], last_positions[order[group_starts]] = (
            -1,
            positions[order[group_ends]],
        )
        is_new_entry = last_positions >= 0
        other_columns = {
            name: batch[name].to_numpy()[row_idx[is_new_entry]]
            for name in batch.schema.names
            if name != "shingles"
        }
        yield other_columns | {
            "hash": shingles[is_new_entry],
            "place": positions[is_new_entry],
            "last_place": last_positions[is_new_entry],
        }


def _find_gaps(stretches: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the parts of each span that are outside its ``matches`` and long enough for a passage.

    A truncated match is included in its gap so that it is compared again at full length.
    """

    def build_unmatched_mask(matches: list[dict], start: int, size: int) -> np.ndarray:
        is_unmatched = np.ones(size, bool)
        for match in matches:
            is_unmatched[match["start"] - start : match["stop"] - start] = False
        return is_unmatched

    def extract_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            gaps = []
            for start, packed, matches in zip(
                *batch.select(["start", "shingles", "matches"]).to_pydict().values()
            ):
                shingles = np.frombuffer(packed, np.int64)
                is_unmatched = build_unmatched_mask(matches, start, len(shingles))
                truncated_matches = [
                    match
                    for match in matches
                    if is_unmatched[match["loose_ends"]].any()
                ]
                gap_bounds = zip(
                    *find_true_runs(
                        is_unmatched
                        | ~build_unmatched_mask(truncated_matches, start, len(shingles))
                    )
                )
                gaps.append(
                    [
                        (start + a, shingles[a:b].tobytes())
                        for a, b in gap_bounds
                        if b - a >= search.width
                    ]
                )
            yield pa.record_batch(
                {"key": batch["key"], "gaps": pa.array(gaps, _GAPS_ARROW_TYPE)}
            )

    exploded_gaps = stretches.mapInArrow(
        extract_gaps, f"{_KEY_SCHEMA}, gaps array<struct<{_GAP_SCHEMA}>>"
    ).selectExpr("key", "inline(gaps)")
    return exploded_gaps.select("*", *aliased_columns(gap="xxhash64(key, start)"))


def _borrowed_runs(
    stretches: DataFrame, offers: DataFrame, search: PassageSearch, buckets: int
) -> DataFrame:
    """Return each ``run`` in the gaps of ``stretches`` that shares enough shingles with all earlier source spans combined.

    ``counts`` holds the number of sources for each of its shingles, and ``uncut`` has one flag per word.
    Identical runs are returned only for the earliest document; the others are exact duplicates of those.
    """
    gaps = materialize(_find_gaps(stretches, search), "gaps")
    lookup = OccurrenceLookup(buckets, last_place=np.int32, gap=np.int64)
    extract_entries = partial(_shingle_spans, width=search.width)

    def extract_doc_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        return (
            {name: entries[name] for name in ("hash", "doc_id")}
            for entries in extract_entries(batches)
        )

    source_entries = lookup.packs(
        offers.selectExpr("source AS doc_id", "shingles"),
        extract_doc_hashes,
        asks=False,
    )
    gap_entries = lookup.packs(
        gaps.select("gap", "key.doc_id", "shingles"), extract_entries, holds=False
    )
    shared_by_gap = (
        lookup.answers(source_entries.union(gap_entries), _held_earlier)
        .repartition("gap")
        .groupBy("gap")
        .agg(
            *aliased_columns(
                held="collect_list(struct(place, count))",
                reach="sum(last_place - place + 1)",
            )
        )
        .filter(f"reach >= {search.fewest_common}")
    )

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            runs = []
            for start, packed, shared_entries in zip(
                batch["start"].to_pylist(), batch["shingles"].to_pylist(), batch["held"]
            ):
                shingles = np.frombuffer(packed, np.int64)
                positions, source_counts = (
                    field.to_numpy() for field in shared_entries.values.flatten()
                )
                shingle_ids = np.unique_inverse(shingles).inverse_indices
                counts_by_id = np.zeros(len(shingles), np.int64)
                counts_by_id[shingle_ids[positions]] = source_counts
                counts = counts_by_id[shingle_ids]
                runs.append([])
                for a, b in _find_dense_runs(counts > 0, search):
                    remaining_words = np.ones(b - a + search.shingle_words - 1, bool)
                    runs[-1].append(
                        (
                            start + a,
                            shingles[a:b].tobytes(),
                            counts[a:b].tobytes(),
                            remaining_words.tobytes(),
                        )
                    )
            yield pa.record_batch(
                {"key": batch["key"], "runs": pa.array(runs, _RUNS_ARROW_TYPE)}
            )

    runs = gaps.join(shared_by_gap, "gap").mapInArrow(
        extract_runs, f"{_KEY_SCHEMA}, runs array<struct<{_RUN_SCHEMA}>>"
    )
    runs = runs.selectExpr("key", "inline(runs)")
    runs = materialize(
        runs.select(
            "*", *aliased_columns(run="xxhash64(key, start)", copy="xxhash64(shingles)")
        ),
        "all-runs",
    )
    duplicate_groups = runs.groupBy("copy").agg(
        *aliased_columns(first="min(key.doc_id)", count="count(*)")
    )
    earliest_runs = join_spread(
        runs, duplicate_groups, "copy", "run", counts=duplicate_groups
    ).filter("key.doc_id = first")
    return earliest_runs.drop("copy", "first", "count").select(
        "*", *aliased_columns(cuts="CAST(NULL AS array<array<bigint>>)")
    )


def _with_probes(runs: DataFrame, search: PassageSearch, holders: int = 0) -> DataFrame:
    """Keep the ``runs`` where a match could remove words outside ``cuts``, adding ``probes`` that find all such matches.

    A probe with at most ``holders`` sources is exhausted in one pass, so its count is zeroed for later passes.
    """

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            states = []
            columns = batch.select(
                ["start", "shingles", "counts", "uncut", "cuts"]
            ).to_pydict()
            for start, packed, counts, remaining_words, cuts in zip(*columns.values()):
                shingles = np.frombuffer(packed, np.int64)
                counts = np.frombuffer(counts, np.int64).copy()
                remaining_words = np.frombuffer(remaining_words, bool).copy()
                for cut_start, cut_stop in cuts or []:
                    remaining_words[
                        cut_start - start : cut_stop - start + search.shingle_words - 1
                    ] = False
                # A source may repeat a shingle fewer times than the run does, so pad the offset range on both sides.
                probes = []
                padding = min(len(shingles) - len(np.unique(shingles)), search.width)
                for position in list(
                    select_probe_positions(counts, search, shingles, remaining_words)
                ):
                    offsets = np.flatnonzero(shingles == shingles[position])
                    offset_range = max(offsets[0] - padding, 0), min(
                        offsets[-1] + padding, len(shingles) - 1
                    )
                    probes.append((shingles[position], *offset_range))
                    counts[offsets] *= counts[position] > holders
                states.append((counts.tobytes(), remaining_words.tobytes(), probes))
            counts, remaining_words, probes = zip(*states)
            passthrough_columns = {
                name: batch[name] for name in ("run", "key", "start", "shingles")
            }
            yield pa.record_batch(
                passthrough_columns
                | {
                    "counts": counts,
                    "uncut": remaining_words,
                    "probes": pa.array(probes, _PROBES_ARROW_TYPE),
                }
            )

    return runs.mapInArrow(
        select_probes,
        f"run bigint, {_KEY_SCHEMA}, {_RUN_SCHEMA}, probes array<{_PROBE_TYPE}>",
    ).filter("size(probes) > 0")


def select_probe_positions(
    counts: np.ndarray,
    search: PassageSearch,
    shingles: np.ndarray | None = None,
    uncut: np.ndarray | None = None,
) -> Iterator[int]:
    """Yield positions in a run such that every matching source contains the shingle at one of them.

    ``counts`` holds each shingle's frequency, or 0 if no matching source can contain it. The rarest shingles are
    selected until the rest cannot form a passage, so a frequent line that is too short for one is not looked up.
    Equal ``shingles`` count once, as they do for the similarity; by default all are assumed to be distinct.
    If the per-word mask ``uncut`` is given, only passages containing a flagged word are considered.
    """
    shingles = np.arange(len(counts)) if shingles is None else shingles
    uncut = (
        np.ones(len(counts) + search.shingle_words - 1, bool)
        if uncut is None
        else uncut
    )
    if not uncut.any():
        return
    is_available = counts > 0
    previous = _find_previous_occurrences(shingles)
    nearest_ends = _find_nearest_ends(uncut, search)
    # Break ties pseudo-randomly, which splits a run sooner than consuming it from one end.
    jittered_counts = counts + mix64(np.arange(len(counts), dtype=np.uint64)) / 2.0**65
    while passages := list(
        _find_candidate_passages(is_available, previous, nearest_ends, search)
    ):
        for start, stop in passages:
            position = (
                start
                + np.where(
                    is_available[start:stop], jittered_counts[start:stop], np.inf
                ).argmin()
            )
            if is_available[position]:
                is_available &= shingles != shingles[position]
                yield position


def _find_previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1 if there is none."""
    order = np.argsort(shingles, kind="stable")
    previous = np.full(len(shingles), -1)
    previous[order[1:]] = np.where(np.diff(shingles[order]) == 0, order[:-1], -1)
    return previous


def _find_nearest_ends(uncut: np.ndarray, search: PassageSearch) -> np.ndarray:
    """For each start, return the last shingle index of the shortest passage with an ``uncut`` word (out of range if none)."""
    has_remaining_word = _rolling_sum(uncut, search.shingle_words) > 0
    positions = np.arange(len(has_remaining_word))
    next_remaining = np.minimum.accumulate(
        np.where(has_remaining_word, positions, len(has_remaining_word))[::-1]
    )[::-1]
    return np.maximum(positions + search.width - 1, next_remaining)


def _find_candidate_passages(
    held: np.ndarray,
    previous: np.ndarray,
    nearest_ends: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[int, int]]:
    """Yield, from left to right, the longest parts of a run with enough distinct shared shingles (``held``) for a match.

    ``previous`` holds each shingle's previous position, or -1. A part extends at least to ``nearest_ends[start]``.
    """
    size = len(held)
    dense_starts = np.flatnonzero(
        _rolling_sum(held, search.width) >= search.fewest_common
    )
    is_valid_endpoint = held & (
        interval_coverage(dense_starts, dense_starts + search.width, size) > 0
    )
    # A part needs a non-negative score. A distant repeat may be new to the part, so it can raise the score but not lower it.
    weights = held - search.similarity
    is_near_repeat = (previous >= 0) & (np.arange(size) - previous <= search.width)
    scores = np.where((previous < 0) | (held & ~is_near_repeat), weights, 0)
    cumulative_score = np.cumsum(scores)
    # A nearby repeat is new only to the parts that start between its two occurrences.
    repeat_idx = np.flatnonzero(is_near_repeat)
    repeat_adjustment = np.cumsum(
        np.bincount(previous[repeat_idx] + 1, weights[repeat_idx], size + 1)
        - np.append(0, weights * is_near_repeat)
    )[:size]
    suffix_max = np.maximum.accumulate(
        np.where(is_valid_endpoint, cumulative_score, -np.inf)[::-1]
    )[::-1]
    stops = np.searchsorted(
        -suffix_max, scores - cumulative_score + repeat_adjustment + _EPSILON, "right"
    )
    starts = np.flatnonzero(is_valid_endpoint & (stops > nearest_ends))
    while len(starts):
        yield starts[0], stops[starts[0]]
        starts = starts[np.searchsorted(starts, stops[starts[0]]) :]
