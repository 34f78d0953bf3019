"""BPE encoding with chunk-level deduplication, and BPE decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on the
preceding bytes, so duplicates, near-duplicates and quoted passages yield the same chunks at any offset.
Chunks shared by several documents are encoded once. Because a boundary may fall inside a token, a
window around each boundary is re-encoded and expanded until its token ids match both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    to_list_array,
    find_item_indices,
    split_by_size,
    mix64,
    slice_batches,
    get_utf8_buffers,
)
from ludomart.llm.vocabulary import Codec, read_vocabulary
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize

ROLLING_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row of ``docs``, exactly as if each text were encoded whole.

    No special tokens, truncation or padding are applied. Null texts are treated as empty, and
    duplicate rows and ids are preserved. ``chunk_bytes`` is the target chunk size and does not
    affect the output. If ``round_trip`` is set, a ``decoded`` column holds the decoded token ids.

    Texts are compressed and shuffled once; the other shuffles carry only digests and shared chunks' token ids.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )
    keyed_docs = docs.select(
        *aliased_columns(
            holder="xxhash64(doc_id, text)",
            doc_id="bigint(doc_id)",
            text="coalesce(text, '')",
        )
    )
    compressed = keyed_docs.mapInArrow(
        _compress, "holder bigint NOT NULL, doc_id bigint, packed binary"
    )
    texts = with_optimizer_barrier(compressed.repartition("holder"), "holder")

    chunks = materialize(chunk_by_content(keyed_docs, chunk_bytes), "chunks")
    shared = materialize(shared_chunks(chunks), "shared-chunks")
    encoded_chunks = _encode_shared_chunks(texts, shared, vocabulary)
    reused_chunks = join_spread(
        chunks.drop("size"), encoded_chunks, "digest", "holder, start", counts=shared
    )
    chunks_by_doc = reused_chunks.groupBy("holder").agg(
        *aliased_columns(reused="sort_array(collect_list(struct(start, ids)))")
    )

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        decompress = zstandard.ZstdDecompressor().decompress
        last_text = last_ids = None
        for batch in slice_batches(batches, "packed"):
            batch_ids = []
            for text, doc_chunks in zip(
                batch["packed"].to_pylist(), batch["reused"].to_pylist()
            ):
                if text != last_text:
                    last_text = text
                    last_ids = join_parts(
                        codec, _encode_parts(codec, decompress(text), doc_chunks or [])
                    )
                batch_ids.append(last_ids)
            token_ids = to_list_array(
                sizes_to_offsets([len(ids) for ids in batch_ids]),
                np.concatenate(batch_ids).astype(np.int32),
            )
            decoded = {"decoded": codec.decode(token_ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids} | decoded
            )

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return texts.join(chunks_by_doc, "holder", "left").mapInArrow(
        assemble_token_ids, schema
    )


def decode_documents(
    encoded_docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = encoded_docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary.value)
        for column in columns:
            for start, stop in split_by_size(
                column.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield codec.decode(column[start:stop])

    return encoded_docs.withColumn("decoded", decode("token_ids"))


def chunk_by_content(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split ``text`` into content-defined chunks, returning ``holder``, ``digest``, and ``start`` and ``size`` in bytes."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = get_utf8_buffers(batch["text"])
            boundaries = np.union1d(
                offsets, _find_chunk_boundaries(data, offsets, chunk_bytes)
            )
            doc_indices = find_item_indices(offsets, boundaries[:-1])
            digests = b"".join(
                xxhash.xxh3_64_digest(data[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            )
            columns = [
                batch["holder"].take(doc_indices),
                np.frombuffer(digests, np.int64),
                boundaries[:-1] - offsets[doc_indices],
            ]
            yield pa.record_batch(
                [*columns, np.diff(boundaries)], ["holder", "digest", "start", "size"]
            )

    schema = "holder bigint, digest bigint, start bigint, size bigint"
    return (
        docs.select("holder", "text").mapInArrow(split_into_chunks, schema).distinct()
    )


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Find character-aligned boundaries with a gear hash, skipping closely spaced ones (e.g. in a run of one letter)."""
    rolling_hashes = _GEAR_TABLE[data]
    for step in (1 << power for power in range(ROLLING_BYTES.bit_length() - 1)):
        rolling_hashes[step:] += rolling_hashes[:-step] << step
    boundaries = np.flatnonzero(rolling_hashes[:-1] < (1 << 16) // chunk_bytes) + 1
    boundaries = boundaries[
        (data[boundaries] & 0xC0 != 0x80)
        & (
            boundaries - offsets[find_item_indices(offsets, boundaries)]
            >= ROLLING_BYTES
        )
    ]
    return boundaries[np.diff(boundaries, prepend=0) >= ROLLING_BYTES]


def shared_chunks(chunks: DataFrame) -> DataFrame:
    """Return the ``digest``, ``count`` and ``first`` occurrence of each chunk found in multiple documents."""
    chunk_stats = chunks.groupBy("digest").agg(
        *aliased_columns(
            count="count(*)",
            first="min(struct(holder, start, size))",
            last_holder="max(holder)",
        )
    )
    return chunk_stats.filter("first.holder != last_holder").drop("last_holder")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches):
        compressed = pa.array(
            map(compress, batch["text"].cast(pa.large_binary()).to_pylist()),
            pa.binary(),
        )
        yield batch.drop_columns("text").append_column("packed", compressed)


def _encode_shared_chunks(
    texts: DataFrame, shared: DataFrame, vocabulary: Broadcast
) -> DataFrame:
    """Encode each shared chunk in the partition of its first document, returning ``digest`` and binary ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in slice_batches(batches, "packed"):
            digests, packed_ids = [], []
            for text, chunks in zip(
                map(decompress, batch["packed"].to_pylist()),
                batch["chunks"].to_pylist(),
            ):
                for chunk in chunks:
                    content = text[chunk["start"] : chunk["start"] + chunk["size"]]
                    digests.append(chunk["digest"])
                    packed_ids.append(
                        codec.encode(content.decode(errors="replace")).tobytes()
                    )
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.int64()),
                    "ids": pa.array(packed_ids, pa.binary()),
                }
            )

    first_occurrences = shared.select("digest", "first.*")
    chunks_by_doc = first_occurrences.groupBy("holder").agg(
        *aliased_columns(chunks="collect_list(struct(digest, start, size))")
    )
    return (
        texts.join(chunks_by_doc, "holder")
        .dropDuplicates(["holder"])
        .mapInArrow(encode, "digest bigint, ids binary")
    )


def _encode_parts(
    codec: Codec, text: bytes, reused_chunks: list[dict]
) -> Iterator[np.ndarray]:
    """Yield token ids for consecutive parts of a text, reusing shared chunks and encoding the gaps between them.

    Shared ids are reused only if their bytes match the text, so digest collisions are harmless. They
    must also include the start of a word, or boundary re-encoding could not stop within the chunk.
    """
    offset = 0
    for chunk in reused_chunks:
        start = chunk["start"]
        ids = np.frombuffer(chunk["ids"], codec.id_type)
        decoded_bytes = codec.spell(ids)
        if (
            start >= offset
            and text.startswith(decoded_bytes, start)
            and codec.vocabulary.opens_word[ids].any()
        ):
            if start > offset:
                yield codec.encode(text[offset:start].decode())
            yield ids
            offset = start + len(decoded_bytes)
    if offset < len(text):
        yield codec.encode(text[offset:].decode())


def join_parts(codec: Codec, parts: Iterator[np.ndarray]) -> np.ndarray:
    """Merge the token ids of consecutive parts into those of the full text, re-encoding each boundary."""
    finalized = []
    tail = next(parts, np.empty(0, codec.id_type))
    for part in parts:
        ids = _reencode_boundary(codec, tail, part)
        last_word_start = np.flatnonzero(codec.vocabulary.opens_word[ids]).max(
            initial=0
        )
        finalized.append(ids[:last_word_start])
        tail = ids[last_word_start:]
    return np.concatenate([*finalized, tail])


def _reencode_boundary(codec: Codec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Concatenate two token sequences, re-encoding a growing window around the boundary until both ends match.

    An end matches when the new ids equal the old ones through a token that starts a word. Tokens never
    span a word start or depend on the text across it, so the result is exact.
    """
    is_word_start = codec.vocabulary.opens_word
    is_char_start = codec.vocabulary.opens_character

    def matches_to_word_start(new_ids: np.ndarray, old_ids: np.ndarray) -> bool:
        for new_id, old_id in zip(new_ids.tolist(), old_ids.tolist()):
            if new_id != old_id or is_word_start[new_id]:
                return new_id == old_id
        return False

    radius = 8
    while True:
        start = max(len(left) - radius, 0)
        stop = min(radius, len(right))
        while start > 0 and not is_char_start[left[start]]:
            start -= 1
        while stop < len(right) and not is_char_start[right[stop]]:
            stop += 1
        window = codec.encode(
            (codec.spell(left[start:]) + codec.spell(right[:stop])).decode()
        )
        left_matches = start == 0 or matches_to_word_start(window, left[start:])
        if left_matches and (
            stop == len(right)
            or matches_to_word_start(window[::-1], right[:stop][::-1])
        ):
            return np.concatenate([left[:start], window, right[stop:]])
        radius *= 2
