"""Test that BPE encoding matches the ``tokenizers`` library for any chunk boundaries and round-trips."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludomart.llm import jobs
from ludomart.llm.bpe import (
    chunk_by_content,
    decode_documents,
    encode_documents,
    join_parts,
    shared_chunks,
)
from ludomart.llm.vocabulary import DEFAULT_FILE, Codec, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import sample_dir, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\u3000",
    "'",
    "s",
    "ll",
    "the",
    "ing",
    "7",
    "é",
    "漢",
    "🙂",
    "!",
    "<|",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="module")
def codec():
    return Codec(read_vocabulary())


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
        max_size=120,
    ),
    st.sets(st.integers(1, 200)),
)
def test_join_parts_matches_reference_for_any_chunk_boundaries(
    library, codec, fragments, split_offsets
):
    text = "".join(fragments)
    bounds = sorted(
        {0, len(text), *(offset for offset in split_offsets if offset < len(text))}
    )
    parts = (codec.encode(text[start:stop]) for start, stop in pairwise(bounds))
    assert (
        join_parts(codec, parts).tolist()
        == codec.encode(text).tolist()
        == encode_with_reference(library, text)
    )


def test_join_parts_handles_boundary_inside_long_word(library, codec):
    left = "first " + "ab" * 301 + "a"
    right = "b" + "ab" * 300 + " last word"
    assert join_parts(
        codec, map(codec.encode, (left, right))
    ).tolist() == encode_with_reference(library, left + right)


def test_long_whitespace_run_round_trips(codec):
    text = " " * 1_200_000 + "end"
    assert codec.spell(codec.encode(text)) == text.encode()


def test_edge_case_texts_and_shared_passages_round_trip(spark, library):
    passage = " ".join(generate_words(0, 400)) + " é漢字🙂 <|endoftext|>\n\n" * 20
    texts_with_passage = [
        f"{' '.join(generate_words(seed, seed))}{passage}{seed}"
        for seed in range(1, 150)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts_with_passage, passage, passage]),
        (3, "x"),
        (3, passage),
        (None, passage),
    ]
    encoded = encode_documents(
        with_colliding_columns(documents(spark, rows)), chunk_bytes=32, round_trip=True
    )
    expected = [
        (doc_id, encode_with_reference(library, text), text or "")
        for doc_id, text in rows
    ]
    assert sorted(collect_sorted_tuples(encoded), key=repr) == sorted(
        expected, key=repr
    )
    assert "ReusedExchange" in encoded._jdf.queryExecution().executedPlan().toString()


def test_chunking_is_independent_of_passage_offset(spark):
    passage = " ".join(generate_words(0, 3000))
    docs = documents(
        spark,
        [
            (1, passage),
            (2, f"a new start {passage}"),
            (3, " ".join(generate_words(1, 3000))),
        ],
    )
    shared = collect_sorted_tuples(
        shared_chunks(chunk_by_content(docs.toDF("holder", "text"), 256)).select(
            "count", "first.*"
        )
    )
    assert {row[:2] for row in shared} == {(2, 1)}
    assert sum(row[3] for row in shared) > 0.9 * len(passage)


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    token_id_lists = [
        [],
        [50256, 15496],
        [8582],
        [15496, 99_999, 995],
        [127, 15496, 102],
    ]
    encoded = spark.createDataFrame(
        [*enumerate(token_id_lists), (8, None), (9, [None, -1, 995])],
        "n int, token_ids array<int>",
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in token_id_lists
    ]
    assert [
        text
        for _, text in collect_sorted_tuples(decode_documents(encoded), "n", "decoded")
    ] == [*expected, "", " world"]


def test_sample_token_digests_match_reference(spark, library):
    def compute_expected_digests(row):
        ids = encode_with_reference(library, row["text"])
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    expected = sorted(
        map(compute_expected_digests, load_sample_rows("documents", "sf0.001"))
    )
    assert (
        collect_sorted_tuples(jobs.token_digests(spark, sample_dir("sf0.001")))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
