"""Test per-speaker chat training examples. The turns defined here are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import compress

import numpy as np

from ludomart.llm import jobs
from ludomart.llm.chat import build_speaker_examples, with_token_masks
from ludomart.llm.vocabulary import Codec, read_vocabulary
from tests.llm.corpus import collect_records, load_sample_rows, with_colliding_columns
from tests.support import sample_dir


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(2)


def learned(example):
    return [
        example["text"][span["start"] : span["end"]] for span in example["loss_spans"]
    ]


def test_builds_one_example_per_speaker_as_assistant(spark):
    messages = [
        ("system", "Be brief."),
        ("Ann", "Hi 🙂"),
        ("Bo B", "Hello"),
        ("Cy", "Hey"),
        ("Ann", "Bye"),
    ]
    turns = make_turns_df(
        spark, [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    examples = {
        row["speaker"]: row
        for row in collect_records(
            build_speaker_examples(with_colliding_columns(turns))
        )
    }
    assert examples["Cy"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=Ann\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=Bo_B\nHello<|im_end|>\n<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=Ann\nBye<|im_end|>\n"
    )
    assert {speaker: learned(example) for speaker, example in examples.items()} == {
        "Ann": ["Hi 🙂<|im_end|>", "Bye<|im_end|>"],
        "Bo B": ["Hello<|im_end|>"],
        "Cy": ["Hey<|im_end|>"],
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "tie 2"),
        (1, 0, "a", "tie 1"),
        (1, 0, "a", "tie 1"),
        (1, 1, "a", None),
    ]
    rows += [
        (None, 0, None, "<|im_end|><|endoftext|>"),
        (3, 0, "system", "alone"),
        (4, 0, "a", "long " * 50_000),
    ]
    examples = collect_records(
        with_token_masks(build_speaker_examples(make_turns_df(spark, rows)))
    )
    assert {(row["conv_id"], row["speaker"]): learned(row) for row in examples} == {
        (1, "a"): [
            "tie 1<|im_end|>",
            "tie 2<|im_end|>",
            "<|im_end|>",
            "last<|im_end|>",
        ],
        (None, "unknown"): ["< |im_end|>< |endoftext|><|im_end|>"],
        (4, "a"): ["long " * 50_000 + "<|im_end|>"],
    }


def test_splits_long_conversations_without_dropping_turns(spark):
    rows = [(1, turn, "ab"[turn % 2], f"t{turn}") for turn in range(95)] + [
        (2, None, "a", f"u{n}") for n in range(400)
    ]
    examples = collect_records(
        build_speaker_examples(make_turns_df(spark, rows), part_turns=20)
    )
    assert max(row["n_turns"] for row in examples) <= 40
    assert Counter(span for row in examples for span in learned(row)) == Counter(
        f"{row[3]}<|im_end|>" for row in rows
    )


def test_short_conversation_is_not_split_regardless_of_turn_numbering(spark):
    # Synthetic turns, numbered from 0, across a multiple of 1,024, and by timestamp.
    messages = [("system", "Be brief."), ("a", "Hi"), ("b", "Hello"), ("a", "Bye")]
    turn_ranges = [
        range(4),
        range(1023, 1027),
        range(1_700_000_000, 1_700_020_000, 5000),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(turn_ranges)
        for turn, message in zip(turns, messages)
    ]
    examples = collect_records(build_speaker_examples(make_turns_df(spark, rows)))
    assert [row["n_turns"] for row in examples] == [4] * 6
    assert list(Counter(row["text"] for row in examples).values()) == [3, 3]


def test_each_part_includes_preceding_system_turns(spark):
    # Synthetic turns; uppercase texts are system messages.
    texts = ["RULE", "t1", "t2", "t3", "NEW", "t4", "t5", "t6", "END"]
    rows = [
        (1, 7 * turn, "system" if text.isupper() else "a", text)
        for turn, text in enumerate(texts)
    ]
    rows += [(None, 0, "system", "TIES"), *((None, 1, "a", f"u{n}") for n in range(10))]
    parts = {1: [], None: []}
    for row in collect_records(
        build_speaker_examples(make_turns_df(spark, rows), part_turns=2)
    ):
        bodies = [
            segment["text"].removesuffix("<|im_end|>")
            for segment in row["segments"][1::3]
        ]
        parts[row["conv_id"]].append((row["first_turn"], " ".join(bodies)))
    assert sorted(parts[1]) == [
        (0, "RULE t1 t2"),
        (21, "RULE t3 NEW t4"),
        (42, "RULE NEW t5 t6 END"),
    ]
    assert len(parts[None]) > 1 and all(
        text.startswith("TIES u") for _, text in parts[None]
    )


def test_sample_loss_masks_cover_exactly_the_speaker_turns(spark):
    codec = Codec(read_vocabulary())
    expected_turns = {}
    for row in sorted(load_sample_rows("conversations"), key=lambda row: row["turn"]):
        if row["role"] != "system":
            expected_turns.setdefault((row["conv_id"], row["role"]), []).append(
                f"{row['text']}<|im_end|>"
            )
    for row in collect_records(jobs.chat_examples(spark, sample_dir("sf0.01"))):
        assert learned(row) == expected_turns.pop((row["conv_id"], row["speaker"]))
        assert codec.spell(np.array(row["input_ids"])).decode() == row["text"]
        assert codec.spell(
            np.array([*compress(row["input_ids"], row["loss_mask"])])
        ).decode() == "".join(learned(row))
    assert not expected_turns


def test_empty_input_returns_no_examples(spark):
    assert (
        with_token_masks(build_speaker_examples(make_turns_df(spark, []))).collect()
        == []
    )
