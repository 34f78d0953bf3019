"""Test the cost of substring deduplication on repetitive and unique texts, and its scratch disk usage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np

from ludomart.llm import passages
from ludomart.sources import scratch
from ludomart.sources.scratch import new_scratch_path
from tests.llm.corpus import documents, generate_words


def test_long_repeated_word_run_is_compared_only_once(monkeypatch):
    similar_runs_spy = Mock(wraps=passages.similar_runs)
    monkeypatch.setattr(passages, "similar_runs", similar_runs_spy)
    doc_words = np.repeat([1, 2], 2000)
    source_words = np.repeat([3, 1, 4], [3000, 20, 3000])
    assert passages._find_aligned_runs(
        doc_words, source_words, 0, range(1000, 3020), passages.PassageSearch()
    ) == {(0, 2000, 1.0)}
    assert similar_runs_spy.call_count == 1


def test_hashes_unique_to_one_document_are_not_materialized(spark, monkeypatch):
    original_write = scratch._written
    written_row_counts = []

    def write_spy(df, path):
        materialized = original_write(df, path)
        written_row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(scratch, "_written", write_spy)
    texts = [
        [f"word{doc_id}x{position}" for position in range(1000)]
        for doc_id in range(100)
    ]
    deduplicated = passages.remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, [*texts, texts[0][:60]])))
    )
    assert {
        row.doc_id: row.removed_words for row in deduplicated.collect() if row.passages
    } == {100: 60}
    assert sum(written_row_counts) < 5 * len(texts)


def test_only_matches_remain_in_scratch_dir(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    deduplicated = passages.remove_repeated_passages(
        documents(spark, enumerate([" ".join(generate_words(0, 60))] * 2))
    )
    assert sorted(row.removed_words for row in deduplicated.collect()) == [0, 60]
    assert [
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ] == ["matches"]
