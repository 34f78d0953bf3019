"""End-to-end tests of the corpus pipeline on edge cases, empty input and sample data."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

import corpus_pipeline
from ludomart.llm.documents import read_table
from ludomart.sources.scratch import materialize, new_scratch_path
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records
from tests.support import sample_dir


def test_every_stage_takes_effect_and_preserves_schema(spark):
    rows = corpus.load_sample_rows("documents", "sf0.001")
    english_words = [
        word
        for row in rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ][::-3]
    prefix, suffix, passage = (
        " ".join(english_words[start : start + 300]) for start in (0, 300, 600)
    )
    injected_texts = {
        1000: f"{prefix} {passage}",
        1001: f"{prefix} {passage}",
        1002: f"{passage} {suffix}",
        1003: "1 2 3",
    }
    injected_texts |= {
        2000 + index: text for index, text in enumerate(EDGE_CASE_TEXTS)
    } | {None: "the and of"}
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] + rows[:3]

    docs_df = corpus.with_colliding_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir("sf0.001")), name)
        results.append(collect_records(docs_df))
    identified, deduplicated, trimmed, mixed, encoded = (
        Counter(row["doc_id"] for row in result) for result in results
    )

    assert (
        not identified[1003]
        and not identified[2000]
        and identified[1001]
        and identified.total() >= 200
    )
    assert (
        deduplicated[1000]
        and not deduplicated[1001]
        and set(deduplicated.values()) == {1}
    )
    assert [
        (row["text"], row["n_chars"]) for row in results[2] if row["doc_id"] == 1002
    ] == [(suffix, len(suffix))]
    assert {mixed[doc_id] for doc_id in trimmed} == {0, 1, 2} and mixed == encoded
    digests = {
        row["doc_id"]: sha256(row["text"].encode()).hexdigest() for row in results[2]
    }
    assert all(row["decoded_sha256"] == digests[row["doc_id"]] for row in results[4])
    corpus.assert_colliding_columns_preserved(results[3])


def test_empty_corpus_completes_and_leaves_only_stage_outputs(spark, tmp_path):
    read_table(spark, sample_dir("sf0.001"), "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    output_names = [
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ]
    assert sorted(output_names) == sorted(name for name, _ in corpus_pipeline.STAGES)
