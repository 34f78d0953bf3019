"""Test line rules on synthetic pages, quality metrics against SQL, and filtering against the sample labels."""

from __future__ import annotations

import numpy as np

from ludomart.llm import jobs
from ludomart.llm.line_rules import clean_lines, evaluate_quality
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    documents,
    collect_records,
    load_sample_rows,
)
from tests.support import sample_dir, collect_sorted_tuples

LINE_CASES = {
    "Home | News | Sport | About us": "navigation",
    "» Read more": "navigation",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "no_punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation_runs",
    "Great### deal$$$ here%%% today.": "punctuation_runs",
    "She said: “It costs $5.”": None,
    "One sentence ends here. The next is cut": None,
    "これは文です。": None,
    "": None,
    "A long paragraph may well discuss a privacy policy. " * 12: None,
}


def test_removes_lines_by_matching_rule_and_preserves_content(spark):
    (row,) = collect_records(
        clean_lines(documents(spark, [(1, "\n".join(LINE_CASES))]))
    )
    expected_removed = [
        (line_number, rule)
        for line_number, rule in enumerate(LINE_CASES.values())
        if rule
    ]
    assert [
        (line["number"], line["rule"]) for line in row["removed_lines"]
    ] == expected_removed
    assert row["clean_text"] == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )
    assert row["kept"]


def test_max_loss_threshold_is_inclusive(spark):
    texts = ["Prose.\nabc", "Prose.\nabcd", "abc", " \n", "", None]
    results = collect_sorted_tuples(
        clean_lines(documents(spark, enumerate(texts)), max_loss=0.3),
        "doc_id",
        "lost_share",
        "kept",
    )
    assert [row[1:] for row in results] == [
        (0.3, True),
        (4 / 11, False),
        (1, False),
        *[(0, False)] * 3,
    ]


def test_quality_metrics_match_sql_definition(spark):
    five_gram = "a b c d e "
    boundary_texts = [
        f"{five_gram}{' '.join(corpus.generate_words(0, count))}. {five_gram}"
        for count in (39, 40)
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, "x\n \n \nx\nx \nx"]
    texts += [row["text"] for row in load_sample_rows("documents", "sf0.001")]
    docs = documents(spark, enumerate(texts))
    expected = run_sql_definition("text_measures", documents=docs.toArrow())
    actual = evaluate_quality(
        corpus.with_colliding_columns(docs.union(docs)).selectExpr("*", "'old' AS kept")
    ).toArrow()
    assert collect_sorted_tuples(actual, *expected.column_names) == sorted(
        collect_sorted_tuples(expected) * 2
    )
    assert (True, True) not in collect_sorted_tuples(actual, "base_failed", "kept")
    corpus.assert_colliding_columns_preserved(actual.to_pylist())


def test_quality_filter_agrees_with_labels(spark):
    labels = {row["doc_id"]: row["quality"] for row in load_sample_rows("labels")}
    rows = [
        row
        for row in collect_records(jobs.document_quality(spark, sample_dir("sf0.01")))
        if not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] for row in rows if labels.get(row["doc_id"]) == 1]) >= 0.99
    )
    assert (
        np.mean([row["kept"] for row in rows if labels.get(row["doc_id"]) == 0]) <= 0.05
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
