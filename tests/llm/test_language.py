"""Test language identification accuracy on held-out data, and mixture estimates against known proportions."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from ludomart.llm import jobs
from ludomart.llm.documents import read_table
from ludomart.llm.language import (
    fit_mixtures,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_records,
    load_sample_rows,
)
from tests.support import sample_dir, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(read_table(spark, sample_dir("sf0.001"), "documents"))


def make_mixed_language_text(**word_counts):
    rows = load_sample_rows("documents")[500:]
    words_by_lang = {
        lang: sum((row["text"].split()[:40] for row in rows if row["lang"] == lang), [])
        for lang in word_counts
    }
    return " ".join(
        word
        for lang, count in word_counts.items()
        for word in words_by_lang[lang][:count]
    )


def test_held_out_accuracy_meets_threshold(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows("documents")}
    rows = collect_records(jobs.document_languages(spark, sample_dir("sf0.01")))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_estimates_proportions_and_ignores_single_foreign_word(spark, model):
    texts = [
        make_mixed_language_text(fr=300, de=100),
        make_mixed_language_text(en=100, es=250, de=150),
        make_mixed_language_text(en=300, de=1),
    ]
    rows = sorted(
        collect_records(identify_languages(documents(spark, enumerate(texts)), model)),
        key=lambda row: row["doc_id"],
    )
    assert [row["lang_pred"] for row in rows] == ["fr", "es", "en"]
    expected = [
        {"fr": 0.75, "de": 0.25},
        {"es": 0.5, "de": 0.3, "en": 0.2},
        {"en": 1.0},
    ]
    for row, shares in zip(rows, expected):
        assert {
            entry["lang"]: entry["share"] for entry in row["languages"]
        } == pytest.approx(shares, abs=0.05)


def test_fitted_mixture_maximizes_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 200)) ** 6
    shares, log_likelihoods = fit_mixtures(
        likelihoods, np.array([150, 50]), np.ones((2, 2))
    )
    grid = np.linspace(0, 1, 1001)
    for doc_index, word_likelihoods in enumerate(np.split(likelihoods, [150], axis=1)):
        grid_scores = np.log(np.column_stack([grid, 1 - grid]) @ word_likelihoods).sum(
            axis=1
        )
        assert (shares[0, doc_index], log_likelihoods[doc_index]) == pytest.approx(
            (grid[grid_scores.argmax()], grid_scores.max()), abs=0.005
        )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_records(
        identify_languages(
            corpus.with_colliding_columns(
                documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
            ),
            model,
        )
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and len(
        {repr(row) for row in rows}
    ) == len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
    corpus.assert_colliding_columns_preserved(rows)


def test_filter_keeps_documents_mostly_in_a_target_language(spark, model):
    texts = [
        make_mixed_language_text(en=80),
        make_mixed_language_text(fr=80),
        make_mixed_language_text(en=80, fr=80, de=80),
        "123",
        None,
    ]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'mine' AS score")
    assert collect_sorted_tuples(
        filter_by_language(docs, model), "doc_id", "score"
    ) == [(0, "mine"), (1, "mine")]
    assert collect_sorted_tuples(
        filter_by_language(docs, model, wanted=["fr"]), "doc_id"
    ) == [(1,)]


def test_handles_unlabeled_training_data_and_empty_input(spark, model):
    docs = documents(spark, [(1, "some words"), (2, "42")])
    empty_model = train_language_model(docs.selectExpr("*", "string(NULL) AS lang"))
    assert (
        collect_sorted_tuples(identify_languages(docs, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_tuples(filter_by_language(docs, empty_model), "doc_id") == [
        (1,)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
