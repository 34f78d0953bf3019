"""Corpus pipeline from raw documents to token ids: language ID, deduplication, source mixing and encoding.

Each stage takes the session, the previous stage's output and the data directory. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.llm.documents import read_table, unnest_rows
from ludomart.llm.jobs import encode_with_digests, build_weighted_mix
from ludomart.llm.language import filter_by_language, train_language_model
from ludomart.llm.near_duplicates import drop_near_duplicates
from ludomart.llm.passages import remove_repeated_passages
from ludomart.sources.scratch import materialize_step


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep documents mostly in a known language.

    Documents whose text is null or has no letters are dropped. A missing ``lang`` alone does not drop a document.
    """
    return filter_by_language(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Documents are linked if their fingerprints differ by at most four bits. All texts without words form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` for modified rows.

    Documents emptied by the removal are dropped; those that were already null or empty are kept.
    """
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns)
    )
    remaining_docs = deduplicated.filter("removed_words = 0 OR text != ''")
    n_chars_update = (
        {"n_chars": "if(removed_words = 0, row.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return unnest_rows(remaining_docs, text="text", **n_chars_update)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight: each appears zero, one or two times, in full and with its original id.

    Texts without words are never sampled. A null source is treated as a separate source.
    """
    return build_weighted_mix(docs).whole_documents(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, returning token ids, token count and round-trip digests. Null text counts as empty."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared directory for the next.

    Only stage outputs are retained. A stage's intermediate data is deleted as soon as it completes or fails.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
