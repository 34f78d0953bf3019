"""Jobs that run the operators on the tables in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.functions import aliased_columns
from ludomart.llm.bpe import encode_documents
from ludomart.llm.chat import build_speaker_examples, with_token_masks
from ludomart.llm.documents import read_table
from ludomart.llm.fingerprints import as_hex
from ludomart.llm.language import identify_languages, train_language_model
from ludomart.llm.line_rules import evaluate_quality
from ludomart.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights, mix_sources
from ludomart.llm.near_duplicates import near_duplicate_groups
from ludomart.llm.passages import remove_repeated_passages
from ludomart.llm.sharding import assign_shards, build_uniform_layout, with_slots

SHARDS = 16
WEIGHT_CYCLE = (5, 2, 1)
RECIPE = MixConfig(budget=1.5, max_epochs=2)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the IDs and the decoded text."""
    digests = aliased_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return encode_documents(docs, round_trip=True).select(
        "doc_id", *digests, "token_ids"
    )


def build_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), RECIPE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparison with another tokenizer."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict languages for all of them, flagging the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id",
        "text",
        "lang",
        *aliased_columns(held_out="crc32(string(doc_id)) % 3 <=> 1"),
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across two regions of eight shards, and its shard after adding one more."""
    metrics = aliased_columns(
        size="bigint(octet_length(coalesce(text, ''))) + 1",
        text_crc32="crc32(coalesce(text, ''))",
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", *metrics)
    scaled_out_df = assign_shards(
        docs, build_uniform_layout(SHARDS + 1)
    ).withColumnRenamed("shard", "grown_shard")
    placements_df = with_slots(
        assign_shards(scaled_out_df, build_uniform_layout(SHARDS)),
        ties=["size", "text_crc32"],
    )
    return placements_df.select(
        *docs.columns,
        *aliased_columns(law="'key'"),
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its group of near duplicates."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id", *aliased_columns(fingerprint=as_hex("fingerprint")), "component_id"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an example from each participant's perspective in every conversation, with token IDs and loss masks."""
    return with_token_masks(
        build_speaker_examples(read_table(spark, data_dir, "conversations"))
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document, along with its source's target."""
    return build_weighted_mix(read_table(spark, data_dir, "documents")).usage()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its cleaned text, and whether it passes the quality filters."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        "lost_share",
        "removed_lines",
        "clean_text",
    )


JOBS = (
    document_quality,
    document_languages,
    near_duplicate_components,
    deduplicated_passages,
    mix_usage,
    token_digests,
    chat_examples,
    shard_placements,
)
