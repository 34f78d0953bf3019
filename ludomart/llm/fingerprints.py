"""SimHash fingerprinting and near-duplicate search by Hamming distance.

For each bit, a term adds its weight if the bit is set in its hash and subtracts it otherwise;
the signs of the 64 totals form the fingerprint (Charikar, 2002). The search uses permuted
block tables (Manku, Jain and Das Sarma, 2007). Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.llm.documents import words
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize

BITS = 64
ALL_BITS = (1 << BITS) - 1


def fingerprint_documents(
    docs: DataFrame,
    ngram_size: int = 3,
    weight: str = "length(term)",
    normalized_text: str = "lower(text)",
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keys``, ``text_hash`` and 64-bit ``fingerprint`` of each document, collapsing duplicate rows.

    Terms are the space-joined word n-grams of ``normalized_text``; a text with fewer than ``ngram_size``
    words is a single term. Each occurrence of a ``term`` contributes ``weight``, which defaults to its
    length because short terms tend to be common and uninformative. Tied bits are 0,
    as is the fingerprint of a text that is null or has no words.

    Weights are aggregated map-side, so only one row per document is shuffled.
    """
    key_aliases = [f"_{index}" for index in range(len(keys) + 1)]
    tokenized = docs.selectExpr(*keys, "xxhash64(text)", words(normalized_text)).toDF(
        *key_aliases, "words"
    )
    term_count = f"greatest(size(words) - {ngram_size - 1}, least(size(words), 1))"
    shifted_words = ", ".join(
        f"slice(words, {position + 1}, {term_count})" for position in range(ngram_size)
    )
    word_columns = ", ".join(f"word{position}" for position in range(ngram_size))
    ngrams = tokenized.selectExpr(
        *key_aliases, f"inline_outer(arrays_zip({shifted_words})) AS ({word_columns})"
    )
    terms = ngrams.select(
        *key_aliases, *aliased_columns(term=f"concat_ws(' ', {word_columns})")
    )
    weighted_hashes = terms.select(
        *key_aliases,
        *aliased_columns(hash="xxhash64(term)", weight=f"if(term = '', 0, {weight})"),
    )
    simhash = " | ".join(
        f"if(2 * sum((shiftright(hash, {bit}) & 1) * weight) > sum(weight), {bit_mask(1 << bit)}, 0L)"
        for bit in range(BITS)
    )
    return (
        weighted_hashes.groupBy(key_aliases)
        .agg(*aliased_columns(fingerprint=simhash))
        .toDF(*keys, "text_hash", "fingerprint")
    )


def hamming_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return f"1 - bit_count({left} ^ {right}) / {BITS}"


def as_hex(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as 16 lowercase hexadecimal digits."""
    return f"format_string('%016x', {fingerprint})"


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    skew_threshold: int = 500,
) -> DataFrame:
    """Return each pair of distinct fingerprints within Hamming distance ``radius`` once, as ``low`` and ``high``.

    The bits are split into ``num_blocks`` blocks, and a matching pair differs in at most ``radius`` of them.
    Each combination of ``num_blocks - radius`` blocks keys one table, as if those blocks were permuted to
    the front, and only values with the same key are compared. The defaults give 20 tables with keys of
    about 32 bits, which suits a few billion values; more blocks give longer keys.

    Near-duplicates create hot keys. Buckets with more than ``skew_threshold`` values are split into subtables
    over the remaining bits, which by default leaves fewer than 18 free bits per key and misses no pairs.
    """
    key_masks = table_masks(ALL_BITS, radius, num_blocks)
    outer_masks = bit_masks(key_masks)
    inner_masks = f"array({', '.join(bit_masks(table_masks(ALL_BITS ^ mask, radius, num_blocks)) for mask in key_masks)})[table]"
    distinct_fingerprints = (
        fingerprints.select("fingerprint").filter("fingerprint IS NOT NULL").distinct()
    )
    entries = distinct_fingerprints.selectExpr(
        "fingerprint", f"posexplode({outer_masks}) AS (table, mask)"
    ).select(
        "fingerprint",
        "table",
        *aliased_columns(bucket="xxhash64(table, fingerprint & mask)"),
    )
    hot_buckets = materialize(
        entries.groupBy("bucket").count().filter(f"count > {skew_threshold}"),
        "crowded-keys",
    )
    flagged_entries = join_spread(
        entries, hot_buckets, "bucket", "fingerprint", "left", counts=hot_buckets
    )
    subtable_entries = flagged_entries.selectExpr(
        "*",
        f"posexplode_outer(if(count IS NULL, NULL, {inner_masks})) AS (subtable, mask)",
    )
    keyed_entries = subtable_entries.select(
        "*", *aliased_columns(cell="xxhash64(bucket, subtable, fingerprint & mask)")
    )

    def first_match_index(masks: str) -> str:
        return f"array_position(transform({masks}, mask -> ((low ^ high) & mask) = 0), true) - 1"

    right_entries = keyed_entries.select("cell", *aliased_columns(high="fingerprint"))
    return (
        keyed_entries.withColumnRenamed("fingerprint", "low")
        .join(right_entries, "cell")
        .filter(
            f"low < high AND bit_count(low ^ high) <= {radius} AND table = {first_match_index(outer_masks)} "
            f"AND (subtable IS NULL OR subtable = {first_match_index(inner_masks)})"
        )
        .select("low", "high")
    )


def with_neighbour_counts(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Add ``neighbours`` to materialized ``fingerprints``: the number of other rows within Hamming distance ``radius``.

    Identical fingerprints are counted by aggregation and never expanded into pairs.
    """
    fingerprint_counts = materialize(
        fingerprints.groupBy("fingerprint").count(), "fingerprints"
    )
    directed_pairs = find_pairs_within_radius(
        fingerprint_counts, radius, num_blocks
    ).selectExpr(
        "inline(array(struct(low AS own, high AS fingerprint), struct(high AS own, low AS fingerprint)))"
    )
    near_match_counts = directed_pairs.join(fingerprint_counts, "fingerprint").select(
        "own", "count"
    )
    match_counts = fingerprint_counts.selectExpr(
        "fingerprint", "count - 1 AS count"
    ).union(near_match_counts)
    totals = match_counts.groupBy("fingerprint").agg(
        *aliased_columns(neighbours="sum(count)")
    )
    return join_spread(
        fingerprints.drop("neighbours"),
        totals,
        "fingerprint",
        "doc_id",
        "left",
        counts=fingerprint_counts,
    )


def bit_blocks(bits: int, num_blocks: int) -> list[int]:
    """Split the set bits of ``bits`` into ``num_blocks`` masks of nearly equal size."""
    set_bits = [1 << bit for bit in range(BITS) if bits >> bit & 1]
    return [
        sum(
            set_bits[
                block
                * len(set_bits)
                // num_blocks : (block + 1)
                * len(set_bits)
                // num_blocks
            ]
        )
        for block in range(num_blocks)
    ]


def table_masks(bits: int, radius: int, num_blocks: int) -> list[int]:
    """Return masks over ``bits`` such that flipping up to ``radius`` bits leaves at least one mask unaffected."""
    if not 0 <= radius < num_blocks:
        raise ValueError("there must be more blocks than bits in the radius")
    return [
        sum(key_blocks)
        for key_blocks in combinations(
            bit_blocks(bits, num_blocks), num_blocks - radius
        )
    ]


def bit_mask(bits: int) -> str:
    """Format a mask of up to 64 bits as a signed SQL BIGINT literal."""
    return f"{bits - (bits >> (BITS - 1) << BITS)}L"


def bit_masks(masks: Iterable[int]) -> str:
    """Format ``masks`` as a SQL array of signed BIGINT literals."""
    return f"array({', '.join(map(bit_mask, masks))})"
