"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. Slot *n* of the mix goes to the source whose share of the
unit interval contains the fractional part of *n* times the golden ratio, and a source's *k*-th slot
gets its *k*-th block. As a result, every contiguous range of the mix matches the target
proportions to within a few blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.llm.documents import nest_rows, document_key, unnest_rows, words
from ludomart.operators.prefix import hash_range_expr, with_prefix_sum, with_rank
from ludomart.operators.skew import join_spread
from ludomart.session import shuffle_partitions
from ludomart.sources.scratch import materialize

# Consecutive Fibonacci numbers express the golden ratio as a fraction, keeping arithmetic exact at any schedule length.
GOLDEN_STEP = 2880067194370816120
GOLDEN_PERIOD = 4660046610375530309
_KEY = document_key("xxhash64(source, text)")


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: budget as a multiple of the total word count, epoch limit, block size and shuffle seed."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, without the document text.

    ``sizes`` has one row per document: its ``key``, its ``size``, and its source's ``source_size`` and
    ``target``. ``pieces`` has one row per document segment in a block: the ``slot``, ``source`` and
    ``block``, the ``offset`` within the block, the document's ``key`` and ``epoch``, and the ``n_words``
    starting at ``first_word``. Slots increase through the mix; a few near the end are skipped.
    """

    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each ``doc_id`` with its ``size``, ``source_size``, ``target``, words ``taken`` and ``first_slot``."""
        usage_df = self.pieces.groupBy("key").agg(
            *aliased_columns(taken="sum(n_words)", first_slot="min(slot)")
        )
        return self.sizes.join(usage_df, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            *aliased_columns(taken="coalesce(taken, 0)"),
            "first_slot",
        )

    def whole_documents(
        self, docs: DataFrame, slot_column: str | None = None
    ) -> DataFrame:
        """Return each document once per epoch that uses at least half of it, with its first slot in ``slot_column`` if set."""
        usage_df = self.pieces.groupBy("key", "epoch", "size").agg(
            *aliased_columns(taken="sum(n_words)", slot="min(slot)")
        )
        selected_df = (
            nest_rows(docs, _KEY)
            .dropDuplicates(["key"])
            .join(usage_df.filter("2 * taken >= size"), "key")
        )
        return unnest_rows(
            selected_df, **({slot_column: "slot"} if slot_column else {})
        )

    def blocks(self, docs: DataFrame, separator: str = "\n\n") -> DataFrame:
        """Assemble the mix as one row per block, with ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text``.

        Document segments keep their internal whitespace and are joined with ``separator``.
        """
        piece_aggs = aliased_columns(
            pieces="collect_list(struct(slot, offset, first_word, n_words))"
        )
        doc_pieces_df = self.pieces.groupBy("key").agg(*piece_aggs)
        texts_df = (
            docs.select("source", "text", *aliased_columns(key=_KEY))
            .dropDuplicates(["key"])
            .join(doc_pieces_df, "key")
        )
        piece_text_sql = r"regexp_replace(array_join(slice(spaced, piece.first_word + 1, piece.n_words), ''), r'^\s+', '')"
        # The lambda binds the split text, which would otherwise be split again for each piece.
        pieces_sql = rf"""transform(array(regexp_extract_all(text, r'\G\s*+\S+', 0)), spaced -> transform(
            pieces, piece -> struct(piece.slot, piece.offset, piece.n_words, {piece_text_sql} AS text)))[0]"""
        block_aggs = aliased_columns(
            n_words="sum(n_words)",
            parts="sort_array(collect_list(struct(offset, doc_id, text)))",
        )
        blocks_df = (
            texts_df.selectExpr("source", "key.doc_id", f"inline({pieces_sql})")
            .groupBy("slot", "source")
            .agg(*block_aggs)
        )
        content_columns = aliased_columns(
            doc_ids="parts.doc_id", text=f"array_join(parts.text, {quoted(separator)})"
        )
        return blocks_df.select("slot", "source", "n_words", *content_columns)


def mix_sources(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` by their ``source`` column, given a table of each ``source`` and its ``weight``.

    Each source contributes its target, rounded to whole words; only its last block may be short. Null is
    treated as a regular source. Sources without a positive weight and null or empty texts contribute
    nothing. Duplicate rows count once. The result is deterministic regardless of partitioning.
    """
    doc_sizes_df = docs.select(
        *aliased_columns(
            key=_KEY, origin="struct(source)", size=f"bigint(size({words('text')}))"
        )
    )
    doc_sizes_df = materialize(doc_sizes_df.distinct(), "sizes")
    source_weights_df = weights_df.groupBy(
        *aliased_columns(origin="struct(source)")
    ).agg(*aliased_columns(weight="double(sum(weight))"))
    totals_df = doc_sizes_df.groupBy("origin").agg(
        *aliased_columns(source_size="sum(size)", count="count(*)")
    )
    sources_df = with_targets(
        materialize(totals_df.join(source_weights_df, "origin", "left"), "sources"),
        config,
    )
    sizes_df = join_spread(
        doc_sizes_df,
        sources_df.drop("count", "weight"),
        "origin",
        "key",
        counts=sources_df,
    )
    pieces_df = _split_into_blocks(sizes_df, config).join(
        golden_ratio_schedule(sources_df, config.block_words), ["origin", "block"]
    )
    columns = [
        "slot",
        "origin.source",
        "block",
        "offset",
        "key",
        "epoch",
        "size",
        "first_word",
        "n_words",
    ]
    return MixPlan(
        sizes_df.select("key", "size", "source_size", "target"),
        pieces_df.select(columns),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, sorted by code point with null last."""
    ranked_df = with_rank(
        docs.select("source").distinct(), "rank", ["source IS NULL", "source"]
    )
    weights_sql = ", ".join(f"{float(weight)!r}D" for weight in cycle)
    return ranked_df.select(
        "source",
        *aliased_columns(weight=f"array({weights_sql})[int(rank % {len(cycle)})]"),
    )


def with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count and its ``quota``, the target rounded to whole words.

    The budget is allocated by weight. Any excess over a source's ``max_epochs`` cap is redistributed
    among the other sources until none exceeds its cap.
    """
    weight = "greatest(weight, 0D)"
    capacity = f"source_size * {config.max_epochs}"
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"{capacity} <= {weight} * {words_per_weight!r}D"
        num_capped, total_words, capped_words, uncapped_weight = sources_df.selectExpr(
            f"count_if({is_capped})",
            "sum(source_size)",
            f"sum(if({is_capped}, {capacity}, 0))",
            f"sum(if({is_capped}, 0, {weight}))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = f"least(double({capacity}), {weight} * {words_per_weight!r}D)"
            return sources_df.select(
                "*", *aliased_columns(target=target, quota=f"bigint(round({target}))")
            )
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def golden_ratio_schedule(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each source (``origin``) with a positive ``quota``.

    With one point per block, each source gets nearly all its slots. Gaps between *n* points are smaller
    than 2 / *n*, so twice as many points cover any shortfall; a source's surplus points are skipped.
    """
    spark = sources_df.sparkSession
    block_counts_df = sources_df.filter("quota > 0").select(
        "origin", *aliased_columns(blocks=f"(quota - 1) DIV {block_words} + 1")
    )
    num_sources, total_blocks = block_counts_df.selectExpr(
        "count(*)", "coalesce(sum(blocks), 0)"
    ).first()
    source_hash = "xxhash64(origin)"
    intervals_df = with_prefix_sum(
        block_counts_df,
        "low",
        amount="blocks",
        stretch=hash_range_expr(spark, source_hash),
        order=[source_hash, "origin"],
    )

    # Match points to cumulative weights with a binned range join, which scales to any number of sources.
    bin_size = total_blocks // max(num_sources, 4 * shuffle_partitions(spark)) + 1
    bins_df = intervals_df.select(
        "*",
        *aliased_columns(
            cell=f"explode(sequence(low DIV {bin_size}, (low + blocks - 1) DIV {bin_size}))"
        ),
    )
    fraction = f"CAST(id AS decimal(18)) * {GOLDEN_STEP}BD % {GOLDEN_PERIOD}BD"
    points_df = spark.range(2 * total_blocks).select(
        *aliased_columns(
            slot="id", point=f"({fraction}) * {total_blocks}BD DIV {GOLDEN_PERIOD}BD"
        )
    )
    matches_df = points_df.select(
        "*", *aliased_columns(cell=f"point DIV {bin_size}")
    ).join(materialize(bins_df, "weights"), "cell")
    matches_df = matches_df.filter("point >= low AND point < low + blocks").select(
        "slot", "origin", "blocks"
    )
    range_bucket = f"slot DIV {total_blocks // (2 * shuffle_partitions(spark)) + 1}"
    ranked_df = with_prefix_sum(
        matches_df, "block", group=["origin"], stretch=range_bucket, order=["slot"]
    )
    return ranked_df.filter("block < blocks").select("slot", "origin", "block")


def _split_into_blocks(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's shuffled documents into pieces at block boundaries, up to the source's quota."""
    block_words = config.block_words
    sort_hash = f"xxhash64({config.seed}, epoch, key)"
    doc_epochs_df = sizes_df.select(
        "*", *aliased_columns(epoch=f"explode(sequence(0, {config.max_epochs - 1}))")
    )
    doc_epochs_df = doc_epochs_df.filter("size > 0 AND epoch * source_size < quota")
    range_bucket = hash_range_expr(sizes_df.sparkSession, sort_hash)
    order = [sort_hash, "key"]
    offsets_df = with_prefix_sum(
        doc_epochs_df,
        "before",
        amount="size",
        group=["origin", "epoch"],
        stretch=range_bucket,
        order=order,
    )
    start = "epoch * source_size + before"
    spans_df = offsets_df.select(
        "*", *aliased_columns(start=start, stop=f"least({start} + size, quota)")
    ).filter("start < stop")
    pieces_df = spans_df.select(
        "*",
        *aliased_columns(
            block=f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
        ),
    )
    piece_start = f"greatest(start, block * {block_words})"
    piece_stop = f"least(stop, (block + 1) * {block_words})"
    piece_columns = aliased_columns(
        offset=f"{piece_start} % {block_words}",
        first_word=f"{piece_start} - start",
        n_words=f"{piece_stop} - {piece_start}",
    )
    return pieces_df.select("origin", "block", "key", "epoch", "size", *piece_columns)
