"""Chat formatting that converts a dialogue into one training example per participant.

In each example, the participant's turns take the assistant role and contribute to the loss. All other
participants become users identified by name, and system turns keep their role.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns, quoted
from ludomart.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    split_by_size,
    to_struct_array,
)
from ludomart.llm.documents import with_struct_fields
from ludomart.llm.vocabulary import Codec, read_vocabulary
from ludomart.operators.prefix import with_prefix_sum
from ludomart.operators.skew import join_spread
from ludomart.sources.scratch import materialize

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
SEGMENT_BATCH_SIZE = 2000


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers for a turn, defaulting to ChatML. Each marker must have at least two characters."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def defused(self, text: str) -> str:
        """Return SQL that escapes each marker in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing, *self.reserved):
            text = f"replace({text}, {quoted(marker)}, {quoted(f'{marker[0]} {marker[1:]}')})"
        return text


def build_speaker_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    max_ties: int = 8,
) -> DataFrame:
    """Build one example per dialogue and participant from ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.

    Returns ``conv_id``, ``first_turn``, ``speaker``, ``n_turns``, the rendered ``text``, the
    ``loss_spans`` of the speaker's messages and end markers (zero-based code points, end exclusive),
    and the text split into ``segments``, each flagged with whether it contributes to the loss.

    Turns are ordered by number, then speaker and text; unnumbered turns go last in the first part.
    Rows are deduplicated. A null text is treated as empty, a null role as the speaker ``unknown``, and
    all null ids as one dialogue. A dialogue with only system turns has no participants and yields no examples.

    Dialogues are split into parts every ``part_turns`` participant turns, regardless of their numbering.
    If more than ``max_ties`` distinct turns share a number, they are treated as unordered and hashed into separate parts.
    Each part repeats all earlier system turns; its ``first_turn`` ignores these copies.
    """
    message_columns = aliased_columns(
        speaker=f"coalesce(role, '{UNKNOWN_SPEAKER}')", text="coalesce(text, '')"
    )
    keyed_turns = turns.select(
        *aliased_columns(dialogue="struct(conv_id)", place="struct(conv_id, turn)"),
        *message_columns,
    )
    layout = materialize(
        _plan_dialogue_parts(keyed_turns, part_turns, max_ties), "turn-layout"
    )
    tie_bucket = f"struct(place.turn, pmod(xxhash64(speaker, text), ceil(spoken / {part_turns})))"
    part_key = f"struct(coalesce(number, 0), if(spoken > {max_ties} AND speaker != '{SYSTEM}', {tie_bucket}, NULL))"
    assigned_turns = join_spread(
        keyed_turns, layout, "place", "text, speaker", "left", counts=layout
    ).select("*", *aliased_columns(part=part_key))
    original_turns = assigned_turns.select(
        "part", "place", "speaker", "text", *aliased_columns(own_turn="place.turn")
    )
    sorted_turns = (
        "sort_array(collect_set(struct(place.turn IS NULL, place.turn, speaker, text)))"
    )
    parts = (
        original_turns.unionByName(
            _replicate_system_turns(assigned_turns.filter("number IS NOT NULL")),
            allowMissingColumns=True,
        )
        .groupBy("place.conv_id", "part")
        .agg(*aliased_columns(first_turn="min(own_turn)", turns=sorted_turns))
    )
    speaker_parts = parts.select(
        "*",
        *aliased_columns(
            speaker=f"explode(array_remove(array_distinct(turns.speaker), '{SYSTEM}'))"
        ),
    )
    examples = speaker_parts.select(
        "*", *aliased_columns(segments=_render_segments(template))
    )
    rendered_columns = aliased_columns(
        n_turns="size(turns)",
        text="array_join(segments.text, '')",
        loss_spans=_loss_spans(),
    )
    return examples.select(
        "conv_id", "first_turn", "speaker", *rendered_columns, "segments"
    )


def _plan_dialogue_parts(turns: DataFrame, part_turns: int, max_ties: int) -> DataFrame:
    """Assign a part ``number`` to each turn position (``place``) in dialogues that may need splitting.

    ``count`` is the row count at that position, and ``spoken`` is the number of distinct non-system turns there.
    """
    sizes = turns.groupBy("dialogue", "place").count().groupBy("dialogue")
    sizes = sizes.agg(*aliased_columns(count="sum(count)", ties="max(count)"))
    large_dialogues = materialize(
        sizes.filter(f"count > {part_turns} OR ties > {max_ties}"), "large-dialogues"
    )
    participant_turn_count = (
        f"count(DISTINCT if(speaker = '{SYSTEM}', NULL, xxhash64(speaker, text)))"
    )
    positions = (
        join_spread(
            turns,
            large_dialogues.select("dialogue"),
            "dialogue",
            "place, text, speaker",
            counts=large_dialogues,
        )
        .groupBy("place")
        .agg(*aliased_columns(count="count(*)", spoken=participant_turn_count))
    )
    prefix_sum_columns = aliased_columns(
        ordered=f"if(place.turn IS NULL OR spoken > {max_ties}, 0, spoken)",
        range="spark_partition_id()",
    )
    partitioned = materialize(
        positions.repartitionByRange("place").select("*", *prefix_sum_columns),
        "turn-ranges",
    )
    ranked = with_prefix_sum(
        partitioned,
        "rank",
        stretch="range",
        order=["place"],
        group=["place.conv_id"],
        amount="ordered",
    )
    # Assign a system turn to the preceding turn's part so that it never forms a part on its own.
    part_number = aliased_columns(
        number=f"greatest(rank - int(ordered = 0), 0) DIV {part_turns}"
    )
    return ranked.select("place", "count", "spoken", *part_number)


def _replicate_system_turns(assigned_turns: DataFrame) -> DataFrame:
    """Copy each system turn into every ``part`` of its dialogue that does not start before it."""
    parts = (
        assigned_turns.filter(f"speaker != '{SYSTEM}'")
        .groupBy("dialogue", "part")
        .agg(*aliased_columns(begins="min(place.turn)"))
    )
    system_turns = (
        assigned_turns.filter(f"speaker = '{SYSTEM}'")
        .select("dialogue", "place", "speaker", "text")
        .distinct()
    )
    joined = join_spread(parts, system_turns, "dialogue", "part")
    return joined.filter("(begins < place.turn) IS NOT TRUE").select(
        "part", "place", "speaker", "text"
    )


def _render_segments(template: ChatTemplate) -> str:
    """Return SQL that renders ``turns`` as header, body and newline segments, with ``speaker`` as the assistant."""
    name = template.defused(r"regexp_replace(said.speaker, r'\s+', '_')")
    user_role = f"'user name=' || {name}"
    role = f"CASE said.speaker WHEN speaker THEN 'assistant' WHEN '{SYSTEM}' THEN 'system' ELSE {user_role} END"
    body = f"{template.defused('said.text')} || {quoted(template.closing)}"
    return rf"""flatten(transform(turns, said -> array(
        struct({quoted(template.opening)} || {role} || '\n' AS text, false AS learned),
        struct({body} AS text, said.speaker = speaker AS learned),
        struct('\n' AS text, false AS learned))))"""


def _loss_spans() -> str:
    end = "so_far.end + length(segment.text)"
    span = f"named_struct('start', so_far.end, 'end', {end})"
    return f"""aggregate(
        segments,
        named_struct('end', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
        (so_far, segment) -> named_struct(
            'end', {end}, 'spans', if(segment.learned, concat(so_far.spans, array({span})), so_far.spans)),
        so_far -> so_far.spans)"""


def with_token_masks(
    examples: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize ``examples``, replacing ``segments`` with ``input_ids`` and a boolean ``loss_mask``.

    Segments are encoded separately, like a prompt and its reply at inference, so no token is partially masked.
    """
    vocabulary = examples.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    @F.arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def tokenize(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary.value)
        for column in columns:
            segment_counts = column.value_lengths().to_numpy()
            for start, stop in split_by_size(segment_counts, SEGMENT_BATCH_SIZE):
                texts, segment_mask = column[start:stop].flatten().flatten()
                encoded = [codec.encode(text) for text in texts.to_pylist()]
                token_counts = [len(ids) for ids in encoded]
                offsets = sizes_to_offsets(token_counts)[
                    sizes_to_offsets(segment_counts[start:stop])
                ]
                yield to_struct_array(
                    input_ids=to_list_array(
                        offsets, np.concatenate(encoded).astype(np.int32)
                    ),
                    loss_mask=to_list_array(
                        offsets,
                        np.repeat(
                            segment_mask.to_numpy(zero_copy_only=False), token_counts
                        ),
                    ),
                )

    return with_struct_fields(examples, tokenize("segments")).drop("segments")
