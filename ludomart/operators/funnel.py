"""Ordered funnel analysis over each user's events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns, quoted
from ludomart.functions.measures import is_event_in
from ludomart.functions.times import HOUR, period_number, seconds_between
from ludomart.operators.running import select_event_steps
from ludomart.operators.slices import measure_skew, with_rank_slices

_SLICE_WINDOW = "PARTITION BY user_id, slice ORDER BY event_time, event_id"


def build_ordered_funnel(
    events: DataFrame, stages: Sequence[str], within_seconds: int
) -> DataFrame:
    """Return one row per user and ``stage`` reached (1-based), with the ``seconds`` since stage 1.

    Stage 1 is the user's first event named ``stages[0]``. Each later stage is the first matching event
    after the previous stage, at most ``within_seconds`` after stage 1. Stage names must be distinct.
    """
    stage_expr = f"CAST(array_position(array({', '.join(map(quoted, stages))}), event_name) AS INT)"
    steps = select_event_steps(events.filter(is_event_in(*stages)), stage=stage_expr)
    if measure_skew(steps, slice_by=period_number(HOUR)).crowded:
        steps = with_rank_slices(
            steps.distinct(), ["user_id", "event_time", "event_id"], "slice"
        )
    else:
        steps = steps.select("*", *aliased_columns(slice=period_number(HOUR)))
    stage_times_expr = """aggregate(
        sort_array(collect_list(struct(event_time, event_id, stage))),
        CAST(array() AS ARRAY<TIMESTAMP_NTZ>),
        (reached, step) -> IF(step.stage = size(reached) + 1, array_append(reached, step.event_time), reached))"""
    start_times = (
        events.filter(is_event_in(stages[0]))
        .groupBy("user_id")
        .agg(*aliased_columns(start="min(event_time)"))
    )
    return (
        _filter_candidate_steps(steps, len(stages))
        .join(start_times, "user_id")
        .filter(
            f"{seconds_between('start', 'event_time')} BETWEEN 0 AND {within_seconds}"
        )
        .groupBy("user_id")
        .agg(*aliased_columns(times=stage_times_expr))
        .selectExpr("user_id", "times", "posexplode(times)")
        .select(
            "user_id",
            *aliased_columns(
                stage="pos + 1", seconds=seconds_between("times[0]", "col")
            ),
        )
    )


def _filter_candidate_steps(steps: DataFrame, stage_count: int) -> DataFrame:
    """Keep the events that could advance the funnel, for any stage at which a user might enter a slice.

    A candidate is the first event of its stage in the slice, or the first after a candidate of the
    previous stage. Stage k has at most k candidates, which leaves a few rows per user and slice.
    """

    def prev_position_expr(condition: str) -> str:
        return f"max(IF({condition}, place, NULL)) OVER ({_SLICE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    window_cols = aliased_columns(
        place=f"row_number() OVER ({_SLICE_WINDOW})",
        repeats=f"stage <=> lag(stage) OVER ({_SLICE_WINDOW})",
    )
    flagged = steps.select(
        "*", *window_cols, *aliased_columns(possible="false")
    ).filter("NOT repeats")
    for stage in range(1, stage_count + 1):
        same_stage_pos = prev_position_expr(f"stage = {stage}")
        prev_stage_pos = prev_position_expr(f"stage = {stage - 1} AND possible")
        is_candidate = f"possible OR (stage = {stage} AND ({same_stage_pos} IS NULL OR {prev_stage_pos} > {same_stage_pos}))"
        flagged = flagged.selectExpr(
            *steps.columns, "place", f"{is_candidate} AS possible"
        )
    return flagged.filter("possible")
