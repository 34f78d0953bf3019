"""Skew-resistant running aggregates over each key's ordered rows.

``Window.partitionBy("user_id")`` would sort the whole history of the shared guest account in a
single task. :func:`with_running` splits the history of each hot key into ordered slices
(by default an hour or less), leaves every other key as one slice, and works in three steps:

1. a window within each slice computes the running value from the start of the slice;
2. an aggregate reduces each slice to one row, and a window over those rows computes the
   carry-over from the other slices;
3. a join on key and slice combines the two.

The rows are read and shuffled once. No task holds more than one slice of a key, or one row per slice.
If a slice would itself be too large, the rows are sliced by rank instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.operators.fence import with_optimizer_barrier
from ludomart.operators.slices import (
    SkewStats,
    time_slice_expr,
    deduplicate_in_window,
    measure_skew,
    with_rank_slices,
)

_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class RunningAggregate(NamedTuple):
    """A running aggregate, defined by SQL templates for the three steps.

    Attributes:
        value: the input expression.
        inside: the running value over the ``{window}`` of a slice's rows.
        summary: the aggregate that reduces a slice to one value.
        carried: the running value over the ``{window}`` of the slice summaries.
        combined: the final result, computed from ``{inside}`` and ``{carried}``.
    """

    value: str
    inside: str
    summary: str
    carried: str
    combined: str


def running_sum(value: str) -> RunningAggregate:
    """Sum a non-null ``value`` up to and including the current row."""
    return RunningAggregate(
        value,
        inside="sum({value}) OVER ({window} " + _FRAME_THROUGH_CURRENT + ")",
        summary="sum({value})",
        carried="sum({value}) OVER ({window} " + _FRAME_BEFORE_CURRENT + ")",
        combined="{inside} + coalesce({carried}, 0)",
    )


def running_count(condition: str = "true") -> RunningAggregate:
    """Count the rows matching ``condition`` up to and including the current row. The default gives the row number."""
    return running_sum(f"IF({condition}, 1, 0)")


def grand_total(value: str) -> RunningAggregate:
    """Sum ``value`` over all rows of the key."""
    total_expr = "sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return RunningAggregate(
        value,
        inside="NULL",
        summary="sum({value})",
        carried=total_expr,
        combined="{carried}",
    )


def max_before(value: str) -> RunningAggregate:
    """Get the maximum ``value`` of the preceding rows. For the sort column, this is the previous row's value."""
    max_expr = "max({value}) OVER ({window} " + _FRAME_BEFORE_CURRENT + ")"
    return RunningAggregate(
        value, max_expr, "max({value})", max_expr, "greatest({inside}, {carried})"
    )


def last_before(value: str) -> RunningAggregate:
    """Get the last non-null ``value`` of the preceding rows (an as-of lookup)."""
    last_expr = "last({value}, true) OVER ({window} " + _FRAME_BEFORE_CURRENT + ")"
    summary_expr = "max_by({value}, IF(({value}) IS NULL, NULL, struct({order})))"
    return RunningAggregate(
        value, last_expr, summary_expr, last_expr, "coalesce({inside}, {carried})"
    )


def next_value(value: str) -> RunningAggregate:
    """Get the next row's ``value``, which must not be null. Wrap nullable values in a struct."""
    lead_expr = "lead({value}) OVER ({window})"
    summary_expr = "min_by({value}, struct({order}))"
    return RunningAggregate(
        value, lead_expr, summary_expr, lead_expr, "coalesce({inside}, {carried})"
    )


def select_event_steps(
    events: DataFrame, *columns: str, **expressions: str
) -> DataFrame:
    """Select the user, time and id columns that order ``events``, plus the requested columns and expressions."""
    return events.select(
        "user_id", "event_time", "event_id", *columns, *aliased_columns(**expressions)
    )


def with_running(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    keys: Sequence[str] = ("user_id",),
    order: Sequence[str] = ("event_time", "event_id"),
    slice_by: str | None = None,
    lookup: DataFrame | None = None,
    distinct: bool = False,
    load: SkewStats | None = None,
) -> DataFrame:
    """Add running aggregates to ``df``, by default over each user's events in time order.

    Args:
        df: input rows with no nulls in ``keys`` or ``order``. Rows that tie must be interchangeable.
        aggregates: the running aggregates, by output column name.
        keys: the partition columns. If empty, all rows form one sequence.
        order: the columns to sort by within each key, ascending.
        slice_by: an expression that is non-decreasing in ``order``. Defaults to periods of ``event_time``.
        lookup: one row per key, to be inner-joined. It is joined to the slices rather than to
            the rows, so a hot key does not skew that join either.
        distinct: whether to deduplicate on ``event_id``, which needs no extra shuffle here.
        load: skew statistics that identify hot keys and oversized slices. They are measured
            if omitted, so pass them when ``df`` is expensive to compute.
    """
    slice_key = [*keys, "_slice"]
    order_by = ", ".join(order)
    local_window = f"PARTITION BY {', '.join(slice_key)} ORDER BY {order_by}"
    carry_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _slice" if keys else "ORDER BY _slice"
    )

    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    combined_exprs = {}
    for name, aggregate in aggregates.items():
        local_col = f"_inside_{name}"
        carry_col = f"_carried_{name}"
        local_exprs[local_col] = aggregate.inside.format(
            value=aggregate.value, window=local_window
        )
        summary_exprs[name] = aggregate.summary.format(
            value=aggregate.value, order=order_by
        )
        carry_exprs[carry_col] = aggregate.carried.format(
            value=name, window=carry_window
        )
        combined_exprs[name] = aggregate.combined.format(
            inside=local_col, carried=carry_col
        )

    slice_by = slice_by or time_slice_expr(df)
    load = load or measure_skew(df, keys, slice_by)
    if load.crowded:
        sliced = with_rank_slices(
            df.distinct() if distinct else df, [*keys, *order], "_slice"
        )
    else:
        sliced = df.selectExpr("*", f"IF({load.busy}, {slice_by}, 0) AS _slice")

    # Both branches reuse one shuffle only if its plan is identical: no column pruning and no null filter on the slice.
    shuffled = sliced.selectExpr(
        *df.columns, "coalesce(_slice, 0) AS _slice"
    ).repartition(*slice_key)
    sliced = with_optimizer_barrier(shuffled, *slice_key)
    if distinct:
        sliced = deduplicate_in_window(sliced, local_window)
    slices = (
        sliced.groupBy(*slice_key)
        .agg(*aliased_columns(**summary_exprs))
        .select(*slice_key, *aliased_columns(**carry_exprs))
    )
    lookup_cols = []
    if lookup is not None:
        slices = slices.join(lookup, list(keys))
        lookup_cols = [column for column in lookup.columns if column not in keys]
    # The rows are already sorted for a sort-merge join. Broadcasting them would join all of a key's rows in one task.
    return (
        sliced.select("*", *aliased_columns(**local_exprs))
        .join(slices.hint("merge"), slice_key)
        .select(*df.columns, *lookup_cols, *aliased_columns(**combined_exprs))
    )
