"""Streaming job that tracks whether each started payment was completed or abandoned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.analytics.monetization import PAYMENT_TIMEOUT
from ludomart.functions import aliased_columns
from ludomart.functions.measures import IS_PAYMENT, is_event_in
from ludomart.functions.times import (
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    add_seconds,
    seconds_between,
)
from ludomart.operators.joins import broadcast_if_few
from ludomart.operators.slices import with_overlapping_slices
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.sources.table import Table
from ludomart.streaming.sink import (
    Sink,
    make_append_writer,
    weekly_partition_spec,
    read_weeks,
)

PAYMENTS_TABLE = "live_payment_events"
OUTCOMES_TABLE = "live_payment_outcomes"

_SLICE_SECONDS = 2 * HOUR


def follow_payment_outcomes(
    events: DataFrame, sink: Sink, scope: Scope = DEFAULT_SCOPE
) -> StreamingQuery:
    """Maintain one row per started payment, matched to the user's first completion in the next 30 minutes.

    A payment is ``abandoned`` until a matching completion arrives, however late. A stream-stream
    join could not retract that result, and would pair every start with every completion of a
    high-volume account. Instead, the two-hour slices affected by each batch are recomputed with
    a single sort, reading stored payments from only the relevant weekly partitions.
    """

    def recompute_outcomes(table: Table, batch_df: DataFrame, batch_id: int) -> None:
        affected_slices = (
            _slice_payments(batch_df).select("user_id", "slice").distinct()
        )
        slice_start = from_epoch_seconds(f"slice * {_SLICE_SECONDS}")
        time_ranges = affected_slices.select(
            *aliased_columns(
                start=slice_start,
                stop=add_seconds(slice_start, _SLICE_SECONDS + PAYMENT_TIMEOUT),
            )
        )
        stored_payments = read_weeks(sink.warehouse.table(PAYMENTS_TABLE), time_ranges)
        affected_payments = _slice_payments(stored_payments).join(
            broadcast_if_few(affected_slices), affected_slices.columns, "left_semi"
        )
        table.merge(
            _compute_payment_outcomes(affected_payments), ["event_id"], batch=batch_id
        )

    payments = scope.apply(events).filter(
        is_event_in("payment_started", "payment_completed")
    )
    stream_df = payments.select(
        "event_id",
        "user_id",
        "event_time",
        "amount",
        *aliased_columns(completes=IS_PAYMENT),
    )
    return sink.start(
        OUTCOMES_TABLE,
        stream_df,
        {
            PAYMENTS_TABLE: make_append_writer(
                layout=weekly_partition_spec("event_time")
            ),
            OUTCOMES_TABLE: recompute_outcomes,
        },
    )


def _slice_payments(payments: DataFrame) -> DataFrame:
    return with_overlapping_slices(
        payments, epoch_seconds(), width=_SLICE_SECONDS, look_ahead=PAYMENT_TIMEOUT
    )


def _compute_payment_outcomes(sliced_payments: DataFrame) -> DataFrame:
    """Match payment starts to completions, pre-aggregating per second so event bursts cannot inflate the window."""
    next_completion_expr = "min(IF(completes, event_time, NULL)) OVER (PARTITION BY user_id, slice ORDER BY event_time DESC)"
    completions_by_second = (
        sliced_payments.groupBy("user_id", "slice", "owned", "event_time")
        .agg(*aliased_columns(completes="bool_or(completes)"))
        .select("*", *aliased_columns(completed_at=next_completion_expr))
        .filter(
            f"owned AND {seconds_between('event_time', 'completed_at')} <= {PAYMENT_TIMEOUT}"
        )
        .select("user_id", "event_time", "completed_at")
    )
    return (
        sliced_payments.filter("owned AND NOT completes")
        .distinct()
        .join(completions_by_second, ["user_id", "event_time"], "left")
        .selectExpr(
            "event_id", "user_id", "event_time AS started_at", "amount", "completed_at"
        )
        .select("*", *aliased_columns(abandoned="completed_at IS NULL"))
    )
