"""Metrics for events that reach the collector late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    period_number,
    seconds_between,
)
from ludomart.operators.running import max_before, with_running
from ludomart.operators.slices import with_quantile_slices

CLOCK_TOLERANCE = 5 * MINUTE
MIN_CONSISTENT_RECEIPTS = 3

_DELAY_BUCKETS = {
    "no_time": "delay IS NULL",
    "early": "delay < 0",
    "within_minute": f"delay >= 0 AND delay <= {MINUTE}",
    "within_hour": f"delay > {MINUTE} AND delay <= {HOUR}",
    "within_day": f"delay > {HOUR} AND delay <= {DAY}",
    "later": f"delay > {DAY}",
}


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Return event counts by delay bucket, the maximum delay and the out-of-order count per received date.

    An event is out of order if one with a later event time was already received from the same user.
    Together, these metrics indicate the lookback window a refresh needs.
    """
    # Events with a null user_id get their own partition key, so a single pass handles all rows.
    arrivals = log.select(
        "event_id",
        "event_time",
        "received_at",
        *aliased_columns(has_user="user_id IS NOT NULL", sender="coalesce(user_id, 0)"),
    )
    with_running_max = with_running(
        with_quantile_slices(arrivals, "event_id"),
        {"latest_so_far": max_before("event_time")},
        keys=["has_user", "sender"],
        order=["event_id"],
        slice_by="slice",
    )
    return (
        with_running_max.select(
            "*", *aliased_columns(delay=seconds_between("event_time", "received_at"))
        )
        .groupBy(*aliased_columns(received_date=date_of("received_at")))
        .agg(
            *aliased_columns(
                events="count(*)",
                **{
                    bucket: f"count_if({condition})"
                    for bucket, condition in _DELAY_BUCKETS.items()
                },
                out_of_order="count_if(has_user AND latest_so_far > event_time)",
                max_delay_seconds="max(delay)",
            )
        )
    )


def estimate_clock_offsets(
    log: DataFrame, tolerance_seconds: int = CLOCK_TOLERANCE
) -> DataFrame:
    """Return users whose clock offset exceeds the tolerance (five minutes by default); positive means a fast clock.

    The marts use device time, so these users' events may be assigned to the wrong hours and dates.
    A late upload can only increase an event's delay, so the offset is estimated from the user's lowest-delay
    event. It is reported only if events received in three distinct minutes agree on it to within a minute.
    """
    valid_events = log.filter("user_id IS NOT NULL AND event_time IS NOT NULL")
    max_offset = f"max({seconds_between('received_at', 'event_time')})"
    offsets_per_minute = valid_events.groupBy(
        "user_id", *aliased_columns(minute=period_number(MINUTE, "received_at"))
    ).agg(*aliased_columns(lead=max_offset))
    # With the rank as the only window function, Spark keeps just each partition's top rows before the shuffle.
    ranked = offsets_per_minute.select(
        "*",
        *aliased_columns(
            rank="row_number() OVER (PARTITION BY user_id ORDER BY lead DESC)"
        ),
    )
    is_consistent = (
        f"count(*) = {MIN_CONSISTENT_RECEIPTS} AND max(lead) - min(lead) <= {MINUTE}"
    )
    top_offsets_by_user = ranked.filter(f"rank <= {MIN_CONSISTENT_RECEIPTS}").groupBy(
        "user_id"
    )
    offsets = top_offsets_by_user.agg(
        *aliased_columns(offset_seconds=f"IF({is_consistent}, max(lead), NULL)")
    )
    event_counts = valid_events.groupBy("user_id").agg(
        *aliased_columns(events="count(*)")
    )
    return event_counts.join(
        offsets.filter(f"abs(offset_seconds) > {tolerance_seconds}"), "user_id"
    )
