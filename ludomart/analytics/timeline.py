"""Player history: a globally sorted event timeline and an SCD Type 2 history of user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.functions.times import seconds_between
from ludomart.operators.running import (
    select_event_steps,
    grand_total,
    last_before,
    max_before,
    next_value,
    running_count,
    running_sum,
    with_running,
)
from ludomart.operators.slices import SkewStats, measure_skew, with_quantile_slices
from ludomart.scope import DEFAULT_SCOPE, Scope
from ludomart.session import shuffle_partitions

# Spark pads part-file numbers to five digits; beyond that, filename order would not match row order.
_MAX_FILES = 100_000

_TRACKED_ATTRIBUTES = ("platform", "country")


def player_timeline(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return all events globally sorted by user and then newest first, with ``position`` as the global row number.

    ``event_number`` counts from the user's oldest event, and ``pause_seconds`` is the time since
    the previous event. Positions come from a running sum of per-user event counts, which avoids an
    unpartitioned window. Each row's output partition is derived from its position without sampling.
    """
    scoped_events = scope.apply(events).select(
        "user_id", "event_id", "event_time", "event_name"
    )
    user_end_positions = with_running(
        with_quantile_slices(scoped_events.groupBy("user_id").count(), "user_id"),
        {"last_position": running_sum("count"), "all_rows": grand_total("count")},
        keys=[],
        order=["user_id"],
        slice_by="slice",
        load=SkewStats(crowded=False),
    )
    numbered_events = with_running(
        scoped_events,
        {"event_number": running_count(), "previous_time": max_before("event_time")},
        lookup=user_end_positions.select("user_id", "last_position", "all_rows"),
    )
    num_files = min(shuffle_partitions(events.sparkSession), _MAX_FILES)
    gap_seconds = f"coalesce({seconds_between('previous_time', 'event_time')}, 0)"
    return (
        numbered_events.select(
            "*",
            *aliased_columns(
                position="last_position - event_number + 1", pause_seconds=gap_seconds
            ),
        )
        .repartitionById(
            num_files, F.expr(f"CAST((position - 1) * {num_files} DIV all_rows AS INT)")
        )
        .select("position", *scoped_events.columns, "event_number", "pause_seconds")
        .sortWithinPartitions("position")
    )


def attribute_history(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build an SCD Type 2 history of each user's platform, country and client version, with event counts per period.

    Platform and country are forward-filled and default to ``other`` until first reported.
    The latest period has a null ``valid_to``. Duplicate events count once.
    """
    reported_attributes = {
        f"told_{name}": f"nullif({name}, '')" for name in _TRACKED_ATTRIBUTES
    }
    steps = select_event_steps(
        scope.apply(events), "app_version", **reported_attributes
    )
    skew_stats = measure_skew(steps)
    previous_attributes = {
        f"earlier_{name}": last_before(f"told_{name}") for name in _TRACKED_ATTRIBUTES
    }
    event_window_columns = {
        "earlier_version": last_before("app_version"),
        "number": running_count(),
        "total": grand_total("1"),
    }
    attributes_changed = " OR ".join(
        f"told_{name} != coalesce(earlier_{name}, 'other')"
        for name in _TRACKED_ATTRIBUTES
    )
    period_starts = select_event_steps(
        with_running(
            steps,
            previous_attributes | event_window_columns,
            distinct=True,
            load=skew_stats,
        ).filter(
            f"app_version IS DISTINCT FROM earlier_version OR {attributes_changed}"
        ),
        "app_version",
        "number",
        "total",
        **{
            name: f"coalesce(told_{name}, earlier_{name}, 'other')"
            for name in _TRACKED_ATTRIBUTES
        },
    )
    period_window_columns = {
        "period_number": running_count(),
        "following": next_value("struct(event_time, number)"),
    }
    event_count = "coalesce(following.number, total + 1) - number"
    period_columns = aliased_columns(
        valid_from="event_time", valid_to="following.event_time", events=event_count
    )
    periods = with_running(period_starts, period_window_columns, load=skew_stats)
    return periods.select(
        "user_id", "period_number", *_TRACKED_ATTRIBUTES, "app_version", *period_columns
    )
