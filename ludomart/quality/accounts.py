"""Detection of shared or scripted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import DAY, HOUR, MINUTE, WEEK, epoch_seconds
from ludomart.operators.slices import with_overlapping_slices
from ludomart.scope import DEFAULT_SCOPE, Scope

_PEAK_WINDOW_SECONDS = {"peak_minute": MINUTE, "peak_hour": HOUR, "peak_day": DAY}


def find_burst_accounts(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return each user's peak event counts over a sliding minute, hour and day, and distinct country count.

    Shared and scripted accounts are outliers on both. Events are pre-aggregated per second, so a
    task sees at most one row for each second of a week, regardless of the account's event volume.
    """
    scoped_events = scope.apply(events)
    counts_per_second = scoped_events.groupBy(
        "user_id", *aliased_columns(second=epoch_seconds())
    ).agg(*aliased_columns(events="count(*)"))

    # Subtracting two cumulative sums takes linear time; Spark would recompute a sliding frame for every row.
    def cumulative_events(offset: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} FOLLOWING"
        return f"sum(events) OVER (PARTITION BY user_id, slice ORDER BY second {frame})"

    window_counts = {
        name: f"{cumulative_events(seconds - 1)} - {cumulative_events(0)} + events"
        for name, seconds in _PEAK_WINDOW_SECONDS.items()
    }
    peak_counts = (
        with_overlapping_slices(
            counts_per_second,
            "second",
            width=WEEK,
            look_ahead=max(_PEAK_WINDOW_SECONDS.values()),
        )
        .select("*", *aliased_columns(**window_counts))
        .filter("owned")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                events="sum(events)",
                **{name: f"max({name})" for name in _PEAK_WINDOW_SECONDS},
            )
        )
    )
    country_counts = scoped_events.groupBy("user_id").agg(
        *aliased_columns(countries="count(DISTINCT nullif(country, ''))")
    )
    return peak_counts.join(country_counts, "user_id")
