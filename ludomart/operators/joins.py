"""Semi and anti joins that broadcast one side when it is small enough and shuffle otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.operators.skew import join_spread
from ludomart.operators.slices import time_slice_expr

# With a few numeric columns per row, this caps a broadcast at a few hundred megabytes.
MAX_BROADCAST_ROWS = 3_000_000


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """Count the numeric ``keys`` and add a broadcast hint if they fit the row limit; otherwise a join shuffles."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a null-safe semi join to ``df`` on all columns of ``keys``, with very rare false positives.

    The join uses deduplicated key hashes, so the broadcast size does not depend on the length of the keys.
    """
    hashes = broadcast_if_few(
        keys.select(F.xxhash64(*keys.columns).alias("_key")).distinct()
    )
    return df.join(hashes, F.xxhash64(*keys.columns) == F.col("_key"), "left_semi")


def exclude_users(
    user_ids: DataFrame, df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop the rows of the users in ``user_ids``. If there are too many ids to broadcast, hot users are salted."""
    if user_ids.count() <= max_broadcast_rows:
        return df.join(F.broadcast(user_ids), "user_id", "left_anti").select(df.columns)
    excluded_ids = user_ids.select("user_id", *aliased_columns(_listed="true"))
    salt_by = ", ".join(f"`{column}`" for column in df.columns)
    return (
        join_spread(df, excluded_ids, "user_id", salt_by, "left")
        .filter("_listed IS NULL")
        .select(df.columns)
    )


def filter_events_by_users(
    user_ids: DataFrame, events: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the ``events`` of the users in ``user_ids``. Event times must not be null.

    A small set of ids is broadcast to avoid shuffling the events. Otherwise the join key is the
    user and time slice, which distributes a hot user's events across tasks.
    """
    if user_ids.count() <= max_broadcast_rows:
        return events.join(F.broadcast(user_ids), "user_id", "left_semi")
    join_keys = ["user_id", "_slice"]
    sliced = events.select("*", *aliased_columns(_slice=time_slice_expr(events)))
    matched_slices = (
        sliced.select(join_keys).distinct().join(user_ids, "user_id", "left_semi")
    )
    return sliced.join(matched_slices, join_keys, "left_semi").select(events.columns)
