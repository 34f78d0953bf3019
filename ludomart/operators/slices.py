"""Strategies for splitting an ordered column into slices that can be processed in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.times import DAY, HOUR, MINUTE, period_number
from ludomart.session import shuffle_partitions
from ludomart.sources.scratch import materialize

MAX_QUANTILE_SLICES = 10_000

# Up to this many rows, sorting in a single task is faster than repartitioning.
HARMLESS_ROWS = 250_000
ROWS_PER_RANK_SLICE = 1 << 17


def choose_slice_seconds(df: DataFrame) -> int:
    """Choose a slice width between a minute and an hour, aiming for several slices per task over a year of data."""
    return min(
        max(365 * DAY // (8 * shuffle_partitions(df.sparkSession)), MINUTE), HOUR
    )


def time_slice_expr(df: DataFrame) -> str:
    """Return the SQL expression for an event's time slice."""
    return period_number(choose_slice_seconds(df))


class SkewStats(NamedTuple):
    """Summary of data skew across keys and slices.

    Attributes:
        crowded: whether one slice of one key exceeds two tasks' share of rows, e.g. from a burst or mass duplicates.
        busy: SQL predicate matching hot keys, which exceed half a task's share of rows and so need slicing.
    """

    crowded: bool
    busy: str = "true"


def measure_skew(
    df: DataFrame, keys: Sequence[str] = ("user_id",), slice_by: str | None = None
) -> SkewStats:
    """Measure skew by counting rows per key and per slice in one pass over a few narrow columns.

    Only the largest groups are collected, as there are fewer than two large keys and two large slices per task.
    A second pass is needed only if both a key and a slice exceed the size limit.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    key_slices = df.select(
        *aliased_columns(key=key_hash, slice=slice_by or time_slice_expr(df))
    )
    sizes = key_slices.groupingSets([[], ["key"], ["slice"]], "key", "slice").agg(
        *aliased_columns(size="count(*)", of_all="grouping(key) = grouping(slice)")
    )
    largest = sizes.orderBy("of_all", "size", ascending=False).take(4 * num_tasks + 1)
    total_rows = largest.pop(0).size if largest else 0
    hot_keys = ", ".join(
        f"{group.key}L"
        for group in largest
        if group.key is not None and 2 * num_tasks * group.size > total_rows
    )
    limit = max(HARMLESS_ROWS, 2 * total_rows // num_tasks)
    needs_second_pass = {
        group.key is None for group in largest if group.size > limit
    } == {True, False}
    has_oversized_slice = (
        needs_second_pass
        and not key_slices.groupBy("key", "slice")
        .count()
        .filter(f"count > {limit}")
        .isEmpty()
    )
    return SkewStats(
        has_oversized_slice, f"{key_hash} IN ({hot_keys})" if hot_keys else "false"
    )


def with_rank_slices(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add the column ``name``, splitting rows sorted by ``order`` into bounded-size slices regardless of skew.

    This requires a global sort, which is materialized because the range boundaries are non-deterministic.
    The source partition id breaks ties, so even identical rows are distributed across tasks.
    """
    with_origin = df.select("*", *aliased_columns(_origin="spark_partition_id()"))
    num_partitions = shuffle_partitions(df.sparkSession)
    ordered = with_origin.repartitionByRange(
        num_partitions, *order, "_origin"
    ).sortWithinPartitions(*order)
    slice_cols = aliased_columns(
        **{name: f"monotonically_increasing_id() DIV {ROWS_PER_RANK_SLICE}"}
    )
    return materialize(ordered.select(*df.columns, *slice_cols), "ranked-rows")


def with_overlapping_slices(
    df: DataFrame, second: str, *, width: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign rows to slices of ``width`` seconds, replicating rows near a boundary into neighbouring slices.

    A window partitioned by key and ``slice`` can then access each row's neighbours from
    ``look_back`` seconds before to ``look_ahead`` seconds after it, with a single shuffle and no
    join. Each row is ``owned`` by exactly one slice; filter on that column after applying the window.
    """
    first_slice = f"floor(({second} - {look_ahead}) / {width})"
    last_slice = f"floor(({second} + {look_back}) / {width})"
    replicated = df.selectExpr(
        "*", f"explode(sequence({first_slice}, {last_slice})) AS slice"
    )
    return replicated.selectExpr("*", f"slice = floor({second} / {width}) AS owned")


def deduplicate_in_window(events: DataFrame, window: str) -> DataFrame:
    """Deduplicate on ``event_id``, reusing the shuffle and sort of a ``window`` in which duplicates are adjacent."""
    flagged = events.selectExpr(
        "*", f"event_id <=> lag(event_id) OVER ({window}) AS _is_copy"
    )
    return flagged.filter("NOT _is_copy").drop("_is_copy")


def with_quantile_slices(df: DataFrame, column: str) -> DataFrame:
    """Add ``slice``, bucketing a non-null numeric column into ranges with roughly equal row counts.

    Intended for ids, whose distribution is unknown. Computing the quantiles, a few per shuffle
    partition, takes one pass over the column. They only affect load balancing, never the results.
    """
    num_slices = min(4 * shuffle_partitions(df.sparkSession), MAX_QUANTILE_SLICES)
    quantiles = df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    splits = [-inf, *sorted(set(quantiles) or {0.0}), inf]
    sliced = Bucketizer(splits=splits, inputCol=column, outputCol="slice").transform(df)
    return sliced.selectExpr(*df.columns, "CAST(slice AS INT) AS slice")
