"""Detect the keys that appear in a stream for the first time in each micro-batch.

``dropDuplicates`` shuffles raw rows, so a hot key's rows would all go to one task. Instead, the
state stores only per-key row counts, which benefit from map-side aggregation. A key is new if its
count in the batch equals its running total.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns


@dataclass(frozen=True)
class FirstSeenTracker:
    """Sets each flag in the first batch where a key has a row matching that flag's condition."""

    key: tuple[str, ...]
    flags: Mapping[str, str]

    def track(self, stream: DataFrame) -> DataFrame:
        """Union the input rows, marked as ``arrived``, with one row of running counts per key."""
        count_exprs = {
            f"_{flag}": f"count_if({condition})"
            for flag, condition in self.flags.items()
        }
        running_counts = stream.groupBy(*self.key).agg(
            *aliased_columns(arrived="false", **count_exprs)
        )
        return stream.selectExpr("*", "true AS arrived").unionByName(
            running_counts, allowMissingColumns=True
        )

    def summarize(self, batch: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate a batch of the tracked stream to one row per key, with the flags and ``aggregates``."""
        flag_exprs = {
            flag: f"count_if(arrived AND ({condition})) <=> nullif(max(_{flag}), 0)"
            for flag, condition in self.flags.items()
        }
        return batch.groupBy(*self.key).agg(
            *aliased_columns(**flag_exprs, **aggregates)
        )
