"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.operators.running import grand_total, running_sum, with_running
from ludomart.operators.slices import SkewStats

_VALUES_PER_SLICE = 1 << 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the ``size``, ``mean`` and named percentiles of an integer column for each group.

    Percentile p is the value at ascending rank ``ceil(p * size / 100)``, without interpolation.
    Spark's ``percentile`` keeps a group's values in one task's memory. This function instead
    builds a histogram and computes cumulative counts in slices of the value range.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        *aliased_columns(occurrences="count(*)")
    )
    ranked = with_running(
        histogram,
        {"last_rank": running_sum("occurrences"), "size": grand_total("occurrences")},
        keys=keys,
        order=[value_col],
        slice_by=f"floor({value_col} / {_VALUES_PER_SLICE})",
        load=SkewStats(crowded=False),
    )
    percentile_exprs = {
        name: f"min(IF(last_rank * 100 >= {percent} * size, {value_col}, NULL))"
        for name, percent in percentiles.items()
    }
    mean_expr = f"sum(CAST({value_col} AS DOUBLE) * occurrences) / size"
    return ranked.groupBy(*keys, "size").agg(
        *aliased_columns(mean=mean_expr, **percentile_exprs)
    )
