"""Ranks and prefix sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns
from ludomart.session import shuffle_partitions
from ludomart.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    *,
    stretch: str,
    order: Sequence[str],
    group: Sequence[str] = (),
    amount: str = "1",
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group``.

    The default amount gives a zero-based rank. ``stretch`` assigns rows to buckets and must be non-decreasing
    in ``order``. Each bucket is summed independently, so only a group's bucket totals go to a single task.
    """
    packed = df.select(
        *aliased_columns(
            row="struct(*)",
            series=_struct_expr(group or ["0"]),
            stretch=stretch,
            place=_struct_expr(order),
            amount=amount,
        )
    )
    totals = packed.groupBy("series", "stretch").agg(
        *aliased_columns(total="sum(amount)")
    )
    offsets = totals.select(
        "series",
        "stretch",
        *aliased_columns(
            carried="sum(total) OVER (PARTITION BY series ORDER BY stretch) - total"
        ),
    )
    local_sum = "sum(amount) OVER (PARTITION BY series, stretch ORDER BY place ROWS UNBOUNDED PRECEDING) - amount"
    input_cols = [
        F.col("row")[column].alias(column) for column in df.drop(output_col).columns
    ]
    return packed.join(offsets, ["series", "stretch"]).select(
        *input_cols, *aliased_columns(**{output_col: f"carried + {local_sum}"})
    )


def hash_range_expr(spark: SparkSession, hash_expr: str) -> str:
    """Return an expression that buckets a 64-bit hash into ordered, equal-width ranges, a few per task."""
    return f"shiftright({hash_expr}, {62 - shuffle_partitions(spark).bit_length()})"


def with_rank(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based rank for any ``order``. Rows are materialized to keep the sampled range boundaries stable."""
    partitioned = df.repartitionByRange(*map(F.expr, order)).withColumn(
        "_range", F.spark_partition_id()
    )
    return with_prefix_sum(
        materialize(partitioned, "ranges"), output_col, stretch="_range", order=order
    ).drop("_range")


def _struct_expr(expressions: Sequence[str]) -> str:
    return f"struct({', '.join(f'{sql} AS _{index}' for index, sql in enumerate(expressions))})"
