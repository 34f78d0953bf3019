"""An optimizer barrier that stops Catalyst from duplicating expensive work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_optimizer_barrier(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Pass the rows through a no-op generator that blocks predicate pushdown and column pruning.

    Otherwise a filter on a payload field is pushed down to the scan with the parsing inlined, and
    pruning turns one reusable shuffle into two different ones. Select the required columns first.
    Columns in ``partition_cols`` bypass the barrier to preserve the partitioning.
    """
    struct_fields = ", ".join(
        f"`{column}`" for column in df.columns if column not in partition_cols
    )
    return df.selectExpr(*partition_cols, f"inline(array(struct({struct_fields})))")
