"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.session import shuffle_partitions

# Keys with fewer rows than this are not worth salting.
MIN_ROWS_PER_TASK = 100


def join_spread(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` with ``table`` on ``key``, salting hot keys to distribute them across tasks.

    A key is hot if it has over half a task's share of ``df``. Its rows are salted by the
    expressions in ``salt_by``, and its rows in ``table`` are replicated for each salt. There are
    fewer than two hot keys per task, so their hashes can be inlined in the query plan.

    Pass ``counts`` (one row per ``key``, with its row ``count`` in ``df``) to save a pass over ``df``.
    """
    return make_salted_join(
        key, salt_by, df.groupBy(key).count() if counts is None else counts, how
    )(df, table)


def make_salted_join(
    key: str, salt_by: str, counts: DataFrame, how: str = "inner"
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a reusable :func:`join_spread` with the hot keys precomputed, for rows that are joined many times."""
    total_rows, max_count = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    threshold = max(
        total_rows // (2 * shuffle_partitions(counts.sparkSession)) + 1,
        MIN_ROWS_PER_TASK,
    )
    if max_count <= threshold:
        return lambda df, table: df.join(table, key, how)
    hot_keys = (
        counts.filter(f"count > {threshold}")
        .selectExpr(f"ceil(log2(count / {threshold}))", f"xxhash64({key})")
        .collect()
    )
    when_clauses = (
        f"WHEN xxhash64({key}) IN ({', '.join(f'{key_hash}L' for _, key_hash in keys)}) THEN {1 << exponent}"
        for exponent, keys in groupby(sorted(hot_keys), itemgetter(0))
    )
    num_salts_expr = f"CASE {' '.join(when_clauses)} ELSE 1 END"

    def join(df: DataFrame, table: DataFrame) -> DataFrame:
        salted = df.select(
            "*",
            *aliased_columns(_salt=f"int(pmod(xxhash64({salt_by}), {num_salts_expr}))"),
        )
        replicated = table.select(
            "*", *aliased_columns(_salt=f"explode(sequence(0, {num_salts_expr} - 1))")
        )
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")

    return join
