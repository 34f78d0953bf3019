"""Expressions shared by all jobs: time arithmetic, JSON extraction and game metrics.

Expressions are Spark SQL strings, so they compose in f-strings and can be passed directly to ``where``
and ``selectExpr``; :func:`aliased_columns` converts them to columns. Each expression reaches the JVM in
a single call, whereas a tree of ``Column`` objects takes a dozen calls per node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: ``agg(*aliased_columns(users="count(*)"))``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
