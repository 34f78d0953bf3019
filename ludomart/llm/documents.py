"""Helpers for document tables that pass the caller's extra columns through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions import aliased_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: str) -> str:
    """Return SQL that splits ``text`` on whitespace; null yields an empty array."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'\S+', 0)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in ``text``."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def document_key(content_hash: str = "xxhash64(text)") -> str:
    """Return SQL for a composite key of id and content hash, to distinguish documents with duplicate or null ids."""
    # Use nullable fields to match stored keys. Otherwise a join casts one side and cannot reuse its partitioning.
    return f"CAST(struct(doc_id, {content_hash}) AS struct<doc_id: bigint, content: bigint>)"


def nest_rows(docs: DataFrame, key: str = document_key()) -> DataFrame:
    """Nest all columns of ``docs`` in a ``row`` struct alongside a ``key``, to avoid name collisions in joins."""
    return docs.select(*aliased_columns(key=key, row="struct(*)"))


def unnest_rows(df: DataFrame, **expressions: str) -> DataFrame:
    """Expand the ``row`` struct into columns; ``expressions`` replace columns of the same name or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | dict(zip(expressions, aliased_columns(**expressions)))).values()
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as columns, evaluating it once regardless of downstream filters."""
    fields = F.inline(F.array(struct_column))
    passthrough_columns = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_columns), fields
    )
