"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.definitions import definition
from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34 !!",
    "Two  Words",
    "naïve Ünïcode\xa0ΣΑΣ İ 漢字。 🙂🙂 e\u0301\x00\x1c\x85 end\n",
    "same same same same same same same same same same same same",
    "a" * 30_000,
    "it's  <|endoftext|> 'll\n\n  x ",
]
# Column names that the operators use internally, or that require quoting.
COLLIDING_COLUMNS = [
    "key",
    "row",
    "count",
    "words",
    "hash",
    "bucket",
    "line",
    "cuts",
    "origin",
    "holder",
    "_0",
    "_salt",
    "a.b",
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words; different seeds share no word sequences."""
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add the ``COLLIDING_COLUMNS`` to ``docs``, each with its own name as its value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    """Assert that the columns added by :func:`with_colliding_columns` are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def load_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def run_sql_definition(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL definition in DuckDB against the given tables."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(definition(name)).to_arrow_table()
