"""Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludomart.sources.event_log import LOG_SCHEMA
from ludomart.sources.payload import with_payload_fields

# Process a large backlog in micro-batches of this size to limit the work lost on failure.
BYTES_PER_BATCH = 256 << 30


def read_event_stream(
    spark: SparkSession, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream events from the Parquet files in ``input_dir``, with typed payload fields."""
    reader = spark.readStream.schema(LOG_SCHEMA).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return with_payload_fields(reader.parquet(input_dir))


def read_line_stream(
    spark: SparkSession, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream each ``line`` of the text files in ``input_dir``, along with its ``file_name``."""
    lines = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).text(
        input_dir, lineSep="\n"
    )
    return lines.selectExpr("_metadata.file_name AS file_name", "value AS line")
