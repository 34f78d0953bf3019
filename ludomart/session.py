"""Spark session configuration for the CLI, and per-job defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance and verbosity, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``master`` is left to spark-submit unless given."""
    builder = SparkSession.builder.appName("ludomart").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, used as a proxy for job size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
