"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ludomart.session import default_settings
from ludomart.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_WORKING_FOLDER_KEY = "ludomart.workingFolder"

# Clean up shuffle files once the result is written, as they only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nobody else uses, below the folder named in ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/ludomart/{label}-{uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _local_folder()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="ludomart-")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they can be reused without recomputation.

    Unlike a cache, the written copy survives executor loss. It also gives Spark accurate size
    statistics for deciding whether the data is small enough to broadcast.
    """
    return _written(rows, _new_working_copy_path(rows.sparkSession, label))


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``step``, then delete any intermediates that it materialized."""
    path = _new_working_copy_path(spark, label)
    with working_copies(spark):
        return _written(step(), path)


def _new_working_copy_path(spark: SparkSession, label: str) -> str:
    parent_dir = spark.sparkContext.getLocalProperty(_WORKING_FOLDER_KEY)
    return (
        f"{parent_dir}/{label}-{uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, label)
    )


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on exit. Use this for large intermediates."""
    with _temporary_folder(rows.sparkSession, label) as path:
        yield _written(rows, path)


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized in the block by this thread or threads that inherit from it."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_WORKING_FOLDER_KEY)
    with _temporary_folder(spark, "work") as path:
        sc.setLocalProperty(_WORKING_FOLDER_KEY, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_WORKING_FOLDER_KEY, previous_dir)


@contextmanager
def _temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    parent_dir, _, name = new_scratch_path(spark, label).rpartition("/")
    try:
        yield f"{parent_dir}/{name}"
    finally:
        Folder(spark, parent_dir).remove(name)


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
