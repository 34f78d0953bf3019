"""Helpers for small metadata files on the file system where Spark writes its tables."""

from __future__ import annotations

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether a file or directory called ``name`` exists."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.holds(""):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Only use this on entries created by the current job."""
        self._files.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.holds(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")


class Journal:
    """An append-only log of immutable JSON records, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest record number, or 0 if empty. Uses binary search because journals grow long."""
        upper_bound = 1
        while self._holds(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._holds(n),
            )
            - 1
        )

    def read(self, number: int) -> dict:
        """Read the record with the given number."""
        return json.loads(self._folder.read_text(self._name(number)))

    def write(self, number: int, record: dict) -> None:
        """Write a record. Raise ``FileExistsError`` if another writer has already used ``number``."""
        self._folder.create_text(self._name(number), json.dumps(record))

    def _holds(self, number: int) -> bool:
        return self._folder.holds(self._name(number))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
