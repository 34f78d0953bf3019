"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory makes the table unavailable to dashboards during the write, and loses
it if the write fails. Instead, each write goes to a new directory, then commits a small manifest listing
the directories that make up the table. Readers see only complete versions, never an interrupted write,
and the manifest's commit metadata (``notes``) tells a restarted job what it has already done.

Data from earlier jobs is never deleted; :meth:`Table.superseded_folders` lists what a retention job may drop.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludomart.functions import aliased_columns
from ludomart.operators.skew import join_spread
from ludomart.sources.files import Folder, Journal
from ludomart.sources.scratch import new_scratch_path

DELETED = "_deleted"

# Pending changes are merged on read with a join, so compact them once they reach this limit.
MAX_PENDING_CHANGES = 8
# Spark auto-broadcasts changes up to this size. Larger ones may need a shuffle, so hot keys are salted.
SMALL_CHANGE_BYTES = 10 << 20


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot: its base data directories and the keyed changes applied on top.

    ``layout`` maps each partition column to its expression, and ``view`` is the table's name
    in the Spark catalog, if it has one.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    layout: dict[str, str] = field(default_factory=dict)
    view: str | None = None


@dataclass
class WriteContext:
    """State shared by a job's tables: the directories the job has created and its pre-commit checks."""

    made: set[str] = field(default_factory=set)
    guards: list[Callable[[], None]] = field(default_factory=list)


class Table:
    """A versioned table at ``path`` with optimistic concurrency: if two writes conflict, the later commit fails."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        authorship: WriteContext | None = None,
        view: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._authorship = authorship or WriteContext()
        self._view = view
        self._versions = Journal(spark, f"{path}/_versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return a version's manifest (the current one by default). The version is 0 before the first write."""
        number = self._versions.last_number() if number is None else number
        return TableVersion(**self._versions.read(number)) if number else TableVersion()

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._versions.last_number() > 0

    def notes(self) -> dict:
        """Return the commit metadata accumulated since the table was last overwritten."""
        return self.version().notes

    def size(self) -> int:
        """Return the total size in bytes of the current version's files."""
        current = self.version()
        return sum(map(self._data().size, [*current.folders, *current.changes]))

    def read(
        self, number: int | None = None, partitions: str | None = None
    ) -> DataFrame:
        """Read a snapshot (the current version by default). Later writes do not affect the result.

        ``partitions`` is a predicate on the partition columns; non-matching partitions are pruned.
        """
        version = self.version(number)
        if not version.number:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        return self._rows(version, partitions)

    def only_grew_since(self, number: int) -> bool:
        """Return whether all writes after version ``number`` were appends."""
        previous = self.version(number)
        current = self.version()
        return (
            not current.changes
            and current.folders[: len(previous.folders)] == previous.folders
        )

    def appended_since(self, number: int, until: int | None = None) -> DataFrame:
        """Read the rows appended after version ``number``, through version ``until`` (the current one by default)."""
        if not self.only_grew_since(number):
            raise ValueError(f"{self.path} has been rewritten since version {number}")
        end_version = self.version(until)
        return self._rows(
            replace(
                end_version,
                folders=end_version.folders[len(self.version(number).folders) :],
            )
        )

    def last_merge(self) -> DataFrame | None:
        """Return the rows merged by the latest write, including tombstones, or ``None`` if it was not a merge."""
        current = self.version()
        return self._scan(current, current.changes[-1:]) if current.changes else None

    def replace(
        self,
        df: DataFrame,
        onto: TableVersion | None = None,
        layout: Mapping[str, str] | None = None,
        **notes,
    ) -> None:
        """Overwrite the table with ``df``. Without a ``layout``, files sorted by name preserve the row order.

        If given, ``onto`` is the version ``df`` was derived from; the write fails if it is no longer current.
        """
        current = onto or self.version()
        new_version = TableVersion(
            current.number,
            df.schema.jsonValue(),
            layout=dict(layout or {}),
            view=current.view,
        )
        self._commit(
            replace(new_version, folders=[self._write(df, new_version)]), notes
        )

    def append(
        self,
        df: DataFrame,
        onto: TableVersion | None = None,
        layout: Mapping[str, str] | None = None,
        **notes,
    ) -> None:
        """Append ``df``. ``layout`` applies only to a new table. Fail if ``onto`` is given and no longer current."""
        current = self._folded(onto or self.version())
        if not current.number:
            current = TableVersion(
                schema=df.schema.jsonValue(), layout=dict(layout or {})
            )
        folder = self._write(df.select(_get_column_names(current)), current)
        self._commit(replace(current, folders=[*current.folders, folder]), notes)

    def merge(self, df: DataFrame, key: Sequence[str], **notes) -> None:
        """Upsert ``df``, replacing all existing rows that have a matching ``key``.

        Only the changes are written; existing files are left untouched. Keys need not be unique.
        A row whose optional ``_deleted`` column is true is a tombstone that only deletes its key.
        """
        current = self.version()
        changes_df = (
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        )
        if not current.number:
            self.append(
                changes_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED),
                onto=current,
                **notes,
            )
            return
        if current.key != list(key):
            current = self._folded(current)
        elif len(current.changes) >= MAX_PENDING_CHANGES:
            current = self._with_fewer_changes(current)
        changes = [*current.changes, self._write(changes_df, current)]
        self._commit(replace(current, changes=changes, key=list(key)), notes)

    def replace_keys(self, keys: DataFrame, df: DataFrame, **notes) -> None:
        """:meth:`merge` on the columns of ``keys``, also deleting any of those keys that have no rows in ``df``."""
        tombstones = keys.selectExpr("*", f"true AS {DELETED}")
        self.merge(
            df.unionByName(tombstones, allowMissingColumns=True), keys.columns, **notes
        )

    def combine_newest(self, count: int) -> None:
        """Compact the last ``count`` appends into one directory of larger files."""
        current = self.version()
        df = self._scan(current, current.folders[-count:]).hint(
            "rebalance", *current.layout
        )
        compacted_folder = self._write(df.select(_get_column_names(current)), current)
        self._commit(
            replace(current, folders=[*current.folders[:-count], compacted_folder]), {}
        )

    def serve(self) -> None:
        """Point the table's catalog view, if any, at the current version. Every commit also does this."""
        self._serve(self.version())

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, left by older versions or uncommitted writes."""
        return [f"{self.path}/data/{name}" for name in self._superseded()]

    def drop_own_superseded(self) -> None:
        """Delete the superseded directories created by this job, invalidating any DataFrames that read them."""
        for name in self._authorship.made.intersection(self._superseded()):
            self._data().remove(name)

    def _superseded(self) -> list[str]:
        current = self.version()
        return [
            name
            for name in self._data().names()
            if name not in {*current.folders, *current.changes}
        ]

    def _data(self) -> Folder:
        return Folder(self.spark, f"{self.path}/data")

    def _write(self, df: DataFrame, version: TableVersion) -> str:
        # Spark can only read partitioned directories together if their own names also look like partitions.
        folder = f"write=w{uuid4().hex}" if version.layout else uuid4().hex
        self._authorship.made.add(folder)
        output_df = (
            df.select("*", *aliased_columns(**version.layout)) if version.layout else df
        )
        output_df.write.parquet(
            f"{self.path}/data/{folder}", partitionBy=list(version.layout) or None
        )
        return folder

    def _folded(self, version: TableVersion) -> TableVersion:
        """Return an equivalent version with all pending changes compacted into the base data."""
        if not version.changes:
            return version
        return replace(
            version, folders=[self._write(self._rows(version), version)], changes=[]
        )

    def _with_fewer_changes(self, version: TableVersion) -> TableVersion:
        """Compact the latest changes, including older layers while each is at most twice the accumulated size."""
        get_size = self._data().size
        layer_sizes = [
            sum(map(get_size, version.folders)),
            *map(get_size, version.changes),
        ]
        compaction_bytes = layer_sizes.pop() + layer_sizes.pop()
        while layer_sizes and layer_sizes[-1] <= 2 * compaction_bytes:
            compaction_bytes += layer_sizes.pop()
        if not layer_sizes:
            return self._folded(version)
        retained_changes = version.changes[: len(layer_sizes) - 1]
        changes_to_compact = version.changes[len(layer_sizes) - 1 :]
        df = self._newest_per_key(
            version, [[folder] for folder in changes_to_compact]
        ).select(*_get_column_names(version), DELETED)
        return replace(version, changes=[*retained_changes, self._write(df, version)])

    def _commit(self, staged_version: TableVersion, notes: dict) -> None:
        for check in self._authorship.guards:
            check()
        view = self._view or staged_version.view
        next_version = replace(
            staged_version,
            number=staged_version.number + 1,
            notes=staged_version.notes | notes,
            view=view,
        )
        self._versions.write(next_version.number, asdict(next_version))
        self._serve(next_version)

    def _scan(
        self, version: TableVersion, folders: list[str], with_flag: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        for name in version.layout:
            schema.add(name, "string")
        reader = self.spark.read.schema(
            schema.add(DELETED, "boolean") if with_flag else schema
        )
        if version.layout:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(schema.names)

    def _rows(self, version: TableVersion, partitions: str | None = None) -> DataFrame:
        if version.changes:
            layers = [version.folders, *([folder] for folder in version.changes)]
            df = self._newest_per_key(version, layers).filter(f"{DELETED} IS NOT TRUE")
        else:
            df = self._scan(version, version.folders)
        return (df.filter(partitions) if partitions else df).select(
            _get_column_names(version)
        )

    def _newest_per_key(
        self, version: TableVersion, layers: list[list[str]]
    ) -> DataFrame:
        layer_dfs = (
            self._scan(version, folders, with_flag=True).selectExpr(
                "*", f"{layer_index} AS _layer"
            )
            for layer_index, folders in enumerate(layers)
        )
        df = reduce(DataFrame.union, layer_dfs).withColumn(
            "_key", F.struct(*version.key)
        )
        latest_layer_df = (
            df.filter("_layer > 0")
            .groupBy("_key")
            .agg(*aliased_columns(_newest="max(_layer)"))
        )
        if (
            sum(
                self._data().size(folder)
                for folders in layers[1:]
                for folder in folders
            )
            <= SMALL_CHANGE_BYTES
        ):
            joined_df = df.join(latest_layer_df, "_key", "left")
        else:
            joined_df = join_spread(
                df,
                latest_layer_df,
                "_key",
                ", ".join(f"`{name}`" for name in _get_column_names(version)),
                "left",
            )
        return joined_df.filter("_layer = coalesce(_newest, 0)")

    def _serve(self, version: TableVersion) -> None:
        """Publish a permanent, plain SQL view over the version's files, readable by any session using the catalog."""
        if not (view := self._view or version.view):
            return
        select_list = ", ".join(f"`{column}`" for column in _get_column_names(version))
        key_columns = ", ".join(f"`{column}`" for column in version.key)
        join_condition = " AND ".join(
            f"old.`{column}` <=> new.`{column}`" for column in version.key
        )
        query = f"SELECT {select_list} FROM parquet.`{self.path}/data/{{{','.join(version.folders)}}}`"
        for folder in version.changes:
            change_source = f"parquet.`{self.path}/data/{folder}`"
            keys_subquery = f"(SELECT DISTINCT {key_columns} FROM {change_source})"
            query = f"""SELECT {select_list} FROM ({query}) AS old LEFT ANTI JOIN {keys_subquery} AS new ON {join_condition}
                UNION ALL SELECT {select_list} FROM {change_source} WHERE {DELETED} IS NOT TRUE"""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {view.rpartition('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _get_column_names(version: TableVersion) -> list[str]:
    return StructType.fromJson(version.schema).names


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table. ``views`` maps table names to optional Spark catalog views."""

    spark: SparkSession
    path: str
    views: Mapping[str, str] = field(default_factory=dict)
    authorship: WriteContext = field(
        default_factory=WriteContext, compare=False, repr=False
    )

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Warehouse:
        """Return the warehouse at ``path``, or a new one in the shared scratch directory if no path is given."""
        return cls(spark, path or new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, f"{self.path}/{name}", self.authorship, self.views.get(name)
        )

    def tables(self) -> list[Table]:
        """List all tables, including those whose first write has started but not committed."""
        return [self.table(name) for name in Folder(self.spark, self.path).names()]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
