"""Exactly-once writes of streaming micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ludomart.functions import aliased_columns
from ludomart.functions.measures import sums
from ludomart.functions.times import WEEK, period_number
from ludomart.operators.joins import filter_by_keys
from ludomart.session import default_settings
from ludomart.sources.scratch import materialize, working_copies
from ludomart.sources.table import Table, Warehouse

# Use RocksDB because the state has at least one row per user, too much for the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

APPENDS_PER_FOLDER = 64

# Applies a batch to a table and records the batch number in the same commit.
BatchWriter = Callable[[Table, DataFrame, int], None]


@dataclass(frozen=True)
class Sink:
    """A streaming sink that stores live tables and their checkpoints in a warehouse.

    Without a trigger ``interval`` such as ``1 minute``, a query processes the available data and stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        writers: Mapping[str, BatchWriter],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start or resume the query ``name``, applying ``prepare`` to each batch and then each writer in order.

        Spark replays an interrupted batch on restart. Tables that already committed it are skipped.
        """

        def write_batch(batch: DataFrame, number: int) -> None:
            with working_copies(batch.sparkSession):
                self._write(prepare(batch) if prepare else batch, number, writers)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with default_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
            return stream_writer.start(
                checkpointLocation=f"{self.warehouse.path}/_checkpoints/{name}"
            )

    def _write(
        self, batch: DataFrame, number: int, writers: Mapping[str, BatchWriter]
    ) -> None:
        last_committed = {
            name: self.warehouse.table(name).notes().get("batch", -1)
            for name in writers
        }
        if not set(last_committed.values()) <= {number - 1, number}:
            raise RuntimeError(
                f"the checkpoint is at batch {number}, which does not follow the tables' {last_committed}"
            )
        pending_tables = [name for name in writers if last_committed[name] < number]
        if not pending_tables:
            # Force evaluation: the state store only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        if len(writers) > 1:
            batch.persist()
        try:
            for name in pending_tables:
                writers[name](self.warehouse.table(name), batch, number)
        finally:
            batch.unpersist()


def make_append_writer(
    part: Callable[[DataFrame], DataFrame] | None = None,
    layout: Mapping[str, str] | None = None,
) -> BatchWriter:
    """Return a writer that appends each batch, or the subset ``part`` selects, and periodically compacts small files."""

    def write(table: Table, batch: DataFrame, number: int) -> None:
        table.append(part(batch) if part else batch, layout=layout, batch=number)
        if (number + 1) % APPENDS_PER_FOLDER == 0:
            table.combine_newest(APPENDS_PER_FOLDER)

    return write


def weekly_partition_spec(time: str) -> dict[str, str]:
    """Return a weekly partition spec on ``time``, so a batch can read only the weeks it needs."""
    return {"week": period_number(WEEK, time)}


def read_weeks(table: Table, periods: DataFrame) -> DataFrame:
    """Read the weekly partitions overlapping ``periods`` (``start`` to ``stop``); the scope bounds the partition count."""
    weeks = periods.selectExpr(
        f"explode(sequence({period_number(WEEK, 'start')}, {period_number(WEEK, 'stop')}))"
    )
    week_literals = ", ".join(f"'{week}'" for (week,) in weeks.distinct().collect())
    return table.read(partitions=f"week IN ({week_literals or 'NULL'})")


def make_upsert_writer(*key: str) -> BatchWriter:
    """Return a writer that upserts each batch on ``key``."""
    return lambda table, batch, number: table.merge(batch, key, batch=number)


def add_to_totals(
    table: Table, increments: DataFrame, key: Sequence[str], number: int
) -> None:
    """Add a batch's ``increments`` to the stored totals per key; other rows are neither shuffled nor rewritten."""
    partial_totals = materialize(increments, "increments")
    if table.exists():
        partial_totals = partial_totals.unionByName(
            filter_by_keys(table.read(), partial_totals.select(*key))
        )
    sum_exprs = sums(*(column for column in increments.columns if column not in key))
    table.merge(
        partial_totals.groupBy(*key)
        .agg(*aliased_columns(**sum_exprs))
        .select(increments.columns),
        key,
        batch=number,
    )
