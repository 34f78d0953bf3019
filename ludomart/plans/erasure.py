"""Erase accounts from the stored log and the marts without a full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ludomart.marts.catalog import EVENTS, MARTS, Mart
from ludomart.operators.joins import filter_events_by_users, exclude_users
from ludomart.plans.incremental import ChangedUsers, IncrementalUpdate
from ludomart.plans.refresh import partitions_with
from ludomart.plans.runs import DEFAULT_RETRY_POLICY, RetryPolicy, exclusive_run
from ludomart.sources.scratch import materialize
from ludomart.sources.table import Table, Warehouse

logger = logging.getLogger(__name__)


def erase_accounts(
    requests: DataFrame,
    log: Table,
    warehouse: Warehouse,
    marts: Sequence[Mart] = MARTS,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> list[str]:
    """Remove every ``user_id`` in ``requests`` from the log, its warehouse snapshot, and ``marts``.

    Null, unknown and duplicate ids are safe to pass. User-level tables are rewritten without those
    users; in the other tables, only their contributions are removed. If an erasure is interrupted,
    rerun it to rebuild the marts it had not yet processed.

    Scratch data and superseded versions written by this job are deleted. Superseded folders from
    earlier jobs are returned instead, and the erasure is complete only once they have been dropped.
    """
    snapshot = warehouse.table(EVENTS)
    with exclusive_run(warehouse) as run_number:
        erased_ids = materialize(
            requests.select("user_id").dropna().distinct(), "erased-ids"
        )
        previous_version = snapshot.version().number
        erased_events = filter_events_by_users(
            erased_ids, snapshot.read(previous_version, partitions_with())
        )
        for table in (log, snapshot):
            retry.run(table.path, lambda: _rewrite_without_users(erased_ids, table))
        run = _ErasureUpdate(warehouse, run_number, retry, erased_ids)
        run.changed_since[previous_version] = ChangedUsers.of(
            erased_ids, erased_events, erased_events.limit(0), run.scope, keep_old=False
        )
        run.catch_up(marts)
        tables = [log, snapshot, *(warehouse.table(mart.name) for mart in marts)]
        for table in tables:
            table.drop_own_superseded()
    remaining_folders = [
        folder for table in tables for folder in table.superseded_folders()
    ]
    if remaining_folders:
        logger.warning(
            "%d folders of earlier jobs may still hold the erased accounts; drop them",
            len(remaining_folders),
        )
    return remaining_folders


def _rewrite_without_users(erased_ids: DataFrame, table: Table) -> None:
    version = table.version()
    table.replace(
        exclude_users(erased_ids, table.read(version.number)),
        version,
        version.layout,
        **version.notes,
    )


class _ErasureUpdate(IncrementalUpdate):
    """An incremental update that rewrites user-level marts, since a patch would only soft-delete the rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        retry: RetryPolicy,
        erased_ids: DataFrame,
    ) -> None:
        super().__init__(warehouse, number, retry)
        self._erased = erased_ids

    def replace_users(self, mart: Mart, changed: ChangedUsers) -> None:
        table = self.warehouse.table(mart.name)
        table.replace(
            mart.in_order(exclude_users(self._erased, table.read())), **self.notes
        )
