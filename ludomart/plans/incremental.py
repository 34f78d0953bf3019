"""Incrementally apply a backlog to stored marts, producing the same result as a full refresh.

A late event can change its user's install date, attributes or session numbering, but it never
affects another user's contribution. Only users with new events are therefore recomputed:

* in user-level marts, their rows are replaced;
* in aggregate marts, even distinct user counts are additive across users, so their previous
  contribution is subtracted and their current contribution is added;
* stickiness is recomputed for the months and groups whose daily or monthly rows changed.

Stored marts are filtered to the affected rows before any shuffle, and only changed rows are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns
from ludomart.functions.measures import sums
from ludomart.functions.times import month_start
from ludomart.ingest.backlog import get_new_rows
from ludomart.marts.catalog import EVENTS, MARTS, USERS, Mart, lazy_load_profile
from ludomart.marts.users import DIMENSIONS, user_data
from ludomart.operators.joins import filter_events_by_users, filter_by_keys
from ludomart.operators.slices import SkewStats
from ludomart.plans.refresh import Run, partitions_with
from ludomart.plans.runs import DEFAULT_RETRY_POLICY, RetryPolicy, exclusive_run
from ludomart.scope import Scope
from ludomart.sources.payload import parse_log
from ludomart.sources.scratch import materialize
from ludomart.sources.table import DELETED, Table, Warehouse


def apply_backlog(
    backlog: DataFrame,
    warehouse: Warehouse,
    marts: Sequence[Mart] = MARTS,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> None:
    """Append the backlog's new events to a refreshed warehouse and update ``marts``.

    This is idempotent: existing events are skipped and each mart tracks the snapshot version it
    reflects, so replaying a backlog or resuming after an interruption never double-counts.
    """
    with exclusive_run(warehouse) as run_number:
        retry.run(EVENTS, lambda: _extend_snapshot(backlog, warehouse))
        update = IncrementalUpdate(warehouse, run_number, retry)
        events = warehouse.table(EVENTS)
        for version in {update.reflected_version(mart) for mart in marts} - {
            None,
            update.events_version,
        }:
            if events.only_grew_since(version):
                update.changed_since[version] = ChangedUsers.since(
                    version, events, update.scope
                )
        update.catch_up(marts)


def _extend_snapshot(backlog: DataFrame, warehouse: Warehouse) -> None:
    """Append the backlog's new events to the snapshot, which then no longer matches any log version."""
    events = warehouse.table(EVENTS)
    version = events.version()
    events.append(
        parse_log(get_new_rows(backlog, events.read(version.number))),
        onto=version,
        typed_log=None,
    )


@dataclass(frozen=True)
class ChangedUsers:
    """Users whose event history changed, with their mart inputs before and after the change."""

    ids: DataFrame
    before: dict[str, DataFrame]
    after: dict[str, DataFrame]
    load: Callable[[], SkewStats]

    @classmethod
    def since(cls, version: int, events: Table, scope: Scope) -> ChangedUsers:
        """Find the users with events appended to the snapshot after ``version``."""
        new_events = scope.in_window(events.appended_since(version))
        user_ids = materialize(new_events.select("user_id").distinct(), "changed-ids")
        return cls.of(
            user_ids,
            filter_events_by_users(user_ids, events.read(version, partitions_with())),
            new_events,
            scope,
        )

    @classmethod
    def of(
        cls,
        user_ids: DataFrame,
        old_events: DataFrame,
        new_events: DataFrame,
        scope: Scope,
        keep_old: bool = True,
    ) -> ChangedUsers:
        """Build a change set where ``new_events`` extend ``old_events``, or replace them if ``keep_old`` is false."""
        history = materialize(
            _union_with_new_flag(old_events, new_events), "changed-histories"
        )
        before = history.filter("NOT is_new")
        after = history if keep_old else history.filter("is_new")
        users = materialize(
            _union_with_new_flag(user_data(before, scope), user_data(after, scope)),
            "changed-users",
        )
        return cls(
            user_ids,
            before={EVENTS: before, USERS: users.filter("NOT is_new").drop("is_new")},
            after={EVENTS: after, USERS: users.filter("is_new").drop("is_new")},
            load=lazy_load_profile(lambda names: history),
        )


def _union_with_new_flag(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )


class IncrementalUpdate(Run):
    """A run that updates a mart incrementally if its version is in ``changed_since``, and rebuilds it otherwise."""

    def __init__(self, warehouse: Warehouse, number: int, retry: RetryPolicy) -> None:
        super().__init__(warehouse, number, retry)
        self.changed_since: dict[int, ChangedUsers] = {}

    def store(self, mart: Mart) -> None:
        changes = self.changed_since.get(self.reflected_version(mart))
        if changes is None:
            super().store(mart)
        elif EVENTS not in mart.reads:
            self._patch_stickiness(mart)
        elif mart.additive:
            self._patch_sums(mart, changes)
        else:
            self.replace_users(mart, changes)

    def replace_users(self, mart: Mart, changes: ChangedUsers) -> None:
        """Replace the changed users' rows in a user-level mart."""
        new_rows = (
            changes.after[USERS]
            if mart.name == USERS
            else mart.rows(changes.after.get, self.scope, changes.load)
        )
        self.warehouse.table(mart.name).replace_keys(
            changes.ids, new_rows, **self.notes
        )

    def _patch_sums(self, mart: Mart, changes: ChangedUsers) -> None:
        before, after = (
            mart.rows(inputs.get, self.scope, changes.load)
            for inputs in (changes.before, changes.after)
        )
        key_columns = [
            column
            for column in after.columns
            if column not in (*mart.additive, *mart.derived)
        ]
        retractions = before.select(
            *key_columns,
            *aliased_columns(**{column: f"-`{column}`" for column in mart.additive}),
        )
        deltas = (
            after.select(retractions.columns)
            .union(retractions)
            .groupBy(*key_columns)
            .agg(*aliased_columns(**sums(*mart.additive)))
        )
        deltas = materialize(
            deltas.filter(" OR ".join(f"`{column}` != 0" for column in mart.additive)),
            "net-changes",
        )
        table = self.warehouse.table(mart.name)
        affected_rows = filter_by_keys(
            table.read(), deltas.select(*(mart.cohort or key_columns))
        )
        table.merge(
            compute_changed_rows(affected_rows, deltas, key_columns, mart),
            key_columns,
            **self.notes,
        )

    def _patch_stickiness(self, mart: Mart) -> None:
        """Update from the latest daily and monthly merges if they cover all pending changes; otherwise rebuild."""
        table = self.warehouse.table(mart.name)
        inputs = [self.warehouse.table(name) for name in mart.reads]
        daily_changes, monthly_changes = (source.last_merge() for source in inputs)
        base_versions = {
            source.version(source.version().number - 1).notes.get("events_version")
            for source in inputs
        }
        if (
            daily_changes is None
            or monthly_changes is None
            or base_versions != {self.reflected_version(mart)}
        ):
            super().store(mart)
            return

        def with_month_start(df: DataFrame) -> DataFrame:
            return df.select("*", *aliased_columns(month_start=month_start("date")))

        group_columns = ["month_start", *DIMENSIONS]
        key_columns = ["date", *DIMENSIONS]
        affected_groups = (
            with_month_start(daily_changes)
            .select(group_columns)
            .union(monthly_changes.select(group_columns))
        )
        daily, monthly, stored = (
            filter_by_keys(df, affected_groups)
            for df in (
                with_month_start(inputs[0].read()),
                inputs[1].read(),
                with_month_start(table.read()),
            )
        )
        recomputed = mart.build(daily, monthly, self.scope)
        values_expr = f"struct({', '.join(recomputed.drop(*key_columns).columns)})"
        old_df = stored.select(*key_columns, *aliased_columns(old=values_expr))
        new_df = recomputed.select(*key_columns, *aliased_columns(new=values_expr))
        changed_rows = new_df.join(old_df, key_columns, "full").filter(
            "new IS DISTINCT FROM old"
        )
        table.merge(
            changed_rows.select(
                *key_columns, "new.*", *aliased_columns(**{DELETED: "new IS NULL"})
            ),
            key_columns,
            **self.notes,
        )


def compute_changed_rows(
    stored: DataFrame, deltas: DataFrame, key_columns: list[str], mart: Mart
) -> DataFrame:
    """Apply ``deltas`` to ``stored`` and return the changed rows, flagging emptied groups as deleted."""
    stored_aliases = {
        f"stored_{column}": column for column in (*mart.additive, *mart.derived)
    }
    combined = stored.select(
        *key_columns, *mart.additive, *aliased_columns(**stored_aliases)
    ).unionByName(deltas, allowMissingColumns=True)
    has_changed = " OR ".join(
        f"`{column}` != coalesce({alias}, 0)"
        for alias, column in stored_aliases.items()
    )
    return (
        combined.groupBy(*key_columns)
        .agg(*aliased_columns(**sums(*mart.additive, *stored_aliases)))
        .select("*", *aliased_columns(**mart.derived))
        .filter(has_changed)
        .select(
            *stored.columns, *aliased_columns(**{DELETED: f"`{mart.additive[0]}` = 0"})
        )
    )
