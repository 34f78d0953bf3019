"""Mart catalog: defines how each mart is built, stored and aggregated."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import is_event_in
from ludomart.marts import activity, battles, progression, retention, sessions, users
from ludomart.marts.users import DIMENSIONS
from ludomart.operators.slices import SkewStats, measure_skew
from ludomart.scope import Scope

EVENTS = "typed_events"
USERS = "user_data"

MAX_CONCURRENT_MARTS = 8


@dataclass(frozen=True)
class Mart:
    """Definition of a dashboard table.

    Attributes:
        name: the output table name.
        build: builds the mart from the tables named in ``reads``, followed by the scope.
        control_total: an expression whose sum is reported by each refresh as a sanity check.
        reads: the upstream tables, which must be stored first.
        events: the required event names; empty if all events are needed.
        sequential: whether the mart processes each user's events in order; if so, ``build`` takes ``load``.
        fields: the required payload fields.
        attributes: the required user attributes.
        order: the output sort columns; a leading minus means descending.
        additive: the columns that are sums of per-user contributions. The first is positive
            in every row. A mart with additive columns can be updated incrementally from changed users only.
        derived: additional columns, defined as expressions over the additive columns.
        cohort: the window partition columns over which derived values are computed.
    """

    name: str
    build: Callable[..., DataFrame]
    control_total: str
    reads: tuple[str, ...] = (EVENTS, USERS)
    events: tuple[str, ...] = ()
    sequential: bool = False
    fields: tuple[str, ...] = ()
    attributes: tuple[str, ...] = DIMENSIONS
    order: tuple[str, ...] = ()
    additive: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    cohort: tuple[str, ...] = ()

    def rows(
        self,
        read_table: Callable[[str], DataFrame],
        scope: Scope,
        get_skew_stats: Callable[[], SkewStats] | None = None,
    ) -> DataFrame:
        """Build the mart from the tables returned by ``read_table``; see :func:`lazy_load_profile` for ``get_skew_stats``."""
        build_kwargs = (
            {"load": get_skew_stats()} if get_skew_stats and self.sequential else {}
        )
        # Hint sort-merge joins: users and marts grow with the log, and a broadcast would go through the driver for every mart.
        tables = (
            read_table(name) if name == EVENTS else read_table(name).hint("merge")
            for name in self.reads
        )
        return self.build(*tables, scope, **build_kwargs)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the mart's output sort columns, if any."""
        sort_cols = [
            F.desc(name[1:]) if name.startswith("-") else name for name in self.order
        ]
        return df.orderBy(*sort_cols) if sort_cols else df


def _sticky_factor(daily: DataFrame, monthly: DataFrame, _: Scope) -> DataFrame:
    return activity.sticky_factor_dashboard(daily, monthly)


_NEWEST_VERSION_FIRST = ("utm_campaign", "platform", "country", "-app_version")

MARTS = (
    Mart(
        USERS,
        users.user_data,
        "IF(app_version != '', 1, 0)",
        reads=(EVENTS,),
        fields=("platform", "country", "utm_campaign", "no_jokers"),
    ),
    Mart(
        "dau_dashboard",
        activity.dau_dashboard,
        "dau",
        fields=("amount",),
        order=("date",),
        additive=(
            "dau",
            "paying_users",
            "payments",
            "total_revenue",
            "total_events",
            "installs",
            "logins",
        ),
    ),
    Mart(
        "mau_dashboard",
        activity.mau_dashboard,
        "mau",
        order=("month_start", *_NEWEST_VERSION_FIRST),
        additive=("mau",),
    ),
    Mart(
        "wau_dashboard",
        activity.wau_dashboard,
        "wau",
        order=("week_start", *_NEWEST_VERSION_FIRST),
        additive=("wau",),
    ),
    Mart(
        "sticky_factor_dashboard",
        _sticky_factor,
        "mau",
        reads=("dau_dashboard", "mau_dashboard"),
        order=("-date",),
    ),
    Mart(
        "retention_dashboard",
        retention.retention_dashboard,
        "cohort_size",
        additive=("retained_users",),
        derived={"cohort_size": retention.COHORT_SIZE},
        cohort=retention.COHORT_KEYS,
    ),
    Mart(
        "hourly_tech_monitor",
        activity.hourly_tech_monitor,
        "active_users",
        fields=("amount",),
        attributes=("platform",),
        order=("time",),
        additive=("active_users", "paying_users", *activity.HOURLY_TOTALS),
    ),
    Mart("session_duration", sessions.session_duration, "session_duration_seconds"),
    Mart(
        "tutorial",
        progression.tutorial,
        "count",
        events=("registered", "tutorial"),
        fields=("step",),
        order=("install_date", *DIMENSIONS, "step", "step_name"),
        additive=("count",),
    ),
    Mart(
        "scene_progression",
        progression.scene_progression,
        "time_to_reach",
        events=("battle_finish", "scene_unlock"),
        sequential=True,
        fields=("result",),
        order=("user_id", "scene_number"),
    ),
    Mart(
        "photo_progression",
        progression.photo_progression,
        "time_to_reach",
        events=("battle_finish", "new_photo"),
        sequential=True,
        fields=("result",),
        order=("user_id", "photo_number"),
    ),
    Mart(
        "battles_progression",
        progression.battles_progression,
        "time_to_reach",
        events=("battle_finish",),
        sequential=True,
        additive=("users", "time_to_reach"),
    ),
    Mart(
        "heroines_by_battle",
        battles.heroines_by_battle,
        "users",
        events=("battle_start",),
        sequential=True,
        fields=("heroines",),
        additive=("users",),
    ),
    Mart(
        "heroines_upgrades",
        battles.heroines_upgrades,
        "upgrades",
        events=("heroine_upgrade",),
        fields=("item_id", "final_level"),
        additive=("upgrades",),
    ),
    Mart(
        "battle_stat",
        battles.battle_stat,
        "battles",
        events=("battle_finish",),
        sequential=True,
        fields=("result", "round_results"),
        additive=("battles",),
    ),
)


def lazy_load_profile(
    read_events: Callable[[Sequence[str]], DataFrame],
) -> Callable[[], SkewStats]:
    """Return a thread-safe getter for the sequential marts' event skew by user and time, computed once on first use."""
    event_names = sorted(
        {name for mart in MARTS if mart.sequential for name in mart.events}
    )
    lock = Lock()
    compute_stats = cache(
        lambda: measure_skew(read_events(event_names).filter(is_event_in(*event_names)))
    )

    def get_skew_stats() -> SkewStats:
        with lock:
            return compute_stats()

    return get_skew_stats


def select_marts(*names: str) -> tuple[Mart, ...]:
    """Return the named marts and their transitive dependencies, in :data:`MARTS` order."""
    required_names = set(names)
    if unknown_names := required_names - {mart.name for mart in MARTS}:
        raise KeyError(f"no such mart: {', '.join(sorted(unknown_names))}")
    for mart in reversed(MARTS):
        if mart.name in required_names:
            required_names.update(mart.reads)
    return tuple(mart for mart in MARTS if mart.name in required_names)


def store_in_dependency_order(
    spark: SparkSession, marts: Sequence[Mart], store: Callable[[Mart], None]
) -> None:
    """Call ``store`` for each mart after its dependencies, running independent marts concurrently.

    If a mart fails, its downstream marts are skipped, and its error is raised once the others have finished.
    """
    futures: dict[str, Future] = {}

    def store_when_ready(mart: Mart, dependencies: list[Future]) -> None:
        for dependency in dependencies:
            dependency.result()
        store(mart)

    with ThreadPoolExecutor(MAX_CONCURRENT_MARTS) as pool:
        for mart in marts:
            dependencies = [futures[name] for name in mart.reads if name in futures]
            futures[mart.name] = pool.submit(
                inheritable_thread_target(spark)(store_when_ready), mart, dependencies
            )
    for future in futures.values():
        future.result()
