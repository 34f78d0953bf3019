"""Tests for scope bounds and time arithmetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from ludomart import DEFAULT_SCOPE, Scope
from ludomart.functions import times
from tests.support import make_event, collect_sorted_tuples


def test_window_bounds_are_inclusive(events_of):
    timestamps = [
        "2026-01-31 23:59:59",
        "2026-02-01 00:00:00",
        "2027-01-01 00:00:00",
        "2027-01-01 00:00:01",
        None,
    ]
    events = events_of(
        [
            *(make_event(user_id, ts) for user_id, ts in enumerate(timestamps)),
            make_event(None),
        ]
    )
    assert collect_sorted_tuples(DEFAULT_SCOPE.apply(events), "user_id") == [(1,), (2,)]


def test_versions_compare_lexicographically(events_of):
    versions = [
        "0.30.3",
        "0.4.0",
        "0.100.0",
        "0.30.10",
        "",
        "dashboards_test",
        "it's\\",
        None,
    ]
    events = events_of([make_event(1, version=version) for version in versions])
    assert collect_sorted_tuples(DEFAULT_SCOPE.apply(events), "app_version") == [
        ("0.30.3",),
        ("0.4.0",),
        ("it's\\",),
    ]
    custom_scope = Scope(lowest_version="0.4", excluded_version="it's\\")
    assert collect_sorted_tuples(custom_scope.apply(events), "app_version") == [
        ("0.4.0",),
        ("dashboards_test",),
    ]


def test_scope_round_trips_through_dict():
    scope = Scope(datetime(2026, 5, 1, 6), datetime(2026, 6, 1), "1.0", "qa")
    assert Scope.from_dict(scope.to_dict()) == scope


@pytest.mark.parametrize(
    "start", [datetime(2028, 1, 1), datetime(2026, 1, 1, tzinfo=UTC)]
)
def test_invalid_window_is_rejected(start):
    with pytest.raises(ValueError):
        Scope(start=start)


def test_time_functions_ignore_session_timezone_dst(events_of):
    dst_gap_events = events_of(
        [make_event(1, "2026-03-08 02:30:15", received="2026-03-08 03:30:15")]
    )
    result = dst_gap_events.selectExpr(
        times.hour_start(),
        times.week_start(),
        times.month_start(),
        times.seconds_between("event_time", "received_at"),
    )
    assert collect_sorted_tuples(result) == [
        (datetime(2026, 3, 8, 2), date(2026, 3, 2), date(2026, 3, 1), 3600)
    ]
