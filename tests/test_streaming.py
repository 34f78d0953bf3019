"""Tests that streaming tables are correct despite out-of-order rows, duplicates and mid-batch crashes."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ludomart.functions.times import WEEK
from ludomart.marts.jobs import user_data
from ludomart.sources.table import Table
from ludomart.streaming import activity, lines, payments, players, sessions, sink
from ludomart.streaming.inbox import read_event_stream, read_line_stream
from ludomart.streaming.sink import Sink
from tests.dirty_data import LINES, LOG
from tests.support import (
    NOON,
    to_datetime,
    assert_matches_definition,
    make_event,
    query_duckdb,
    collect_sorted_tuples,
    write_log,
)

SHUFFLED_FILES = [LOG[0::3], LOG[1::3], LOG[2::3]]


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a function that crashes a query after the first commit of its second micro-batch, then restarts it."""

    def run(start_query):
        original_commit = Table._commit

        def commit_and_crash(table, version, metadata):
            original_commit(table, version, metadata)
            if metadata.get("batch") == 1:
                raise ConnectionError("died after a write")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died after a write"
        ):
            patch.setattr(Table, "_commit", commit_and_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def follow(spark, warehouse, tmp_path, run_with_a_crash):
    """Return a function that streams the given files, one per micro-batch, with a crash and restart."""

    def run(start_query, files):
        for i, rows in enumerate(files):
            write_log(tmp_path / "inbox" / f"{i}.parquet", rows)
        events = read_event_stream(spark, str(tmp_path / "inbox"), bytes_per_batch=1)
        run_with_a_crash(lambda: start_query(events, Sink(warehouse)))

    return run


def test_streaming_users_match_batch_user_table(follow, warehouse, dirty_dir):
    follow(players.follow_user_data, SHUFFLED_FILES)
    assert_matches_definition(
        warehouse.read(players.LIVE_USERS_TABLE), "user_data", dirty_dir
    )


def test_streaming_hourly_monitor_matches_batch_mart(
    spark, follow, warehouse, dirty_dir
):
    user_data(spark, dirty_dir, out_dir=warehouse.path)
    follow(activity.follow_hourly_monitor, SHUFFLED_FILES)
    assert_matches_definition(
        warehouse.read(activity.HOURLY_TABLE), "hourly_tech_monitor", dirty_dir
    )


def test_streaming_sessions_match_batch_sessions(follow, warehouse, dirty_dir):
    follow(sessions.follow_sessions, SHUFFLED_FILES)
    assert_matches_definition(
        warehouse.read(sessions.SESSIONS_TABLE), "two_gap_sessions", dirty_dir
    )


def test_daily_activity_deduplicates_events_and_quarantines_late_arrivals(
    follow, warehouse
):
    payment = make_event(1, 0, "payment_completed", received=86400, amount=2.5)
    late_event = make_event(2, 0, "payment_completed", received=86401, amount=100)
    early_event = make_event(3, 0, received=-3601)
    files = [
        [payment, payment, late_event],
        [payment, late_event, early_event, make_event(4, received=-3600)],
        [make_event(1, 5), make_event(None)],
    ]
    follow(activity.follow_daily_active, files)
    assert collect_sorted_tuples(warehouse.read(activity.DAILY_TABLE)) == [
        (NOON.date(), 2, 3, Decimal("2.5"), 2)
    ]
    assert collect_sorted_tuples(warehouse.read(activity.EXCLUDED_EVENTS_TABLE)) == [
        tuple(late_event.values()),
        tuple(early_event.values()),
    ]


def test_late_completion_clears_abandoned_status(follow, warehouse):
    def make_start(user_id, ts):
        return make_event(user_id, ts, "payment_started", amount="1.99")

    def make_completion(user_id, ts):
        return make_event(user_id, ts, "payment_completed")

    duplicate_start = make_start(1, 7000)
    files = [
        [
            duplicate_start,
            make_start(1, 7100),
            make_start(2, 0),
            make_completion(3, 0),
            make_completion(4, 900),
        ],
        [
            duplicate_start,
            make_completion(2, 1801),
            make_completion(2, -1),
            make_start(3, 0),
            make_start(4, 0),
        ],
        [make_completion(1, 8800), make_completion(4, 10), make_start(5, 0)],
    ]
    follow(payments.follow_payment_outcomes, files)
    assert collect_sorted_tuples(
        warehouse.read(payments.OUTCOMES_TABLE), "user_id", "completed_at", "abandoned"
    ) == [
        (1, to_datetime(8800), False),
        (1, to_datetime(8800), False),
        (2, None, True),
        (3, NOON, False),
        (4, to_datetime(10), False),
        (5, None, True),
    ]


def test_player_progress_uses_event_time_not_arrival_order(follow, warehouse):
    win = make_event(1, 5, "battle_finish", result="win")
    files = [
        [
            make_event(1, 90, "new_photo", "0.33.0"),
            win,
            make_event(1, 6, "heroine_upgrade", final_level=7),
        ],
        [
            win,
            make_event(1, 7, "battle_finish"),
            make_event(1, 8, "heroine_upgrade", final_level=3),
            make_event(2, 0),
        ],
        [
            make_event(1, 9, "payment_completed", "0.35.0", amount=0.99),
            make_event(1, 9, "scene_unlock"),
        ],
    ]
    follow(players.follow_player_progress, files)
    assert collect_sorted_tuples(warehouse.read(players.PROGRESS_TABLE)) == [
        (1, 3, 2, 1, 1, 0, 7, Decimal("0.99"), to_datetime(90), "0.33.0"),
        (2, 0, 0, 0, 0, 0, None, 0, NOON, "0.31.0"),
    ]


@pytest.fixture
def written_for_one_more_row(spark, warehouse, tmp_path):
    """Stream history, corrupt its oldest week partition so reading it fails, then stream one row and return the last merge."""

    def run(start_query, history, new_row, source_table, result_table):
        def process_file(name, rows):
            write_log(tmp_path / "inbox" / f"{name}.parquet", rows)
            start_query(
                read_event_stream(spark, str(tmp_path / "inbox")), Sink(warehouse)
            ).awaitTermination()

        process_file("history", history)
        for file in min(
            Path(warehouse.table(source_table).path).glob("data/*/week=*")
        ).glob("*.parquet"):
            file.write_text("damaged for the test")
        process_file("more", [new_row])
        return warehouse.table(result_table).last_merge()

    return run


def test_micro_batch_recomputes_only_payments_near_its_time_range(
    written_for_one_more_row,
):
    history = [make_event(1, week * WEEK, "payment_started") for week in (0, 4, 8)]
    completion = make_event(1, 8 * WEEK + 5, "payment_completed")
    tables = payments.PAYMENTS_TABLE, payments.OUTCOMES_TABLE
    upserted_df = written_for_one_more_row(
        payments.follow_payment_outcomes, history, completion, *tables
    )
    assert collect_sorted_tuples(upserted_df, "started_at", "abandoned") == [
        (to_datetime(8 * WEEK), False)
    ]


def test_micro_batch_recomputes_only_from_preceding_session(written_for_one_more_row):
    history = [
        make_event(1, week * WEEK + offset) for week in (0, 4, 8) for offset in (0, 60)
    ]
    tables = sessions.SPANS_TABLE, sessions.SESSIONS_TABLE
    upserted_df = written_for_one_more_row(
        sessions.follow_sessions, history, make_event(1, 8 * WEEK + 1800), *tables
    )
    assert collect_sorted_tuples(
        upserted_df.dropna(subset="session_start"),
        "session_number",
        "session_duration_seconds",
    ) == [(3, 1800)]


def test_running_query_processes_files_as_they_arrive(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = sessions.follow_sessions(
        read_event_stream(spark, str(inbox)), Sink(warehouse, interval="1 second")
    )
    try:
        for name, timestamps, expected in [
            ("a", [0, 60, 3000, 3060], [(1, 60), (2, 60)]),
            ("b", [1500], [(1, 3060)]),
        ]:
            write_log(inbox / f"_{name}", [make_event(1, ts) for ts in timestamps])
            (inbox / f"_{name}").rename(inbox / f"{name}.parquet")
            query.processAllAvailable()
            assert (
                collect_sorted_tuples(
                    warehouse.read(sessions.SESSIONS_TABLE),
                    "session_number",
                    "session_duration_seconds",
                )
                == expected
            )
    finally:
        query.stop()


def test_table_cannot_resume_from_different_checkpoint(spark, warehouse, tmp_path):
    warehouse.table(players.PROGRESS_TABLE).replace(spark.range(1), batch=5)
    write_log(tmp_path / "inbox" / "first.parquet", [make_event(1)])
    events = read_event_stream(spark, str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException, match="does not follow"):
        players.follow_player_progress(events, Sink(warehouse)).awaitTermination()


def test_lines_are_ingested_exactly_once(
    spark, warehouse, dirty_dir, tmp_path, run_with_a_crash, monkeypatch
):
    monkeypatch.setattr(sink, "APPENDS_PER_FOLDER", 3)
    (tmp_path / "inbox").mkdir()
    for i in range(3):
        (tmp_path / "inbox" / f"{i}.jsonl").write_text(
            "".join(f"{line or ''}\n" for line in LINES[i::3])
        )
    line_stream = read_line_stream(spark, str(tmp_path / "inbox"), bytes_per_batch=1)
    run_with_a_crash(lambda: lines.start_line_ingestion(line_stream, Sink(warehouse)))
    counts_sql = "SELECT status, event_time::DATE, event_name, count(*) FROM {{ingest_event_lines}} GROUP BY ALL"
    assert collect_sorted_tuples(
        lines.count_ingested_lines(warehouse)
    ) == collect_sorted_tuples(query_duckdb(dirty_dir, counts_sql))
    assert len(warehouse.table(lines.LOADED_EVENTS_TABLE).version().folders) == 1
