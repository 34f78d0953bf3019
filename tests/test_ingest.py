"""Tests for exactly-once event ingestion. The malformed lines are synthetic test data."""

from __future__ import annotations

import json

import pytest

from ludomart.ingest import jobs, lines
from ludomart.ingest.repeats import deduplicate_events
from ludomart.sources.event_log import LOG_COLUMNS, read_lines
from tests.support import (
    assert_matches_definition,
    collect_sorted_tuples,
    write_data_dir,
)

VALID_EVENT = {
    "event_id": 1,
    "user_id": -(2**63),
    "event_time": "2026-03-08 02:30:00",
    "event_name": "login",
}


def line(**overrides) -> str:
    return json.dumps(VALID_EVENT | overrides)


LINES_BY_STATUS = {
    "ok": [
        line(),
        f" {line()}\t",
        line(extra={"event_id": "x"}),
        line(event_name=" "),
        line(x=1)[:-1] + ',"x":2}',
    ],
    "not_json": [
        None,
        "",
        "text",
        "[]",
        "7",
        line()[:-1],
        line() + "}",
        line() + line(),
        line() + ",0] junk",
    ],
    "bad_id": [
        "{}",
        line(event_id="1"),
        line(event_id=1.0),
        line(user_id=2**63),
        line(user_id=None, event_time=1),
    ],
    "bad_time": [
        line(event_time=timestamp)
        for timestamp in (
            "2026-02-30 10:00:00",
            "2026-03-01T10:00:00",
            "2026-03-01 24:00:00",
            "2026-03-01 10:00:00\n",
            None,
        )
    ],
    "bad_name": [line(event_name=""), line(event_name=None), line(event_name=7)],
}


def test_parse_lines_assigns_first_matching_status(spark, tmp_path):
    expected = {
        raw_line: status
        for status, raw_lines in LINES_BY_STATUS.items()
        for raw_line in raw_lines
    }
    parsed = lines.parse_lines(
        read_lines(spark, write_data_dir(tmp_path, lines=expected))
    )
    assert dict(collect_sorted_tuples(parsed, "line", "status")) == expected


def test_ingest_preserves_payloads_and_quarantines_invalid_lines(
    spark, warehouse, tmp_path
):
    payload = {"amount": 1.234567, "nested": {"list": [1, None, "é\n"]}}
    jobs.ingest_event_lines(
        spark,
        write_data_dir(tmp_path, lines=[line(parameters=payload), "oops"]),
        warehouse.path,
    )
    ((stored_payload,),) = collect_sorted_tuples(
        warehouse.read(lines.LOADED), "parameters"
    )
    assert json.loads(stored_payload) == payload
    assert set(LOG_COLUMNS) <= set(warehouse.read(lines.LOADED).columns)
    quarantined = collect_sorted_tuples(
        warehouse.read(lines.QUARANTINE), "file_name", "line", "reason"
    )
    assert quarantined == [("dump-1.jsonl", "oops", "not_json")]


def test_payloads_and_versions_are_preserved_verbatim(spark, tmp_path):
    payloads = [
        '{"z":1.50,"platform":"ios"}',
        '{ "b" : [{"c":"}\\"]\\u00e9"}, 1e3], "parameters": {} }',
        "[1.0]",
    ]
    decoy_fields = '"extra":{"parameters":{"no":1}},"note":",\\"parameters\\":{","parameters":{"first":1}'
    raw_lines = [
        f'{line()[:-1]},{decoy_fields},"parameters" : {payload},"app_version":0.30,"end":[]}} '
        for payload in payloads
    ]
    parsed = lines.parse_lines(
        read_lines(spark, write_data_dir(tmp_path, lines=raw_lines))
    )
    assert collect_sorted_tuples(parsed, "line_id", "parameters", "app_version") == [
        (*row, "0.30") for row in enumerate(payloads)
    ]


def test_ingest_recovers_from_partial_failure_and_is_idempotent(
    spark, dirty_dir, warehouse, monkeypatch
):
    def raise_connection_error(parsed):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lines, "bad_lines", raise_connection_error)
        jobs.ingest_event_lines(spark, dirty_dir, warehouse.path)
    for _ in range(2):
        result = jobs.ingest_event_lines(spark, dirty_dir, warehouse.path)
        assert_matches_definition(result, "ingest_event_lines", dirty_dir)


def test_append_pending_events_is_idempotent(spark, dirty_dir, warehouse):
    first_run = jobs.append_pending_events(spark, dirty_dir, warehouse.path).toArrow()
    second_run = jobs.append_pending_events(spark, dirty_dir, warehouse.path).toArrow()
    assert set(collect_sorted_tuples(second_run, "appended")) == {(0,)}
    assert collect_sorted_tuples(
        second_run, "event_date", "rows_after"
    ) == collect_sorted_tuples(first_run, "event_date", "rows_after")


def test_event_dedup_removes_all_duplicates(spark, dirty_dir, warehouse):
    jobs.event_dedup(spark, dirty_dir, warehouse.path)
    assert set(
        collect_sorted_tuples(
            deduplicate_events(warehouse.read("cleaned_events")), "copies", "sends"
        )
    ) == {(1, 1)}
