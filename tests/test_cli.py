"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ludomart.cli import jobs, main
from ludomart.sources.event_log import get_or_create_log_table
from tests.support import make_event, collect_sorted_tuples, write_data_dir, write_log

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(jobs())


def test_run_applies_scope_and_supersedes_previous_table_version(
    tmp_path, warehouse, capsys
):
    data_dir = write_data_dir(
        tmp_path / "data", [make_event(1, version="0.1"), make_event(2, "2025-06-01")]
    )
    run_args = ["run", "user_data", "--data", data_dir, "--warehouse", warehouse.path]
    assert (
        main([*run_args, "--lowest-version", "0.1", "--output", str(tmp_path / "out")])
        == 0
    )
    assert collect_sorted_tuples(pq.read_table(tmp_path / "out"), "user_id") == [(1,)]
    (first_folder,) = warehouse.table("user_data").version().folders

    assert main([*run_args, "--start", "2025-01-01"]) == 0
    assert "2025-06-01 00:00:00" in capsys.readouterr().out
    assert main(["superseded", "--warehouse", warehouse.path]) == 0
    assert capsys.readouterr().out.split() == [
        f"{warehouse.path}/user_data/data/{first_folder}"
    ]


def test_read_exports_streaming_table(tmp_path, warehouse):
    write_log(
        tmp_path / "inbox" / "first.parquet", [make_event(1, 0), make_event(1, 45)]
    )
    assert (
        main(
            [
                "follow",
                "live_sessions",
                "--inbox",
                str(tmp_path / "inbox"),
                "--warehouse",
                warehouse.path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "read",
                "live_sessions",
                "--warehouse",
                warehouse.path,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        pq.read_table(tmp_path / "out"), "session_duration_seconds"
    ) == [(45,)]


def test_compact_prints_superseded_folders_without_deleting_them(
    tmp_path, warehouse, capsys
):
    log_table = get_or_create_log_table(
        warehouse, write_data_dir(tmp_path / "data", [make_event(1), make_event(2)])
    )
    before_df = log_table.read()
    assert main(["compact", "--log", log_table.path]) == 0
    assert capsys.readouterr().out.split() == log_table.superseded_folders() != []
    assert collect_sorted_tuples(log_table.read()) == collect_sorted_tuples(before_df)
