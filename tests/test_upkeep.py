"""Tests for account erasure, log compaction and reading marts by name."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from ludomart.ingest.compaction import (
    BY_RECEIVED_DATE,
    compact_log,
    build_month_report,
    read_month,
)
from ludomart.sources.event_log import read_log, get_or_create_log_table
from ludomart.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_event,
    collect_sorted_tuples,
    write_data_dir,
)


def stop(*_):
    raise ConnectionError


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, warehouse, tmp_path, monkeypatch
):
    timestamps = [None, "2026-02-28 23:59:59", *["2026-03-01"] * 600]
    rows = [
        make_event(1, ts, received=f"2026-03-0{1 + i % 3}", note=uuid4().hex * 2)
        for i, ts in enumerate(timestamps)
    ]
    data_dir = write_data_dir(tmp_path / "data", rows + rows[:2])
    log_table = get_or_create_log_table(warehouse, data_dir, BY_RECEIVED_DATE)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_commit", stop)
        compact_log(log_table)
    compact_log(log_table, file_bytes=log_table.size() // 4 + 1)

    assert_same_rows(log_table.read(), read_log(spark, data_dir))
    file_counts = collect_sorted_tuples(
        build_month_report(log_table), "month_start", "files"
    )
    assert file_counts == [(None, 1), (date(2026, 2, 1), 1), (date(2026, 3, 1), 4)]
    assert log_table.superseded_folders() == []
    for file in Path(log_table.path).glob("data/*/event_month=2026-03-01/*.parquet"):
        file.write_text("damaged for the test, to show that it is not opened")
    assert [
        len(read_month(log_table, month).collect())
        for month in (None, date(2026, 2, 14))
    ] == [2, 2]
