"""Helpers for building small event logs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ludomart.definitions import definition, expand_includes

INPUT_TABLES = ("game_events", "pending_events", "event_lines", "erasure_requests")
NOON = datetime(2026, 3, 2, 12)
MAX_CONCURRENT_JOBS = 6

_LOG_SCHEMA = pa.schema(
    [
        ("event_id", pa.int64()),
        ("user_id", pa.int64()),
        ("event_time", pa.timestamp("us")),
        ("event_name", pa.string()),
        ("app_version", pa.string()),
        ("parameters", pa.string()),
        ("received_at", pa.timestamp("us")),
    ]
)
_LINES_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
)
_REQUESTS_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "user_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
    }
)
_event_ids = count(1)


def sample_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_event(
    user,
    at=0,
    name="login",
    version="0.31.0",
    *,
    event_id=None,
    received=None,
    raw=...,
    **payload,
) -> dict:
    """Build a log row. ``at`` is a datetime, ISO string or seconds after :data:`NOON`; ids auto-increment by default."""
    event_time = to_datetime(at)
    return {
        "event_id": next(_event_ids) if event_id is None else event_id,
        "user_id": user,
        "event_time": event_time,
        "event_name": name,
        "app_version": version,
        "parameters": json.dumps(payload) if raw is ... else raw,
        "received_at": to_datetime(received) or event_time or NOON,
    }


def to_datetime(at) -> datetime | None:
    """Convert an ISO string or seconds after :data:`NOON` to a datetime; return a datetime or None unchanged."""
    if isinstance(at, int):
        return NOON + timedelta(seconds=at)
    return datetime.fromisoformat(at) if isinstance(at, str) else at


def write_log(path: Path, rows: Iterable[dict]) -> None:
    """Write log rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), _LOG_SCHEMA), path)


def write_data_dir(
    data_dir: Path,
    log: Iterable[dict] = (),
    backlog: Iterable[dict] = (),
    lines=(),
    erased_user_ids=(),
) -> str:
    """Write the input tables and return their directory."""
    write_log(data_dir / "game_events.parquet", log)
    write_log(data_dir / "pending_events.parquet", backlog)
    line_rows = [
        {"line_id": n, "file_name": f"dump-{n % 3}.jsonl", "line": line}
        for n, line in enumerate(lines)
    ]
    pq.write_table(
        pa.Table.from_pylist(line_rows, _LINES_SCHEMA), data_dir / "event_lines.parquet"
    )
    requests = [
        {"request_id": n, "user_id": user_id, "requested_at": NOON}
        for n, user_id in enumerate(erased_user_ids)
    ]
    pq.write_table(
        pa.Table.from_pylist(requests, _REQUESTS_SCHEMA),
        data_dir / "erasure_requests.parquet",
    )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``, expanding any included definitions."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(expand_includes(sql)).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [table.column(name).to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def run_concurrently(check: Callable, cases: Iterable) -> list:
    """Run ``check`` on each case in a thread pool, since query planning dominates small Spark jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(check, cases))


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order; floats may differ by ``tolerance``."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that ``result`` has the schema and rows of the SQL definition ``name``."""
    assert_matches_sql(result, definition(name), data_dir)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the schema and rows that DuckDB returns for ``sql``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_duckdb(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]
