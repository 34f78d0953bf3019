"""Tests for atomic table writes and shared scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from ludomart.operators.joins import exclude_users
from ludomart.sources import table as tables
from ludomart.sources.files import Journal
from ludomart.sources.scratch import materialize, materialize_step, new_scratch_path
from tests.support import collect_sorted_tuples


@pytest.fixture
def table(warehouse):
    return warehouse.table("scores")


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT INT(key) AS key, value FROM VALUES {values} AS t(key, value)"
    ).coalesce(1)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_are_snapshot_isolated_and_failed_writes_are_not_visible(table, rows):
    table.replace(rows("(1, 'a')"), run=1)
    snapshot_df = table.read()
    table.replace(rows("(2, 'b')"))
    with pytest.raises(PySparkException):
        table.replace(
            snapshot_df.selectExpr("key", "STRING(raise_error('lost')) AS value"), run=3
        )
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
        table.notes(),
    ) == ([(1, "a")], [(2, "b")], {})
    assert len(table.superseded_folders()) == 2


def test_changes_replace_all_rows_per_key_without_rewriting_base_files(table, rows):
    table.replace(rows("(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e')"))
    base_folders = table.version().folders
    table.merge(rows("(1, 'f'), (NULL, 'g'), (4, 'h')"), ["key"])
    table.replace_keys(
        rows("(2, ''), (4, '')").select("key"), rows("(4, 'i'), (4, 'j')")
    )
    assert collect_sorted_tuples(table.read()) == [
        (None, "g"),
        (1, "f"),
        (3, "d"),
        (4, "i"),
        (4, "j"),
    ]
    assert table.version().folders == base_folders


def test_large_merge_salts_hot_keys(spark, table, rows, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_CHANGE_BYTES", 0)
    base_df = spark.range(3000).selectExpr(
        "INT(nullif(id % 3, 0)) AS key", "STRING(id) AS value"
    )
    table.replace(base_df)
    table.merge(updates_df := rows("(NULL, 'a'), (1, 'b'), (7, 'c')"), ["key"])
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        base_df.filter("key = 2").union(updates_df)
    )
    assert "_salt" in table.read()._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_users_are_excluded_with_and_without_broadcast(spark, max_broadcast):
    log = spark.range(3000).selectExpr("id", "nullif(id % 3, 0) AS user_id")
    remaining_df = exclude_users(spark.range(2, 5).toDF("user_id"), log, max_broadcast)
    assert collect_sorted_tuples(remaining_df) == collect_sorted_tuples(
        log.filter("user_id IS DISTINCT FROM 2")
    )


def test_pending_changes_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_CHANGES", 2)
    pending_counts = []
    for i in range(4):
        table.merge(rows(f"(0, 'v{i}'), ({i + 1}, 'new')"), ["key"])
        pending_counts.append(len(table.version().changes))
    assert pending_counts == [0, 1, 2, 1]
    assert collect_sorted_tuples(table.read()) == [
        (0, "v3"),
        (1, "new"),
        (2, "new"),
        (3, "new"),
        (4, "new"),
    ]


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_CHANGES", 2)
    table.replace(
        spark.range(5000).selectExpr("INT(id) AS key", "md5(STRING(id)) AS value")
    )
    base_folders = table.version().folders
    table.replace_keys(rows("(0, ''), (1, '')").select("key"), rows("(1, 'a')"))
    for values in ("(1, 'b')", "(2, 'c')", "(2, 'd')"):
        table.merge(rows(values), ["key"])
    assert (table.version().folders, len(table.version().changes)) == (base_folders, 2)
    assert (
        collect_sorted_tuples(table.read().filter("key < 3")),
        table.read().count(),
    ) == ([(1, "b"), (2, "d")], 4999)


def test_rows_appended_after_merge_remain_visible(table, rows):
    table.replace(rows("(1, 'old')"))
    table.merge(rows("(1, 'a')"), ["key"])
    table.append(rows("(1, 'b')"))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (1, "b")]


def test_appends_can_be_read_incrementally_and_compacted(table, rows):
    for i in range(3):
        table.append(rows(f"({i}, 'a')"))
    assert collect_sorted_tuples(table.appended_since(1), "key") == [(1,), (2,)]
    table.combine_newest(2)
    assert (
        len(table.version().folders),
        collect_sorted_tuples(table.read(), "key"),
    ) == (2, [(0,), (1,), (2,)])
    with pytest.raises(ValueError):
        table.appended_since(2)


def test_second_concurrent_writer_fails_with_conflict(table, rows):
    base_version = table.version()
    table.append(rows("(1, 'a')"), onto=base_version)
    with pytest.raises(FileExistsError):
        table.append(rows("(1, 'a')"), onto=base_version)
    assert table.read().count() == 1


def test_journal_finds_latest_record(spark, tmp_path):
    journal = Journal(spark, Path(tmp_path, "journal").as_uri())
    for i in range(10):
        assert journal.last_number() == i
        journal.write(i + 1, {"text": "é"})
    assert journal.read(10) == {"text": "é"}


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "work").startswith(
        "hdfs:///shared/ludomart/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}), "work")


def test_materialize_step_keeps_input_and_result_but_deletes_intermediates_even_on_failure(
    spark,
):
    input_df = materialize(spark.range(3), "given")
    intermediate_files = []

    def run_step(expression):
        intermediate_df = materialize(input_df, "copy")
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.selectExpr(f"{expression} AS id")

    doubled_df = materialize_step(spark, lambda: run_step("2 * id"), "doubled")
    with pytest.raises(PySparkException):
        materialize_step(spark, lambda: run_step("no_such_column"), "failed")
    assert intermediate_files and not any(path.exists() for path in intermediate_files)
    assert sorted(input_df.collect()) == [(0,), (1,), (2,)] and sorted(
        doubled_df.collect()
    ) == [(0,), (2,), (4,)]


def test_view_deduplicates_changed_keys_before_broadcast(spark, tmp_path, capsys):
    table = tables.Table(spark, str(tmp_path / "visits"), view="changed_keys.visits")
    table.replace(spark.range(4).selectExpr("nullif(id, 0) AS user_id", "-1L AS visit"))
    table.merge(
        spark.range(1000).selectExpr("nullif(id % 2, 0) AS user_id", "id AS visit"),
        ["user_id"],
    )
    view_df = spark.table("changed_keys.visits")
    view_df.explain()
    assert (
        "HashAggregate(keys=[user_id"
        in capsys.readouterr().out.partition("BroadcastExchange")[2]
    )
    assert tuple(view_df.selectExpr("count(*)", "count_if(visit < 0)").first()) == (
        1002,
        2,
    )
