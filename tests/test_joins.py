"""Tests for the data that broadcast joins send to executors."""

from __future__ import annotations

from unittest.mock import Mock

from ludomart.operators import joins


def test_filter_by_keys_deduplicates_keys_before_broadcast(spark, monkeypatch):
    broadcast_spy = Mock(wraps=joins.broadcast_if_few)
    monkeypatch.setattr(joins, "broadcast_if_few", broadcast_spy)
    df = spark.range(5).selectExpr("nullif(id, 0) AS day")
    keys = spark.range(900).selectExpr("nullif(id % 3, 0) AS day")
    assert {row.day for row in joins.filter_by_keys(df, keys).collect()} == {None, 1, 2}
    assert broadcast_spy.call_args.args[0].count() == 3
