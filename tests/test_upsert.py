"""Upserts survive a stop at any point and read only what they touch."""

from __future__ import annotations

import os

import pytest

from thermolex.operators import upsert as module


def merge(spark, table, rows):
    df = spark.createDataFrame(rows, "k string, v int, p int")
    module.upsert(spark, table, df, ["k"], ["v"], [], "p")


def stored(spark, table):
    return sorted((r.k, r.v) for r in spark.read.parquet(table).collect())


def test_an_interrupted_merge_is_finished_by_the_next_one(spark, tmp_out, monkeypatch):
    merge(spark, tmp_out, [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)])

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(module, "_apply", stopped)
        with pytest.raises(KeyboardInterrupt):
            merge(spark, tmp_out, [("a", 2, 1)])
    # What a stop while swapping folders leaves behind: the partition's rows are gone.
    spark.createDataFrame([("c", 1, 2)], "k string, v int, p int").write.mode("overwrite").partitionBy("p").parquet(tmp_out)
    merge(spark, tmp_out, [("d", 1, 2)])
    assert stored(spark, tmp_out) == [("a", 2), ("b", 1), ("c", 1), ("d", 1)]


def test_an_empty_first_load_leaves_a_table_that_later_loads_fill(spark, tmp_out):
    merge(spark, tmp_out, [])
    merge(spark, tmp_out, [("a", 1, 1)])
    assert stored(spark, tmp_out) == [("a", 1)]


def test_many_loads_leave_no_merges_behind(spark, tmp_out):
    for i in range(5):
        merge(spark, tmp_out, [("a", i, 1), (f"k{i}", i, i % 2)])
    assert stored(spark, tmp_out) == [("a", 4), *[(f"k{i}", i) for i in range(5)]]
    assert os.listdir(f"{tmp_out}_merges") == []
