"""Stored tables: counts, new columns, partial rewrites and outdated versions."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentick.plans.ingest import warehouse_store
from screentick.sinks.store import REPEATS


@pytest.fixture
def store(spark):
    return warehouse_store(spark)


def data_files(store, name="t"):
    root = store.root.removeprefix("file:")
    return {p.removeprefix(root) for p in glob.glob(f"{root}/{name}/v-*/data/*.parquet")}


def ids(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_are_counted_as_they_are_written(spark, store):
    store.replace(spark.range(7), "t")
    store.replace(spark.range(0), "none")
    store.replace(spark.sql("SELECT * FROM VALUES (1, 3), (2, 0), (3, 1) AS t(x, _repeats)"), "packed")
    assert [store.rows(n) for n in ("t", "none", "packed")] == [7, 0, 4]
    assert ids(store.read("packed")) == [(1,), (1,), (1,), (3,)]
    assert ids(store.sample("packed", 2)) == [(1,), (1,)] and store.sample("packed", 9).count() == 4


def test_new_column_writes_no_data(spark, store):
    store.replace(spark.range(5).repartition(2), "t")
    before = data_files(store)
    assert store.add_column("t", "note", T.StringType())
    assert not store.add_column("t", "note", T.StringType())
    assert data_files(store) == before
    assert ids(store.read("t")) == [(i, None) for i in range(5)] and store.rows("t") == 5
    assert store.rewrite("t", lambda t: t.where("id = 3"), lambda t: t.withColumn("note", F.when(F.col("id") == 3, "x"))) == 1
    assert ids(store.read("t")) == [(0, None), (1, None), (2, None), (3, "x"), (4, None)]


def test_only_files_with_affected_rows_are_rewritten(spark, store):
    store.replace(spark.range(40).repartitionByRange(4, "id"), "t")
    first = data_files(store)
    reader = store.read("t")
    assert len(first) == 4
    assert store.rewrite("t", lambda t: t.where("id = 39"), lambda t: t.where("id <> 39")) == 1
    assert len(data_files(store) - first) == 1 and first <= data_files(store)
    assert store.rows("t") == 39 and ids(store.read("t")) == [(i,) for i in range(39)]
    # A second change may hit files of both versions; one that hits none makes no version.
    assert store.rewrite("t", lambda t: t.where("id IN (0, 38)"), lambda t: t.where("id NOT IN (0, 38)")) == 2
    path = store.current_path("t")
    assert store.rewrite("t", lambda t: t.where("id = 77"), lambda t: t) == 0 and store.current_path("t") == path
    assert ids(store.read("t")) == [(i,) for i in range(1, 38)] and store.rows("t") == 37
    assert reader.count() == 40


def test_clean_up_keeps_what_readers_need(spark, store):
    store.replace(spark.range(3), "t")
    store.replace(spark.range(40).repartitionByRange(4, "id"), "t")
    store.rewrite("t", lambda t: t.where("id = 39"), lambda t: t.where("id <> 39"))
    assert store.clean_up(min_age=3600).count() == 0
    gone = store.clean_up().collect()
    assert [(r.Table_Name, r.Removed) for r in gone] == [("t", True)] and gone[0].Bytes > 0
    assert store.read("t").count() == 39 and store.clean_up().count() == 0
    # Another run doesn't remove what it hasn't written.
    later = type(store)(spark, store.root)
    later.replace(spark.range(2), "t")
    assert {r.Removed for r in later.clean_up().collect()} == {False}
    assert len(store.outdated("t")) == 2 and os.path.isdir(store.outdated("t")[0].removeprefix("file:"))


def test_unfinished_version_is_ignored(spark, store):
    store.replace(spark.range(3), "t")
    spark.range(9).write.parquet(f"{store.new_version_path('t')}/data")
    assert store.rows("t") == 3 and store.read("t").count() == 3
    assert REPEATS not in store.read("t").columns
