"""Operators on small made-up rows, including paths the test tables are too small to reach."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from screentick.operators.keys import assign_ids_by_key, assign_row_ids, dense_keys
from screentick.operators.tags import split_tags, tag_flags
from screentick.plans import models
from screentick.plans.releases import next_day_map


def test_distributed_row_ids_are_gap_free_and_stable(spark):
    rnd = random.Random(5)
    rows = [(f"f{rnd.randint(0, 30):02d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "file_path string, line_no long")
    expected = {k: n for n, k in enumerate(sorted(rows), start=1)}
    for parts in (1, 7, 23):
        got = assign_row_ids(df.repartition(parts), ["file_path", "line_no"], "id", num_partitions=5)
        ids = {(r.file_path, r.line_no): r.id for r in got.collect()}
        assert ids == expected


def test_only_keys_are_written_for_numbering(spark):
    df = spark.range(200).selectExpr("id % 7 AS file", "id AS line", "repeat('long text ', 50) AS overview")
    expected = {k: n for n, k in enumerate(sorted((i % 7, i) for i in range(200)), start=1)}
    for parts in (1, 9):
        numbered = assign_ids_by_key(df.repartition(parts), ["file", "line"], "number")
        assert {(r.file, r.line): r.number for r in numbered.collect()} == expected
        plan = numbered._jdf.queryExecution().optimizedPlan().toString()
        written = [line for line in plan.splitlines() if "LogicalRDD" in line]
        assert written and not any("overview" in line for line in written)


def test_dense_keys_null_last_and_shared(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("a ",)], "name string")
    got = sorted((r.name or "~", r.k) for r in dense_keys(df, "name", "k").collect())
    assert got == [("a", 1), ("a", 1), ("a ", 2), ("b", 3), ("~", 4)]


def test_volatility_example(spark):
    # Made-up sector means for this test, from the worked example: 15, 17, 16, 13.
    days = [dt.date(2020, 1, d) for d in (2, 3, 6, 7)]
    daily = spark.createDataFrame([(d, 1, m, 1) for d, m in zip(days, (15.0, 17.0, 16.0, 13.0))],
                                  "Date date, Sector_ID long, Average_Close_Price double, Volume long")
    got = [r.Volatility for r in models.with_previous_and_volatility(daily).orderBy("Date").collect()]
    assert got[:2] == [None, None]
    assert got[2] == pytest.approx(2.121320, abs=1e-6) and got[3] == pytest.approx(2.516611, abs=1e-6)


def test_genre_split_and_flags(spark):
    df = spark.createDataFrame([("Action, Drama",), ("Action,Drama",), (None,), ("Comedy, ",)], "Genre string")
    tags = [r.t for r in df.select(split_tags("Genre").alias("t")).collect()]
    assert tags == [["Action", "Drama"], ["Action,Drama"], [], ["Comedy"]]
    flagged = tag_flags(df.select(split_tags("Genre").alias("Genres")), "Genres", ["Action", "Drama"])
    assert [tuple(r) for r in flagged.collect()] == [(1, 1), (0, 0), (0, 0), (0, 0)]
    with pytest.raises(ValueError):
        tag_flags(df.select(split_tags("Genre").alias("Genres")), "Genres", ["War", "war"])


def test_next_trading_day_matches_brute_force(spark):
    rnd = random.Random(9)
    start = dt.date(2019, 12, 1)
    trading = sorted({start + dt.timedelta(days=rnd.randint(0, 60)) for _ in range(30)})
    events = sorted({start + dt.timedelta(days=rnd.randint(-5, 70)) for _ in range(40)})
    got = {r.d: r.Trading_Date for r in next_day_map(
        spark.createDataFrame([(d,) for d in events], "Date date"),
        spark.createDataFrame([(d,) for d in trading], "Date date"),
    ).collect()}
    for e in events:
        later = [t for t in trading if t >= e]
        assert got[e] == (later[0] if later else None)
