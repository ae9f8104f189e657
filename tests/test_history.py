"""Versions of daily prices against the stocks load over everything fetched so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screentick.plans import history, ingest
from screentick.plans.staging import Staged


def rows(df):
    return sorted(map(str, df.select("Stock_ID", "Date", *history.VALUES).collect()))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_past_states_equal_the_load_at_that_time(spark, request, folder):
    s = Staged(spark, request.getfixturevalue(folder))
    versions = history.price_versions(s.price_lines, s.sector_map).cache()
    assert versions.groupBy("Stock_ID", "Date", "Valid_From").count().where("count > 1").isEmpty()
    times = s.price_lines.select(F.percentile_approx("fetched_at", [0.0, 0.3, 0.7, 1.0])).first()[0]
    for when in times:
        known = s.price_lines.where(F.col("fetched_at") <= F.lit(when))
        assert rows(history.stocks_as_of(versions, when)) == rows(ingest.load_stocks(known, s.sector_map))


def test_a_return_to_earlier_values_is_a_new_version(spark):
    # Made-up closes of one day, fetched five times; the second fetch holds it twice.
    fetched = [(1, 1, 5.0), (2, 1, 9.0), (2, 2, 5.0), (3, 1, float("nan")), (4, 1, None), (5, 1, 5.0)]
    lines = spark.createDataFrame(
        [("stocks/A.csv", n, line, "2020-01-02", close) for n, line, close in fetched],
        "file_path string, hour int, line_no bigint, Date string, Close double",
    ).select(
        "file_path", F.make_timestamp(*map(F.lit, (2020, 2, 1)), "hour", F.lit(0), F.lit(0)).alias("fetched_at"), "line_no", "Date",
        "Close", *[F.lit(1.0).alias(c) for c in ("Open", "High", "Low", "Adj_Close", "Volume")],
    )
    listed = spark.createDataFrame([("A",)], "Symbol string")
    found = history.price_versions(lines, listed).orderBy("Valid_From").collect()
    assert [(r.Valid_From.hour, r.Valid_To and r.Valid_To.hour, r.Close) for r in found] == [(1, 3, 5.0), (3, 5, None), (5, None, 5.0)]
