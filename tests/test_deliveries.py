"""Price archives: what is read from them, and a refresh against a full rebuild."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from screentick.plans import deliveries
from screentick.plans.ingest import warehouse_store
from screentick.plans.staging import Staged
from screentick.streaming.prices import stored_stocks
from tests.oracle import sorted_rows

DAY = datetime.datetime(2020, 7, 1, tzinfo=datetime.timezone.utc)


def zipped(*members: tuple[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return out.getvalue()


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_archive_members_and_values(spark):
    # Made up for the test: odd headers and values, and a download that broke off.
    good = zipped(
        ("README.txt", "Date,Close\n2020-04-01,9\n"),
        ("stocks/A.csv", "Date,Close\n2020-04-01,1\n"),
        ("stocks/A.csv", "﻿Close,Date,Adj Close\r\n1.5,2020-04-01,N/A\r\n\r\n2,2020-04-02,3,4\r\n1e999, 2020-4-3\r\n7,,8\r\n"),
        ("Stocks/B.csv", "Date,Close\n2020-04-01,9\n"),
    )
    rows = [("good.zip", DAY, good), ("cut.zip", DAY, good[: len(good) // 2]), ("empty.zip", DAY, zipped())]
    archives = spark.createDataFrame(rows, "archive_path string, modified_at timestamp, content binary")
    store = warehouse_store(spark)
    got = deliveries.load_archives(store, archives)
    assert sorted(map(tuple, got.select("file_path", "line_no", "Date", "Close", "Adj_Close", "Open").collect())) == [
        ("stocks/A.csv", 1, "2020-04-01", 1.5, None, None),
        ("stocks/A.csv", 3, " 2020-4-3", None, None, None),
        ("stocks/A.csv", 4, None, 7.0, 8.0, None),
    ]
    report = store.read("price_archive_loads").drop("modified_at")
    assert sorted(map(tuple, report.collect())) == [
        ("cut.zip", False, 0, 0), ("empty.zip", True, 0, 0), ("good.zip", True, 3, 1)
    ]


def test_refresh_in_steps_equals_rebuild(spark, tiny):
    s = Staged(spark, tiny)
    store = warehouse_store(spark)
    lines = deliveries.load_archives(store, s.price_archives)
    every = s.price_lines.unionByName(lines.drop("archive_path"))
    rebuilt = Staged(spark, tiny)
    rebuilt.price_lines = every
    want = sorted_rows(rebuilt.fact_sector_performance.toPandas())

    later = Staged(spark, tiny)
    odd_ones = F.crc32(F.col("archive_path").cast("binary")) % 2 == 1
    later.price_archives = s.price_archives.where(odd_ones)
    deliveries.refresh_store(store, later)
    facts = deliveries.refresh_store(store, s)
    rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in sorted_rows(facts.toPandas())]
    assert rounded == [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in want]
    assert sorted_rows(stored_stocks(store).toPandas()) == sorted_rows(rebuilt.stocks.toPandas())

    path = store.current_path(deliveries.FACTS)
    deliveries.refresh_store(store, s)
    assert store.current_path(deliveries.FACTS) == path
