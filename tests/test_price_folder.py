"""Price files in a folder: which ones are opened, and the same stocks as from archives."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from screentick.plans import deliveries, price_folders
from screentick.plans.ingest import warehouse_store
from screentick.plans.staging import Staged
from screentick.sources import price_folder
from screentick.streaming.prices import batch_candidates, stocks_from_state
from tests.oracle import sorted_rows


def put(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def test_folder_gives_the_stocks_of_the_archives(spark, odd):
    got = sorted_rows(price_folders.price_folder_load(spark, odd).toPandas())
    s = Staged(spark, odd)
    lines = deliveries.load_archives(warehouse_store(spark), s.price_archives)
    assert got and got == sorted_rows(stocks_from_state(batch_candidates(lines, s.sector_map)).toPandas())


def test_files_of_other_tickers_are_not_opened(spark, tmp_path):
    put(tmp_path, "stocks/AB.B.csv", "Date,Close\n2020-01-02,1\n")
    put(tmp_path, "stocks/NA.csv", "Close,Date\n2,2020-01-02\n")
    others = [put(tmp_path, name, "Date,Close\n2020-01-02,9\n") for name in ("stocks/ZZ.csv", "etfs/NA.csv", "stocks/ab.b.csv", "stocks/deep/NA.csv")]
    files = price_folder.price_files(spark, str(tmp_path), ["AB.B", "NA", "no file"])
    # The list of files is made by now; opening one that has gone since would fail.
    for path in others:
        os.remove(path)
    assert sorted((r.archive_path, r.file_path) for r in files.collect()) == [("", "stocks/AB.B.csv"), ("", "stocks/NA.csv")]


def test_latest_delivery_of_a_day_counts(spark, tmp_path):
    # Made up for the test: two deliveries that correct each other, and a folder that no delivery names.
    put(tmp_path, "a b.zip/stocks/X.csv", "Date,Close,Volume\n2020-01-02,1,10\n2020-01-03,1,10\n2020-01-03,2,20.0\n")
    put(tmp_path, "late/c.zip/stocks/X.csv", "﻿Volume,Date,Close\r\nNaN,2020-01-02,5\r\n1,2020-1-4,5\r\n")
    put(tmp_path, "other/stocks/X.csv", "Date,Close\n2020-01-09,9\n")
    put(tmp_path, "a b.zip/symbols_valid_meta.csv", "Symbol,Close\nX,7\n")
    times = spark.createDataFrame([("a b.zip", "2020-02-01"), ("late/c.zip", "2020-02-02")], "archive_path string, modified_at string")
    sector_map = spark.createDataFrame([(1, "X", "Film"), (2, None, "Film")], "entry_no long, Symbol string, Sector_Name string")
    store = warehouse_store(spark)
    times = times.withColumn("modified_at", F.to_timestamp("modified_at"))
    stocks = price_folders.load_price_folder(store, str(tmp_path), sector_map, times)
    rows = [(str(r.Date), r.Close, r.Volume) for r in stocks.orderBy("Date").collect()]
    assert rows == [("2020-01-02", 5.0, None), ("2020-01-03", 2.0, 20)]
    assert [(r.Symbol, r.Close) for r in store.read("delivered_listing").collect()] == [("X", 7)]
    # Without delivery times, the files' own modification times decide.
    for age, name in enumerate(("late/c.zip", "a b.zip", "other")):
        os.utime(tmp_path / name / "stocks/X.csv", (1_600_000_000 + age, 1_600_000_000 + age))
    stocks = price_folders.load_price_folder(store, str(tmp_path), sector_map)
    assert [(str(r.Date), r.Close) for r in stocks.orderBy("Date").collect()] == [("2020-01-02", 1.0), ("2020-01-03", 2.0), ("2020-01-09", 9.0)]


def test_unpacked_files_are_listed(spark, odd):

    got = {(r.archive_path, r.member): r.size for r in price_folders.scan_zip_archives(spark, odd).collect()}
    want = {}
    for r in Staged(spark, odd).price_archives.collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:  # downloads that broke off
            continue
        want |= {(r.archive_path, m.filename): m.file_size for m in archive.infolist() if not m.is_dir()}
    assert want and got == want
