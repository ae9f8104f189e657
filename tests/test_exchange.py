"""Delivered files, per-file loads, round trips, exports, table maintenance and audits."""

from __future__ import annotations

import csv
import glob
import io
import math
import os

import pandas as pd
import pytest

from screentick.plans import maintenance
from screentick.plans.ingest import warehouse_store
from screentick.plans.staging import Staged


def brute_force_parse(path: str, text: str) -> list[tuple]:
    """Independent parse of one delivered file: header binding, drop long, pad short."""
    text = text[1:] if text.startswith("﻿") else text
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if r]
    header, out = rows[0], []
    for no, r in enumerate(rows[1:], start=1):
        if len(r) > len(header):
            continue
        rec = dict(zip(header, r + [None] * (len(header) - len(r))))
        out.append((path, no, rec.get("Release_Date"), rec.get("Title")))
    return out


def test_add_column_twice_equals_once(spark, odd):
    store = warehouse_store(spark)
    store.replace(Staged(spark, odd).listed_symbols, "listed_symbols")
    from pyspark.sql import types as T
    once = maintenance.add_column_if_missing(store, "listed_symbols", "Sector_Name", T.StringType())
    twice = maintenance.add_column_if_missing(store, "listed_symbols", "Sector_Name", T.StringType())
    assert once.columns == twice.columns and once.count() == twice.count() == 122


def test_create_empty_keeps_existing(spark):
    store = warehouse_store(spark)
    from screentick.schemas import STOCKS
    made, built = store.create_empty(STOCKS, "stocks")
    assert built and made.count() == 0 and made.schema == STOCKS
    _, built_again = store.create_empty(STOCKS, "stocks")
    assert not built_again


def test_remap_keys_whole_value(spark):
    df = spark.createDataFrame([("PRN",), ("PRNX",), (None,), ("A",)], "Stock_ID string")
    out = [r[0] for r in maintenance.rename_keys(df, "Stock_ID", {"PRN": "PRN_1"}).collect()]
    assert out == ["PRN_1", "PRNX", None, "A"]
    assert [r[0] for r in maintenance.rename_keys(df, "Stock_ID", {"ZZZ": "Q"}).collect()] == ["PRN", "PRNX", None, "A"]
