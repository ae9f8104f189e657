"""Streams end equal to the batch jobs, across batch boundaries and a restart."""

from __future__ import annotations

import os
import tempfile

from screentick.plans import warehouse
from screentick.plans.ingest import price_files_ingest, warehouse_store
from screentick.plans.staging import Staged
from screentick.streaming import prices
from tests.oracle import  rows_of


def _same(a, b):
    assert sorted(rows_of(a.toPandas())) == sorted(rows_of(b.toPandas()))


def _arrival_files(spark, data_dir, parts=4):
    """Split the price lines into arrival files in fetched_at order (made up for the test)."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    lines = Staged(spark, data_dir).price_lines.orderBy("fetched_at", "file_path", "line_no").toPandas()
    lines["fetched_at"] = lines["fetched_at"].dt.tz_localize("UTC")
    size = -(-len(lines) // parts)
    for i in range(parts):
        lines.iloc[i * size:(i + 1) * size].to_parquet(
            os.path.join(folder, f"part-{i:03d}.parquet"), index=False, coerce_timestamps="us"
        )
    return folder


def test_upsert_stream_with_restart_equals_batch_load(spark, odd):
    s = Staged(spark, odd)
    folder = _arrival_files(spark, odd)
    store, ckpt = warehouse_store(spark), tempfile.mkdtemp(prefix="ckpt-")
    # first run sees only the first two files, then the job stops
    moved = sorted(f for f in os.listdir(folder))[2:]
    hold = tempfile.mkdtemp(prefix="hold-")
    for f in moved:
        os.rename(os.path.join(folder, f), os.path.join(hold, f))
    lines = prices.read_line_stream(spark, folder, files_per_batch=1)
    prices.start_upsert(lines, s.sector_map, store, ckpt, s.dim_company_sector).awaitTermination()
    for f in moved:
        os.rename(os.path.join(hold, f), os.path.join(folder, f))
    lines = prices.read_line_stream(spark, folder, files_per_batch=1)
    prices.start_upsert(lines, s.sector_map, store, ckpt, s.dim_company_sector).awaitTermination()
    _same(prices.stored_stocks(store), price_files_ingest(spark, odd))
    daily = warehouse.fact_sector_performance(spark, odd).select("Date", "Sector_ID", "Average_Close_Price", "Volume")
    got = prices.stored_sector_daily(store)
    assert got.count() == daily.count()
    assert_close = {(r.Date, r.Sector_ID): (r.Average_Close_Price, r.Volume) for r in daily.collect()}
    for r in got.collect():
        avg, vol = assert_close[(r.Date, r.Sector_ID)]
        assert vol == r.Volume and (avg is None and r.Average_Close_Price is None or abs(avg - r.Average_Close_Price) < 1e-9)
