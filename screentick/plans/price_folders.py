"""A folder of per-ticker price files as the stocks table.

Only the files of allow-listed tickers are opened; listing files that lie
beside the prices go to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.plans.exchange import scan_csv_files
from screentick.plans.ingest import allowed_symbols, warehouse_store
from screentick.plans.staging import Staged
from screentick.session import scratch_path
from screentick.sinks.archive_folder import unpack_archives
from screentick.sinks.store import TableStore
from screentick.sources import csv_folder, price_archives, price_folder
from screentick.streaming.prices import batch_candidates, stocks_from_state

LISTING_FILE = "symbols_valid_meta.csv"


def load_price_folder(
    store: TableStore, folder: str, sector_map: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Store the price files of ``folder`` as ``stocks`` and its listing files as ``delivered_listing``.

    The latest delivery of a ticker's day counts. ``deliveries`` gives the
    ``modified_at`` of each sub-folder (``archive_path``), and sub-folders that it lacks
    are left out; without it, each file's own modification time counts.
    """
    spark = store.spark
    # The mapping is kept by hand, so its tickers fit a filter.
    tickers = [r.Symbol for r in allowed_symbols(sector_map).collect()]
    records = price_folder.scan_price_files(price_folder.price_files(spark, folder, tickers))
    lines = price_archives.price_lines(records)
    if deliveries is not None:
        times = deliveries.select("archive_path", F.col("modified_at").alias("fetched_at"))
        lines = lines.drop("fetched_at").join(times, "archive_path")
    scan_csv_files(store, csv_folder.read_texts(spark, folder, LISTING_FILE), "delivered_listing")
    return store.replace(stocks_from_state(batch_candidates(lines, sector_map)), "stocks")


def price_folder_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stocks from the price files in ``folder``; by default, the downloaded archives are unpacked into a new one."""
    s, store = Staged(spark, data_dir), warehouse_store(spark)
    if folder is not None:
        return load_price_folder(store, folder, s.sector_map)
    folder = scratch_path(spark, "price-folder")
    unpacked = store.replace(unpack_archives(s.price_archives, folder), "unpacked_archives")
    return load_price_folder(store, folder, s.sector_map, unpacked)


def scan_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the downloaded archives; one row per file that CSV scans can now read.

    ``archive_path``, ``member``, ``path`` and ``size``.
    """
    folder = scratch_path(spark, "unpacked-archives")
    archives = Staged(spark, data_dir).price_archives
    written = warehouse_store(spark).replace(unpack_archives(archives, folder), "unpacked_archives")
    if written.where("Files > 0").isEmpty():
        return spark.createDataFrame([], "archive_path string, member string, path string, size long")
    # Names and sizes only: no file is opened.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    within = F.substring_index("path", f"{folder.rpartition('/')[2]}/", -1)
    archive = F.regexp_extract(within, r"\A(.*?\.zip)/", 1)
    return files.select(
        archive.alias("archive_path"), F.substr(within, F.length(archive) + 2).alias("member"), "path", F.col("length").alias("size")
    )
