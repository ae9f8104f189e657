"""Reading the raw input tables with explicit schemas.

Each raw table is a Parquet dataset named ``<name>.parquet`` under a data
folder. Reading with the declared schema (never inference) keeps column types
stable and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentick.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "price_lines")


def listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "listed_symbols")


def sector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "sector_map")


def movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "movie_catalogue")


def catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "catalogue_files")


def price_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "price_archives")
