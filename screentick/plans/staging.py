"""Lazy access to the raw inputs and every derived table of one data folder.

``Staged(spark, data_dir)`` builds each table on first use from the raw
tables and keeps the DataFrame, so one job composes one plan and Spark can
reuse identical exchanges inside it. Nothing is computed until an action or
``with_stored_prices``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from screentick.plans import ingest, models
from screentick.sources import raw


class Staged:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def with_stored_prices(self, facts: bool = True) -> Staged:
        """Store stocks, and the daily sector facts from them, so that a job using them often reads them back."""
        store = ingest.warehouse_store(self.spark)
        self.stocks = store.replace(self.stocks, "stocks")
        if facts:
            self.fact_sector_performance = store.replace(self.fact_sector_performance, "Fact_Sector_Stock_Performance")
        return self

    # raw inputs
    @cached_property
    def price_lines(self) -> DataFrame:
        return raw.price_lines(self.spark, self.data_dir)

    @cached_property
    def listed_symbols(self) -> DataFrame:
        return raw.listed_symbols(self.spark, self.data_dir)

    @cached_property
    def sector_map(self) -> DataFrame:
        return raw.sector_map(self.spark, self.data_dir)

    @cached_property
    def movie_catalogue(self) -> DataFrame:
        return raw.movie_catalogue(self.spark, self.data_dir)

    @cached_property
    def catalogue_files(self) -> DataFrame:
        return raw.catalogue_files(self.spark, self.data_dir)

    @cached_property
    def price_archives(self) -> DataFrame:
        return raw.price_archives(self.spark, self.data_dir)

    # staging tables
    @cached_property
    def stocks(self) -> DataFrame:
        return ingest.load_stocks(self.price_lines, self.sector_map)

    @cached_property
    def films(self) -> DataFrame:
        return ingest.clean_movies(self.movie_catalogue)

    @cached_property
    def release_dates(self) -> DataFrame:
        return ingest.release_dates(self.movie_catalogue)

    @cached_property
    def symbols(self) -> DataFrame:
        return models.enrich_symbols(self.listed_symbols, self.sector_map)

    # dimensions and facts
    @cached_property
    def dim_company_sector(self) -> DataFrame:
        return models.dim_company_sector(self.symbols)

    @cached_property
    def dim_movie(self) -> DataFrame:
        return models.dim_movie(self.films)

    @cached_property
    def fact_sector_performance(self) -> DataFrame:
        return models.fact_sector_performance(self.stocks, self.dim_company_sector)

    @cached_property
    def fact_sector_returns(self) -> DataFrame:
        return models.returns_from_performance(self.fact_sector_performance)

    @cached_property
    def dim_time(self) -> DataFrame:
        return models.dim_time(self.release_dates, self.stocks)

    def fact_movie_impact(self, distinct_sectors: bool = False) -> DataFrame:
        return models.fact_movie_impact(self.films, self.dim_company_sector, distinct_sectors=distinct_sectors)
