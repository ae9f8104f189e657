"""The five dashboard reports over the warehouse tables.

The company and impact reports join a fact to a dimension on a non-unique
key, which fans rows out. Each report aggregates first (one peak per
sector; distinct title/date and sector-name pairs) and joins the small
results, which returns the same answer with far fewer rows in flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TOP_K = 10


def company_peaks(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Per (Symbol, Security_Name, Sector_Name): the sector's highest daily mean close."""
    peaks = facts.groupBy("Sector_ID").agg(F.max("Average_Close_Price").alias("Max_Close_Price"))
    pairs = companies.select("Symbol", "Security_Name", "Sector_Name", "Sector_ID")
    joined = pairs.join(peaks, "Sector_ID")
    return joined.groupBy("Symbol", "Security_Name", "Sector_Name").agg(
        F.max("Max_Close_Price").alias("Max_Close_Price")
    )


def top_companies(facts: DataFrame, companies: DataFrame, k: int = TOP_K) -> DataFrame:
    order = [
        F.col("Max_Close_Price").desc_nulls_last(), F.col("Symbol").asc_nulls_last(),
        F.col("Security_Name").asc_nulls_last(), F.col("Sector_Name").asc_nulls_last(),
    ]
    return company_peaks(facts, companies).orderBy(*order).limit(k).select(
        "Symbol", "Security_Name", "Sector_Name", "Max_Close_Price"
    )


def companies_by_sector(facts: DataFrame, companies: DataFrame) -> DataFrame:
    order = [
        F.col("Sector_Name").asc_nulls_last(), F.col("Max_Close_Price").desc_nulls_last(),
        F.col("Symbol").asc_nulls_last(), F.col("Security_Name").asc_nulls_last(),
    ]
    return company_peaks(facts, companies).orderBy(*order).select(
        "Sector_Name", "Symbol", "Security_Name", "Max_Close_Price"
    )


def _movie_columns(dim: DataFrame) -> list[str]:
    return ["Title", "Release_Date"] + [c for c in dim.columns if c.startswith("Genre_")]


def _newest_first() -> list:
    return [F.col("Release_Date").desc_nulls_last(), F.col("Title").asc_nulls_last(), F.col("Movie_ID").asc_nulls_last()]


def latest_movies(dim: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` newest dimension rows; a film appears once per matched genre."""
    return dim.orderBy(*_newest_first()).limit(k).select(*_movie_columns(dim))


def movies_by_tag(dim: DataFrame) -> DataFrame:
    """Every dimension row, newest first."""
    return dim.orderBy(*_newest_first()).select(*_movie_columns(dim))


def sector_impact_by_movie(dim_movie: DataFrame, facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Per (title, release date, sector name): that day's sector mean close.

    Every row of a group carries the same fact value, so average, maximum and
    minimum agree. Genres and companies only repeat rows; the plan joins the
    distinct (title, date) and (sector, name) pairs instead of fanning out.
    """
    releases = dim_movie.select(F.col("Title").alias("Movie_Title"), F.col("Release_Date")).distinct()
    sectors = companies.select("Sector_ID", "Sector_Name").distinct()
    day_facts = facts.select(F.col("Date").alias("Release_Date"), "Sector_ID", "Average_Close_Price")
    joined = releases.join(day_facts, "Release_Date").join(sectors, "Sector_ID")
    grouped = joined.groupBy("Movie_Title", "Release_Date", "Sector_Name").agg(
        F.avg("Average_Close_Price").alias("Average_Impact"),
        F.max("Average_Close_Price").alias("Max_Impact"),
        F.min("Average_Close_Price").alias("Min_Impact"),
    )
    order = [
        F.col("Average_Impact").desc_nulls_last(), F.col("Movie_Title").asc_nulls_last(),
        F.col("Release_Date").asc_nulls_last(), F.col("Sector_Name").asc_nulls_last(),
    ]
    return grouped.orderBy(*order)
