"""Warehouse models: enriched listing, three dimensions and two facts.

Plans, as DataFrame -> DataFrame functions:

* ``enrich_symbols``: listing restricted to the allow-list, labelled with its
  sector (last mapping entry wins), NULL symbols kept.
* ``dim_company_sector``: dense surrogate keys for security name and sector.
* ``dim_movie``: one row per film and chosen genre it carries.
* ``sector_daily`` / ``fact_sector_performance`` / ``fact_sector_returns``:
  prices joined to companies, aggregated per (day, sector), then windowed per
  sector. The aggregation shrinks the data to sectors x trading days before
  any window runs, so the windows' per-sector partitions stay small at any
  input size; both windows share one sort.
* ``fact_movie_impact``: films paired with every company row, kept as films and
  sectors with a number of companies.
* ``dim_time``: the calendar between the first release and last trading day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentick.functions.columns import full_weekday, pct_change
from screentick.operators.keys import dense_keys
from screentick.plans.ingest import CLEANED_FILMS_SQL, LATEST_PRICE_PER_TICKER_DAY_SQL
from screentick.plans.sql import with_views
from screentick.schemas import LISTING_COLUMNS
from screentick.sinks.store import REPEATS

DEFAULT_DIM_GENRES = ("Action", "Adventure", "Comedy", "Drama")


def latest_sector_per_symbol(sector_map: DataFrame) -> DataFrame:
    """The mapping de-duplicated per symbol, the entry with the largest entry_no winning."""
    return (
        sector_map.where(F.col("Symbol").isNotNull())
        .groupBy("Symbol")
        .agg(F.max_by("Sector_Name", "entry_no").alias("Sector_Name"))
    )


def enrich_symbols(listing: DataFrame, sector_map: DataFrame) -> DataFrame:
    """symbols_valid_meta: allow-listed (or NULL-symbol) listing rows with Sector_Name."""
    rows = listing.select(*LISTING_COLUMNS).distinct()
    mapping = latest_sector_per_symbol(sector_map).withColumn("__mapped", F.lit(True))
    joined = rows.join(mapping, "Symbol", "left")
    kept = joined.where(F.col("Symbol").isNull() | F.col("__mapped"))
    return kept.select(*LISTING_COLUMNS, "Sector_Name")


# Reference SQL for DuckDB: symbols_valid_meta.
ENRICHED_LISTING_SQL = """
WITH rows AS (SELECT DISTINCT * FROM listed_symbols),
m AS (SELECT Symbol, arg_max(Sector_Name, entry_no) AS Sector_Name
      FROM sector_map WHERE Symbol IS NOT NULL GROUP BY Symbol)
SELECT r.*, m.Sector_Name FROM rows r LEFT JOIN m ON r.Symbol = m.Symbol
WHERE r.Symbol IS NULL OR m.Symbol IS NOT NULL
"""


def dim_company_sector(symbols: DataFrame) -> DataFrame:
    """Company dimension: dense keys of Security_Name and Sector_Name (NULL last)."""
    keyed = dense_keys(symbols, "Security_Name", "Company_ID")
    keyed = dense_keys(keyed, "Sector_Name", "Sector_ID")
    return keyed.select("Company_ID", "Symbol", "Security_Name", "Sector_ID", "Sector_Name", "Market_Category")


def company_order() -> list:
    return [F.col("Security_Name").asc_nulls_last(), F.col("Symbol").asc_nulls_last()]


# Reference SQL for DuckDB: Dim_Company_Sector.
COMPANY_DIMENSION_SQL = f"""
WITH s AS ({ENRICHED_LISTING_SQL})
SELECT CAST(dense_rank() OVER (ORDER BY Security_Name NULLS LAST) AS BIGINT) AS Company_ID, Symbol, Security_Name,
       CAST(dense_rank() OVER (ORDER BY Sector_Name NULLS LAST) AS BIGINT) AS Sector_ID, Sector_Name, Market_Category
FROM s
"""


def dim_movie(films: DataFrame, genres: Sequence[str] = DEFAULT_DIM_GENRES) -> DataFrame:
    """One row per film and listed genre among its Genres tokens (exact match)."""
    wanted = F.array(*[F.lit(g) for g in genres]).cast("array<string>")
    return films.select(
        "Movie_ID", "Title", "Release_Date", F.col("Original_Language").alias("Language"),
        F.explode(F.array_intersect(wanted, F.col("Genres"))).alias("Genre"),
    )


def sector_prices(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    """Each stocks row joined to every company row of its symbol."""
    dim = companies.select(F.col("Symbol").alias("Stock_ID"), "Sector_ID")
    return stocks.join(dim, "Stock_ID")


def sector_daily(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    """Per (Date, Sector_ID): unweighted mean close and total volume."""
    return sector_prices(stocks, companies).groupBy("Date", "Sector_ID").agg(
        F.avg("Close").alias("Average_Close_Price"),
        F.sum("Volume").cast("bigint").alias("Volume"),
    )


def sector_window() -> Window:
    return Window.partitionBy("Sector_ID").orderBy("Date")


def with_previous_and_volatility(daily: DataFrame) -> DataFrame:
    """Add the sector's previous row mean and the expanding deviation of changes."""
    w = sector_window()
    prev = daily.withColumn("Previous_Close_Price", F.lag("Average_Close_Price").over(w))
    change = F.col("Average_Close_Price") - F.col("Previous_Close_Price")
    return prev.withColumn(
        "Volatility", F.stddev_samp(change).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def fact_sector_performance(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    facts = with_previous_and_volatility(sector_daily(stocks, companies))
    return facts.select("Date", "Sector_ID", "Average_Close_Price", "Volatility", "Volume", "Previous_Close_Price")


def fact_sector_returns(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    facts = with_previous_and_volatility(sector_daily(stocks, companies))
    return facts.select(
        "Date", "Sector_ID", "Average_Close_Price",
        pct_change("Average_Close_Price", "Previous_Close_Price").alias("Price_Change_Percent"),
        "Volatility", "Volume",
    )


def returns_from_performance(performance: DataFrame) -> DataFrame:
    """fact_sector_returns from an already built fact_sector_performance."""
    return performance.select(
        "Date", "Sector_ID", "Average_Close_Price",
        pct_change("Average_Close_Price", "Previous_Close_Price").alias("Price_Change_Percent"),
        "Volatility", "Volume",
    )


# Reference SQL for DuckDB: Fact_Sector_Stock_Performance (needs views stocks and
# Dim_Company_Sector).
SECTOR_DAILY_FACT_SQL = """
WITH daily AS (
  SELECT s.Date, d.Sector_ID, avg(s.Close) AS Average_Close_Price, CAST(sum(s.Volume) AS BIGINT) AS Volume
  FROM stocks s JOIN Dim_Company_Sector d ON s.Stock_ID = d.Symbol
  GROUP BY s.Date, d.Sector_ID
), prev AS (
  SELECT *, lag(Average_Close_Price) OVER (PARTITION BY Sector_ID ORDER BY Date) AS Previous_Close_Price FROM daily
)
SELECT Date, Sector_ID, Average_Close_Price,
       stddev_samp(Average_Close_Price - Previous_Close_Price)
         OVER (PARTITION BY Sector_ID ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Volatility,
       Volume, Previous_Close_Price
FROM prev
"""

SECTOR_RETURNS_FACT_SQL = f"""
SELECT Date, Sector_ID, Average_Close_Price,
       CASE WHEN Previous_Close_Price <> 0
            THEN (Average_Close_Price - Previous_Close_Price) / Previous_Close_Price * 100 END AS Price_Change_Percent,
       Volatility, Volume
FROM ({SECTOR_DAILY_FACT_SQL})
"""


def fact_movie_impact(films: DataFrame, companies: DataFrame, *, distinct_sectors: bool = False) -> DataFrame:
    """Every film's scores with every sector, and in ``_repeats`` how many company rows that has.

    Pairing films with company rows repeats each film and sector once per company.
    Those copies are never stored: ``repeated`` makes them when the table is read.
    With ``distinct_sectors`` each film and sector counts once.
    """
    sectors = companies.groupBy("Sector_ID").agg(F.count(F.lit(1)).alias(REPEATS))
    if distinct_sectors:
        sectors = sectors.withColumn(REPEATS, F.lit(1).cast("bigint"))
    scores = films.select(
        "Movie_ID", "Release_Date", F.col("Popularity").alias("Popularity_Score"), "Vote_Average"
    )
    paired = scores.crossJoin(sectors)
    return paired.select("Movie_ID", "Release_Date", "Sector_ID", "Popularity_Score", "Vote_Average", REPEATS)


def calendar_bounds(films: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row (lo, hi): first release date and last trading day."""
    lo = films.agg(F.min("Release_Date").alias("lo")).withColumn("hi", F.lit(None).cast("date"))
    hi = stocks.agg(F.max("Date").alias("hi")).withColumn("lo", F.lit(None).cast("date"))
    return lo.unionByName(hi).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def date_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every calendar day from ``lo`` to ``hi`` inclusive; none if reversed or NULL."""
    valid = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return valid.select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("Date"))


def dim_time(films: DataFrame, stocks: DataFrame) -> DataFrame:
    days = date_spine(calendar_bounds(films, stocks))
    return days.select(
        "Date",
        F.year("Date").cast("bigint").alias("Year"),
        F.month("Date").cast("bigint").alias("Month"),
        F.dayofmonth("Date").cast("bigint").alias("Day"),
        F.quarter("Date").cast("bigint").alias("Quarter"),
        full_weekday("Date").alias("Weekday"),
    )


# Reference SQL for DuckDB: Dim_Time (needs views films and stocks).
CALENDAR_SQL = """
WITH b AS (SELECT (SELECT min(Release_Date) FROM films) AS lo, (SELECT max(Date) FROM stocks) AS hi),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM b
         WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi)
SELECT Date, CAST(year(Date) AS BIGINT) AS Year, CAST(month(Date) AS BIGINT) AS Month,
       CAST(day(Date) AS BIGINT) AS Day, CAST(quarter(Date) AS BIGINT) AS Quarter, dayname(Date) AS Weekday
FROM days
"""


# -- reference SQL over the raw tables ---------------------------------------------

MOVIE_GENRE_DIMENSION_SQL = with_views(
    """
    SELECT DISTINCT Movie_ID, Title, Release_Date, Language, Genre FROM (
      SELECT Movie_ID, Title, Release_Date, Original_Language AS Language, unnest(Genres) AS Genre FROM films)
    WHERE Genre IN ('Action', 'Adventure', 'Comedy', 'Drama')
    """,
    films=CLEANED_FILMS_SQL,
)

SECTOR_PERFORMANCE_FROM_RAW_SQL = with_views(
    SECTOR_DAILY_FACT_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL, Dim_Company_Sector=COMPANY_DIMENSION_SQL
)

SECTOR_RETURNS_FROM_RAW_SQL = with_views(
    SECTOR_RETURNS_FACT_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL, Dim_Company_Sector=COMPANY_DIMENSION_SQL
)

FILM_SECTOR_PAIRS_SQL = with_views(
    """
    SELECT f.Movie_ID, f.Release_Date, d.Sector_ID, f.Popularity AS Popularity_Score, f.Vote_Average
    FROM films f CROSS JOIN Dim_Company_Sector d
    """,
    films=CLEANED_FILMS_SQL, Dim_Company_Sector=COMPANY_DIMENSION_SQL,
)

CALENDAR_FROM_RAW_SQL = with_views(CALENDAR_SQL, films=CLEANED_FILMS_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL)
