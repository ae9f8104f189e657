"""Sector and ticker analytics over the daily facts.

The sector facts hold one row per (sector, trading day), a size set by the
number of sectors and the calendar span rather than by the volume of raw
price lines, so per-sector windows here stay small. Per-ticker windows
partition by ticker, one row per ticker and day after the staging load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.functions.columns import pct_change
from screentick.plans.ingest import CLEANED_FILMS_SQL, LATEST_PRICE_PER_TICKER_DAY_SQL
from screentick.plans.models import (
    CALENDAR_SQL,
    COMPANY_DIMENSION_SQL,
    SECTOR_DAILY_FACT_SQL,
    SECTOR_RETURNS_FACT_SQL,
    sector_prices,
)
from screentick.plans.sql import with_views
from screentick.plans.staging import Staged

_FACT_VIEWS = dict(stocks=LATEST_PRICE_PER_TICKER_DAY_SQL, Dim_Company_Sector=COMPANY_DIMENSION_SQL)


# -- monthly and yearly summaries -----------------------------------------------------

def _first_last(value: str, order: str = "Date"):
    present = F.when(F.col(value).isNotNull(), F.col(order))
    return F.min_by(value, present), F.max_by(value, present)


def monthly_summary(facts: DataFrame) -> DataFrame:
    first, last = _first_last("Average_Close_Price")
    grouped = facts.groupBy("Sector_ID", F.year("Date").alias("Year"), F.month("Date").alias("Month")).agg(
        F.count(F.lit(1)).alias("Trading_Rows"),
        F.avg("Average_Close_Price").alias("Mean_Close"),
        F.sum("Volume").alias("Total_Volume"),
        first.alias("__first"), last.alias("__last"),
    )
    return grouped.select(
        "Sector_ID", F.col("Year").cast("bigint"), F.col("Month").cast("bigint"),
        F.col("Trading_Rows").cast("bigint"), "Mean_Close", F.col("Total_Volume").cast("bigint"),
        pct_change("__last", "__first").alias("Month_Return_Pct"),
    )


SECTOR_MONTHLY_SQL = with_views(
    """
    SELECT Sector_ID, year(Date) AS Year, month(Date) AS Month, count(*) AS Trading_Rows,
           avg(Average_Close_Price) AS Mean_Close, CAST(sum(Volume) AS BIGINT) AS Total_Volume,
           CASE WHEN arg_min(Average_Close_Price, Date) FILTER (WHERE Average_Close_Price IS NOT NULL) <> 0 THEN
             (arg_max(Average_Close_Price, Date) FILTER (WHERE Average_Close_Price IS NOT NULL)
              - arg_min(Average_Close_Price, Date) FILTER (WHERE Average_Close_Price IS NOT NULL))
             / arg_min(Average_Close_Price, Date) FILTER (WHERE Average_Close_Price IS NOT NULL) * 100 END AS Month_Return_Pct
    FROM f GROUP BY Sector_ID, year(Date), month(Date)
    """,
    **_FACT_VIEWS, f=SECTOR_DAILY_FACT_SQL,
)


def sector_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and month: rows, mean close, volume and month-over-month change."""
    return monthly_summary(Staged(spark, data_dir).fact_sector_performance)


def yearly_performance(facts: DataFrame) -> DataFrame:
    first, last = _first_last("Average_Close_Price")
    grouped = facts.groupBy("Sector_ID", F.year("Date").alias("Year")).agg(
        first.alias("First_Close"), last.alias("Last_Close"), F.max("Volatility").alias("Max_Volatility")
    )
    return grouped.select(
        "Sector_ID", F.col("Year").cast("bigint"), "First_Close", "Last_Close",
        pct_change("Last_Close", "First_Close").alias("Year_Return_Pct"), "Max_Volatility",
    )


SECTOR_YEARLY_SQL = with_views(
    """
    SELECT Sector_ID, Year, First_Close, Last_Close,
           CASE WHEN First_Close <> 0 THEN (Last_Close - First_Close) / First_Close * 100 END AS Year_Return_Pct,
           Max_Volatility
    FROM (SELECT Sector_ID, year(Date) AS Year,
                 arg_min(Average_Close_Price, Date) FILTER (WHERE Average_Close_Price IS NOT NULL) AS First_Close,
                 arg_max(Average_Close_Price, Date) FILTER (WHERE Average_Close_Price IS NOT NULL) AS Last_Close,
                 max(Volatility) AS Max_Volatility
          FROM f GROUP BY Sector_ID, year(Date))
    """,
    **_FACT_VIEWS, f=SECTOR_DAILY_FACT_SQL,
)


def sector_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: first and last mean close, change and peak volatility."""
    return yearly_performance(Staged(spark, data_dir).fact_sector_performance)


# -- membership and calendar activity ---------------------------------------------

def membership_summary(companies: DataFrame, stocks: DataFrame) -> DataFrame:
    priced = stocks.select(F.col("Stock_ID").alias("Symbol")).distinct().withColumn("__p", F.lit(True))
    joined = companies.join(priced, "Symbol", "left")
    grouped = joined.groupBy("Sector_ID", "Sector_Name").agg(
        F.count(F.lit(1)).alias("Company_Rows"),
        F.count_distinct("Company_ID").alias("Companies"),
        F.count_distinct(F.when(F.col("__p"), F.col("Symbol"))).alias("Priced_Tickers"),
    )
    return grouped.select(
        "Sector_ID", "Sector_Name", *[F.col(c).cast("bigint") for c in ("Company_Rows", "Companies", "Priced_Tickers")]
    )


SECTOR_MEMBERSHIP_SQL = with_views(
    """
    SELECT Sector_ID, Sector_Name, count(*) AS Company_Rows, count(DISTINCT Company_ID) AS Companies,
           count(DISTINCT CASE WHEN Symbol IN (SELECT Stock_ID FROM stocks) THEN Symbol END) AS Priced_Tickers
    FROM Dim_Company_Sector GROUP BY Sector_ID, Sector_Name
    """,
    **_FACT_VIEWS,
)


def sector_membership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: company rows, distinct companies and tickers that have prices."""
    s = Staged(spark, data_dir)
    return membership_summary(s.dim_company_sector, s.stocks)


def release_activity(calendar: DataFrame, films: DataFrame, stocks: DataFrame) -> DataFrame:
    ym = [F.year("Date").cast("bigint").alias("Year"), F.month("Date").cast("bigint").alias("Month")]
    months = calendar.groupBy("Year", "Month").agg(F.count(F.lit(1)).cast("bigint").alias("Calendar_Days"))
    releases = films.where(F.col("Release_Date").isNotNull()).select(F.col("Release_Date").alias("Date")).groupBy(*ym).agg(
        F.count(F.lit(1)).cast("bigint").alias("Releases")
    )
    trading = stocks.select("Date").distinct().groupBy(*ym).agg(F.count(F.lit(1)).cast("bigint").alias("Trading_Days"))
    joined = months.join(releases, ["Year", "Month"], "left").join(trading, ["Year", "Month"], "left")
    return joined.select(
        "Year", "Month", "Calendar_Days",
        F.coalesce("Releases", F.lit(0)).cast("bigint").alias("Releases"),
        F.coalesce("Trading_Days", F.lit(0)).cast("bigint").alias("Trading_Days"),
    )


MONTHLY_RELEASE_ACTIVITY_SQL = with_views(
    """
    WITH m AS (SELECT Year, Month, count(*) AS Calendar_Days FROM cal GROUP BY Year, Month),
    r AS (SELECT year(Release_Date) AS Year, month(Release_Date) AS Month, count(*) AS n FROM films
          WHERE Release_Date IS NOT NULL GROUP BY 1, 2),
    t AS (SELECT year(Date) AS Year, month(Date) AS Month, count(DISTINCT Date) AS n FROM stocks GROUP BY 1, 2)
    SELECT m.Year, m.Month, m.Calendar_Days, coalesce(r.n, 0) AS Releases, coalesce(t.n, 0) AS Trading_Days
    FROM m LEFT JOIN r USING (Year, Month) LEFT JOIN t USING (Year, Month)
    """,
    films=CLEANED_FILMS_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL, cal=CALENDAR_SQL,
)


def monthly_release_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of the warehouse calendar: releases and trading days."""
    s = Staged(spark, data_dir)
    return release_activity(s.dim_time, s.release_dates, s.stocks)


def trading_min_bounds(films: DataFrame, stocks: DataFrame) -> DataFrame:
    """Earliest release and earliest trading day stacked, then their min and max."""
    first_release = films.agg(F.min("Release_Date").alias("d"))
    first_trading = stocks.agg(F.min("Date").alias("d"))
    return first_release.union(first_trading).agg(F.min("d").alias("Min_Date"), F.max("d").alias("Max_Date"))


RELEASE_TRADING_MIN_BOUNDS_SQL = with_views(
    """
    SELECT min(d) AS Min_Date, max(d) AS Max_Date FROM (
      SELECT min(Release_Date) AS d FROM films UNION ALL SELECT min(Date) AS d FROM stocks)
    """,
    films=CLEANED_FILMS_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL,
)


def release_trading_min_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Staged(spark, data_dir)
    return trading_min_bounds(s.release_dates, s.stocks)


# -- returns and volatility ---------------------------------------------------------

def daily_returns(stocks: DataFrame) -> DataFrame:
    w = Window.partitionBy("Stock_ID").orderBy("Date")
    prev = stocks.select("Stock_ID", "Date", "Close", F.lag("Close").over(w).alias("Prev_Close"))
    return prev.withColumn("Return_Pct", pct_change("Close", "Prev_Close"))


TICKER_RETURNS_SQL = with_views(
    """
    SELECT Stock_ID, Date, Close, Prev_Close,
           CASE WHEN Prev_Close <> 0 THEN (Close - Prev_Close) / Prev_Close * 100 END AS Return_Pct
    FROM (SELECT Stock_ID, Date, Close, lag(Close) OVER (PARTITION BY Stock_ID ORDER BY Date) AS Prev_Close FROM stocks)
    """,
    stocks=LATEST_PRICE_PER_TICKER_DAY_SQL,
)


def ticker_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's percentage change from its previous trading row."""
    return daily_returns(Staged(spark, data_dir).stocks)


def rolling_volatility(returns: DataFrame, window: int = 20) -> DataFrame:
    w = Window.partitionBy("Sector_ID").orderBy("Date").rowsBetween(-(window - 1), Window.currentRow)
    return returns.select(
        "Date", "Sector_ID",
        F.count("Price_Change_Percent").over(w).cast("bigint").alias("Values_Used"),
        F.stddev_samp("Price_Change_Percent").over(w).alias("Rolling_Volatility"),
    )


SECTOR_ROLLING_VOLATILITY_SQL = with_views(
    """
    SELECT Date, Sector_ID,
           count(Price_Change_Percent) OVER w AS Values_Used, stddev_samp(Price_Change_Percent) OVER w AS Rolling_Volatility
    FROM r WINDOW w AS (PARTITION BY Sector_ID ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
    """,
    **_FACT_VIEWS, r=SECTOR_RETURNS_FACT_SQL,
)


def sector_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of each sector's daily change over its last twenty rows."""
    return rolling_volatility(Staged(spark, data_dir).fact_sector_returns)


def return_correlation(returns: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of sectors over their common days.

    Sectors are few and facts daily, so the pairs of a day are few whatever
    the number of prices behind them.
    """
    values = returns.where(F.col("Price_Change_Percent").isNotNull())
    a = values.select("Date", F.col("Sector_ID").alias("Sector_A"), F.col("Price_Change_Percent").alias("a"))
    b = values.select("Date", F.col("Sector_ID").alias("Sector_B"), F.col("Price_Change_Percent").alias("b"))
    pairs = a.join(b, "Date").where("Sector_A < Sector_B").groupBy("Sector_A", "Sector_B")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return pairs.agg(F.count("*").alias("Days"), F.when(varies, F.corr("a", "b")).alias("Correlation"))


SECTOR_CORRELATION_SQL = with_views(
    """
    WITH v AS (SELECT Date, Sector_ID, Price_Change_Percent AS x FROM r WHERE Price_Change_Percent IS NOT NULL)
    SELECT a.Sector_ID AS Sector_A, b.Sector_ID AS Sector_B, count(*) AS Days,
           CASE WHEN count(*) >= 2 AND var_samp(a.x) > 0 AND var_samp(b.x) > 0 THEN corr(a.x, b.x) END AS Correlation
    FROM v a JOIN v b ON a.Date = b.Date AND a.Sector_ID < b.Sector_ID
    GROUP BY a.Sector_ID, b.Sector_ID
    """,
    **_FACT_VIEWS, r=SECTOR_RETURNS_FACT_SQL,
)


def sector_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of sectors' daily changes over common days."""
    return return_correlation(Staged(spark, data_dir).with_stored_prices().fact_sector_returns)


def relative_returns(returns: DataFrame, stocks: DataFrame, benchmark: str = "BRDX") -> DataFrame:
    bench = daily_returns(stocks.where(F.col("Stock_ID") == benchmark)).select(
        "Date", F.col("Return_Pct").alias("Benchmark_Return")
    )
    joined = returns.join(bench, "Date", "left")
    return joined.select(
        "Date", "Sector_ID", F.col("Price_Change_Percent").alias("Sector_Return"), "Benchmark_Return",
        (F.col("Price_Change_Percent") - F.col("Benchmark_Return")).alias("Excess_Return"),
    )


BENCHMARK_RELATIVE_SQL = with_views(
    """
    WITH b AS (SELECT Date, CASE WHEN p <> 0 THEN (Close - p) / p * 100 END AS Benchmark_Return
               FROM (SELECT Date, Close, lag(Close) OVER (ORDER BY Date) AS p FROM stocks WHERE Stock_ID = 'BRDX'))
    SELECT r.Date, r.Sector_ID, r.Price_Change_Percent AS Sector_Return, b.Benchmark_Return,
           r.Price_Change_Percent - b.Benchmark_Return AS Excess_Return
    FROM r LEFT JOIN b ON r.Date = b.Date
    """,
    **_FACT_VIEWS, r=SECTOR_RETURNS_FACT_SQL,
)


def benchmark_relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's daily change minus the broad-market fund's on the same day."""
    s = Staged(spark, data_dir).with_stored_prices()
    return relative_returns(s.fact_sector_returns, s.stocks)


def close_dispersion(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    grouped = sector_prices(stocks, companies).groupBy("Date", "Sector_ID").agg(
        F.count("Close").cast("bigint").alias("Tickers"), F.stddev_samp("Close").alias("Close_StdDev")
    )
    return grouped


SECTOR_DISPERSION_SQL = with_views(
    """
    SELECT s.Date, d.Sector_ID, count(s.Close) AS Tickers, stddev_samp(s.Close) AS Close_StdDev
    FROM stocks s JOIN Dim_Company_Sector d ON s.Stock_ID = d.Symbol GROUP BY s.Date, d.Sector_ID
    """,
    **_FACT_VIEWS,
)


def sector_close_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of closing prices across a sector's tickers on each day."""
    s = Staged(spark, data_dir)
    return close_dispersion(s.stocks, s.dim_company_sector)

