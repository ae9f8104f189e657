"""Release-day analytics: films aligned to trading days and sector behaviour there.

Alignment is an as-of lookup (first trading day on or after the release).
Instead of a range join between films and days, the distinct release dates
and distinct trading days - both bounded by the calendar span, not by data
volume - are merged in one ordered pass that carries the next trading day
backwards; films then join that small date map on equality.

Every per-film statistic is pre-aggregated per (trading day, film attribute)
before meeting the sector facts, so a day with a huge number of releases
becomes one weighted row rather than a hot join key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.functions.columns import full_weekday
from screentick.plans.ingest import CLEANED_FILMS_SQL, LATEST_PRICE_PER_TICKER_DAY_SQL
from screentick.plans.models import COMPANY_DIMENSION_SQL, SECTOR_DAILY_FACT_SQL, SECTOR_RETURNS_FACT_SQL
from screentick.plans.sql import with_views
from screentick.plans.staging import Staged

DEFAULT_WINDOW_ROWS = 5
DEFAULT_BASELINE_ROWS = 20
REGRESSION_GENRES = ("Action", "Adventure", "Comedy", "Drama")


# -- alignment ----------------------------------------------------------------------

def next_day_map(event_dates: DataFrame, trading_days: DataFrame) -> DataFrame:
    """(d, Trading_Date): for each distinct event date the first trading day >= d.

    Both inputs are sets of distinct calendar dates, so the single ordered
    pass below handles at most a few hundred rows per year of calendar span.
    """
    days = trading_days.select(F.col("Date").alias("d"), F.col("Date").alias("t"))
    events = event_dates.select(F.col("Date").alias("d"), F.lit(None).cast("date").alias("t"))
    merged = days.unionByName(events).distinct()
    backwards = Window.orderBy(F.col("d").desc(), F.col("t").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = merged.select("d", "t", F.min("t").over(backwards).alias("Trading_Date"))
    return carried.where(F.col("t").isNull()).select("d", "Trading_Date")


def attach_trading_date(films: DataFrame, stocks: DataFrame) -> DataFrame:
    """Dated films with Trading_Date, the first trading day on or after release."""
    dated = films.where(F.col("Release_Date").isNotNull())
    trading = stocks.select("Date").distinct()
    mapping = next_day_map(dated.select(F.col("Release_Date").alias("Date")).distinct(), trading)
    joined = dated.join(mapping, dated["Release_Date"] == mapping["d"], "left")
    return joined.drop("d")


def align_releases(films: DataFrame, stocks: DataFrame) -> DataFrame:
    """Films with a release date, with their next trading day and the shift in days."""
    return attach_trading_date(films, stocks).select(
        "Movie_ID", "Release_Date", "Trading_Date",
        F.datediff("Trading_Date", "Release_Date").cast("bigint").alias("Days_Shift"),
    )


NEXT_TRADING_DAY_SQL = with_views(
    """
    SELECT Movie_ID, Release_Date, Trading_Date, CAST(Trading_Date - Release_Date AS BIGINT) AS Days_Shift
    FROM (SELECT f.Movie_ID, f.Release_Date, (SELECT min(Date) FROM stocks s WHERE s.Date >= f.Release_Date) AS Trading_Date
          FROM films f WHERE f.Release_Date IS NOT NULL)
    """,
    films=CLEANED_FILMS_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL,
)


def release_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated film with the first trading day on or after its release."""
    s = Staged(spark, data_dir)
    return align_releases(s.films, s.stocks)


def aligned_films(films: DataFrame, stocks: DataFrame) -> DataFrame:
    """Films that have a Trading_Date, with all their columns."""
    return attach_trading_date(films, stocks).where(F.col("Trading_Date").isNotNull())


_VIEWS = dict(
    films=CLEANED_FILMS_SQL, stocks=LATEST_PRICE_PER_TICKER_DAY_SQL, Dim_Company_Sector=COMPANY_DIMENSION_SQL,
)
_ALIGNED = """
SELECT f.*, (SELECT min(Date) FROM stocks s WHERE s.Date >= f.Release_Date) AS Trading_Date
FROM films f WHERE f.Release_Date IS NOT NULL
"""


# -- returns by genre on the release day ---------------------------------------------

def genre_release_returns(films: DataFrame, stocks: DataFrame, returns: DataFrame) -> DataFrame:
    aligned = aligned_films(films, stocks)
    per_day = aligned.select("Trading_Date", F.explode(F.array_distinct("Genres")).alias("Genre")).groupBy(
        "Trading_Date", "Genre"
    ).agg(F.count(F.lit(1)).alias("n"))
    day_returns = returns.where(F.col("Price_Change_Percent").isNotNull()).select(
        F.col("Date").alias("Trading_Date"), "Sector_ID", F.col("Price_Change_Percent").alias("r")
    )
    joined = per_day.join(day_returns, "Trading_Date")
    grouped = joined.groupBy("Genre", "Sector_ID").agg(
        F.sum("n").alias("Films"), F.sum(F.col("n") * F.col("r")).alias("__s")
    )
    return grouped.select("Genre", "Sector_ID", F.col("Films").cast("bigint"), (F.col("__s") / F.col("Films")).alias("Mean_Return"))


GENRE_SECTOR_RELEASE_RETURNS_SQL = with_views(
    """
    SELECT g.Genre, r.Sector_ID, count(*) AS Films, avg(r.Price_Change_Percent) AS Mean_Return
    FROM (SELECT DISTINCT Movie_ID, Trading_Date, unnest(Genres) AS Genre FROM a) g
    JOIN r ON r.Date = g.Trading_Date AND r.Price_Change_Percent IS NOT NULL
    GROUP BY g.Genre, r.Sector_ID
    """,
    **_VIEWS, a=_ALIGNED, r=SECTOR_RETURNS_FACT_SQL,
)


def genre_sector_release_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sector return on films' aligned release days, by genre token and sector."""
    s = Staged(spark, data_dir).with_stored_prices()
    return genre_release_returns(s.films, s.stocks, s.fact_sector_returns)


# -- volatility by release timing -------------------------------------------------------

def timing_volatility(films: DataFrame, stocks: DataFrame, facts: DataFrame) -> DataFrame:
    aligned = aligned_films(films, stocks)
    periods = F.array(
        F.struct(F.lit("weekday").alias("Period_Type"), full_weekday("Release_Date").alias("Period")),
        F.struct(F.lit("month").alias("Period_Type"), F.month("Release_Date").cast("string").alias("Period")),
        F.struct(F.lit("quarter").alias("Period_Type"), F.quarter("Release_Date").cast("string").alias("Period")),
    )
    per_day = aligned.select("Trading_Date", F.inline(periods)).groupBy("Trading_Date", "Period_Type", "Period").agg(
        F.count(F.lit(1)).alias("n")
    )
    day_facts = facts.select(F.col("Date").alias("Trading_Date"), "Sector_ID", F.col("Volatility").alias("v"))
    joined = per_day.join(day_facts, "Trading_Date")
    grouped = joined.groupBy("Sector_ID", "Period_Type", "Period").agg(
        F.sum("n").alias("Releases"),
        F.sum(F.col("n") * F.col("v")).alias("__s"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("n"))).alias("__k"),
    )
    return grouped.select(
        "Sector_ID", "Period_Type", "Period", F.col("Releases").cast("bigint"),
        (F.col("__s") / F.col("__k")).alias("Mean_Volatility"),
    )


RELEASE_TIMING_VOLATILITY_SQL = with_views(
    """
    WITH p AS (
      SELECT Movie_ID, Trading_Date, 'weekday' AS Period_Type, dayname(Release_Date) AS Period FROM a WHERE Trading_Date IS NOT NULL
      UNION ALL SELECT Movie_ID, Trading_Date, 'month', CAST(month(Release_Date) AS VARCHAR) FROM a WHERE Trading_Date IS NOT NULL
      UNION ALL SELECT Movie_ID, Trading_Date, 'quarter', CAST(quarter(Release_Date) AS VARCHAR) FROM a WHERE Trading_Date IS NOT NULL)
    SELECT f.Sector_ID, p.Period_Type, p.Period, count(*) AS Releases, avg(f.Volatility) AS Mean_Volatility
    FROM p JOIN f ON f.Date = p.Trading_Date
    GROUP BY f.Sector_ID, p.Period_Type, p.Period
    """,
    **_VIEWS, a=_ALIGNED, f=SECTOR_DAILY_FACT_SQL,
)


def release_timing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sector volatility on release days by release weekday, month and quarter."""
    s = Staged(spark, data_dir).with_stored_prices()
    return timing_volatility(s.films, s.stocks, s.fact_sector_performance)


# -- volume on the release day ---------------------------------------------------------

def volume_ratio(films: DataFrame, stocks: DataFrame, facts: DataFrame, window: int = DEFAULT_BASELINE_ROWS) -> DataFrame:
    before = Window.partitionBy("Sector_ID").orderBy("Date").rowsBetween(-window, -1)
    day_facts = facts.select(
        F.col("Date").alias("Trading_Date"), "Sector_ID", "Volume", F.avg("Volume").over(before).alias("Baseline_Volume")
    )
    aligned = aligned_films(films, stocks).select("Movie_ID", "Trading_Date")
    joined = aligned.join(day_facts, "Trading_Date")
    ratio = F.when(F.col("Baseline_Volume") != 0, F.col("Volume") / F.col("Baseline_Volume"))
    return joined.select("Movie_ID", "Sector_ID", "Trading_Date", "Volume", "Baseline_Volume", ratio.alias("Ratio"))


RELEASE_DAY_VOLUME_SQL = with_views(
    """
    WITH b AS (SELECT Date, Sector_ID, Volume,
                      avg(Volume) OVER (PARTITION BY Sector_ID ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS Baseline_Volume
               FROM f)
    SELECT a.Movie_ID, b.Sector_ID, a.Trading_Date, b.Volume, b.Baseline_Volume,
           CASE WHEN b.Baseline_Volume <> 0 THEN b.Volume / b.Baseline_Volume END AS Ratio
    FROM a JOIN b ON b.Date = a.Trading_Date
    """,
    **_VIEWS, a=_ALIGNED, f=SECTOR_DAILY_FACT_SQL,
)


def release_day_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector volume on each film's aligned release day over its previous twenty rows' mean."""
    s = Staged(spark, data_dir).with_stored_prices()
    return volume_ratio(s.films, s.stocks, s.fact_sector_performance)


# -- returns before and after the release day -----------------------------------------

def window_returns(films: DataFrame, stocks: DataFrame, returns: DataFrame, k: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Per film and sector: mean return over k sector rows before / from the aligned day.

    Sector row i covers the trading days T in (date of row i-1, date of row i]:
    for those, the first row on or after T is i, so After is the mean of rows
    i..i+k-1 and Before the mean of rows i-k..i-1. Days after the sector's last
    row take After NULL and Before from its last k rows. Each sector row is
    expanded to the calendar days it covers (a range join by explosion), and
    films join on that day by equality.
    """
    aligned = aligned_films(films, stocks).select("Movie_ID", "Trading_Date")
    dates = aligned.select("Trading_Date").distinct()
    lo, hi = dates.agg(F.min("Trading_Date"), F.max("Trading_Date")).first()
    if lo is None:
        return aligned.select(
            "Movie_ID", F.lit(None).cast("bigint").alias("Sector_ID"), "Trading_Date",
            *[F.lit(None).cast("double").alias(c) for c in ("Before_Return", "After_Return", "Difference")],
        ).where(F.lit(False))

    w = Window.partitionBy("Sector_ID").orderBy("Date")
    x = F.col("Price_Change_Percent")
    trailing = returns.select(
        "Sector_ID", "Date", F.avg(x).over(w.rowsBetween(-(k - 1), 0)).alias("trail"),
        F.avg(x).over(w.rowsBetween(0, k - 1)).alias("after"),
    )
    rows = trailing.select(
        "Sector_ID", "Date", "trail", "after",
        F.lag("Date").over(w).alias("prev_date"), F.lag("trail").over(w).alias("before"),
        F.lead("Date").over(w).alias("next_date"),
    )
    covered = rows.select("Sector_ID", "prev_date", F.col("Date").alias("end"), "before", "after")
    tail = rows.where(F.col("next_date").isNull()).select(
        "Sector_ID", F.col("Date").alias("prev_date"), F.lit(None).cast("date").alias("end"),
        F.col("trail").alias("before"), F.lit(None).cast("double").alias("after"),
    )
    lo_, hi_ = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    start = F.greatest(F.coalesce(F.date_add("prev_date", 1), lo_), lo_)
    end = F.least(F.coalesce(F.col("end"), hi_), hi_)
    days = covered.unionByName(tail).where(start <= end).select(
        "Sector_ID", "before", "after", F.explode(F.sequence(start, end)).alias("Trading_Date")
    )
    per_day = days.join(dates, "Trading_Date")
    joined = aligned.join(per_day, "Trading_Date")
    return joined.select(
        "Movie_ID", "Sector_ID", "Trading_Date", F.col("before").alias("Before_Return"),
        F.col("after").alias("After_Return"), (F.col("after") - F.col("before")).alias("Difference"),
    )


RELEASE_WINDOW_RETURNS_SQL = with_views(
    """
    WITH n AS (SELECT *, row_number() OVER (PARTITION BY Sector_ID ORDER BY Date) AS i FROM r),
    t AS (SELECT DISTINCT Trading_Date FROM a WHERE Trading_Date IS NOT NULL),
    c AS (SELECT t.Trading_Date, s.Sector_ID,
                 (SELECT count(*) FROM n WHERE n.Sector_ID = s.Sector_ID AND n.Date < t.Trading_Date) AS before_rows
          FROM t, (SELECT DISTINCT Sector_ID FROM r) s),
    w AS (SELECT c.Trading_Date, c.Sector_ID,
                 (SELECT avg(Price_Change_Percent) FROM n WHERE n.Sector_ID = c.Sector_ID
                    AND n.i BETWEEN c.before_rows - 4 AND c.before_rows) AS Before_Return,
                 (SELECT avg(Price_Change_Percent) FROM n WHERE n.Sector_ID = c.Sector_ID
                    AND n.i BETWEEN c.before_rows + 1 AND c.before_rows + 5) AS After_Return
          FROM c)
    SELECT a.Movie_ID, w.Sector_ID, a.Trading_Date, w.Before_Return, w.After_Return,
           w.After_Return - w.Before_Return AS Difference
    FROM a JOIN w ON a.Trading_Date = w.Trading_Date
    """,
    **_VIEWS, a=_ALIGNED, r=SECTOR_RETURNS_FACT_SQL,
)


def release_window_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector mean return over the five rows before and from each film's aligned day."""
    s = Staged(spark, data_dir).with_stored_prices()
    return window_returns(s.films, s.stocks, s.fact_sector_returns)


# -- least squares of release-day returns on genres ----------------------------------

def genre_effect_regression(
    films: DataFrame, stocks: DataFrame, returns: DataFrame, genres=REGRESSION_GENRES
) -> DataFrame:
    """Per sector, OLS of release-day return on an intercept and genre flags.

    The normal equations are accumulated as Spark aggregates, weighted by the
    number of films sharing a day and genre pattern; each sector's small
    system is then solved with numpy, one sector per group.
    """
    terms = ["intercept", *genres]
    aligned = aligned_films(films, stocks)
    flags = [F.array_contains("Genres", g).cast("double").alias(f"x{i + 1}") for i, g in enumerate(genres)]
    patterns = aligned.select("Trading_Date", F.lit(1.0).alias("x0"), *flags).groupBy(
        "Trading_Date", *[f"x{i}" for i in range(len(terms))]
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    day_returns = returns.where(F.col("Price_Change_Percent").isNotNull()).select(
        F.col("Date").alias("Trading_Date"), "Sector_ID", F.col("Price_Change_Percent").alias("y")
    )
    samples = patterns.join(day_returns, "Trading_Date")
    p = len(terms)
    sums = [F.sum("n").alias("N")]
    for i in range(p):
        sums.append(F.sum(F.col("n") * F.col(f"x{i}") * F.col("y")).alias(f"xy{i}"))
        for j in range(i, p):
            sums.append(F.sum(F.col("n") * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx{i}_{j}"))
    normal = samples.groupBy("Sector_ID").agg(*sums)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        xtx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
        xty = np.array([row[f"xy{i}"] for i in range(p)])
        full = np.linalg.matrix_rank(xtx) == p
        coef = np.linalg.solve(xtx, xty) if full else [None] * p
        return pd.DataFrame({
            "Sector_ID": [int(row["Sector_ID"])] * p, "Term": terms,
            "N": [int(row["N"])] * p, "Coefficient": [None if c is None else float(c) for c in coef],
        })

    schema = "Sector_ID bigint, Term string, N bigint, Coefficient double"
    return normal.groupBy("Sector_ID").applyInPandas(solve, schema)


def genre_release_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sector least squares of release-day returns on Action/Adventure/Comedy/Drama flags."""
    s = Staged(spark, data_dir).with_stored_prices()
    return genre_effect_regression(s.films, s.stocks, s.fact_sector_returns)
