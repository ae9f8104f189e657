"""Data-quality reports on the raw inputs: quarantines, revisions, lateness, coverage.

All of them aggregate on keys that spread the hot broad-market fund across
many groups (ticker and day, file and fetch), and use algebraic aggregates
that Spark pre-combines on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.functions.columns import has_iso_shape, iso_date, nan_to_null, stock_file_ticker, title_key
from screentick.operators.keys import assign_row_ids
from screentick.plans import ingest
from screentick.plans.ingest import (
    CLEANED_FILMS_SQL,
    LATEST_PRICE_PER_TICKER_DAY_SQL,
    allowed_symbols,
    candidate_price_lines,
    latest_line_order,
)
from screentick.plans.sql import with_views
from screentick.plans.staging import Staged

LINE_ID = ["file_path", "fetched_at", "line_no"]


# -- price line quarantine ----------------------------------------------------------

def price_line_reasons(price_lines: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Every distinct line with its Copies and the first reason it is left out.

    Reason is NULL for a used line seen once, 'repeated' for a used line seen
    more than once, else other_file, not_allow_listed, bad_date or superseded.
    """
    lines = price_lines.groupBy(*LINE_ID).agg(
        F.count(F.lit(1)).alias("Copies"), F.first("Date", ignorenulls=False).alias("Date")
    )
    lines = lines.withColumn("Stock_ID", stock_file_ticker("file_path"))
    allow = allowed_symbols(sector_map).select(
        F.col("Symbol").alias("Stock_ID"), F.lit(True).alias("__allowed")
    )
    lines = lines.join(allow, "Stock_ID", "left").withColumn("Day", iso_date("Date"))
    # Only loadable lines compete for their (ticker, day); the rest skip the
    # window so that they never pile up in one NULL-keyed partition.
    loadable = F.col("Stock_ID").isNotNull() & F.col("__allowed").isNotNull() & F.col("Day").isNotNull()
    w = Window.partitionBy("Stock_ID", "Day").orderBy(*latest_line_order())
    ranked = lines.where(loadable).withColumn("__rank", F.row_number().over(w))
    rest = lines.where(~loadable).withColumn("__rank", F.lit(None).cast("int"))
    lines = ranked.unionByName(rest)
    reason = (
        F.when(F.col("Stock_ID").isNull(), "other_file")
        .when(F.col("__allowed").isNull(), "not_allow_listed")
        .when(F.col("Day").isNull(), "bad_date")
        .when(F.col("__rank") > 1, "superseded")
        .when(F.col("Copies") > 1, "repeated")
    )
    return lines.select(*LINE_ID, reason.alias("Reason"), F.col("Copies").cast("bigint"))


def price_lines_quarantine_of(price_lines: DataFrame, sector_map: DataFrame) -> DataFrame:
    return price_line_reasons(price_lines, sector_map).where(F.col("Reason").isNotNull())


PRICE_LINE_QUARANTINE_SQL = """
WITH lines AS (
  SELECT file_path, fetched_at, line_no, count(*) AS Copies, any_value(Date) AS Date FROM price_lines
  GROUP BY file_path, fetched_at, line_no
), tagged AS (
  SELECT *, CASE WHEN regexp_full_match(file_path, '^stocks/[^/]+\\.csv$')
                 THEN regexp_extract(file_path, '^stocks/([^/]+)\\.csv$', 1) END AS Stock_ID,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS Day
  FROM lines
), flagged AS (
  SELECT *, Stock_ID IN (SELECT Symbol FROM sector_map WHERE Symbol IS NOT NULL) AS allowed FROM tagged
), ranked AS (
  SELECT *, CASE WHEN Stock_ID IS NOT NULL AND allowed AND Day IS NOT NULL THEN
              row_number() OVER (PARTITION BY Stock_ID, Day, (Stock_ID IS NOT NULL AND allowed AND Day IS NOT NULL)
                                 ORDER BY fetched_at DESC, line_no DESC) END AS rk
  FROM flagged
)
SELECT file_path, fetched_at, line_no,
       CASE WHEN Stock_ID IS NULL THEN 'other_file' WHEN NOT allowed THEN 'not_allow_listed'
            WHEN Day IS NULL THEN 'bad_date' WHEN rk > 1 THEN 'superseded' ELSE 'repeated' END AS Reason,
       Copies
FROM ranked
WHERE Stock_ID IS NULL OR NOT allowed OR Day IS NULL OR rk > 1 OR Copies > 1
"""


def price_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines the stocks load leaves out, stored beside the stocks table."""
    s = Staged(spark, data_dir)
    store = ingest.warehouse_store(spark)
    store.replace(s.stocks, "stocks")
    return store.replace(price_lines_quarantine_of(s.price_lines, s.sector_map), "stocks_quarantine")


# -- catalogue quarantine -------------------------------------------------------------

def catalogue_quarantine_of(catalogue: DataFrame) -> DataFrame:
    rows = ingest.distinct_catalogue_rows(catalogue).where(~has_iso_shape("Release_Date"))
    reason = F.when(F.col("Release_Date").isNull(), "missing_date").otherwise("bad_date_shape")
    return rows.select("file_path", "line_no", "Release_Date", "Title", reason.alias("Reason"))


CATALOGUE_QUARANTINE_SQL = """
SELECT DISTINCT file_path, line_no, Release_Date, Title,
       CASE WHEN Release_Date IS NULL THEN 'missing_date' ELSE 'bad_date_shape' END AS Reason
FROM movie_catalogue
WHERE Release_Date IS NULL OR NOT regexp_full_match(Release_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""


def catalogue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows dropped by the release-date filter, stored beside the films."""
    s = Staged(spark, data_dir)
    store = ingest.warehouse_store(spark)
    store.replace(s.films, "films")
    return store.replace(catalogue_quarantine_of(s.movie_catalogue), "films_quarantine")


# -- titles ---------------------------------------------------------------------------

def title_duplicates(films: DataFrame) -> DataFrame:
    keyed = films.withColumn("Title_Key", title_key("Title")).where(F.col("Title_Key").isNotNull())
    grouped = keyed.groupBy("Title_Key").agg(
        F.count(F.lit(1)).alias("Films"),
        F.count_distinct("Release_Date").alias("Distinct_Dates"),
        F.min("Movie_ID").alias("First_Movie_ID"),
    )
    return grouped.where(F.col("Films") >= 2).select(
        "Title_Key", F.col("Films").cast("bigint"), F.col("Distinct_Dates").cast("bigint"), "First_Movie_ID"
    )


TITLE_DUPLICATES_SQL = with_views(
    """
    SELECT Title_Key, count(*) AS Films, count(DISTINCT Release_Date) AS Distinct_Dates, min(Movie_ID) AS First_Movie_ID
    FROM (SELECT *, lower(regexp_replace(regexp_replace(Title, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS Title_Key FROM films)
    WHERE Title_Key IS NOT NULL
    GROUP BY Title_Key HAVING count(*) >= 2
    """,
    films=CLEANED_FILMS_SQL,
)


def movie_title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by more than one film, ignoring case and spacing."""
    return title_duplicates(Staged(spark, data_dir).films)


# -- price fetches --------------------------------------------------------------------

def fetch_lateness(price_lines: DataFrame) -> DataFrame:
    day = iso_date("Date")
    grouped = price_lines.groupBy("file_path", "fetched_at").agg(
        F.count(F.lit(1)).alias("Lines"), F.min(day).alias("First_Date"), F.max(day).alias("Last_Date")
    )
    lag_hours = (F.unix_micros("fetched_at") / 1e6 - F.unix_date("Last_Date").cast("double") * 86400.0) / 3600.0
    return grouped.select(
        "file_path", "fetched_at", F.col("Lines").cast("bigint"), "First_Date", "Last_Date",
        F.when(F.col("Last_Date").isNotNull(), lag_hours).alias("Lag_Hours"),
    )


FETCH_LATENESS_SQL = """
WITH l AS (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS Day
           FROM price_lines)
SELECT file_path, fetched_at, count(*) AS Lines, min(Day) AS First_Date, max(Day) AS Last_Date,
       (epoch_us(fetched_at) / 1e6 - epoch(CAST(max(Day) AS TIMESTAMP))) / 3600.0 AS Lag_Hours
FROM l GROUP BY file_path, fetched_at
"""


def price_fetch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched copy of a price file: lines, days covered and arrival lag."""
    return fetch_lateness(Staged(spark, data_dir).price_lines)


def revisions(price_lines: DataFrame, sector_map: DataFrame) -> DataFrame:
    lines = candidate_price_lines(price_lines, sector_map).dropDuplicates(LINE_ID)
    close = nan_to_null("Close")
    grouped = lines.groupBy("Stock_ID", F.col("Day").alias("Date")).agg(
        F.count(F.lit(1)).alias("Deliveries"),
        F.count_distinct(close).alias("Distinct_Closes"),
        F.min(close).alias("Min_Close"),
        F.max(close).alias("Max_Close"),
        F.max_by(close, F.struct("fetched_at", "line_no")).alias("Kept_Close"),
    )
    return grouped.where(F.col("Deliveries") >= 2).select(
        "Stock_ID", "Date", F.col("Deliveries").cast("bigint"), F.col("Distinct_Closes").cast("bigint"),
        "Min_Close", "Max_Close", "Kept_Close",
    )


PRICE_REVISIONS_SQL = with_views(
    """
    WITH l AS (
      SELECT DISTINCT file_path, fetched_at, line_no,
             regexp_extract(file_path, '^stocks/([^/]+)\\.csv$', 1) AS Stock_ID,
             TRY_CAST(Date AS DATE) AS Day, CASE WHEN lower(CAST(Close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Close END AS Close
      FROM price_lines
      WHERE regexp_full_match(file_path, '^stocks/[^/]+\\.csv$')
        AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(Date AS DATE) IS NOT NULL
        AND regexp_extract(file_path, '^stocks/([^/]+)\\.csv$', 1) IN (SELECT Symbol FROM sector_map WHERE Symbol IS NOT NULL)
    ), g AS (
      SELECT Stock_ID, Day AS Date, count(*) AS Deliveries, count(DISTINCT Close) AS Distinct_Closes,
             min(Close) AS Min_Close, max(Close) AS Max_Close
      FROM l GROUP BY Stock_ID, Day HAVING count(*) >= 2
    )
    SELECT g.*, s.Close AS Kept_Close FROM g JOIN stocks s USING (Stock_ID, Date)
    """,
    stocks=LATEST_PRICE_PER_TICKER_DAY_SQL,
)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker days delivered more than once, with the spread of closes and the kept one."""
    s = Staged(spark, data_dir)
    return revisions(s.price_lines, s.sector_map)


# -- coverage and reconciliation ---------------------------------------------------

def coverage_gaps(stocks: DataFrame) -> DataFrame:
    market = assign_row_ids(stocks.select("Date").distinct(), ["Date"], "__idx")
    per_ticker = stocks.groupBy("Stock_ID").agg(
        F.min("Date").alias("First_Date"), F.max("Date").alias("Last_Date"), F.count(F.lit(1)).alias("Present_Days")
    )
    first = market.select(F.col("Date").alias("First_Date"), F.col("__idx").alias("__i0"))
    last = market.select(F.col("Date").alias("Last_Date"), F.col("__idx").alias("__i1"))
    joined = per_ticker.join(first, "First_Date").join(last, "Last_Date")
    market_days = (F.col("__i1") - F.col("__i0") + 1).cast("bigint")
    return joined.select(
        "Stock_ID", "First_Date", "Last_Date", market_days.alias("Market_Days"),
        F.col("Present_Days").cast("bigint"), (market_days - F.col("Present_Days")).cast("bigint").alias("Missing_Days"),
    )


COVERAGE_GAPS_SQL = with_views(
    """
    WITH days AS (SELECT DISTINCT Date FROM stocks),
    t AS (SELECT Stock_ID, min(Date) AS First_Date, max(Date) AS Last_Date, count(*) AS Present_Days FROM stocks GROUP BY Stock_ID)
    SELECT Stock_ID, First_Date, Last_Date,
           (SELECT count(*) FROM days WHERE Date BETWEEN First_Date AND Last_Date) AS Market_Days, Present_Days,
           (SELECT count(*) FROM days WHERE Date BETWEEN First_Date AND Last_Date) - Present_Days AS Missing_Days
    FROM t
    """,
    stocks=LATEST_PRICE_PER_TICKER_DAY_SQL,
)


def ticker_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market trading days each ticker misses between its first and last price."""
    return coverage_gaps(Staged(spark, data_dir).stocks)


def reconcile_listing(price_lines: DataFrame, listing: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Where each symbol occurs: price files, listing, mapping (one shuffle)."""
    priced = price_lines.select(stock_file_ticker("file_path").alias("Symbol")).where(F.col("Symbol").isNotNull())
    priced = priced.distinct().select("Symbol", F.lit(1).alias("p"), F.lit(0).alias("l"), F.lit(0).alias("m"))
    listed = listing.select("Symbol").where(F.col("Symbol").isNotNull()).distinct()
    listed = listed.select("Symbol", F.lit(0).alias("p"), F.lit(1).alias("l"), F.lit(0).alias("m"))
    mapped = sector_map.where(F.col("Symbol").isNotNull()).select(
        "Symbol", F.lit(0).alias("p"), F.lit(0).alias("l"), F.lit(1).alias("m")
    )
    grouped = priced.unionByName(listed).unionByName(mapped).groupBy("Symbol").agg(
        F.max("p").alias("p"), F.max("l").alias("l"), F.sum("m").alias("m")
    )
    return grouped.select(
        "Symbol", (F.col("p") == 1).alias("Has_Prices"), (F.col("l") == 1).alias("Is_Listed"),
        (F.col("m") > 0).alias("Is_Mapped"), F.col("m").cast("bigint").alias("Mapped_Entries"),
    )


LISTING_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT regexp_extract(file_path, '^stocks/([^/]+)\\.csv$', 1) AS Symbol FROM price_lines
           WHERE regexp_full_match(file_path, '^stocks/[^/]+\\.csv$')),
l AS (SELECT DISTINCT Symbol FROM listed_symbols WHERE Symbol IS NOT NULL),
m AS (SELECT Symbol, count(*) AS n FROM sector_map WHERE Symbol IS NOT NULL GROUP BY Symbol),
s AS (SELECT Symbol FROM p UNION SELECT Symbol FROM l UNION SELECT Symbol FROM m)
SELECT s.Symbol, p.Symbol IS NOT NULL AS Has_Prices, l.Symbol IS NOT NULL AS Is_Listed,
       m.Symbol IS NOT NULL AS Is_Mapped, coalesce(m.n, 0) AS Mapped_Entries
FROM s LEFT JOIN p ON s.Symbol = p.Symbol LEFT JOIN l ON s.Symbol = l.Symbol LEFT JOIN m ON s.Symbol = m.Symbol
"""


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per symbol, whether it has prices, a listing and mapping entries."""
    s = Staged(spark, data_dir)
    return reconcile_listing(s.price_lines, s.listed_symbols, s.sector_map)
