"""Staging loads: raw price lines to ``stocks``, raw catalogue to ``movies``.

Both loads are pure DataFrame plans; the jobs at the end of the module read
the raw tables, run the plan and store the result.

Price lines: the hot key is the broad-market fund, refetched again and again.
De-duplication groups by (ticker, day), never by ticker alone, so a
refetched ticker spreads over all its trading days; the latest-fetch rule is
a ``row_number() == 1`` filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle (a map-side cut of superseded lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.functions.columns import (
    has_iso_shape,
    iso_date,
    nan_to_null,
    stock_file_ticker,
    whole_number,
)
from screentick.operators.keys import assign_ids_by_key
from screentick.operators.tags import split_tags, tag_flags, tag_vocabulary, vocabulary_in_order
from screentick.schemas import CATALOGUE_FIELDS, STOCKS
from screentick.session import scratch_path
from screentick.sinks.store import TableStore
from screentick.sources import raw

PRICE_COLUMNS = ["Open", "High", "Low", "Close", "Adj_Close"]
LINE_ID = ["file_path", "fetched_at", "line_no"]


def allowed_symbols(sector_map: DataFrame) -> DataFrame:
    """Distinct tickers of the mapping: the allow-list of tickers to load."""
    return sector_map.where(F.col("Symbol").isNotNull()).select("Symbol").distinct()


def candidate_price_lines(price_lines: DataFrame, sector_map: DataFrame, listed: bool = True) -> DataFrame:
    """Lines the stocks load considers: stocks/NAME.csv, allow-listed, valid date.

    Adds ``Stock_ID`` and the parsed ``Day``; keeps the line identity columns.
    With ``listed`` false, the lines of all tickers that aren't on the allow-list.
    """
    # The prefix test is pushed into the Parquet scan; the exact pattern follows.
    lines = price_lines.where(F.col("file_path").startswith("stocks/") & F.col("Date").isNotNull())
    lines = lines.withColumn("Stock_ID", stock_file_ticker("file_path")).where(F.col("Stock_ID").isNotNull())
    allow = allowed_symbols(sector_map).withColumnRenamed("Symbol", "Stock_ID")
    lines = lines.join(allow, "Stock_ID", "left_semi" if listed else "left_anti")
    return lines.withColumn("Day", iso_date("Date")).where(F.col("Day").isNotNull())


def latest_line_order() -> list:
    return [F.col("fetched_at").desc(), F.col("line_no").desc()]


def price_values() -> list:
    """The six value columns of ``stocks`` from a price line."""
    return [*[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], whole_number("Volume").alias("Volume")]


def load_stocks(price_lines: DataFrame, sector_map: DataFrame, listed: bool = True) -> DataFrame:
    """One row per (Stock_ID, Date): the latest fetched line, then the larger line_no."""
    lines = candidate_price_lines(price_lines, sector_map, listed)
    w = Window.partitionBy("Stock_ID", "Day").orderBy(*latest_line_order())
    latest = lines.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return latest.select("Stock_ID", F.col("Day").alias("Date"), *price_values())


# Reference SQL for DuckDB over the raw tables: the stocks table.
LATEST_PRICE_PER_TICKER_DAY_SQL = """
WITH lines AS (
  SELECT regexp_extract(file_path, '^stocks/([^/]+)\\.csv$', 1) AS Stock_ID,
         TRY_CAST(Date AS DATE) AS Day, *
  FROM price_lines
  WHERE regexp_full_match(file_path, '^stocks/[^/]+\\.csv$')
    AND regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Stock_ID, Day ORDER BY fetched_at DESC, line_no DESC) AS rn
  FROM lines
  WHERE Day IS NOT NULL AND Stock_ID IN (SELECT Symbol FROM sector_map WHERE Symbol IS NOT NULL)
)
SELECT Stock_ID, Day AS Date,
       CASE WHEN lower(CAST(Open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Open END AS Open,
       CASE WHEN lower(CAST(High AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE High END AS High,
       CASE WHEN lower(CAST(Low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Low END AS Low,
       CASE WHEN lower(CAST(Close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Close END AS Close,
       CASE WHEN lower(CAST(Adj_Close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Adj_Close END AS Adj_Close,
       CAST(CASE WHEN lower(CAST(Volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE Volume END AS BIGINT) AS Volume
FROM ranked WHERE rn = 1
"""


def require_columns(df: DataFrame, names: list[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def distinct_catalogue_rows(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with exact copies counted once.

    Rows equal in (file_path, line_no) are copies, so de-duplicating on that
    identity is the same as on all columns and shuffles only the key.
    """
    if "line_no" in catalogue.columns and "file_path" in catalogue.columns:
        return catalogue.dropDuplicates(["file_path", "line_no"])
    return catalogue.distinct()


def dated_rows(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows whose release date has ISO shape, exact copies counted once."""
    return distinct_catalogue_rows(catalogue).where(has_iso_shape("Release_Date"))


def release_dates(catalogue: DataFrame) -> DataFrame:
    """Just the ``Release_Date`` of each cleaned film, without the cost of numbering them."""
    return dated_rows(catalogue).select(iso_date("Release_Date").alias("Release_Date"))


def clean_movies(catalogue: DataFrame) -> DataFrame:
    """Films with ISO-shaped release dates, numbered 1..N by (file_path, line_no)."""
    require_columns(catalogue, ["Release_Date", "Genre"], "the film catalogue")
    numbered = assign_ids_by_key(dated_rows(catalogue), ["file_path", "line_no"], "Movie_ID")
    passthrough = [c for c in CATALOGUE_FIELDS if c not in ("Release_Date", "Genre")]
    return numbered.select(
        "Movie_ID",
        iso_date("Release_Date").alias("Release_Date"),
        *passthrough,
        split_tags("Genre").alias("Genres"),
    )


def movies_with_flags(movies: DataFrame) -> DataFrame:
    """The stored movies table: films plus one 0/1 column per genre token.

    Columns follow the tokens' first appearance; tokens differing only in
    case (or clashing with a column) raise, since Spark names ignore case.
    """
    vocab = vocabulary_in_order(tag_vocabulary(movies, "Movie_ID", "Genres"))
    return tag_flags(movies, "Genres", vocab, drop_tags=False)


# Reference SQL for DuckDB over the raw tables: the cleaned films.
CLEANED_FILMS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM movie_catalogue),
kept AS (SELECT * FROM rows WHERE regexp_full_match(Release_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS BIGINT) AS Movie_ID,
       TRY_CAST(Release_Date AS DATE) AS Release_Date, Title, Overview, Popularity, Vote_Count,
       Vote_Average, Original_Language, Poster_Url,
       CASE WHEN Genre IS NULL THEN []::VARCHAR[]
            ELSE list_filter(string_split(Genre, ', '), lambda x: x <> '') END AS Genres
FROM kept
"""


# -- jobs ---------------------------------------------------------------------

def warehouse_store(spark: SparkSession) -> TableStore:
    """A fresh table store for one job run, under the shared checkpoint folder."""
    return TableStore(spark, scratch_path(spark, "warehouse"))


def price_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load allow-listed per-ticker price files into the stored ``stocks`` table."""
    stocks = load_stocks(raw.price_lines(spark, data_dir), raw.sector_map(spark, data_dir))
    return warehouse_store(spark).replace(stocks.select(*[F.col(f.name).cast(f.dataType) for f in STOCKS]), "stocks")


def movie_catalogue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the film catalogue and store ``movies`` (with genre flag columns).

    Returns the cleaned films with their ``Genres`` list.
    """
    store = warehouse_store(spark)
    films = store.replace(clean_movies(raw.movie_catalogue(spark, data_dir)), "films")
    store.replace(movies_with_flags(films), "movies")
    return films
