"""Table maintenance on stored tables: add a column, delete, update, create, rename keys.

Stored Parquet tables cannot be updated in place, so every change makes a new
version, which takes over the files that the change doesn't touch; readers see the
old table until the new one has committed (see ``TableStore``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentick.plans import ingest
from screentick.plans.models import LISTING_COLUMNS, latest_sector_per_symbol
from screentick.plans.staging import Staged
from screentick.schemas import STOCKS
from screentick.sinks.store import TableStore

DEFAULT_KEY_RENAMES = {"PRN": "PRN_1"}


def add_column_if_missing(store: TableStore, name: str, column: str, dtype: T.DataType) -> DataFrame:
    """Append a nullable ``column`` to stored table ``name`` unless present; its data files stay as they are."""
    store.add_column(name, column, dtype)
    return store.read(name)


def not_allowed(listing: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Rows whose Symbol isn't on the allow-list; NULL symbols aren't among them (SQL NOT IN)."""
    allow = sector_map.where(F.col("Symbol").isNotNull()).select("Symbol")
    return listing.where(F.col("Symbol").isNotNull()).join(allow, "Symbol", "left_anti")


def delete_not_allowed(store: TableStore, name: str, sector_map: DataFrame) -> DataFrame:
    """Delete rows whose symbol isn't allow-listed; only files that hold such rows are rewritten."""
    allow = sector_map.select("Symbol").distinct()
    # A NULL symbol is in neither list: it stays.
    keep = lambda t: t.join(allow, "Symbol", "left_semi").unionByName(t.where(F.col("Symbol").isNull()))
    store.rewrite(name, lambda t: not_allowed(t, sector_map), lambda t: keep(t).select(*t.columns))
    return store.read(name)


def with_mapped_sector(listing: DataFrame, sector_map: DataFrame) -> DataFrame:
    """``listing`` with the mapping's last sector of its symbol as ``__sector``, NULL without a match."""
    mapping = latest_sector_per_symbol(sector_map).withColumnRenamed("Sector_Name", "__sector")
    return listing.join(mapping, "Symbol", "left")


def set_sector_names(listing: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Sector_Name from the mapping's last entry per symbol, NULL without a match."""
    return with_mapped_sector(listing, sector_map).select(
        *[F.col("__sector").alias("Sector_Name") if c == "Sector_Name" else F.col(c) for c in listing.columns]
    )


def update_sector_names(store: TableStore, name: str, sector_map: DataFrame) -> DataFrame:
    """Set every row's sector from the mapping; files whose rows have theirs already stay as they are."""
    changed = lambda t: with_mapped_sector(t, sector_map).where(~F.col("Sector_Name").eqNullSafe(F.col("__sector")))
    store.rewrite(name, changed, lambda t: set_sector_names(t, sector_map))
    return store.read(name)


def rename_keys(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement of keys in ``column``; others and NULLs unchanged."""
    if not mapping:
        return df
    return df.replace(dict(mapping), subset=[column])


def _listing_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, Staged]:
    s = Staged(spark, data_dir)
    store = ingest.warehouse_store(spark)
    store.replace(s.listed_symbols, "listed_symbols")
    return store, s


# -- jobs -----------------------------------------------------------------------------

def table_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listing, then add a NULL Sector_Name column if it is missing."""
    store, _ = _listing_store(spark, data_dir)
    return add_column_if_missing(store, "listed_symbols", "Sector_Name", T.StringType())


def table_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listing, then delete rows whose symbol is not allow-listed."""
    store, s = _listing_store(spark, data_dir)
    return delete_not_allowed(store, "listed_symbols", s.sector_map)


def table_update_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listing with a Sector_Name column, then set it from the mapping."""
    store, s = _listing_store(spark, data_dir)
    add_column_if_missing(store, "listed_symbols", "Sector_Name", T.StringType())
    return update_sector_names(store, "listed_symbols", s.sector_map)


def table_create_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty stocks table with the stocks schema unless it exists."""
    table, _ = ingest.warehouse_store(spark).create_empty(STOCKS, "stocks")
    return table


def remap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks with ticker keys renamed by whole value (default PRN to PRN_1).

    The same renaming is applied to the listing's Symbol and both are stored.
    """
    s = Staged(spark, data_dir)
    store = ingest.warehouse_store(spark)
    store.replace(rename_keys(s.listed_symbols, "Symbol", DEFAULT_KEY_RENAMES), "listed_symbols")
    return store.replace(rename_keys(s.stocks, "Stock_ID", DEFAULT_KEY_RENAMES), "stocks")


def merge_stocks_listing(stocks: DataFrame, listing: DataFrame) -> DataFrame:
    """Stocks joined to distinct listing rows on Stock_ID = Symbol (NULL never matches)."""
    right = listing.select(*LISTING_COLUMNS).distinct().where(F.col("Symbol").isNotNull())
    joined = stocks.join(right, stocks["Stock_ID"] == right["Symbol"])
    return joined.select(
        stocks["Stock_ID"], stocks["Date"], stocks["Close"], stocks["Volume"],
        right["Security_Name"], right["Listing_Exchange"], right["Market_Category"], right["ETF"],
    )


STOCKS_WITH_LISTING_SQL = f"""
WITH s AS ({ingest.LATEST_PRICE_PER_TICKER_DAY_SQL}),
l AS (SELECT DISTINCT * FROM listed_symbols)
SELECT s.Stock_ID, s.Date, s.Close, s.Volume, l.Security_Name, l.Listing_Exchange, l.Market_Category, l.ETF
FROM s JOIN l ON s.Stock_ID = l.Symbol
"""

LISTING_ALLOWED_SQL = """
SELECT * FROM listed_symbols
WHERE Symbol IS NULL OR Symbol IN (SELECT Symbol FROM sector_map WHERE Symbol IS NOT NULL)
"""

LISTING_WITH_SECTOR_SQL = """
SELECT l.*, m.Sector_Name FROM listed_symbols l
LEFT JOIN (SELECT Symbol, arg_max(Sector_Name, entry_no) AS Sector_Name FROM sector_map
           WHERE Symbol IS NOT NULL GROUP BY Symbol) m ON l.Symbol = m.Symbol
"""

LISTING_WITH_EMPTY_SECTOR_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS Sector_Name FROM listed_symbols"


def stocks_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stocks merged with their listing rows; the merged table is stored."""
    s = Staged(spark, data_dir)
    return ingest.warehouse_store(spark).replace(merge_stocks_listing(s.stocks, s.listed_symbols), "stocks_listing")
