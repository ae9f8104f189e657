"""Explicit schemas of the raw inputs and of the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TS, DT, B = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.DateType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per data line of a fetched per-ticker price file.
PRICE_LINES = struct(
    ("file_path", S), ("fetched_at", TS), ("line_no", L), ("Date", S),
    ("Open", D), ("High", D), ("Low", D), ("Close", D), ("Adj_Close", D), ("Volume", D),
)

# The exchange listing, twelve columns under their own names.
LISTING_COLUMNS = [
    "Nasdaq_Traded", "Symbol", "Security_Name", "Listing_Exchange", "Market_Category", "ETF",
    "Round_Lot_Size", "Test_Issue", "Financial_Status", "CQS_Symbol", "NASDAQ_Symbol", "NextShares",
]
LISTED_SYMBOLS = struct(*[(c, D if c == "Round_Lot_Size" else S) for c in LISTING_COLUMNS])

# Hand-kept ticker-to-sector list; entry_no gives its order.
SECTOR_MAP = struct(("entry_no", L), ("Symbol", S), ("Sector_Name", S))

# The nine catalogue columns of a delivered CSV file, in file order.
CATALOGUE_FIELDS = [
    "Release_Date", "Title", "Overview", "Popularity", "Vote_Count", "Vote_Average",
    "Original_Language", "Genre", "Poster_Url",
]
CATALOGUE_TYPES = {"Popularity": D, "Vote_Count": L, "Vote_Average": D}

# One row per catalogue CSV record as read with a header.
MOVIE_CATALOGUE = struct(
    ("file_path", S), ("line_no", L),
    *[(c, CATALOGUE_TYPES.get(c, S)) for c in CATALOGUE_FIELDS],
)

# Newly delivered catalogue files, whole.
CATALOGUE_FILES = struct(("file_path", S), ("modified_at", TS), ("content", S))

# Downloaded zip archives of per-ticker price files, whole.
PRICE_ARCHIVES = struct(("archive_path", S), ("modified_at", TS), ("content", T.BinaryType()))

RAW_SCHEMAS = {
    "price_lines": PRICE_LINES,
    "listed_symbols": LISTED_SYMBOLS,
    "sector_map": SECTOR_MAP,
    "movie_catalogue": MOVIE_CATALOGUE,
    "catalogue_files": CATALOGUE_FILES,
    "price_archives": PRICE_ARCHIVES,
}

# The cleaned daily price table.
STOCKS = struct(
    ("Stock_ID", S), ("Date", DT), ("Open", D), ("High", D), ("Low", D),
    ("Close", D), ("Adj_Close", D), ("Volume", L),
)

# The cleaned film table.
MOVIES = struct(
    ("Movie_ID", L), ("Release_Date", DT), ("Title", S), ("Overview", S), ("Popularity", D),
    ("Vote_Count", L), ("Vote_Average", D), ("Original_Language", S), ("Poster_Url", S),
    ("Genres", T.ArrayType(S, True)),
)
