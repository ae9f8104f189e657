"""Scalar column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two ASCII digits joined by hyphens, nothing around them.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A per-ticker price file: folder stocks, a non-empty name, lower-case .csv.
STOCK_FILE_PATTERN = r"\Astocks/([^/]+)\.csv\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_iso_shape(c: str | Column) -> Column:
    """True when the text has the shape YYYY-MM-DD; NULL text gives false."""
    return F.coalesce(col_(c).rlike(ISO_DATE_SHAPE), F.lit(False))


def iso_date(c: str | Column) -> Column:
    """The date named by ISO-shaped text, NULL for other shapes or impossible days."""
    c = col_(c)
    return F.when(has_iso_shape(c), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_iso_date(c: str | Column) -> Column:
    """True when the text is ISO-shaped and names a real calendar day."""
    return iso_date(c).isNotNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def whole_number(c: str | Column) -> Column:
    """A double holding a whole number, as bigint; NaN and NULL give NULL."""
    return nan_to_null(c).cast("bigint")


def stock_file_ticker(path: str | Column) -> Column:
    """Ticker of a ``stocks/NAME.csv`` path (case and dots kept), else NULL."""
    p = col_(path)
    return F.when(p.rlike(STOCK_FILE_PATTERN), F.regexp_extract(p, STOCK_FILE_PATTERN, 1))


def file_stem(path: str | Column) -> Column:
    """File name without its folder and without a final ``.csv`` extension."""
    name = F.regexp_extract(col_(path), r"([^/]*)\z", 1)
    return F.regexp_replace(name, r"\.csv\z", "")


def title_key(title: str | Column) -> Column:
    """Title with outer white space removed, inner runs made one space, lower case."""
    squeezed = F.regexp_replace(col_(title), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; NULL when either is NULL or previous is 0."""
    cur, prev = col_(current), col_(previous)
    return F.when(prev != 0, (cur - prev) / prev * 100.0)


def full_weekday(d: str | Column) -> Column:
    """Full English weekday name with a capital initial, e.g. Tuesday."""
    return F.date_format(col_(d), "EEEE")
