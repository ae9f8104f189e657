"""Comparing a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("price_lines", "listed_symbols", "sector_map", "movie_catalogue", "catalogue_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None) if len(pdf) else pdf
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(r):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, *, ordered: bool = False, rel: float = 1e-9):
    """Assert the Spark result equals the SQL result (as a multiset unless ``ordered``)."""
    expected_pdf = con.execute(sql).fetchdf()
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns), (list(got_pdf.columns), list(expected_pdf.columns))
    got, exp = rows_of(got_pdf), rows_of(expected_pdf)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)


def sorted_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Rows of ``pdf`` normalised and sorted (NULLs sort apart from values)."""
    return sorted(rows_of(pdf), key=_key)
