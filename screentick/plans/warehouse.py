"""Jobs that build, store and report on the star schema.

Each ``(spark, data_dir)`` job reads the raw tables of ``data_dir`` and
returns a DataFrame. Model jobs store their table in a fresh table store
under the shared checkpoint folder and return the stored copy.

``build_warehouse`` writes the eight tables in dependency order, reading
each stored upstream table back instead of recomputing it, so the lineage
of every table is cut at the previous one. ``rebuild_derived`` replaces
the five derived tables from the current staging tables; ``resume_build``
creates only the tables that have no complete version yet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.plans import ingest, models, reports
from screentick.plans.staging import Staged
from screentick.schemas import STOCKS
from screentick.sinks.store import TableStore, repeated

STAGING_TABLES = ("movies", "stocks", "symbols_valid_meta")
DERIVED_TABLES = (
    "Dim_Movie", "Dim_Company_Sector", "Fact_Sector_Stock_Performance", "Fact_Movie_Impact", "Dim_Time",
)
WAREHOUSE_TABLES = STAGING_TABLES + DERIVED_TABLES


def _store(spark: SparkSession) -> TableStore:
    return ingest.warehouse_store(spark)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return _store(spark).replace(df, name)


# -- single-model jobs ----------------------------------------------------------

def symbols_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed listing rows labelled with their sector (symbols_valid_meta)."""
    return _stored(spark, Staged(spark, data_dir).symbols, "symbols_valid_meta")


def dim_company_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dimension, stored ordered by Security_Name then Symbol."""
    dim = Staged(spark, data_dir).dim_company_sector.orderBy(*models.company_order())
    return _stored(spark, dim, "Dim_Company_Sector")


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre dimension for Action, Adventure, Comedy and Drama."""
    return _stored(spark, Staged(spark, data_dir).dim_movie, "Dim_Movie")


def fact_sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sector mean close, volume, previous mean and expanding volatility."""
    return _stored(spark, Staged(spark, data_dir).fact_sector_performance, "Fact_Sector_Stock_Performance")


def fact_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sector facts with the percentage change from the previous row."""
    return _stored(spark, Staged(spark, data_dir).fact_sector_returns, "Fact_Sector_Returns")


def fact_movie_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's scores paired with every company row's sector."""
    return _stored(spark, Staged(spark, data_dir).fact_movie_impact(), "Fact_Movie_Impact")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar from the first release date to the last trading day."""
    return _stored(spark, Staged(spark, data_dir).dim_time, "Dim_Time")


# -- reports --------------------------------------------------------------------

def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Staged(spark, data_dir).with_stored_prices()
    return reports.top_companies(s.fact_sector_performance, s.dim_company_sector)


def companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Staged(spark, data_dir).with_stored_prices()
    return reports.companies_by_sector(s.fact_sector_performance, s.dim_company_sector)


def latest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_movies(Staged(spark, data_dir).dim_movie)


def movies_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movies_by_tag(Staged(spark, data_dir).dim_movie)


def sector_impact_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Staged(spark, data_dir)
    return reports.sector_impact_by_movie(s.dim_movie, s.fact_sector_performance, s.dim_company_sector)


# -- whole-warehouse builds -----------------------------------------------------

def _derived_builders(store: TableStore) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the five derived tables from the stored staging tables."""

    def films() -> DataFrame:
        return store.read("movies").select(*ingest_film_columns())

    def companies() -> DataFrame:
        return store.read("Dim_Company_Sector")

    return {
        "Dim_Movie": lambda: models.dim_movie(films()),
        "Dim_Company_Sector": lambda: models.dim_company_sector(store.read("symbols_valid_meta")).orderBy(
            *models.company_order()
        ),
        "Fact_Sector_Stock_Performance": lambda: models.fact_sector_performance(store.read("stocks"), companies()),
        "Fact_Movie_Impact": lambda: models.fact_movie_impact(films(), companies()),
        "Dim_Time": lambda: models.dim_time(films(), store.read("stocks")),
    }


def ingest_film_columns() -> list[str]:
    return ["Movie_ID", "Release_Date", "Title", "Overview", "Popularity", "Vote_Count",
            "Vote_Average", "Original_Language", "Poster_Url", "Genres"]


def _staging_builders(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], DataFrame]]:
    s = Staged(spark, data_dir)
    return {
        "movies": lambda: ingest.movies_with_flags(s.films),
        "stocks": lambda: s.stocks.select(*[F.col(f.name).cast(f.dataType) for f in STOCKS]),
        "symbols_valid_meta": lambda: s.symbols,
    }


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def build_into(
    store: TableStore, spark: SparkSession, data_dir: str, *, only_missing: bool = False, names=WAREHOUSE_TABLES
) -> list[tuple]:
    """Build the eight tables, or those in ``names``, into ``store``; returns (name, rows, action) per table.

    With ``only_missing`` a table that already has a complete version is kept.
    Any failing step raises at once.
    """
    out = []
    builders = {**_staging_builders(spark, data_dir), **_derived_builders(store)}
    for name in names:
        if only_missing and store.exists(name):
            out.append((name, store.rows(name), "kept"))
            continue
        store.replace(builders[name](), name)
        out.append((name, store.rows(name), "built"))
    return out


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight warehouse tables in one run and report them."""
    built = build_into(_store(spark), spark, data_dir)
    return _summary(spark, [(n, c, True) for n, c, _ in built], "Table_Name string, Row_Count bigint, Exists boolean")


def rebuild_derived(store: TableStore) -> list[tuple]:
    """Replace all five derived tables from the stored staging tables."""
    out = []
    for name, build in _derived_builders(store).items():
        store.replace(build(), name)
        out.append((name, store.rows(name)))
    return out


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then rebuild the five derived tables so that none is stale."""
    store = _store(spark)
    build_into(store, spark, data_dir)
    return _summary(spark, rebuild_derived(store), "Table_Name string, Row_Count bigint")


def warehouse_resume(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Create only the missing tables of the warehouse in ``folder``, or of a new one; complete ones are kept."""
    return resume_into(TableStore(spark, folder) if folder else _store(spark), spark, data_dir)


def resume_into(store: TableStore, spark: SparkSession, data_dir: str) -> DataFrame:
    built = build_into(store, spark, data_dir, only_missing=True)
    return _summary(spark, built, "Table_Name string, Row_Count bigint, Action string")


def warehouse_cleanup(spark: SparkSession, data_dir: str, min_age: float = 0) -> DataFrame:
    """Build the warehouse, renew its derived tables, and free what the outdated versions take.

    One row per outdated version with its size; see ``TableStore.clean_up``.
    ``min_age`` spares versions younger than so many seconds.
    """
    store = _store(spark)
    build_into(store, spark, data_dir)
    rebuild_derived(store)
    return store.clean_up(min_age)


# -- SQL ------------------------------------------------------------------------

# Every pair of a film and a company row; its rows are made only for a statement that names it.
PAIRS = "Fact_Movie_Impact"
UNPAIRED_TABLES = tuple(n for n in WAREHOUSE_TABLES if n != PAIRS)

WEEKDAY_CHANGES = """
SELECT f.Sector_ID, t.Weekday, count(*) AS Trading_Rows,
       avg(f.Average_Close_Price - f.Previous_Close_Price) AS Mean_Change, avg(f.Volume) AS Mean_Volume
FROM Fact_Sector_Stock_Performance f JOIN Dim_Time t ON f.Date = t.Date
GROUP BY f.Sector_ID, t.Weekday
"""


def query_store(store: TableStore, statement: str) -> DataFrame:
    """Answer one SELECT statement over the stored tables by name.

    Anything else, and a statement that names an unknown table, raises.
    """
    spark = store.spark
    tables = {name: store.read(name) for name in store.tables()}
    if PAIRS not in tables:
        tables[PAIRS] = repeated(_derived_builders(store)[PAIRS]())
    # The caller's own views of these names come back afterwards.
    views = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    hidden = {name: spark.table(name) for name in tables if name.lower() in views}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    try:
        # Only a query can stand in brackets, so nothing that changes a table gets past this line.
        spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
        return spark.sql(statement)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view in hidden.items():
            view.createOrReplaceTempView(name)


def warehouse_sql(spark: SparkSession, data_dir: str, statement: str = WEEKDAY_CHANGES) -> DataFrame:
    """Build the warehouse and answer ``statement``; by default, how sectors move by weekday."""
    store = _store(spark)
    build_into(store, spark, data_dir, names=UNPAIRED_TABLES)
    return query_store(store, statement)


# -- audits ---------------------------------------------------------------------

SAMPLE_ROWS = 5


def audit_store(store: TableStore, spark: SparkSession, names=WAREHOUSE_TABLES) -> DataFrame:
    """Existence, row count and ordered-sample size of each warehouse table."""
    rows = []
    for name in names:
        if not store.exists(name):
            rows.append((name, False, None, None))
            continue
        rows.append((name, True, store.rows(name), len(store.sample(name, SAMPLE_ROWS).collect())))
    return spark.createDataFrame(rows, "Table_Name string, Exists boolean, Row_Count bigint, Sample_Rows bigint")


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then audit its eight tables and store the audit."""
    store = _store(spark)
    build_into(store, spark, data_dir)
    return store.replace(audit_store(store, spark), "warehouse_audit")


def _shared_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Keys that several rows have, with the number of rows."""
    return rows.groupBy(*key).count().where("count > 1")


def _keys_without(rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """Keys of ``rows`` that ``others`` lacks, with the number of rows; a NULL is never found."""
    return rows.groupBy(key).count().join(others.select(F.col(other_key).alias(key)).distinct(), key, "left_anti")


def audit_integrity(store: TableStore) -> DataFrame:
    """Check keys and references between the stored tables.

    One row per check; the violating keys go to ``integrity_violations``.
    """
    stocks, companies, days = store.read("stocks"), store.read("Dim_Company_Sector"), store.read("Dim_Time")
    facts, films = store.read("Fact_Sector_Stock_Performance"), store.read("movies").select("Movie_ID", "Release_Date")
    listed, released = companies.where("Symbol IS NOT NULL"), films.where("Release_Date IS NOT NULL")
    no_sector = companies.where("Sector_Name IS NULL").groupBy("Symbol", "Security_Name").count()
    checks = {
        "stocks_key": (stocks, _shared_keys(stocks, "Stock_ID", "Date")),
        "company_symbol_key": (listed, _shared_keys(listed, "Symbol")),
        "stock_has_company": (stocks, _keys_without(stocks, "Stock_ID", listed, "Symbol")),
        "company_has_stock": (listed, _keys_without(listed, "Symbol", stocks, "Stock_ID")),
        "fact_in_calendar": (facts, _keys_without(facts, "Date", days, "Date")),
        "release_in_calendar": (released, _keys_without(released, "Release_Date", days, "Date")),
        "movie_has_genre": (films, _keys_without(films, "Movie_ID", store.read("Dim_Movie"), "Movie_ID")),
        "company_has_sector": (companies, no_sector),
    }
    totals, violations = [], []
    for name, (rows, bad) in checks.items():
        check = F.lit(name).alias("Check_Name")
        totals.append(rows.agg(F.count("*").alias("Rows_Checked")).select(check, "Rows_Checked"))
        key = F.to_json(F.struct(*[c for c in bad.columns if c != "count"])).alias("Row_Key")
        violations.append(bad.select(check, key, F.col("count").alias("Row_Count")))
    bad = store.replace(reduce(DataFrame.unionByName, violations), "integrity_violations")
    counts = bad.groupBy("Check_Name").agg(F.sum("Row_Count").alias("Violations"))
    return reduce(DataFrame.unionByName, totals).join(counts, "Check_Name", "left").fillna(0, ["Violations"])


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and check the keys and references between its tables."""
    store = _store(spark)
    build_into(store, spark, data_dir, names=UNPAIRED_TABLES)
    return audit_integrity(store)
