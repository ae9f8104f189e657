"""SQL over the stored tables, the integrity audit and the scan of unknown CSV files, on made-up rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentick.plans import maintenance, models, warehouse
from screentick.plans.ingest import warehouse_store
from screentick.schemas import struct
from screentick.sources import csv_folder

D1, D2, D3 = (datetime.date(2020, 1, d) for d in (1, 2, 3))


@pytest.fixture(scope="module")
def store(spark):
    store = warehouse_store(spark)
    films = "Movie_ID long, Release_Date date, Title string, Overview string, Popularity double, Vote_Count long, "
    films += "Vote_Average double, Original_Language string, Poster_Url string, Genres array<string>"
    facts = "Date date, Sector_ID long, Average_Close_Price double, Volume long, Previous_Close_Price double"
    tables = {
        "stocks": ([("A", D1), ("A", D1), ("A", D2), ("Z", D1)], "Stock_ID string, Date date"),
        "Dim_Company_Sector": (
            [("A", "A Inc", 1, "Film"), ("B", "B Inc", 2, None), ("B", "B Inc", 1, "Film"), (None, "C Inc", 2, None)],
            "Symbol string, Security_Name string, Sector_ID long, Sector_Name string",
        ),
        "Dim_Time": ([(D1, "Wednesday"), (D2, "Thursday")], "Date date, Weekday string"),
        "Fact_Sector_Stock_Performance": (
            [(D1, 1, 2.0, 10, None), (D2, 1, 5.0, None, 2.0), (D3, 1, 6.0, 10, 5.0)], facts
        ),
        "movies": ([(i, d, *[None] * 7, []) for i, d in ((1, D1), (2, D3), (3, None))], films),
        "Dim_Movie": ([(1,), (1,)], "Movie_ID long"),
    }
    for name, (rows, schema) in tables.items():
        store.replace(spark.createDataFrame(rows, schema), name)
    return store


def test_integrity_audit_counts_every_violating_row(store):
    assert {r.Check_Name: (r.Rows_Checked, r.Violations) for r in warehouse.audit_integrity(store).collect()} == {
        "stocks_key": (4, 2),
        "company_symbol_key": (3, 2),
        "stock_has_company": (4, 1),
        "company_has_stock": (3, 2),
        "fact_in_calendar": (3, 1),
        "release_in_calendar": (2, 1),
        "movie_has_genre": (3, 2),
        "company_has_sector": (4, 2),
    }
    bad = store.read("integrity_violations").where("Check_Name = 'stocks_key'").collect()
    assert [(r.Row_Key, r.Row_Count) for r in bad] == [('{"Stock_ID":"A","Date":"2020-01-01"}', 2)]


def test_statement_gets_its_rows_in_order(store):
    got = warehouse.query_store(store, warehouse.WEEKDAY_CHANGES + "ORDER BY t.Weekday")
    assert list(map(tuple, got.collect())) == [(1, "Thursday", 1, 3.0, None), (1, "Wednesday", 1, None, 10.0)]
    assert warehouse.query_store(store, "SELECT count(*) FROM FACT_MOVIE_IMPACT;").first()[0] == 12


@pytest.mark.parametrize("statement", ["SELECT * FROM nowhere", "SELEC 1", "DROP VIEW stocks", "CREATE TABLE t AS SELECT 1"])
def test_other_statements_raise(store, statement):
    with pytest.raises(PySparkException):
        warehouse.query_store(store, statement)


def test_csv_folder_is_read_whole(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,\"x\ny\"\n", encoding="utf-8")
    records = csv_folder.split_texts(csv_folder.read_texts(spark, str(tmp_path)))
    assert csv_folder.column_names(records) == ["a", "b"]
    assert [r.fields for r in records.where("record_no = 1").collect()] == [["1", "x\ny"]]


def test_views_of_the_caller_stay(spark, store):
    spark.range(3).createOrReplaceTempView("stocks")
    try:
        assert warehouse.query_store(store, "SELECT count(*) FROM stocks").first()[0] == 4
        assert spark.table("stocks").count() == 3
    finally:
        spark.catalog.dropTempView("stocks")


def test_film_and_sector_pairs_are_stored_once(spark):
    store = warehouse_store(spark)
    films = spark.createDataFrame([(i, D1, 1.0, 2.0) for i in range(5)], "Movie_ID long, Release_Date date, Popularity double, Vote_Average double")
    sizes = []
    for companies in (10, 1000):
        rows = spark.range(companies).selectExpr("if(id % 3 = 0, 1L, NULL) AS Sector_ID")
        pairs = store.replace(models.fact_movie_impact(films, rows), "pairs")
        assert pairs.count() == store.rows("pairs") == 5 * companies
        assert pairs.where("Sector_ID = 1 AND Movie_ID = 0").count() == (companies + 2) // 3
        sizes.append(spark.read.parquet(store.current_path("pairs") + "/data").count())
    assert sizes == [10, 10]
    assert store.replace(models.fact_movie_impact(films, rows, distinct_sectors=True), "pairs").count() == 10


def test_changes_leave_other_files(spark):
    store = warehouse_store(spark)
    rows = [("A", None), ("B", "Film"), (None, "Film"), ("Z", None), ("Z", None)]
    listing = spark.createDataFrame(rows, "Symbol string, Sector_Name string")
    entries = spark.createDataFrame([(1, "A", "Old"), (2, "A", "Film"), (3, "B", "Film")], "entry_no long, Symbol string, Sector_Name string")
    store.replace(listing.repartitionByRange(3, "Symbol"), "listing")
    files = lambda: {r[0] for r in store.read("listing").select(F.input_file_name()).distinct().collect()}
    before = files()
    assert sorted(map(tuple, maintenance.delete_not_allowed(store, "listing", entries).na.fill("-").collect())) == [
        ("-", "Film"), ("A", "-"), ("B", "Film")
    ]
    assert before & files()
    updated = maintenance.update_sector_names(store, "listing", entries)
    assert sorted(map(tuple, updated.na.fill("-").collect())) == [("-", "-"), ("A", "Film"), ("B", "Film")]
    path = store.current_path("listing")
    maintenance.update_sector_names(store, "listing", entries)
    assert store.current_path("listing") == path
