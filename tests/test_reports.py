"""Dashboard reports on small made-up warehouse tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from screentick.plans import reports

D1, D2 = dt.date(2020, 1, 2), dt.date(2020, 1, 3)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(D1, 1, 10.0), (D2, 1, 30.0), (D1, 2, 30.0), (D1, 3, 5.0)]
    return spark.createDataFrame(rows, "Date date, Sector_ID long, Average_Close_Price double")


@pytest.fixture(scope="module")
def companies(spark):
    # Sector 4 has no prices; sectors 1 and 2 have equal peaks.
    rows = [("B", "Bee", "Toys", 1), ("A", "Ant", "Film", 2), ("C", "Cat", "Food", 3), ("Z", "Zoo", "Zinc", 4)]
    return spark.createDataFrame(rows, "Symbol string, Security_Name string, Sector_Name string, Sector_ID long")


@pytest.fixture(scope="module")
def movies(spark):
    # Two films share title and date, and one carries two genres.
    rows = [(1, "Dawn", D1, "War"), (1, "Dawn", D1, "Crime"), (2, "Dawn", D1, "War"), (3, "Dusk", D2, "War")]
    return spark.createDataFrame(rows, "Movie_ID long, Title string, Release_Date date, Genre string")


def test_companies_rank_by_their_sectors_peak(facts, companies):
    got = [tuple(r) for r in reports.top_companies(facts, companies).collect()]
    assert got == [("A", "Ant", "Film", 30.0), ("B", "Bee", "Toys", 30.0), ("C", "Cat", "Food", 5.0)]
    assert [r.Symbol for r in reports.top_companies(facts, companies, k=1).collect()] == ["A"]


def test_companies_by_sector_are_in_name_order(facts, companies):
    got = [(r.Sector_Name, r.Max_Close_Price) for r in reports.companies_by_sector(facts, companies).collect()]
    assert got == [("Film", 30.0), ("Food", 5.0), ("Toys", 30.0)]


def test_newest_films_come_first_once_per_genre(movies):
    assert [r.Title for r in reports.latest_movies(movies, k=2).collect()] == ["Dusk", "Dawn"]
    assert [r.Title for r in reports.movies_by_tag(movies).collect()] == ["Dusk", "Dawn", "Dawn", "Dawn"]


def test_release_day_prices_per_title_and_sector(movies, facts, companies):
    got = [tuple(r) for r in reports.sector_impact_by_movie(movies, facts, companies).collect()]
    assert got == [
        ("Dawn", D1, "Film", 30.0, 30.0, 30.0),
        ("Dusk", D2, "Toys", 30.0, 30.0, 30.0),
        ("Dawn", D1, "Toys", 10.0, 10.0, 10.0),
        ("Dawn", D1, "Food", 5.0, 5.0, 5.0),
    ]
