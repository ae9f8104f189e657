"""Staging loads, dimensions, facts and reports against reference SQL."""

from __future__ import annotations

import pytest

from screentick.plans import ingest, models, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (ingest.price_files_ingest, ingest.LATEST_PRICE_PER_TICKER_DAY_SQL, False),
    (ingest.movie_catalogue_ingest, ingest.CLEANED_FILMS_SQL, False),
    (warehouse.symbols_enrich, models.ENRICHED_LISTING_SQL, False),
    (warehouse.dim_company_sector, models.COMPANY_DIMENSION_SQL, False),
    (warehouse.dim_movie, models.MOVIE_GENRE_DIMENSION_SQL, False),
    (warehouse.fact_sector_performance, models.SECTOR_PERFORMANCE_FROM_RAW_SQL, False),
    (warehouse.fact_sector_returns, models.SECTOR_RETURNS_FROM_RAW_SQL, False),
    (warehouse.fact_movie_impact, models.FILM_SECTOR_PAIRS_SQL, False),
    (warehouse.dim_time, models.CALENDAR_FROM_RAW_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)
