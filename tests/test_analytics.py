"""Quality reports, sector analytics, genre views and release analytics against reference SQL."""

from __future__ import annotations

import pytest

from screentick.plans import analytics, genres, quality, releases
from tests.oracle import assert_same, duck

CASES = [
    (quality.price_lines_quarantine, quality.PRICE_LINE_QUARANTINE_SQL),
    (quality.catalogue_quarantine, quality.CATALOGUE_QUARANTINE_SQL),
    (quality.movie_title_duplicates, quality.TITLE_DUPLICATES_SQL),
    (quality.price_fetch_lateness, quality.FETCH_LATENESS_SQL),
    (quality.price_revisions, quality.PRICE_REVISIONS_SQL),
    (quality.ticker_coverage_gaps, quality.COVERAGE_GAPS_SQL),
    (quality.listing_reconciliation, quality.LISTING_RECONCILIATION_SQL),
    (analytics.sector_monthly_summary, analytics.SECTOR_MONTHLY_SQL),
    (analytics.sector_yearly_performance, analytics.SECTOR_YEARLY_SQL),
    (analytics.sector_membership_summary, analytics.SECTOR_MEMBERSHIP_SQL),
    (analytics.monthly_release_activity, analytics.MONTHLY_RELEASE_ACTIVITY_SQL),
    (analytics.release_trading_min_bounds, analytics.RELEASE_TRADING_MIN_BOUNDS_SQL),
    (analytics.ticker_daily_returns, analytics.TICKER_RETURNS_SQL),
    (analytics.sector_rolling_volatility, analytics.SECTOR_ROLLING_VOLATILITY_SQL),
    (analytics.sector_return_correlation, analytics.SECTOR_CORRELATION_SQL),
    (analytics.benchmark_relative_returns, analytics.BENCHMARK_RELATIVE_SQL),
    (analytics.sector_close_dispersion, analytics.SECTOR_DISPERSION_SQL),
    (genres.movie_genres_long, genres.MOVIE_GENRES_LONG_SQL),
    (genres.genre_vocabulary, genres.GENRE_VOCABULARY_SQL),
    (genres.genre_popularity_by_year, genres.GENRE_POPULARITY_BY_YEAR_SQL),
    (releases.release_next_trading_day, releases.NEXT_TRADING_DAY_SQL),
    (releases.genre_sector_release_returns, releases.GENRE_SECTOR_RELEASE_RETURNS_SQL),
    (releases.release_timing_volatility, releases.RELEASE_TIMING_VOLATILITY_SQL),
    (releases.release_day_volume_ratio, releases.RELEASE_DAY_VOLUME_SQL),
    (releases.release_window_sector_returns, releases.RELEASE_WINDOW_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, rel=1e-7)
