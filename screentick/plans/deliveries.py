"""Newly downloaded price archives: loading them, and bringing the warehouse up to date with them.

A refresh gives what a full rebuild over old and new lines would, but rewrites
only the months of stocks that the archives touch, and the sector facts from the
first of them on. Merging keeps a maximum per
ticker and day, so archives can come in any order, together or alone, and
again. Which archives are done is noted last; after a stop, the next run
applies the unfinished ones again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.plans.ingest import warehouse_store
from screentick.plans.moments import month_ends, running_facts
from screentick.plans.staging import Staged
from screentick.sinks.store import TableStore
from screentick.sources import price_archives
from screentick.streaming.prices import SECTOR_TABLE, apply_lines

FACTS = "Fact_Sector_Stock_Performance"
COMPANIES = "Dim_Company_Sector"
APPLIED = "applied_archives"
MOMENTS = "sector_moments"

FACT_COLUMNS = ["Date", "Sector_ID", "Average_Close_Price", "Volatility", "Volume", "Previous_Close_Price"]
FACT_FILES = 16


def load_archives(store: TableStore, archives: DataFrame) -> DataFrame:
    """Price lines of ``archives``; what became of each archive goes to ``price_archive_loads``."""
    scanned = store.replace(price_archives.scan_archives(archives), "price_archive_records")
    store.replace(price_archives.archive_report(archives, scanned), "price_archive_loads")
    return price_archives.price_lines(scanned)


def price_archives_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price lines of the downloaded archives."""
    return load_archives(warehouse_store(spark), Staged(spark, data_dir).price_archives)


def _refresh(store: TableStore, lines: DataFrame, sector_map: DataFrame) -> None:
    """Merge lines into the stored prices and renew the facts from the first month they touch."""
    first_day = apply_lines(store, lines, sector_map, store.read(COMPANIES))
    renew_facts(store, store.read(SECTOR_TABLE), first_day)


def renew_facts(store: TableStore, daily: DataFrame, first_day: date | None) -> None:
    """Bring the stored facts up to date with daily sector prices that changed from ``first_day`` on.

    How prices ran until then is taken from the moments stored at the end of
    each sector's months, so no earlier day is computed again.
    """
    if not store.exists(FACTS):
        new = store.replace(running_facts(daily), "renewed_facts")
        store.replace(month_ends(new), MOMENTS)
        # Files by date, so that later changes leave the older ones alone.
        store.replace(new.select(FACT_COLUMNS).repartitionByRange(FACT_FILES, "Date"), FACTS)
    elif first_day is not None:
        month = F.lit(first_day.replace(day=1))
        before = store.read(MOMENTS).where(F.col("Month") < month)
        new = store.replace(running_facts(daily.where(F.col("Date") >= month), before), "renewed_facts")
        # Moments first: after a stop the same lines come again, and need only those of earlier months.
        store.replace_where(MOMENTS, F.col("Month") >= month, month_ends(new))
        store.replace_where(FACTS, F.col("Date") >= month, new.select(FACT_COLUMNS))


def apply_archives(store: TableStore, archives: DataFrame, sector_map: DataFrame) -> None:
    """Apply the archives that the store doesn't hold yet to its stocks and sector facts."""
    done = store.read_batches(APPLIED)
    if done is not None:
        archives = archives.join(done, ["archive_path", "modified_at"], "left_anti")
    new = store.replace(archives.select("archive_path", "modified_at"), "new_archives")
    if new.isEmpty():
        return
    _refresh(store, load_archives(store, archives), sector_map)
    store.append(new, APPLIED)


def refresh_store(store: TableStore, staged: Staged) -> DataFrame:
    """Bring ``store`` up to date with all archives, loading the price lines first if it is new."""
    store.create_if_absent(staged.dim_company_sector, COMPANIES)
    if not store.exists(FACTS):
        _refresh(store, staged.price_lines, staged.sector_map)
    apply_archives(store, staged.price_archives, staged.sector_map)
    return store.read(FACTS)


def warehouse_price_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily sector facts after the downloaded archives; ``folder`` names a warehouse to go on with."""
    store = TableStore(spark, folder) if folder else warehouse_store(spark)
    return refresh_store(store, Staged(spark, data_dir))
