"""Streaming upkeep of the stocks table and of the daily sector aggregates.

Price lines arrive as Parquet files in a folder. Each micro-batch is merged
into the stored state with the load's own rule: per (ticker, day) the line
with the latest fetched_at, then the larger line_no, then the larger
archive_path (empty for lines that came in no archive), wins. The rule is a
maximum, so applying a batch twice (a replay after a restart) or in another
order gives the same table, and late lines are applied, never dropped.

The sector aggregate is recomputed only for the days a batch touched: a
revised close replaces its old contribution because the day's group is
rebuilt from the upserted stocks, not incremented.

A merge rewrites only the months a batch touches (see ``MonthlyTable``), and
readers never see a half-applied batch; the stream's checkpoint records
which files have been processed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screentick.functions.columns import nan_to_null, whole_number
from screentick.plans.ingest import (
    LATEST_PRICE_PER_TICKER_DAY_SQL,
    PRICE_COLUMNS,
    candidate_price_lines,
    latest_line_order,
)
from screentick.plans.models import COMPANY_DIMENSION_SQL, SECTOR_DAILY_FACT_SQL, sector_daily
from screentick.plans.sql import with_views
from screentick.schemas import PRICE_LINES, STOCKS
from screentick.sinks.months import MonthlyTable
from screentick.sinks.store import TableStore

STATE_TABLE = "stocks_state"
SECTOR_TABLE = "sector_daily"
_STATE_EXTRA = ["fetched_at", "line_no", "archive_path"]


def read_line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None):
    """Price lines arriving as Parquet files under ``folder``, oldest files first."""
    reader = spark.readStream.schema(PRICE_LINES).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _latest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("Stock_ID", "Date").orderBy(*latest_line_order(), F.col("archive_path").desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def batch_candidates(batch: DataFrame, sector_map: DataFrame) -> DataFrame:
    """The batch's loadable lines in stocks shape, plus where each came from."""
    if "archive_path" not in batch.columns:
        batch = batch.withColumn("archive_path", F.lit(""))
    lines = candidate_price_lines(batch, sector_map)
    return _latest(lines.select(
        "Stock_ID", F.col("Day").alias("Date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], whole_number("Volume").alias("Volume"),
        *_STATE_EXTRA,
    ))


def merge_into_state(store: TableStore, candidates: DataFrame) -> DataFrame | None:
    """Upsert stored ``candidates`` into the state; return the months touched, None if there are none."""
    state = MonthlyTable(store, STATE_TABLE)
    months = state.months_of(candidates)
    if not months and state.exists():
        return None
    old = state.read(months)
    state.replace_months(_latest(candidates if old is None else old.unionByName(candidates)), months)
    return state.read(months)


def stocks_from_state(state: DataFrame) -> DataFrame:
    return state.select(*[F.col(f.name).cast(f.dataType) for f in STOCKS])


def refresh_sector_days(store: TableStore, state: DataFrame, companies: DataFrame, days: DataFrame) -> DataFrame:
    """Rebuild the sector aggregate rows of ``days`` from ``state``, which holds their months."""
    touched = stocks_from_state(state).join(days, "Date", "left_semi")
    fresh = sector_daily(touched, companies)
    if store.exists(SECTOR_TABLE):
        kept = store.read(SECTOR_TABLE).join(days, "Date", "left_anti")
        fresh = kept.unionByName(fresh)
    return store.replace(fresh, SECTOR_TABLE)


def apply_lines(
    store: TableStore, lines: DataFrame, sector_map: DataFrame, companies: DataFrame | None = None
) -> date | None:
    """Merge price lines into the stored stocks and, with ``companies``, into the sector aggregate.

    Returns the first day that had lines, None if there were none.
    """
    candidates = store.replace(batch_candidates(lines, sector_map), "incoming_lines")
    state = merge_into_state(store, candidates)
    if companies is not None and state is not None:
        refresh_sector_days(store, state, companies, candidates.select("Date").distinct())
    return candidates.agg(F.min("Date")).first()[0]


def start_upsert(
    lines: DataFrame,
    sector_map: DataFrame,
    store: TableStore,
    checkpoint: str,
    companies: DataFrame | None = None,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream; with ``companies`` also keep the sector aggregate."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_lines(store, batch, sector_map, companies)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_stocks(store: TableStore) -> DataFrame:
    state = MonthlyTable(store, STATE_TABLE).read()
    return store.spark.createDataFrame([], STOCKS) if state is None else stocks_from_state(state)


def stored_sector_daily(store: TableStore) -> DataFrame:
    return store.read(SECTOR_TABLE).select("Date", "Sector_ID", "Average_Close_Price", "Volume")


# Reference SQL for DuckDB: the sector aggregate once every line has arrived.
SECTOR_DAILY_AFTER_STREAM_SQL = with_views(
    "SELECT Date, Sector_ID, Average_Close_Price, Volume FROM f",
    stocks=LATEST_PRICE_PER_TICKER_DAY_SQL, Dim_Company_Sector=COMPANY_DIMENSION_SQL, f=SECTOR_DAILY_FACT_SQL,
)
