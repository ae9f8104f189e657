"""Every version of the stocks table: what was known about a ticker's day, and from when to when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.plans import ingest
from screentick.plans.staging import Staged

VALUES = [*ingest.PRICE_COLUMNS, "Volume"]


def price_versions(price_lines: DataFrame, sector_map: DataFrame) -> DataFrame:
    """One row per version of a (Stock_ID, Date), valid from the fetch that brought it to the next change.

    Windows run per ticker and day, so a ticker that is fetched again and again
    spreads over all its days. Fetches that repeat the values before them are dropped.
    """
    lines = ingest.candidate_price_lines(price_lines, sector_map).select(
        "Stock_ID", F.col("Day").alias("Date"), F.col("fetched_at").alias("Valid_From"), "line_no", *ingest.price_values()
    )
    fetches = lines.groupBy("Stock_ID", "Date", "Valid_From").agg(F.max_by(F.struct(*VALUES), "line_no").alias("values"))
    by_fetch = Window.partitionBy("Stock_ID", "Date").orderBy("Valid_From")
    before = fetches.withColumn("before", F.lag("values").over(by_fetch))
    # A struct is only missing before the first fetch, so that one always counts as changed.
    versions = before.where(~F.col("values").eqNullSafe(F.col("before")))
    return versions.withColumn("Valid_To", F.lead("Valid_From").over(by_fetch)).select(
        "Stock_ID", "Date", "Valid_From", "Valid_To", "values.*"
    )


def stocks_as_of(versions: DataFrame, when: datetime) -> DataFrame:
    """The stocks table as it was known at a point in time."""
    known = (F.col("Valid_From") <= F.lit(when)) & (F.col("Valid_To").isNull() | (F.col("Valid_To") > F.lit(when)))
    return versions.where(known).drop("Valid_From", "Valid_To")


def stocks_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of ``stocks``; ``stocks_as_of`` reads a past state from it."""
    s = Staged(spark, data_dir)
    return ingest.warehouse_store(spark).replace(price_versions(s.price_lines, s.sector_map), "stocks_history")
