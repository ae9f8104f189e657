"""Running sector facts that can be continued from any month.

The volatility of a day is the deviation of all price changes up to it. Number,
mean and summed squared distance from the mean of the changes so far are all it
takes; these moments of two stretches of days combine into those of both. Kept at
each month's end, they let a change in one month be followed up without the months before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentick.plans.models import sector_window

_CARRIED = ["Last_Close_Price", "Changes", "Mean_Change", "Squared_Distance"]


def combined(n: Column, mean: Column, squares: Column, m: Column, other_mean: Column, other: Column) -> list[Column]:
    """Moments of two stretches together; the mean of an empty one may be NULL."""
    total = n + m
    apart = F.coalesce(other_mean - mean, F.lit(0.0))
    return [
        total.alias("Changes"),
        F.when(n == 0, other_mean).when(m == 0, mean).otherwise(mean + apart * m / total).alias("Mean_Change"),
        (squares + other + F.when((n > 0) & (m > 0), apart * apart * n * m / total).otherwise(0.0)).alias("Squared_Distance"),
    ]


def running_facts(daily: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Daily sector facts with the moments of each sector's price changes so far.

    ``before`` holds month ends of the time before ``daily`` begins; without it,
    nothing came before.
    """
    if before is None:
        carried = daily.select("*", *[F.lit(None).cast("double").alias(c) for c in _CARRIED])
    else:
        ends = before.groupBy("Sector_ID").agg(F.max_by(F.struct(*_CARRIED), "Month").alias("end"))
        carried = daily.join(ends, "Sector_ID", "left").select(*daily.columns, *[F.col(f"end.{c}").alias(c) for c in _CARRIED])
    w = sector_window()
    first = F.row_number().over(w) == 1
    previous = F.when(first, F.col("Last_Close_Price")).otherwise(F.lag("Average_Close_Price").over(w))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("Average_Close_Price") - F.col("Previous_Close_Price")
    own = carried.withColumn("Previous_Close_Price", previous).select(
        "*",
        F.count(change).over(so_far).alias("n"),
        F.avg(change).over(so_far).alias("mean"),
        F.coalesce(F.var_pop(change).over(so_far) * F.count(change).over(so_far), F.lit(0.0)).alias("squares"),
    )
    moments = combined(
        F.coalesce("Changes", F.lit(0)).cast("long"), F.col("Mean_Change"), F.coalesce("Squared_Distance", F.lit(0.0)),
        F.col("n"), F.col("mean"), F.col("squares"),
    )
    facts = own.select("Date", "Sector_ID", "Average_Close_Price", "Volume", "Previous_Close_Price", *moments)
    deviation = F.sqrt(F.col("Squared_Distance") / (F.col("Changes") - 1))
    return facts.withColumn("Volatility", F.when(F.col("Changes") > 1, deviation))


def month_ends(facts: DataFrame) -> DataFrame:
    """Per sector and month, its last price and the moments by then."""
    last = F.struct(F.col("Average_Close_Price").alias("Last_Close_Price"), *_CARRIED[1:])
    ends = facts.groupBy("Sector_ID", F.trunc("Date", "month").alias("Month")).agg(F.max_by(last, "Date").alias("end"))
    return ends.select("Sector_ID", "Month", "end.*")
