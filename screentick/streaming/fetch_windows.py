"""Hourly fetch volume as the price-line fetch log streams in.

Spark's stateful aggregation keeps, per (UTC hour, file), the running line
count in its state store; in update mode every micro-batch emits the keys it
changed with their new totals, which replace the stored rows for those keys.
No watermark is set, because every late line must still be counted; the
state is one row per hour and file, which is small next to the lines.
The hourly report sums lines and counts files over the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screentick.sinks.store import TableStore

COUNTS_TABLE = "fetch_hour_file_counts"


def hourly_file_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: lines per (Window_Start, file_path), copies included."""
    hour = F.window("fetched_at", "1 hour").start.alias("Window_Start")
    return lines.groupBy(hour, "file_path").agg(F.count(F.lit(1)).alias("Lines"))


def start_counts(lines: DataFrame, store: TableStore, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    def apply(changed: DataFrame, batch_id: int) -> None:
        if store.exists(COUNTS_TABLE):
            kept = store.read(COUNTS_TABLE).join(changed.select("Window_Start", "file_path"),
                                                 ["Window_Start", "file_path"], "left_anti")
            changed = kept.unionByName(changed)
        store.replace(changed, COUNTS_TABLE)

    writer = hourly_file_counts(lines).writeStream.outputMode("update").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def hourly_report(store: TableStore) -> DataFrame:
    counts = store.read(COUNTS_TABLE)
    return counts.groupBy("Window_Start").agg(
        F.sum("Lines").cast("bigint").alias("Lines"), F.count(F.lit(1)).cast("bigint").alias("Files")
    )


# Reference SQL for DuckDB: the hourly report over the whole table at once.
HOURLY_FETCH_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS Window_Start, count(*) AS Lines, count(DISTINCT file_path) AS Files
FROM price_lines GROUP BY 1
"""
