"""A stored table kept in one part per calendar month.

An update writes only the months it touches, to a new place, and then replaces
the table's index: a small stored table that names the folder of each month.
Readers go through the index, so they see all of an update or none of it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentick.sinks.store import TableStore


class MonthlyTable:
    def __init__(self, store: TableStore, name: str, day: str = "Date"):
        self.store, self.name, self.day = store, name, day

    def _index(self) -> dict[date, str]:
        """Folder of each stored month."""
        if not self.exists():
            return {}
        return {r.month: r.folder for r in self.store.read(self.name).collect()}

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def months_of(self, df: DataFrame) -> list[date]:
        """First days of the months that ``df`` has rows in."""
        return [r[0] for r in df.select(F.trunc(self.day, "month")).distinct().collect()]

    def read(self, months: list[date] | None = None) -> DataFrame | None:
        """The whole table, or only some months of it; None if it holds nothing there."""
        folders = [f for m, f in self._index().items() if months is None or m in months]
        return self.store.spark.read.parquet(*folders) if folders else None

    def replace_months(self, df: DataFrame, months: list[date]) -> None:
        """Make ``df`` the content of ``months``, which have to hold all its rows; other months stay."""
        root = self.store.new_version_path(f"{self.name}_months")
        parts = df.withColumn("month", F.trunc(self.day, "month")).hint("rebalance", "month")
        parts.write.partitionBy("month").parquet(root)
        index = self._index() | {m: f"{root}/month={m.isoformat()}" for m in months}
        self.store.replace(self.store.spark.createDataFrame(sorted(index.items()), "month date, folder string"), self.name)
