"""Gap-free row numbers and dense surrogate keys without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead, rows are range-partitioned on the order key, sorted within
partitions and materialised (so the sampled range bounds and the row order
are fixed even if a task is retried); each partition's size is counted, and
a row's number is its partition's offset plus its place in the partition.
Only one count per partition reaches the driver-side plan, as a broadcast
table of at most ``num_partitions`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentick.session import cut_lineage

_PID, _MID, _OFFSET = "__pid", "__mid", "__offset"


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def assign_row_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in ``order`` (ties in any order), without gaps.

    The result does not depend on how ``df`` is partitioned as long as the
    order key is unique.
    """
    ordered = _order_columns(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered))
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFFSET),
    ).fillna(0, subset=[_OFFSET])
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(id_col, (F.col(_OFFSET) + local_index + 1).cast("bigint"))
        .drop(_PID, _MID, _OFFSET)
    )


def assign_ids_by_key(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Number the rows of ``df`` 1..N in order of their unique, non-NULL ``key`` columns.

    Only the key columns are sorted and written; the other columns, however
    long, are joined to the numbers afterwards.
    """
    return df.join(assign_row_ids(df.select(*key), key, id_col), list(key))


def dense_keys(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Add ``key_col``: dense rank from 1 of ``value_col`` over its distinct values.

    Values sort ascending in binary order with NULL last; equal values share
    a key. Distinct values are numbered once, then joined back null-safely.
    """
    values = df.select(value_col).distinct()
    keyed = assign_row_ids(values, [F.col(value_col).asc_nulls_last()], key_col)
    keyed = keyed.withColumnRenamed(value_col, "__value")
    joined = df.join(keyed, df[value_col].eqNullSafe(keyed["__value"]), "left")
    return joined.drop("__value")
