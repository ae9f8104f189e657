"""A bit table of hashed keys, to leave out rows before they are shuffled.

The table has a fixed size whatever the number of keys, so it can go to every
task. It never misses a key that was put in. Others pass now and then, and more
of them as the table fills; an exact step must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentick.llm.tables import stored

BITS = 26


def key_filter(keys: DataFrame, column: str | Column) -> np.ndarray:
    """Bit table of a column of 64-bit hashes: ``2**BITS / 8`` bytes.

    Each key sets two bits, which different parts of its hash choose.
    """
    hashed = keys[column] if isinstance(column, str) else column
    mask = (1 << BITS) - 1
    slots = F.array(*(F.shiftrightunsigned(hashed, 64 - BITS * i).bitwiseAND(mask) for i in (1, 2)))
    bits = (
        keys.select(F.explode(slots).alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (BITS - 6), np.uint64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether it may be among the table's keys."""
    found = np.ones(len(hashes), bool)
    for i in (1, 2):
        slot = (hashes.view(np.uint64) >> np.uint64(64 - BITS * i)) & np.uint64((1 << BITS) - 1)
        found &= (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash of id and text: equal only for repeated rows, and never null."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores before those that ``df`` has already."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def split_by_keys(docs: DataFrame, keys: DataFrame, hashed: Column) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose 64-bit hash is surely not in the one column of ``keys``, and all others.

    The bit table is joined as rows of 64 bits, at most ``2**BITS / 64`` of
    them, so it can go to every task and no row of ``docs`` is shuffled.
    """
    word, bits = free_names(docs, "word", "bits")
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - BITS)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    table = keys.groupBy(F.shiftright(slot, 6).alias(word)).agg(F.bit_or(one).alias(bits))
    own = F.shiftrightunsigned(hashed, 64 - BITS)
    joined = docs.join(F.broadcast(table), F.shiftright(own, 6) == F.col(word), "left")
    held = F.coalesce(F.getbit(F.col(bits), own.bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return joined.filter(~held).drop(word, bits), joined.filter(held).drop(word, bits)


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` is not in the one column of ``keys``.

    Only rows that the filter can't clear are shuffled to the keys.
    """
    (key,) = free_names(docs, "key")
    keys = stored(keys.toDF(key).distinct(), "row-keys")
    clear, doubtful = split_by_keys(docs, keys, row_key())
    return clear.unionByName(doubtful.join(keys, row_key() == F.col(key), "left_anti"))


def distinct_rows(docs: DataFrame) -> DataFrame:
    """One row of those with equal id and text; nulls are equal.

    Only rows that the filter can't clear are shuffled.
    """
    keys = docs.select(row_key().alias("key")).groupBy("key").count().filter("count > 1").select("key")
    clear, doubtful = split_by_keys(docs, stored(keys, "repeated-rows"), row_key())
    return clear.unionByName(doubtful.dropDuplicates(["doc_id", "text"]))
