"""Multi-valued tag attributes: split, long view, vocabulary and 0/1 flags.

Tags travel as ``array<string>`` inside the plans; the long view is an
``posexplode`` and the wide view one ``select`` of ``array_contains`` flags,
so no Python runs per row. Only the tag vocabulary is brought back, since each
tag becomes a column name of the wide view.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentick.operators.keys import assign_row_ids

# Genres are joined by exactly a comma and a space in the catalogue.
GENRE_DELIMITER = ", "


def split_tags(c: str, delimiter: str = GENRE_DELIMITER):
    """Split text on an exact delimiter; empty tokens dropped, NULL gives []."""
    parts = F.split(F.col(c), re.escape(delimiter))
    return F.coalesce(F.filter(parts, lambda t: t != ""), F.array().cast("array<string>"))


def tags_long(df: DataFrame, id_col: str, tags_col: str, tag_name: str = "Genre") -> DataFrame:
    """One row per (id, tag) with Position from 1 in list order."""
    return df.select(id_col, F.posexplode(tags_col).alias("__pos", tag_name)).select(
        id_col, (F.col("__pos") + 1).cast("bigint").alias("Position"), tag_name
    )


def tag_vocabulary(df: DataFrame, id_col: str, tags_col: str, tag_name: str = "Genre") -> DataFrame:
    """Distinct tags in order of first appearance, with how many ids carry each.

    First appearance is the smallest id holding the tag, then its place in
    that id's list. Aggregated per tag with a partial (map-side) step.
    """
    long = tags_long(df, id_col, tags_col, tag_name)
    per_tag = long.groupBy(tag_name).agg(
        F.min(F.struct(F.col(id_col), F.col("Position"))).alias("__first"),
        F.count_distinct(id_col).alias("Films"),
    )
    ordered = per_tag.select(
        tag_name,
        F.col("__first")[id_col].alias("First_Movie_ID"),
        F.col("__first")["Position"].alias("First_Position"),
        F.col("Films").cast("bigint").alias("Films"),
    )
    numbered = assign_row_ids(ordered, ["First_Movie_ID", "First_Position"], "Order_No")
    return numbered.select(tag_name, "Order_No", "First_Movie_ID", "First_Position", "Films")


def check_flag_names(tags: Sequence[str], existing: Sequence[str], prefix: str = "") -> list[str]:
    """Column names for tag flags; raise when two differ only in case or clash."""
    names = [f"{prefix}{t}" for t in tags]
    seen: dict[str, str] = {c.lower(): c for c in existing}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ValueError(f"tag column {name!r} clashes with column {seen[key]!r} (names are case-insensitive)")
        seen[key] = name
    return names


def tag_flags(
    df: DataFrame,
    tags_col: str,
    tags: Sequence[str],
    *,
    prefix: str = "",
    drop_tags: bool = True,
) -> DataFrame:
    """Append one 0/1 int column per tag, in the given order, in one projection."""
    base = [c for c in df.columns if not (drop_tags and c == tags_col)]
    names = check_flag_names(tags, base, prefix)
    flags = [
        F.coalesce(F.array_contains(F.col(tags_col), t).cast("int"), F.lit(0)).alias(n)
        for t, n in zip(tags, names)
    ]
    return df.select(*[F.col(c) for c in base], *flags)


def vocabulary_in_order(vocab: DataFrame, tag_name: str = "Genre") -> list[str]:
    """Bring back the ordered vocabulary, whose tags become column names."""
    return [r[0] for r in vocab.orderBy("Order_No").select(tag_name).collect()]
