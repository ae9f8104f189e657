"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentick.session import stored


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node each node of ``edges`` (``a``, ``b``) is connected to: ``node``, ``root``.

    Alternates two steps that hang neighbours on their smallest common one, until
    nothing changes; the number of rounds grows with the logarithm of a chain's length.
    The smallest neighbours are written before they are joined, so that Spark can
    split a node with very many edges.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        # Larger neighbours move to the smallest one.
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest-neighbours")
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Smaller neighbours and the node itself move to the smallest one.
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "smallest-neighbours")
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(moved.filter("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
