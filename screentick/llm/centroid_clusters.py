"""K-means over integer vectors, exact, with heaps of bounds.

A vector keeps its cluster for sure while the distance to its own centroid is
below that to any other. That gap shrinks by no more than the centroids drift:
its own centroid's drift plus the largest drift of the others, each round. So
a vector's gap is measured once and stored as an expiry, the gap plus the drift
that its cluster has accumulated by then, and stays valid until the cluster's
accumulated drift reaches it. Each cluster keeps its vectors in heap order of
their expiry: the expired ones stand first, are taken off, compared with all
centroids exactly, and put on the heap of their new cluster.

In Spark, vectors are stored in blocks of a few thousand, dealt to tasks once and
kept there. A heap is a set of runs, rows with the members of one block in order of
expiry. A round reads the runs whose first member has expired, joins them with their
blocks, and writes new runs and what each moved vector adds to the sum of
its cluster. Runs without an expired member aren't touched, and nothing but
centroids and their sums passes through Spark's driver. Blocks that are lost with an
executor are read again.

Components are whole numbers, so sums, centroids and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
# Components become floor(SCALE * x).
SCALE = 1024
SEED_PREFIX = "3:"
BLOCK_ROWS = 4096
# Squared distances of vectors with smaller components fit a long.
MOST_COMPONENT = 1 << 27
# Relative size of the errors that gaps and drifts, as doubles, may gather.
_SLACK = 1e-9

_BLOCKS = "block long, ids array<long>, components array<int>"
_RUNS = (
    "block long, cluster int, first_expiry double, members array<int>, expiries array<double>,"
    " joined long, added array<long>"
)
_PLACED = "vec_id long, cluster int, distance long"


_RUN_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("cluster", pa.int32()),
        ("first_expiry", pa.float64()),
        ("members", pa.list_(pa.int32())),
        ("expiries", pa.list_(pa.float64())),
        ("joined", pa.int64()),
        ("added", pa.list_(pa.int64())),
    ]
)


def whole_vectors(vectors: DataFrame, dimensions: int, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of the right length without null or non-finite components, as whole numbers."""
    x = F.col(vector_col)
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE))
    return vectors.filter((F.size(x) == dimensions) & good).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.cast("array<long>").alias("components")
    )


def vector_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Vectors in rows of up to BLOCK_ROWS; a component too large for exact sums raises."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            ids = pa.concat_arrays([b.column("vec_id") for b in waiting])
            parts = pa.concat_arrays([b.column("components").flatten() for b in waiting]).to_numpy()
            if np.abs(parts).max() >= MOST_COMPONENT:
                raise ValueError(f"vector components must stay below {MOST_COMPONENT // SCALE}")
            whole = [pa.array([number]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in (ids, pa.array(parts.astype(np.int32))))]
            return pa.RecordBatch.from_arrays(whole, names=["block", "ids", "components"])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                yield block()
                waiting, number = [], number + 1
        if sum(b.num_rows for b in waiting):
            yield block()

    return vectors.mapInArrow(blocks, _BLOCKS)


def first_centroids(vectors: DataFrame, clusters: int, seed_prefix: str) -> np.ndarray:
    """The vectors with the smallest SHA-256 of the prefix and their id, at most ``clusters``."""
    digest = F.sha2(F.concat(F.lit(seed_prefix), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "components").limit(clusters).collect()
    return np.array([r.components for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for k, centroid in enumerate(centroids):
        away = vectors - centroid
        out[:, k] = np.einsum("ij,ij->i", away, away)
    return out


def assign(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the smaller number) and its gap to the next one.

    The gap is the least distance to another centroid less that to the nearest.
    """
    squares = squared_distances(vectors, centroids)
    nearest = np.argmin(squares, axis=1)
    rows = np.arange(len(vectors))
    own = np.sqrt(squares[rows, nearest].astype(float))
    if len(centroids) == 1:
        return nearest, np.full(len(vectors), np.inf)
    squares[rows, nearest] = np.iinfo(np.int64).max
    other = np.sqrt(squares.min(axis=1).astype(float))
    return nearest, other - own - _SLACK * (1 + other + own)


def shrinkage(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster's vectors may shrink as the centroids move."""
    drift = np.sqrt(((new - old) ** 2).sum(axis=1).astype(float)) * (1 + _SLACK)
    others = [np.delete(drift, k).max(initial=0.0) for k in range(len(drift))]
    return drift + np.array(others)


def rescan(blocks: DataFrame, runs: DataFrame | None, centroids: np.ndarray, drifted: np.ndarray) -> DataFrame:
    """Take expired vectors off the given runs and put them where they belong now.

    Without runs, all vectors are new. Returns runs, each with how many vectors
    joined its cluster in its block (those that left it count as less) and the
    sum of their components.
    """
    clusters, dimensions = centroids.shape

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                vectors = columns["components"][i].values.to_numpy().reshape(-1, dimensions).astype(np.int64)
                if "runs" not in columns:
                    left, kept = np.arange(len(vectors)), []
                    before = np.full(len(vectors), -1)
                else:
                    left, before, kept = [], [], []
                    for run in columns["runs"][i]:
                        cluster = run["cluster"].as_py()
                        members, expiries = run["members"].values.to_numpy(), run["expiries"].values.to_numpy()
                        expired = int(np.searchsorted(expiries, drifted[cluster], "right"))
                        left.append(members[:expired])
                        before.append(np.full(expired, cluster))
                        kept.append((cluster, members[expired:], expiries[expired:]))
                    left, before = np.concatenate(left), np.concatenate(before)
                now, gaps = assign(vectors[left], centroids)
                expiries = drifted[now] + gaps
                moved = now != before
                for cluster in range(clusters):
                    mine = now == cluster
                    parts = [(m, e) for k, m, e in kept if k == cluster] + [(left[mine], expiries[mine])]
                    members, expiry = (np.concatenate(x) for x in zip(*parts))
                    came, went = mine & moved, (before == cluster) & moved
                    if len(members) == 0 and not went.any():
                        continue
                    order = np.argsort(expiry, kind="stable")
                    added = vectors[left[came]].sum(axis=0) - vectors[left[went]].sum(axis=0)
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "block": columns["block"][i].as_py(),
                                "cluster": cluster,
                                "first_expiry": float(expiry[order[0]]) if len(order) else None,
                                "members": members[order].astype(np.int32),
                                "expiries": expiry[order],
                                "joined": int(came.sum()) - int(went.sum()),
                                "added": added,
                            }
                        ],
                        schema=_RUN_SCHEMA,
                    )

    if runs is None:
        given = blocks.select("block", "components")
    else:
        of_block = runs.groupBy("block").agg(F.collect_list(F.struct("cluster", "members", "expiries")).alias("runs"))
        given = blocks.select("block", "components").join(of_block.hint("shuffle_hash"), "block")
    return given.mapInArrow(scanned, _RUNS)


def with_members(runs: DataFrame) -> DataFrame:
    """Without the runs that only tell what a cluster lost."""
    return runs.filter(F.col("first_expiry").isNotNull())


def placed(blocks: DataFrame, runs: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's cluster and squared distance to its centroid."""
    dimensions = centroids.shape[1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vectors = batch.column("components")[i].values.to_numpy().reshape(-1, dimensions).astype(np.int64)
                cluster = np.empty(len(vectors), np.int32)
                for run in batch.column("runs")[i]:
                    cluster[run["members"].values.to_numpy()] = run["cluster"].as_py()
                away = vectors - centroids[cluster]
                distance = np.einsum("ij,ij->i", away, away)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(cluster), pa.array(distance)],
                    names=["vec_id", "cluster", "distance"],
                )

    of_block = runs.groupBy("block").agg(F.collect_list(F.struct("cluster", "members")).alias("runs"))
    return blocks.join(of_block.hint("shuffle_hash"), "block").select("ids", "components", "runs").mapInArrow(rows, _PLACED)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed_prefix: str = SEED_PREFIX,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector with its cluster after ``rounds`` rounds and its squared distance.

    Rows whose vector is null, has another number of components, or a null or
    non-finite one have no result. Components are taken as ``floor(1024 * x)``.
    Clusters start at the vectors with the smallest SHA-256 of ``seed_prefix``
    and the id; with fewer vectors than clusters, there are only as many. Equal
    distances go to the smaller cluster number; a cluster without vectors keeps its
    centroid. Repeated rows count each time; a null id stays null and is never a
    start before others. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, id_col, vector_col)
    centroids = first_centroids(whole, clusters, seed_prefix)
    if len(centroids) == 0:
        return spark.createDataFrame([], f"{_PLACED}, cluster_inertia long, inertia long, centroid_sha256 string")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(vector_blocks(whole, dimensions), "vector-blocks").repartition(tasks, "block").persist()
    sums, counts = np.zeros(centroids.shape, object), [0] * len(centroids)
    drifted = np.zeros(len(centroids))
    fresh = stored(rescan(blocks, None, centroids, drifted), "cluster-runs")
    runs = with_members(fresh)
    for _ in range(rounds):
        # As many rows as the centroids have components.
        changes = fresh.select("cluster", "joined", F.posexplode("added")).groupBy("cluster", "pos")
        for row in changes.agg(F.sum("joined").alias("joined"), F.sum("col").alias("added")).collect():
            sums[row.cluster, row.pos] += row.added
            if row.pos == 0:
                counts[row.cluster] += row.joined
        moved = np.array([[s // n for s in of] if n else old for of, n, old in zip(sums.tolist(), counts, centroids.tolist())], np.int64)
        drifted = drifted + shrinkage(centroids, moved)
        centroids = moved
        over = F.col("first_expiry") <= F.element_at(F.array(*map(F.lit, drifted.tolist())), F.col("cluster") + 1)
        fresh = stored(rescan(blocks, runs.filter(over), centroids, drifted), "cluster-runs")
        runs = runs.filter(~over).unionByName(with_members(fresh))
    assigned = stored(placed(blocks, runs, centroids), "clustered-vectors")
    blocks.unpersist()
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    by_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(r.cluster_inertia for r in by_cluster)
    of_cluster = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, inertia, shas[r.cluster]) for r in by_cluster],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters."""
    return cluster_vectors(corpus_table(spark, data_dir, "embeddings"))
