"""Clustering against plain rounds over all vectors."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np

from screentick.llm.centroid_clusters import cluster_vectors, embedding_clusters


def expected(rows, clusters, rounds, dimensions):
    good = [
        (i, [math.floor(1024 * float(x)) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = np.array([v for _, v in good], np.int64)
    order = sorted(range(len(good)), key=lambda j: (hashlib.sha256(f"3:{good[j][0]}".encode()).hexdigest(), good[j][1]))
    centroids = vectors[order[:clusters]].copy()
    for number in range(rounds + 1):
        squares = ((vectors[:, None, :] - centroids[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        if number < rounds:
            for k in range(len(centroids)):
                mine = vectors[nearest == k]
                if len(mine):
                    centroids[k] = [int(s) // len(mine) for s in mine.sum(0)]
    distance = squares.min(1)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted(
        (i, int(k), int(d), int(distance[nearest == k].sum()), int(distance.sum()), sha[k])
        for (i, _), k, d in zip(good, nearest, distance)
    )


def clustered(frame, **options):
    return sorted(tuple(r) for r in cluster_vectors(frame, **options).collect())


def test_equals_plain_rounds_on_odd_embeddings(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()]
    assert sorted(tuple(r) for r in embedding_clusters(spark, odd).collect()) == expected(rows, 8, 10, 64)


def test_ties_repeated_rows_and_bad_vectors(spark):
    rng = random.Random(3)
    # A coarse grid: many equal vectors and equal distances.
    rows = [(i, [rng.randint(-2, 2) / 2, rng.randint(-2, 2) / 2]) for i in range(300)]
    rows += rows[:20] + [(900, None), (901, [1.0]), (902, [1.0, None]), (903, [float("nan"), 0.0]), (904, [0.0, float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS block")
    for clusters, rounds in ((5, 6), (1, 2), (8, 0)):
        found = clustered(frame.repartition(3), clusters=clusters, rounds=rounds, dimensions=2)
        assert found == expected(rows, clusters, rounds, 2)


def test_fewer_vectors_than_clusters_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r[0], r[2]) for r in clustered(frame, dimensions=2)] == [(1, 0), (2, 0)]
    assert clustered(frame.limit(0), dimensions=2) == []
