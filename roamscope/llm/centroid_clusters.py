"""Exact k-means over integer vectors, by dictionaries of subvectors.

Vectors are stored in chunks.  A chunk cuts its dimensions into blocks and keeps
each block as a dictionary of the distinct subvectors there and one code per
vector, without loss.  A block grows by a dimension as long as vectors still
share subvectors.  In each round, the distance of every subvector to every
centroid is computed once; a vector's distance is the sum over its codes.  New
centroids come from how often a cluster uses each subvector, so no vector is put
together again.

All sums are whole numbers: results do not depend on the order of work.  Only
sums for each cluster leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.frames import over_batches, staged
from roamscope.llm.vectors import FINITE, matrix
from roamscope.sources.tables import read_table

# A block takes in another dimension if its subvectors then still serve so many
# vectors each, on average.
SHARED_BY = 8
# Squared distances of vectors of up to 256 such components fit 64 bits.
LARGEST_COMPONENT = 1 << 26

Blocks = list[tuple[np.ndarray, np.ndarray]]


def encode(points: np.ndarray) -> Blocks:
    """For each block its distinct subvectors and every vector's code."""
    blocks, start, codes = [], 0, None
    for dimension in range(points.shape[1] + 1):
        if dimension < points.shape[1]:
            _, own = np.unique(points[:, dimension], return_inverse=True)
            joint = own if codes is None else np.unique(codes * (own.max() + 1) + own, return_inverse=True)[1]
            if codes is None or (joint.max() + 1) * SHARED_BY <= len(points):
                codes = joint
                continue
        _, first = np.unique(codes, return_index=True)
        blocks.append((points[first, start:dimension], codes))
        if dimension < points.shape[1]:
            start, codes = dimension, own
    return blocks


def distances(blocks: Blocks, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    total, start = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for subvectors, codes in blocks:
        part = centroids[:, start : start + subvectors.shape[1]]
        total += ((subvectors[:, None] - part) ** 2).sum(axis=2)[codes]
        start += subvectors.shape[1]
    return total


def cluster_sums(blocks: Blocks, clusters: np.ndarray, count: int) -> np.ndarray:
    """For each cluster how many vectors it has, then their sum."""
    sums = [np.bincount(clusters, minlength=count)[:, None]]
    for subvectors, codes in blocks:
        uses = np.bincount(clusters * len(subvectors) + codes, minlength=count * len(subvectors))
        sums.append(uses.reshape(count, -1) @ subvectors)
    return np.concatenate(sums, axis=1)


def _encoded(vectors: DataFrame, width: int) -> DataFrame:
    def pack(batch: pa.RecordBatch) -> list:
        if not batch.num_rows:
            return [[]] * 4
        points = matrix(batch.column(1), width).astype(np.int64)
        if np.abs(points).max() > LARGEST_COMPONENT:
            raise ValueError(f"components beyond {LARGEST_COMPONENT} would overflow squared distances")
        blocks = encode(points)
        ids = batch.column(0).to_numpy().astype("<i8").tobytes()
        subvectors = [s.astype("<i8").tobytes() for s, _ in blocks]
        return [[ids], [[s.shape[1] for s, _ in blocks]], [subvectors], [[c.astype("<u4").tobytes() for _, c in blocks]]]

    schema = "ids BINARY, widths ARRAY<INT>, subvectors ARRAY<BINARY>, codes ARRAY<BINARY>"
    return staged(over_batches(vectors.select("vec_id", "vector"), schema, pack), "subvectors")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Blocks]]:
    for batch in batches:
        for ids, widths, subvectors, codes in zip(*(c.to_pylist() for c in batch.columns)):
            blocks = [
                (np.frombuffer(s, "<i8").reshape(-1, width), np.frombuffer(c, "<u4").astype(np.int64))
                for width, s, c in zip(widths, subvectors, codes)
            ]
            yield np.frombuffer(ids, "<i8"), blocks


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, blocks in _chunks(batches):
            total += cluster_sums(blocks, distances(blocks, centroids).argmin(axis=1), len(centroids))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "part": total.ravel()})

    sums = encoded.mapInArrow(add_up, "place INT, part BIGINT").groupBy("place").agg(F.sum("part")).collect()
    total = np.zeros(len(centroids) * (centroids.shape[1] + 1), np.int64)
    for place, part in sums:
        total[place] = part
    counts, total = np.split(total.reshape(len(centroids), -1), [1], axis=1)
    return np.where(counts > 0, total // np.maximum(counts, 1), centroids)


def centroid_clusters(vectors: DataFrame, centroids: list[list[int]], rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to its nearest centroid after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers, as many as each
    of the first ``centroids`` has.  A round assigns all vectors (ties go to
    the first centroid) and moves every centroid to the floor of its vectors'
    mean; one without vectors stays.  Returns ``vec_id``, ``cluster`` and
    ``distance`` (squared), and the last centroids.  A row that repeats
    another is a vector of its own.  Without centroids there are no clusters,
    and no rows.
    """
    if not len(centroids):
        return vectors.where("false").selectExpr("vec_id", "0 AS cluster", "0L AS distance"), np.empty((0, 0), np.int64)
    placed = np.array(centroids, np.int64)
    encoded = _encoded(vectors, placed.shape[1])
    for _ in range(rounds):
        before, placed = placed, _moved(encoded, placed)
        if (before == placed).all():  # further rounds would change nothing
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _chunks(batches):
            apart = distances(blocks, placed)
            nearest = apart.argmin(axis=1)
            columns = {"vec_id": ids, "cluster": nearest.astype(np.int32), "distance": apart[np.arange(len(ids)), nearest]}
            yield pa.RecordBatch.from_pydict(columns)

    return encoded.mapInArrow(assign, "vec_id BIGINT, cluster INT, distance BIGINT"), placed


def grid_vectors(embeddings: DataFrame, width: int, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component the floor of ``scale`` times
    the original.  Vectors of another length, null or with null or non-finite
    components are left out, and so are rows without an id."""
    chosen = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = chosen.where(f"vec_id IS NOT NULL AND size(vector) = {width}").where(FINITE)
    return usable.select("vec_id", F.transform("vector", lambda x: F.floor(scale * x)).alias("vector"))


def embedding_clusters(spark: SparkSession, tables_dir: str, count: int = 8, seed: int = 3) -> DataFrame:
    """Every embedding with its cluster, how tight that is, and a digest by
    which two runs can compare centroids.  The first centroids are vectors
    picked by a hash of ``seed`` and the id."""
    vectors = grid_vectors(read_table(spark, tables_dir, "embeddings"), width=64)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(count).collect()
    assigned, centroids = centroid_clusters(vectors, [row["vector"] for row in first])
    assigned = staged(assigned, "clusters")
    # One row for each cluster.
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    rows = [
        (cluster, inertia.get(cluster), total, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    summary = spark.createDataFrame(rows, "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
