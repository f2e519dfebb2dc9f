"""Exact search for the largest inner products with a pivot table.

One more component, sqrt(M - |x|^2) with the largest squared norm M, puts all
candidates on a sphere and leaves inner products with queries as they are; the
largest product then belongs to the nearest candidate.  The distances of every
vector to a few dozen pivots are computed once.  By the triangle inequality
the largest difference between a query's and a candidate's is a lower bound on
their distance, hence an upper bound on the product.  Candidates are evaluated
in the order of their bounds until the next bound is below the worst of the
best products found: the rest cannot enter the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.frames import over_batches, staged
from roamscope.llm.vectors import best, blocks, matrix, meet, sharded, usable_vectors
from roamscope.sources.tables import read_table

STEP = 512


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those
    chosen so far."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, most: int = 10, pivots: int = 32, pivot_sample: int = 2000
) -> DataFrame:
    """The ``most`` largest integer inner products of each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector`` (integers).
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id, a query never finds its own id, and gets all candidates if
    they are fewer.  Of vectors of different length, the shorter counts as
    filled up with zeros.  Pivots are chosen from ``pivot_sample`` vectors;
    they only affect how many candidates are evaluated.
    """
    vectors = staged(vectors, "vectors")
    square = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
    size, width, largest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(F.expr(square))).first()
    if not size:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))

    def on_sphere(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(largest - (points**2).sum(1), 0))])

    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(pivot_sample).toArrow()
    table = choose_pivots(on_sphere(matrix(sample["vector"], width)), pivots)

    def with_distances(place) -> callable:
        def compute(batch: pa.RecordBatch) -> list:
            return [*batch.columns, list(distances(place(matrix(batch.column(1), width)), table))]

        return compute

    level = lambda points: np.column_stack([points, np.zeros(len(points))])
    schema = "vec_id BIGINT, vector ARRAY<BIGINT>, to_pivots ARRAY<DOUBLE>"
    indexed = staged(over_batches(vectors, schema, with_distances(on_sphere)), "pivot-table")
    asked = staged(over_batches(queries.select("vec_id", "vector"), schema, with_distances(level)), "queries")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right["vec_id"].to_numpy()
        points, wanted = matrix(right["vector"], width), matrix(left["vector"], width)
        ours, theirs = matrix(right["to_pivots"], len(table)), matrix(left["to_pivots"], len(table))
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query_id, query, to_pivots in zip(left["vec_id"].to_pylist(), wanted, theirs):
            apart = np.abs(ours - to_pivots).max(axis=1, initial=0)
            # Half a unit covers rounding: products are integers.
            at_most = (query @ query + largest - apart**2) / 2 + 0.5
            order = np.argsort(-at_most)
            order = order[ids[order] != query_id]
            near, scores = np.empty(0, np.int64), np.empty(0)
            for i in range(0, len(order), STEP):
                if len(scores) == most and at_most[order[i]] < scores[-1]:
                    break
                near = np.concatenate([near, ids[order[i : i + STEP]]])
                scores = np.concatenate([scores, points[order[i : i + STEP]] @ query])
                top = np.lexsort((near, -scores))[:most]
                near, scores = near[top], scores[top]
            rows.append((np.full(len(near), query_id), near, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    shards = blocks(size)
    found = meet(asked, sharded(indexed, shards), asked.count(), shards, search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    return best(found, most)


def embedding_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, on a grid of 1/1024."""
    usable = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    grid = usable.select("vec_id", F.expr("transform(vector, x -> floor(1024 * x))").alias("vector"))
    return exact_neighbours(grid, grid.where("vec_id % 100 = 0"))
