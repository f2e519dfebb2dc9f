"""Clusters by subvector dictionaries against plain k-means, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roamscope.llm import centroid_clusters


def plain(points, centroids, rounds):
    nearest = lambda: [min(range(len(centroids)), key=lambda c: (apart(p, centroids[c]), c)) for p in points]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for _ in range(rounds):
        clusters = nearest()
        for c in range(len(centroids)):
            own = [p for p, of in zip(points, clusters) if of == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return [(c, apart(p, centroids[c])) for p, c in zip(points, nearest())], centroids


@pytest.mark.parametrize("values", [2, 9, 100_000])
def test_equals_plain_rounds(spark, values):
    rng = np.random.default_rng(values)
    points = rng.integers(-values, values, (400, 5)).tolist()
    points[50:60] = [points[50]] * 10
    first = [points[0], points[1], points[0], [10**6] * 5, points[7]]
    vectors = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<long>").repartition(5)
    for rounds in (0, 1, 6):
        found, centroids = centroid_clusters.centroid_clusters(vectors, first, rounds)
        expected, last = plain(points, [list(c) for c in first], rounds)
        assert [(r.cluster, r.distance) for r in found.orderBy("vec_id").collect()] == expected
        assert centroids.tolist() == last


def test_blocks_lose_nothing_and_grow_where_vectors_share():
    points = np.random.default_rng(1).integers(0, 3, (2000, 12))
    points[:, 7] = np.arange(2000)
    blocks = centroid_clusters.encode(points)
    assert (np.concatenate([subvectors[codes] for subvectors, codes in blocks], axis=1) == points).all()
    assert [s.shape[1] for s, _ in blocks] == [5, 2, 1, 4]


def test_odd_vectors_and_empty_tables(spark):
    odd = [None, [1.0], [1.0, None], [math.nan, 0.0], [math.inf, 0.0], [0.5, -0.0001], [0.5, -0.0001]]
    table = spark.createDataFrame([(i, v, 7) for i, v in enumerate(odd)] + [(None, [0.1, 0.2], 7)], "vec_id long, embedding array<float>, vector int")
    vectors = centroid_clusters.grid_vectors(table, width=2)
    assert [tuple(r) for r in vectors.orderBy("vec_id").collect()] == [(5, [512, -1]), (6, [512, -1])]
    assert centroid_clusters.centroid_clusters(vectors, [])[0].count() == 0
    assert centroid_clusters.centroid_clusters(vectors.where("false"), [[1, 2]])[0].count() == 0
    with pytest.raises(Exception, match="overflow"):
        centroid_clusters.centroid_clusters(spark.createDataFrame([(1, [1 << 40])], "vec_id long, vector array<long>"), [[1]])[0].count()
