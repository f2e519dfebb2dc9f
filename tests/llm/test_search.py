"""Vector searches and the URL filter against brute force, on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamscope.llm import exact_search, graph_search, url_filter, vectors


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    made = rng.normal(size=(600, 12)).round(3)
    made[100:220] = made[100]
    return made


@pytest.fixture
def embeddings(spark, rows):
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 12), (903, [math.inf] * 12), (5, rows[5].tolist())]
    table = [(i, row.tolist()) for i, row in enumerate(rows)] + odd
    return spark.createDataFrame(table, "vec_id long, embedding array<float>")


def nearest(table, query, most):
    scores = table @ table[query]
    return [i for i in np.lexsort((np.arange(len(table)), -scores)) if i != query][:most]


@pytest.mark.parametrize("block", [4096, 150])
def test_exact_search(embeddings, rows, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    grid = vectors.usable_vectors(embeddings).select("vec_id", F.expr("transform(vector, x -> floor(1024 * x))").alias("vector"))
    found = exact_search.exact_neighbours(grid, grid.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    table = np.floor(1024 * rows.astype(np.float32).astype(float))
    for query in range(0, 600, 50):
        assert [r.vec_id for r in found if r.query_id == query] == nearest(table, query, 10)


def test_graph_search(embeddings, rows, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 250)
    usable = vectors.usable_vectors(embeddings)
    found = graph_search.near_neighbours(usable, usable.where("vec_id % 20 = 0")).collect()
    table = rows.astype(np.float32).astype(float)
    hits = [len({r.vec_id for r in found if r.query_id == q} & set(nearest(table, q, 20))) for q in range(0, 600, 20)]
    assert sum(hits) >= 0.95 * 20 * len(hits)
    assert all(math.isclose(r.score, table[r.query_id] @ table[r.vec_id], abs_tol=1e-9) for r in found)


def test_no_vectors(embeddings):
    none = vectors.usable_vectors(embeddings).where("false")
    assert exact_search.exact_neighbours(none, none).count() == 0
    assert graph_search.near_neighbours(none, none).count() == 0


def test_url_rules_and_models(spark):
    urls = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1#a": ("example.net", "/de/1", "net/", "block"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://example.com/de/9": ("example.com", "/de/9", "example.com/de/", "block"),
        "http://badexample.com/de/9": ("badexample.com", "/de/9", None, None),
        "http://x.net": ("x.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    more = [f"http://good{i}.org/fr/news/{i}" for i in range(40)] + [f"http://pills{i}.net/win/{i}" for i in range(40)]
    more += ["http://good99.org/en/news/4", "http://pills99.com/win/3"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *more])], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judged_urls(pages).collect()}
    assert len(found) == len(urls) + len(more)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") and verdict in (None, row.verdict)
    assert [found[len(found) - 2].verdict, found[len(found) - 1].verdict] == ["allow", "block"]
    assert url_filter.judged_urls(pages.where("false")).count() == 0


@pytest.mark.parametrize("apart", [3, 50])
def test_graph_search_across_clusters(spark, apart):
    rng = np.random.default_rng(apart)
    table = (apart * rng.normal(size=(10, 1, 16)) + rng.normal(size=(10, 400, 16))).reshape(-1, 16)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(table)], "vec_id long, vector array<double>")
    found = graph_search.near_neighbours(frame, frame.where("vec_id % 20 = 0")).collect()
    hits = [len({r.vec_id for r in found if r.query_id == q} & set(nearest(table, q, 20))) for q in range(0, 4000, 20)]
    assert sum(hits) >= 0.95 * 20 * len(hits)
