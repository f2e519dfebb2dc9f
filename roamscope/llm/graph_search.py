"""Approximate nearest neighbours by a robust-pruned directed graph.

Each shard of the vectors gets a graph.  A greedy search for every vector
proposes its neighbours; of these, one is kept only if no kept neighbour is
much nearer to it than the vector itself is (relaxed by a factor), so that the
few edges lead in different directions.  Queries walk each shard's graph with
a beam of the nearest vectors found so far.  A walk starts from the nearest of
many landmarks, spread over the whole shard: vectors in far-apart clusters have
no edges to each other.

Inner products are searched as distances: one more component puts all vectors
on a sphere.  Equal vectors are one node of the graph, with all their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.frames import staged
from roamscope.llm.vectors import best, blocks, matrix, meet, sharded, usable_vectors
from roamscope.sources.tables import read_table

DEGREE = 32
RELAXED = 1.2
BUILD_BEAM = 48
SEARCH_BEAM = 160
AT_ONCE = 512
WIDTH = 4
STARTS = 32
# A walk costs little more in a larger graph, so few large shards are best;
# this size bounds a task's memory and the time to build one.
SHARD_ROWS = 16_384


def landmarks(size: int) -> int:
    """How many of a graph's first nodes are landmarks.  A group of more nodes
    than one has edges can be cut off from the rest; there are at least as many
    landmarks as such groups."""
    return -(-size // DEGREE)


def spread_out(points: np.ndarray) -> np.ndarray:
    """An order of ``points`` that begins with the landmarks, each the farthest
    from all before it."""
    chosen, squares = [0], (points**2).sum(1)
    nearest = np.full(len(points), np.inf, points.dtype)
    while len(chosen) < landmarks(len(points)):
        last = chosen[-1]
        nearest = np.minimum(nearest, squares + squares[last] - 2 * points @ points[last])
        nearest[last] = -np.inf
        chosen.append(int(nearest.argmax()))
    others = np.ones(len(points), bool)
    others[chosen] = False
    return np.concatenate([chosen, np.flatnonzero(others)])


def walk(points: np.ndarray, graph: np.ndarray, wanted: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a greedy search finds for each row of
    ``wanted``, nearest first, and their squared distances (less the row's
    own square).  It starts from the nearest landmarks; each step follows the
    edges of the ``WIDTH`` nearest nodes that were not followed yet."""
    squares = (points**2).sum(1)
    count, beam = len(wanted), min(beam, len(points))
    rows = np.arange(count)[:, None]
    marks = landmarks(len(points))
    apart = squares[:marks] - 2 * wanted @ points[:marks].T
    starts = np.argsort(apart, axis=1)[:, : min(STARTS, beam)]
    nodes = np.zeros((count, beam), np.int64)
    far = np.full((count, beam), np.inf, points.dtype)
    nodes[:, : starts.shape[1]] = starts
    far[:, : starts.shape[1]] = apart[rows, starts]
    followed = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(points)), bool)
    seen[rows, starts] = True
    active = np.arange(count)
    while len(active):
        here = rows[: len(active)]
        ahead = np.where(followed[active], np.inf, far[active])
        chosen = np.argpartition(ahead, min(WIDTH, beam) - 1, axis=1)[:, :WIDTH]
        live = np.isfinite(ahead[here, chosen])
        followed[active[:, None], chosen] = True
        near = np.where(live[:, :, None], graph[nodes[active[:, None], chosen]], starts[active, :1, None]).reshape(len(active), -1)
        near.sort(axis=1)
        fresh = ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        row, place = np.nonzero(fresh)
        reached = near[row, place]
        seen[active[row], reached] = True
        distance = np.full(near.shape, np.inf, points.dtype)
        distance[row, place] = squares[reached] - 2 * np.einsum("ij,ij->i", points[reached], wanted[active[row]])
        every = np.concatenate([far[active], distance], axis=1)
        keep = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        far[active] = every[here, keep]
        nodes[active] = np.concatenate([nodes[active], near], axis=1)[here, keep]
        followed[active] = np.concatenate([followed[active], np.zeros(near.shape, bool)], axis=1)[here, keep]
        active = active[(~followed[active] & np.isfinite(far[active])).any(axis=1)]
    order = np.argsort(far, axis=1)
    return nodes[rows, order], far[rows, order]


def pruned(points: np.ndarray, of: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for the nodes ``of``, out of the
    ``proposed`` ones; free places hold the node itself."""
    rows = np.arange(len(of))
    near = points[proposed] - points[of][:, None]
    distance = (near**2).sum(2)
    between = distance[:, :, None] + distance[:, None] - 2 * near @ near.transpose(0, 2, 1)
    left = np.where(proposed == of[:, None], np.inf, distance)
    kept = np.tile(of[:, None], (1, DEGREE))
    for place in range(DEGREE):
        pick = left.argmin(axis=1)
        live = np.isfinite(left[rows, pick])
        if not live.any():
            break
        kept[live, place] = proposed[rows, pick][live]
        left[(RELAXED**2 * between[rows, pick] <= distance) | (proposed == proposed[rows, pick][:, None])] = np.inf
    return kept


def build_graph(points: np.ndarray, rounds: int = 2) -> np.ndarray:
    """DEGREE edges for each node.  Starts from random edges; every round
    searches all nodes, prunes what it found, then adds edges back."""
    size = len(points)
    random = np.random.default_rng(size)
    graph = random.integers(0, size, (size, DEGREE))
    for _ in range(rounds):
        forward = graph.copy()
        for i in range(0, size, AT_ONCE):
            of = np.arange(i, min(i + AT_ONCE, size))
            found, _ = walk(points, graph, points[of], BUILD_BEAM)
            forward[of] = pruned(points, of, np.concatenate([found, graph[of]], axis=1))
        # Edges back: up to 2 * DEGREE for a node, taken in random order.
        source, target = np.repeat(np.arange(size), DEGREE), forward.ravel()
        mixed = random.permutation(len(source))
        mixed = mixed[np.argsort(target[mixed], kind="stable")]
        source, target = source[mixed], target[mixed]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        backward = np.tile(np.arange(size)[:, None], (1, 2 * DEGREE))
        fits = place < 2 * DEGREE
        backward[target[fits], place[fits]] = source[fits]
        for i in range(0, size, AT_ONCE):
            of = np.arange(i, min(i + AT_ONCE, size))
            graph[of] = pruned(points, of, np.concatenate([forward[of], backward[of]], axis=1))
    return graph


def near_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` largest inner products found for each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score`` (the product itself, in
    double precision); ties go to the smaller id and a query never finds its
    own id.  Of vectors of different length, the shorter counts as filled up
    with zeros.
    """
    vectors = staged(vectors, "vectors")
    square = "aggregate(vector, 0D, (sum, x) -> sum + x * x)"
    size, width, largest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(F.expr(square))).first()
    if not size:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    def on_sphere(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(largest - (points**2).sum(1), 0))]).astype(np.float32)

    def index(shard: pa.Table) -> pa.Table:
        ids, rows = shard["vec_id"].to_numpy(), matrix(shard["vector"], width)
        order = np.argsort(ids)
        points, node = np.unique(rows[order], axis=0, return_inverse=True)
        by_node = np.argsort(node.ravel(), kind="stable")
        members = np.split(ids[order][by_node], np.cumsum(np.bincount(node.ravel()))[:-1])
        spread = spread_out(on_sphere(points))
        points, members = points[spread], [members[i] for i in spread]
        numbers = np.arange(len(points), dtype=np.int32)
        return pa.table(
            {
                "shard": pa.array(np.full(len(points), shard["shard"][0].as_py(), np.int32)),
                "node": pa.array(numbers),
                "ids": pa.array(members, pa.list_(pa.int64())),
                "vector": pa.array(list(points), pa.list_(pa.float64())),
                "edges": pa.array(list(build_graph(on_sphere(points)).astype(np.int32)), pa.list_(pa.int32())),
            }
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("node")
        points, wanted = matrix(right["vector"], width), matrix(left["vector"], width)
        graph = matrix(right["edges"], DEGREE).astype(np.int64)
        members = right["ids"].to_pylist()
        flat, rows = on_sphere(points), []
        level = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
        query_ids = left["vec_id"].to_pylist()
        for i in range(0, len(wanted), AT_ONCE):
            nodes, far = walk(flat, graph, level[i : i + AT_ONCE], SEARCH_BEAM)
            for query_id, query, found, reached in zip(query_ids[i : i + AT_ONCE], wanted[i : i + AT_ONCE], nodes, np.isfinite(far)):
                found = found[reached]
                scores = (points[found] * query).sum(1)
                hits = [(-s, v) for s, n in zip(scores.tolist(), found.tolist()) for v in members[n][: most + 1] if v != query_id]
                rows += [(query_id, v, -s) for s, v in sorted(hits)[:most]]
        columns = list(zip(*rows)) if rows else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    shards = blocks(size, SHARD_ROWS)
    schema = "shard INT, node INT, ids ARRAY<BIGINT>, vector ARRAY<DOUBLE>, edges ARRAY<INT>"
    indexed = staged(sharded(vectors, shards).groupBy("shard").applyInArrow(index, schema), "graph")
    found = meet(queries, indexed, queries.count(), shards, search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    return best(found, most)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty near neighbours of every twentieth embedding."""
    usable = usable_vectors(read_table(spark, tables_dir, "embeddings")).where("exists(vector, x -> x != 0)")
    return near_neighbours(usable, usable.where("vec_id % 20 = 0"))
