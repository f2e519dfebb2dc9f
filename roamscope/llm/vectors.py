"""Searching vectors in blocks: every block of queries meets every shard."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
FINITE = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, without null vectors, null or non-finite
    components, null ids, and all but one row of an id."""
    chosen = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return chosen.where("vec_id IS NOT NULL AND vector IS NOT NULL").where(FINITE).dropDuplicates(["vec_id"])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists as rows of ``width``; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def blocks(rows: int, most: int | None = None) -> int:
    """How many blocks of about ``most`` rows (BLOCK_ROWS) to make."""
    return max(1, math.ceil(rows / (most or BLOCK_ROWS)))


def sharded(frame: DataFrame, count: int, name: str = "shard") -> DataFrame:
    return frame.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))


def meet(
    queries: DataFrame, shards: DataFrame, n_queries: int, n_shards: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``search`` to every block of queries with every shard."""
    left = sharded(queries, blocks(n_queries), "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    right = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks(n_queries) - 1))))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, schema)


def best(found: DataFrame, most: int) -> DataFrame:
    """Each query's ``most`` highest scores over all shards, ties to the
    smaller id, numbered by ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")
