"""Helpers the operators share: staged tables, checked broadcasts and
functions that run over Arrow batches of texts."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only if it was counted and has at most so many rows
# (of some tens of bytes each); beyond that it is joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


@lru_cache(maxsize=1)
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="staged-")


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, named by ``spark.checkpoint.dir``.

    Only a session that runs in this one process may go without the setting;
    it gets a temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return _local_folder()


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    This cuts the lineage: what follows never computes the frame again, and
    a lost executor costs only the step it was in.
    """
    path = f"{shared_folder(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sized(frame: DataFrame) -> DataFrame:
    """Mark a staged frame for broadcast if it is small enough; the count
    reads only the file footers."""
    return F.broadcast(frame) if frame.count() <= MAX_BROADCAST_ROWS else frame


_kept: list = []


def process_cache(make: Callable) -> Callable:
    """Remember what ``make`` returned for its last argument, over the tasks
    that one worker process runs, until another operator takes over."""
    cached = lru_cache(maxsize=1)(make)
    _kept.append(cached)
    return cached


def _forget_all_but(module: str) -> None:
    for cached in _kept:
        if cached.__module__ != module:
            cached.cache_clear()


def _release_memory() -> None:
    """Give memory that nothing uses back to the system.  Worker processes
    outlive their tasks and would keep as much as their largest batch took."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def over_batches(
    frame: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Iterable[pa.Array]], rows: int | None = None
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``frame``; it returns one
    array for each column of ``schema``.  Where it returns many times what it
    gets, ``rows`` bounds how many rows it gets at a time."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def parts(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)] if rows else [batch]

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            arrays = [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(compute(batch), target.types)]
            yield pa.RecordBatch.from_arrays([a.cast(t) for a, t in zip(arrays, target.types)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_all_but(compute.__module__)
        _release_memory()
        yield from computed(batches)
        _release_memory()

    return frame.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one by one; null reads as empty."""
    return (value.as_py() or "" for value in column)
