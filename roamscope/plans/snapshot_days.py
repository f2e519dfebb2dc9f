"""Keeping the stored daily snapshots current, day by day.

A day's snapshot is built from all its landed fetches.  Fetches land late and
are corrected, so beside the snapshots a mark is kept for each day: how many
fetches there were, and a digest of which.  Marks come from a few metadata
columns.  A day is built again only if its mark differs from the last one
stored, in whatever order fetches arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.operators.snapshots import daily_snapshot
from roamscope.sinks.writers import write_snapshots
from roamscope.sources.payloads import METRIC, client_observations

MARK_SCHEMA = "observed_date DATE, fetches BIGINT, digest BIGINT, built_at TIMESTAMP"
_MARK = ("observed_date", "fetches", "digest")


def _marks_path(snapshot_dir: str) -> str:
    # Readers of the snapshots pass over folders that begin with "_".
    return f"{snapshot_dir.rstrip('/')}/_marks"


def day_marks(payloads: DataFrame, metric_type: str = METRIC) -> DataFrame:
    """``observed_date``, ``fetches`` and ``digest`` of every day."""
    fetch = F.xxhash64("fetch_id", "account_id", "page_no", "fetched_at", "http_status")
    landed = payloads.where(F.col("metric_type") == metric_type)
    return landed.groupBy("observed_date").agg(F.count("*").alias("fetches"), F.bit_xor(fetch).alias("digest"))


def stored_marks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The marks with which the stored days were last built."""
    try:
        marks = spark.read.schema(MARK_SCHEMA).parquet(_marks_path(snapshot_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        marks = spark.createDataFrame([], MARK_SCHEMA)
    latest = F.max(F.struct("built_at", "fetches", "digest")).alias("last")
    return marks.groupBy("observed_date").agg(latest).select("observed_date", "last.fetches", "last.digest")


def rebuild_days(payloads: DataFrame, snapshot_dir: str, days: list[dt.date], replace: bool = True) -> None:
    """Build the snapshots of ``days`` from ``payloads`` and store them.

    The list reaches the scan, so other days are not read.  A day that
    corrections left without observations is replaced too: one row without a
    driver marks it as empty (see ``writers.read_snapshots``).  A new output,
    without ``replace``, has no days to empty.
    """
    built = daily_snapshot(client_observations(payloads.where(F.col("observed_date").isin(days))))
    if replace:
        every = payloads.sparkSession.createDataFrame([(day,) for day in days], "snapshot_date DATE")
        built = every.join(built, "snapshot_date", "left")
    write_snapshots(built, snapshot_dir, replace=replace)


def refresh_snapshots(payloads: DataFrame, snapshot_dir: str, day: dt.date | None = None, replace: bool = False) -> list[dt.date]:
    """Build the days whose fetches changed since they were last built, or
    only ``day`` if it did; returns them.

    Without ``replace`` the snapshots must not exist yet.  Marks are taken
    before the days are built and stored afterwards: what lands in between, or
    a run that fails, only makes the next run build a day once more.
    """
    spark = payloads.sparkSession
    landed = payloads if day is None else payloads.where(F.col("observed_date") == F.lit(day))
    changed = day_marks(landed).join(stored_marks(spark, snapshot_dir), list(_MARK), "left_anti").orderBy("observed_date")
    marks = [tuple(row) for row in changed.collect()]  # one small row for each day
    days = [mark[0] for mark in marks]
    if days:
        rebuild_days(payloads, snapshot_dir, days, replace)
        built = spark.createDataFrame(marks, day_marks(landed).schema).withColumn("built_at", F.current_timestamp())
        built.coalesce(1).write.mode("append").parquet(_marks_path(snapshot_dir))
    return days
