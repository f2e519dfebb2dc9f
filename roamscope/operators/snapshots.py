"""Daily fleet snapshots and the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamscope.functions.scores import not_critical_score, round_by_format, total_minutes
from roamscope.functions.text import composite_key, strip_vendor_prefix
from roamscope.sources.payloads import OBSERVATIONS_CTES

SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "adapter",
    "driver",
    "adapter_driver",
    "good_sum",
    "critical_sum",
    "warning_sum",
    "client_count",
    "total_sum",
    "score_pct",
)


def daily_snapshot(observations: DataFrame) -> DataFrame:
    """One row per day, raw provider and version, summed over all accounts.

    Grouping happens on the raw provider, before the vendor prefix is
    stripped, so two vendors selling the same adapter give two rows with
    the same key.  Observations with a missing provider or version are
    left out.  ``score_pct`` is the not-critical score rounded like a
    ``%.1f`` format; a row with no minutes scores 100.

    The sums combine on the map side, so the most common adapter-version
    does not gather its observations in one task.
    """
    sums = (
        observations.where(F.col("provider").isNotNull() & F.col("version").isNotNull())
        .groupBy("observed_date", "provider", "version")
        .agg(
            F.sum("good").alias("good_sum"),
            F.sum("critical").alias("critical_sum"),
            F.sum("warning").alias("warning_sum"),
            F.sum("clients").alias("client_count"),
        )
    )
    total = total_minutes("good_sum", "critical_sum", "warning_sum")
    return sums.select(
        F.col("observed_date").alias("snapshot_date"),
        strip_vendor_prefix("provider").alias("adapter"),
        F.col("version").alias("driver"),
        strip_vendor_prefix(composite_key("provider", "version")).alias("adapter_driver"),
        "good_sum",
        "critical_sum",
        "warning_sum",
        "client_count",
        total.alias("total_sum"),
        round_by_format(not_critical_score("critical_sum", total)).alias("score_pct"),
    )


def snapshot_history(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """All snapshot rows: those of the telemetry and those of legacy files.

    Both inputs carry :data:`SNAPSHOT_COLUMNS`; extra columns are dropped.
    """
    return current.select(*SNAPSHOT_COLUMNS).unionByName(legacy.select(*SNAPSHOT_COLUMNS))


# Reference SQL (DuckDB) for the daily snapshot over the payload table.
# Common table expressions end in ``snapshots``.
SNAPSHOT_CTES = (
    OBSERVATIONS_CTES
    + r""",
snapshot_sums AS (
    SELECT observed_date, provider, version,
           sum(good)::BIGINT AS good_sum, sum(critical)::BIGINT AS critical_sum,
           sum(warning)::BIGINT AS warning_sum, sum(clients)::BIGINT AS client_count
    FROM observations
    WHERE provider IS NOT NULL AND version IS NOT NULL
    GROUP BY observed_date, provider, version
),
snapshots AS (
    SELECT observed_date AS snapshot_date,
           regexp_replace(provider, '^[^-]*-\s*', '') AS adapter,
           version AS driver,
           regexp_replace(provider || ' - ' || version, '^[^-]*-\s*', '') AS adapter_driver,
           good_sum, critical_sum, warning_sum, client_count,
           good_sum + critical_sum + warning_sum AS total_sum,
           CASE WHEN good_sum + critical_sum + warning_sum = 0 THEN 100.0
                ELSE printf('%.1f', (1 - critical_sum::DOUBLE / (good_sum + critical_sum + warning_sum)::DOUBLE)
                                    * 100)::DOUBLE END AS score_pct
    FROM snapshot_sums
)"""
)

DAILY_SNAPSHOTS_SQL = "WITH " + SNAPSHOT_CTES + "\nSELECT * FROM snapshots"
