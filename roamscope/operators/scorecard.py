"""Fleet scorecard and the dashboard figures built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamscope.functions.dates import lenient_date, split_minutes
from roamscope.functions.scores import good_share_score, round_by_format
from roamscope.functions.text import manufacturer
from roamscope.operators.snapshots import SNAPSHOT_CTES
from roamscope.sources.legacy import LEGACY_CRITICAL_CTES, LEGACY_SCORECARD_CTES

# Keys with fewer minutes than this are too thin to score.
MIN_TOTAL_MINUTES = 10_000
# Text a missing key, adapter or version reads as before the deny list runs.
MISSING_TEXT = "nan"

SCORECARD_COLUMNS = (
    "adapter_driver",
    "good_sum",
    "critical_sum",
    "warning_sum",
    "client_count",
    "total_sum",
    "adapter",
    "driver",
    "score_pct",
)

_SUMS = ("good_sum", "critical_sum", "warning_sum", "client_count", "total_sum")


def fleet_scorecard(
    history: DataFrame, deny: DataFrame, min_total: int = MIN_TOTAL_MINUTES, every_attribute: bool = False
) -> DataFrame:
    """All-time score per adapter-driver key.

    * Missing key, adapter and version text reads ``nan``.
    * Rows whose key or version is in ``deny`` (column ``value``, exact and
      case-sensitive) are dropped, as are keys starting with a digit (bare
      versions).
    * Sums run over the whole history; the stored total is summed, not
      recomputed.  Adapter and version come from the key's earliest
      snapshot row; with ``every_attribute`` a key has a row for each pair
      it was ever reported with, all with the key's sums.
    * ``score_pct`` is good minutes over total minutes, rounded like a
      ``%.1f`` format; zero scores and keys under ``min_total`` minutes
      are dropped.

    The history is a daily pre-aggregate (days x keys), so the single
    exchange here moves little data; the deny list is a small table that
    adaptive execution broadcasts.  Rows are not sorted here; exports sort
    them worst first (:func:`worst_first`).
    """
    key = F.coalesce(F.col("adapter_driver"), F.lit(MISSING_TEXT))
    driver = F.coalesce(F.col("driver"), F.lit(MISSING_TEXT))
    rows = history.select(
        "snapshot_date",
        key.alias("adapter_driver"),
        F.coalesce(F.col("adapter"), F.lit(MISSING_TEXT)).alias("adapter"),
        driver.alias("driver"),
        *_SUMS,
    )
    # Anti-joins drop a row once whatever the number of matches, so repeated
    # deny values need no de-duplication.
    denied = deny.select(F.col("value").alias("_denied"))
    rows = (
        rows.join(denied, rows["adapter_driver"] == denied["_denied"], "left_anti")
        .join(denied, rows["driver"] == denied["_denied"], "left_anti")
        .where(~F.col("adapter_driver").rlike(r"(?U)^\d"))
    )
    if every_attribute:
        attributes = F.collect_set(F.struct("adapter", "driver"))
    else:
        attributes = F.array(F.min(F.struct("snapshot_date", "adapter", "driver")))
    sums = rows.groupBy("adapter_driver").agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in _SUMS], attributes.alias("_attributes")
    )
    score = round_by_format(good_share_score("good_sum", "total_sum"))
    scored = sums.withColumn("score_pct", score).where((F.col("score_pct") != 0) & (F.col("total_sum") >= min_total))
    return scored.withColumn("_a", F.explode("_attributes")).select(
        "adapter_driver", *_SUMS, "_a.adapter", "_a.driver", "score_pct"
    )


WORST_FIRST = ("score_pct", "adapter_driver")


def worst_first(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows by ascending score, then key."""
    return scorecard.orderBy(*WORST_FIRST)


def with_vintage(scorecard: DataFrame, vintages: DataFrame) -> DataFrame:
    """Attach each key's release date (``driver_vintage``), keeping every
    scorecard row.

    ``vintages`` holds at most one row per key (``adapter_driver``,
    ``vintage_text``); keys without a row and text that is not a date give
    null.
    """
    dated = vintages.select("adapter_driver", lenient_date("vintage_text").alias("driver_vintage"))
    return scorecard.join(dated, "adapter_driver", "left").select(*SCORECARD_COLUMNS, "driver_vintage")


def manufacturer_share(enriched: DataFrame) -> DataFrame:
    """Percentage of scorecard rows per manufacturer, unrounded.

    The manufacturer is the first word, without trademark marks, of the
    ``manufacturer`` column when there is one, else of the key.  Rows are counted,
    not weighted by minutes or clients.
    """
    if "manufacturer" in enriched.columns:
        maker = manufacturer("manufacturer")
    elif "adapter_driver" in enriched.columns:
        maker = manufacturer("adapter_driver")
    else:
        raise ValueError("manufacturer_share needs a manufacturer or adapter_driver column")
    counts = enriched.groupBy(maker.alias("manufacturer")).agg(F.count(F.lit(1)).alias("rows"))
    # The count table has one row per manufacturer, so the global window is small.
    everything = Window.partitionBy()
    return counts.select(
        "manufacturer",
        (F.col("rows") / F.sum("rows").over(everything) * F.lit(100.0)).alias("percentage"),
    )


def total_samples(enriched: DataFrame) -> DataFrame:
    """One row: total minutes over the scorecard (0 when it is empty)."""
    return enriched.agg(F.coalesce(F.sum("total_sum"), F.lit(0).cast("bigint")).alias("total_sum"))


def critical_time(history: DataFrame) -> DataFrame:
    """One row: critical minutes over the unfiltered history, also as years,
    days, hours and minutes (365-day years)."""
    total = history.agg(F.coalesce(F.sum("critical_sum"), F.lit(0).cast("bigint")).alias("total_minutes"))
    parts = split_minutes("total_minutes")
    return total.select("total_minutes", *[parts[name].alias(name) for name in ("years", "days", "hours", "minutes")])


# Reference SQL (DuckDB) for the scorecard family, over tables
# the payload table, legacy_snapshot_files and deny_list.
_HISTORY_COLUMNS = (
    "snapshot_date, adapter, driver, adapter_driver, good_sum, critical_sum, warning_sum, client_count, total_sum"
)

SCORECARD_CTES = (
    SNAPSHOT_CTES
    + ",\n"
    + LEGACY_SCORECARD_CTES
    + ",\nhistory AS (\n    SELECT "
    + _HISTORY_COLUMNS
    + " FROM snapshots\n    UNION ALL\n    SELECT "
    + _HISTORY_COLUMNS
    + r""" FROM legacy_scorecard_rows l
),
cleaned AS (
    SELECT snapshot_date, coalesce(adapter_driver, 'nan') AS adapter_driver, coalesce(adapter, 'nan') AS adapter,
           coalesce(driver, 'nan') AS driver, good_sum, critical_sum, warning_sum, client_count, total_sum
    FROM history
),
kept AS (
    SELECT * FROM cleaned
    WHERE adapter_driver NOT IN (SELECT value FROM deny_list)
      AND driver NOT IN (SELECT value FROM deny_list)
      AND NOT regexp_matches(adapter_driver, '^\p{Nd}')
),
key_sums AS (
    SELECT adapter_driver,
           coalesce(sum(good_sum), 0)::BIGINT AS good_sum, coalesce(sum(critical_sum), 0)::BIGINT AS critical_sum,
           coalesce(sum(warning_sum), 0)::BIGINT AS warning_sum, coalesce(sum(client_count), 0)::BIGINT AS client_count,
           coalesce(sum(total_sum), 0)::BIGINT AS total_sum,
           first(adapter ORDER BY snapshot_date ASC NULLS FIRST, adapter, driver) AS adapter,
           first(driver ORDER BY snapshot_date ASC NULLS FIRST, adapter, driver) AS driver
    FROM kept GROUP BY adapter_driver
),
scorecard AS (
    SELECT * FROM (
        SELECT adapter_driver, good_sum, critical_sum, warning_sum, client_count, total_sum, adapter, driver,
               CASE WHEN total_sum = 0 THEN 0.0
                    ELSE printf('%.1f', good_sum::DOUBLE / total_sum::DOUBLE * 100)::DOUBLE END AS score_pct
        FROM key_sums)
    WHERE score_pct <> 0 AND total_sum >= 10000
)"""
)

FLEET_SCORECARD_SQL = "WITH " + SCORECARD_CTES + "\nSELECT * FROM scorecard"

SCORECARD_ATTRIBUTES_SQL = (
    "WITH "
    + SCORECARD_CTES
    + """
SELECT adapter_driver, good_sum, critical_sum, warning_sum, client_count, total_sum, k.adapter, k.driver, score_pct
FROM scorecard JOIN (SELECT DISTINCT adapter_driver, adapter, driver FROM kept) k USING (adapter_driver)"""
)

TOTAL_SAMPLES_SQL = "WITH " + SCORECARD_CTES + "\nSELECT coalesce(sum(total_sum), 0)::BIGINT AS total_sum FROM scorecard"

MANUFACTURER_SHARE_SQL = (
    "WITH "
    + SCORECARD_CTES
    + r""",
tokens AS (SELECT regexp_extract(adapter_driver, '\S+') AS token FROM scorecard),
makers AS (
    SELECT CASE WHEN token IS NULL OR token = '' THEN 'Unknown'
                ELSE regexp_replace(token, '\(R\)|®', '', 'g') END AS manufacturer
    FROM tokens
)
SELECT manufacturer, count(*)::DOUBLE / sum(count(*)) OVER () * 100 AS percentage
FROM makers GROUP BY manufacturer"""
)

CRITICAL_TIME_SQL = (
    "WITH "
    + SNAPSHOT_CTES
    + ",\n"
    + LEGACY_CRITICAL_CTES
    + """,
critical_history AS (
    SELECT snapshot_date, critical_sum FROM snapshots
    UNION ALL
    SELECT snapshot_date, critical_sum FROM legacy_critical_rows l
),
total AS (SELECT coalesce(sum(critical_sum), 0)::BIGINT AS total_minutes FROM critical_history)
SELECT total_minutes,
       (total_minutes // 525600)::BIGINT AS years,
       ((total_minutes % 525600) // 1440)::BIGINT AS days,
       ((total_minutes % 1440) // 60)::BIGINT AS hours,
       (total_minutes % 60)::BIGINT AS minutes
FROM total"""
)
