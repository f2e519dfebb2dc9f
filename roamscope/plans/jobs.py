"""One function per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as Parquet datasets
(``accounts.parquet``, ``deny_list.parquet`` and so on).  Each job
builds one lazy plan over whole tables; nothing is collected except the
report day of the account jobs, a single date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.operators import accounts as acct
from roamscope.operators import scorecard as sc
from roamscope.operators import release_notes as notes
from roamscope.operators import collector_conflicts as conflicts
from roamscope.operators import support_changes as support
from roamscope.operators import vintages
from roamscope.operators.snapshots import daily_snapshot, snapshot_history
from roamscope.operators.vintages import catalog_vintages, latest_hit_dates
from roamscope.sources import legacy
from roamscope.sources import html_elements as html
from roamscope.sources.payloads import METRIC, fetch_audit, latest_usable_pages, observations
from roamscope.sources.tables import (
    CATALOG_PAGES,
    LEGACY_SNAPSHOT_FILES,
    RELEASE_PAGES,
    PAYLOADS,
    read_deny_list,
    read_roster,
    read_table,
)


# ---------------------------------------------------------------- inputs


def client_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat observations from the latest usable fetch of each page."""
    return observations(latest_usable_pages(read_table(spark, tables_dir, PAYLOADS)))


def payload_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch attempt: used for its page, or rejected and why."""
    return fetch_audit(read_table(spark, tables_dir, PAYLOADS))


def _legacy_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEGACY_SNAPSHOT_FILES)


# ----------------------------------------------------------- legacy files


def legacy_snapshot_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the readable legacy snapshot files."""
    return legacy.legacy_snapshot_import(_legacy_files(spark, tables_dir))


def legacy_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation verdict of every legacy snapshot file."""
    return legacy.legacy_file_rejects(_legacy_files(spark, tables_dir))


def legacy_duplicate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot days claimed by several legacy files."""
    return legacy.legacy_duplicate_dates(_legacy_files(spark, tables_dir))


def collector_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines on which legacy files of the same day disagree."""
    return conflicts.collector_conflicts(_legacy_files(spark, tables_dir))


# ----------------------------------------------------------- snapshots


def daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet snapshot rows for every day the telemetry covers."""
    return daily_snapshot(client_observations(spark, tables_dir))


def scorecard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows the scorecard sums: all telemetry days and all
    accepted legacy files, verbatim copies left out."""
    return snapshot_history(
        daily_snapshots(spark, tables_dir),
        legacy.legacy_scorecard_history(_legacy_files(spark, tables_dir)),
    )


def critical_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows counted toward critical time (no validation filter)."""
    return snapshot_history(
        daily_snapshots(spark, tables_dir),
        legacy.legacy_critical_history(_legacy_files(spark, tables_dir)),
    )


# ----------------------------------------------------------- dashboard


def fleet_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time score per adapter-driver key.

    Dimension tables (deny list, roster) are joined plainly: adaptive
    execution broadcasts them once their measured size is known to be
    under the broadcast threshold, and shuffles them otherwise.
    """
    return sc.fleet_scorecard(scorecard_history(spark, tables_dir), read_deny_list(spark, tables_dir))


def scorecard_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard with a row for every adapter and version text that a key
    was reported with."""
    history, deny = scorecard_history(spark, tables_dir), read_deny_list(spark, tables_dir)
    return sc.fleet_scorecard(history, deny, every_attribute=True)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release dates the catalog showed for each search, with when they held."""
    return vintages.catalog_history(html.parsed_pages(read_table(spark, tables_dir, CATALOG_PAGES)))


def catalog_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-date text of every searched key with a catalog hit."""
    return latest_hit_dates(html.parsed_pages(read_table(spark, tables_dir, CATALOG_PAGES)))


def driver_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-date text of every scorecard key, ``Not Found`` when unknown."""
    return catalog_vintages(fleet_scorecard(spark, tables_dir), catalog_dates(spark, tables_dir))


def enriched_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard with each key's release date.

    Release dates are looked up for every searched key rather than for the
    scorecard's keys, so the scorecard is computed once, not twice."""
    return sc.with_vintage(fleet_scorecard(spark, tables_dir), catalog_dates(spark, tables_dir))


def manufacturer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scorecard keys per manufacturer."""
    return sc.manufacturer_share(fleet_scorecard(spark, tables_dir))


def total_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total minutes behind the scorecard."""
    return sc.total_samples(fleet_scorecard(spark, tables_dir))


def critical_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical minutes over the whole history."""
    return sc.critical_time(critical_history(spark, tables_dir))


# ------------------------------------------------------------- accounts


def account_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-safe name of every roster account, collisions flagged."""
    return acct.account_slugs(read_roster(spark, tables_dir))


def latest_report_day(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """The default report day: the latest day a successful fetch
    describes.  Reads two metadata columns only."""
    landed = read_table(spark, tables_dir, PAYLOADS).where(
        (F.col("metric_type") == METRIC) & (F.col("http_status") == 200)
    )
    return landed.agg(F.max("observed_date")).first()[0]


def poor_drivers(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per account, poor versions over the 10 days up to ``as_of``
    (default: :func:`latest_report_day`)."""
    observed = client_observations(spark, tables_dir)
    day = as_of if as_of is not None else latest_report_day(spark, tables_dir)
    return acct.poor_drivers(observed, read_roster(spark, tables_dir), day)


def better_drivers(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per account, fleet versions that roam well on its poor adapters."""
    return acct.better_drivers(poor_drivers(spark, tables_dir, as_of), enriched_scorecard(spark, tables_dir))


def impact_report(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per account report lines: poor versions, totals, better versions."""
    return acct.impact_report(poor_drivers(spark, tables_dir, as_of), enriched_scorecard(spark, tables_dir))


# ---------------------------------------------------------------- pages


def html_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element table of all captured pages; ``source`` names the page table."""
    release = read_table(spark, tables_dir, RELEASE_PAGES)
    catalog = read_table(spark, tables_dir, CATALOG_PAGES)
    return html.html_elements(release, "page_id").select(F.lit(RELEASE_PAGES).alias("source"), "*").unionByName(
        html.html_elements(catalog, "capture_id").select(F.lit(CATALOG_PAGES).alias("source"), "*")
    )


def release_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release notes of every captured release page."""
    return notes.release_notes(html.parsed_pages(read_table(spark, tables_dir, RELEASE_PAGES).select("page_id", "html")))


def support_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adapters that each vendor driver release adds or drops."""
    return support.support_changes(html.parsed_pages(read_table(spark, tables_dir, RELEASE_PAGES).select("url", "html")))
