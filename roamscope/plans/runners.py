"""Jobs that write their results: the daily snapshot, the legacy import,
the dashboard refresh, release notes and the account reports.

Shared intermediate results are written once as Parquet and read back,
which cuts the lineage: later steps never recompute the payload parsing,
and a lost executor only repeats the step it was in.  They go to a new
folder per run inside the shared folder the cluster names in
``spark.checkpoint.dir``; the jobs fail where that is unset.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.operators import accounts as acct
from roamscope.operators import scorecard as sc
from roamscope.operators.snapshots import snapshot_history
from roamscope.operators.vintages import catalog_vintages
from roamscope.plans import jobs
from roamscope.plans.snapshot_days import refresh_snapshots
from roamscope.session import checkpoint_dir
from roamscope.sinks import writers
from roamscope.sources import legacy, legacy_lines
from roamscope.sources.files import read_account_files
from roamscope.sources.tables import LEGACY_SNAPSHOT_FILES, PAYLOADS, PERCENT_HEADER, read_deny_list, read_roster, read_table


# How other tools name their exports of poor drivers, before the account.
EXPORT_PREFIX = "poor_drivers_"


def _stage_root(spark: SparkSession) -> str:
    """A new folder for this run's intermediate tables."""
    shared = checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/roamscope-{uuid.uuid4().hex}"


def _stage(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under this run's stage folder and read it back."""
    path = f"{root}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_daily_snapshots(
    spark: SparkSession, tables_dir: str, snapshot_dir: str, replace: bool = False, day: dt.date | str | None = None
) -> list[dt.date]:
    """Write the snapshots of all days with new or corrected fetches, or of
    ``day`` alone; returns the days written.  Later runs need ``replace``,
    which replaces only these days."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return refresh_snapshots(read_table(spark, tables_dir, PAYLOADS), snapshot_dir, day, replace)


def run_legacy_import(spark: SparkSession, tables_dir: str, out_dir: str, replace: bool = False) -> dict[str, str]:
    """Validate every legacy snapshot file, then write the typed rows of the
    readable ones (by day), the per-file report, and the rejected files
    whole with their reason (quarantine).

    Validation runs once; its result is staged and the three outputs read
    it back.  Without any snapshot file nothing is written, so that earlier
    outputs stay.
    """
    files = read_table(spark, tables_dir, LEGACY_SNAPSHOT_FILES)
    validated = _stage(spark, legacy.validated_snapshot_files(files), _stage_root(spark), "legacy_validated")
    if validated.isEmpty():
        return {}
    paths = {name: os.path.join(out_dir, name) for name in ("legacy_snapshots", "legacy_rejects", "legacy_quarantine")}
    readable = validated.where(F.col("reason").isNull() | (F.col("reason") == legacy.MISSING_PERCENT))
    (
        legacy.snapshot_rows(readable)
        .write.mode("overwrite" if replace else "errorifexists")
        .partitionBy("snapshot_date")
        .parquet(paths["legacy_snapshots"])
    )
    report = validated.select("path", "snapshot_date", "status", "reason", "data_rows")
    writers.write_csv(report, paths["legacy_rejects"], single_file=True, order=["path"], replace=replace)
    legacy.quarantined_files(validated).write.mode("overwrite" if replace else "errorifexists").parquet(
        paths["legacy_quarantine"]
    )
    return paths


def run_legacy_folder(spark: SparkSession, folder: str, out_dir: str, replace: bool = False) -> dict[str, str]:
    """Import a folder of legacy snapshot files of any size: the typed rows of
    the readable ones (by day) and the per-file report.  Rejected files stay
    where they are; the report names them.  Without any file nothing is
    written."""
    files = _stage(spark, legacy_lines.census(spark, folder), _stage_root(spark), "legacy_census")
    if files.isEmpty():
        return {}
    rows, verdicts = legacy_lines.import_folder(spark, folder, files)
    paths = {name: os.path.join(out_dir, name) for name in ("legacy_snapshots", "legacy_rejects")}
    rows.write.mode("overwrite" if replace else "errorifexists").partitionBy("snapshot_date").parquet(paths["legacy_snapshots"])
    writers.write_csv(verdicts, paths["legacy_rejects"], single_file=True, order=["path"], replace=replace)
    return paths


def run_release_notes(spark: SparkSession, tables_dir: str, path: str, replace: bool = False) -> None:
    """Write the release notes of every captured release page as one CSV."""
    writers.write_csv(jobs.release_notes(spark, tables_dir), path, single_file=True, order=["page_id"], replace=replace)


def run_dashboard(
    spark: SparkSession, tables_dir: str, out_dir: str, snapshot_dir: str, replace: bool = False
) -> dict[str, str]:
    """Scorecard, release dates, enriched scorecard, shares, totals and
    critical time, written under ``out_dir`` (replacing earlier outputs only
    with ``replace``).  Returns the output paths.

    Telemetry comes from the daily snapshots that :func:`run_daily_snapshots`
    or the stream keeps in ``snapshot_dir``; no payload is parsed again.
    Without any history nothing is written, so that earlier outputs stay.
    """
    root = _stage_root(spark)
    snapshots = writers.read_snapshots(spark, snapshot_dir)
    files = read_table(spark, tables_dir, LEGACY_SNAPSHOT_FILES)
    everything = _stage(spark, snapshot_history(snapshots, legacy.legacy_critical_history(files)), root, "history")
    if everything.isEmpty():
        return {}
    history = snapshot_history(snapshots, legacy.legacy_scorecard_history(files))
    card = _stage(spark, sc.fleet_scorecard(history, read_deny_list(spark, tables_dir)), root, "scorecard")
    dates = _stage(spark, jobs.catalog_dates(spark, tables_dir), root, "catalog_dates")
    vintages = catalog_vintages(card, dates)
    enriched = _stage(spark, sc.with_vintage(card, dates), root, "enriched")
    order = ["score_pct", "adapter_driver"]
    paths = {name: os.path.join(out_dir, name) for name in (
        "scorecard", "vintages", "enriched", "enriched_csv", "enriched_json", "enriched_array", "manufacturers",
        "total_samples", "critical_time")}
    enriched.write.mode("overwrite" if replace else "errorifexists").parquet(paths["enriched"])
    writers.write_csv(writers.with_display_headers(card), paths["scorecard"], single_file=True,
                      order=[PERCENT_HEADER, "Adapter-Driver"], replace=replace)
    writers.write_csv(vintages, paths["vintages"], single_file=True, order=["adapter_driver"], replace=replace)
    writers.write_csv(writers.with_display_headers(enriched), paths["enriched_csv"], single_file=True,
                      order=[PERCENT_HEADER, "Adapter-Driver"], replace=replace)
    writers.write_json_records(enriched.orderBy(*order), paths["enriched_json"], single_file=True, replace=replace)
    writers.write_json_array(enriched, paths["enriched_array"], order=order, replace=replace)
    writers.write_csv(sc.manufacturer_share(enriched), paths["manufacturers"], single_file=True,
                      order=[F.desc("percentage"), "manufacturer"], replace=replace)
    writers.write_csv(sc.total_samples(enriched), paths["total_samples"], single_file=True, replace=replace)
    writers.write_json_object(sc.critical_time(everything), paths["critical_time"], replace=replace)
    return paths


def run_fetch_requests(spark: SparkSession, tables_dir: str, path: str, as_of: str, replace: bool = False) -> None:
    """Write which window of telemetry to fetch for every account, as one CSV."""
    requests = acct.fetch_requests(read_roster(spark, tables_dir), as_of)
    writers.write_csv(requests, path, single_file=True, order=["account_id"], replace=replace)


def run_account_reports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    enriched_dir: str,
    as_of: dt.date | str | None = None,
    replace: bool = False,
    every_account: bool = False,
    exports_dir: str | None = None,
) -> dict[str, str]:
    """Poor drivers and impact reports, one folder per account slug.

    With ``every_account`` accounts without poor drivers get a report that says
    so.  Poor drivers come from the telemetry or, if given, from the files
    ``poor_drivers_<slug>.csv`` of ``exports_dir``.

    ``enriched_dir`` holds the enriched scorecard written by
    :func:`run_dashboard` (its ``enriched`` output).  Accounts that recovered leave no stale output,
    and accounts whose names share a slug share a folder without losing
    rows (the real name is a column).
    """
    roster = read_roster(spark, tables_dir)
    slugs = acct.account_slugs(roster).select("account_id", "slug")
    if exports_dir:
        found = acct.exported_poor_drivers(read_account_files(spark, exports_dir, EXPORT_PREFIX), roster)
    else:
        found = jobs.poor_drivers(spark, tables_dir, as_of)
    poor = _stage(spark, found, _stage_root(spark), "poor")
    enriched = spark.read.parquet(enriched_dir)
    report = acct.impact_report(poor, enriched, roster=roster if every_account else None)
    paths = {"poor_drivers": os.path.join(out_dir, "poor_drivers"), "impact_reports": os.path.join(out_dir, "impact_reports")}
    writers.write_per_key(poor.join(slugs, "account_id"), paths["poor_drivers"], "slug", ["score_pct", "adapter_driver"], replace=replace)
    writers.write_per_key(
        writers.report_display(report).join(slugs, "account_id"),
        paths["impact_reports"],
        "slug",
        ["account_id", "line_no"],
        replace=replace,
    )
    return paths
