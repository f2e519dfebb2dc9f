"""Parquet tables of a data folder and the small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables a data folder holds, one Parquet dataset each.
PAYLOADS = "roaming_payloads"
# The metric that the jobs read, as payloads name it.
METRIC = "ROAMING"
# How snapshot exports name their files and their percent column.
SNAPSHOT_PREFIX = "roaming_data"
PERCENT_HEADER = "Good Roaming Calculation (%)"
ACCOUNTS = "accounts"
LEGACY_SNAPSHOT_FILES = "legacy_snapshot_files"
CATALOG_PAGES = "catalog_pages"
RELEASE_PAGES = "release_pages"
DENY_LIST = "deny_list"


# Declared schemas of the input tables.  Reading with a declared schema
# skips schema inference (a footer-reading job per table), which matters
# when a table spans thousands of files.
SCHEMAS = {
    PAYLOADS: (
        "fetch_id BIGINT, account_id BIGINT, observed_date DATE, metric_type STRING, page_no INT, "
        "fetched_at TIMESTAMP, http_status INT, body STRING"
    ),
    ACCOUNTS: "account_id BIGINT, account_name STRING, added_at TIMESTAMP",
    LEGACY_SNAPSHOT_FILES: "path STRING, modified_at TIMESTAMP, content STRING",
    CATALOG_PAGES: "capture_id BIGINT, search_text STRING, captured_at TIMESTAMP, html STRING",
    RELEASE_PAGES: "page_id BIGINT, url STRING, captured_at TIMESTAMP, html STRING",
    DENY_LIST: "value STRING, note STRING",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Tables with a declared schema are read with it; others are inferred.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account roster: ``account_id``, ``account_name``, ``added_at``."""
    return read_table(spark, tables_dir, ACCOUNTS).select("account_id", "account_name", "added_at")


def read_deny_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and versions the fleet scorecard excludes, as column ``value``."""
    return read_table(spark, tables_dir, DENY_LIST).select("value")
