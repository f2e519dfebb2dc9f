"""Readers for file folders: captured pages and per-account outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_dir(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """A folder of captured pages as a page table (``page_id``, ``path``, ``html``).

    Each file is one row; ``page_id`` is a 64-bit hash of the path, stable
    across runs.
    """
    return (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("html"))
        .select(F.xxhash64("path").alias("page_id"), "path", "html")
    )


def read_per_key(spark: SparkSession, folder: str, key: str = "slug") -> DataFrame:
    """Read CSV outputs written one folder per key (``<folder>/<key>=<value>/``).

    The key comes from the folder name, as a string column.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("basePath", folder)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
        .withColumn(key, F.col(key).cast("string"))
    )


def read_account_files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Per-account CSV exports named ``<prefix><slug>.csv``, as one table.

    ``slug``, the account's file-safe name, comes from the file name; all
    columns are text.  The files share one header.
    """
    name = F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -1))
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("pathGlobFilter", f"{prefix}*.csv")
        .csv(folder)
        .select("*", name.substr(F.lit(len(prefix) + 1), F.length(name) - len(prefix + ".csv")).alias("slug"))
    )


def normalise_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased, as written by other tools."""
    return df.toDF(*[c.strip().lower() for c in df.columns])
