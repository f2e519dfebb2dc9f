"""Output writers.

* :func:`write_snapshots` keeps one partition per day; with
  ``replace=True`` a rerun replaces only the days it carries, and an empty
  input changes nothing.
* :func:`write_csv` and :func:`write_json_records` export tables with a
  header / one object per line, :func:`write_json_array` as one array.
  ``single_file`` gathers the rows into one
  part file and is meant only for results bounded by the number of keys
  (scorecards, shares, release notes), never for raw data.
* :func:`write_json_object` writes a one-row result as one indented object.
* :func:`write_per_key` writes one folder per key value (an account slug);
  with ``replace=True`` the whole output is replaced, so keys that
  disappeared leave nothing stale behind.

Every writer refuses to touch an existing output unless ``replace=True``
is passed: replacing is always the caller's explicit choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.functions.text import format_percent, thousands
from roamscope.sources.tables import PERCENT_HEADER

# Display headers of snapshot and scorecard exports.
LEGACY_HEADERS = {
    "adapter": "Adapter",
    "driver": "Driver",
    "adapter_driver": "Adapter-Driver",
    "good_sum": "Good Sum",
    "critical_sum": "Critical Sum",
    "warning_sum": "Warning Sum",
    "client_count": "Client Count",
    "total_sum": "Total Sum",
    "score_pct": PERCENT_HEADER,
    "driver_vintage": "Driver Vintage",
}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def with_display_headers(df: DataFrame, headers: dict[str, str] = LEGACY_HEADERS) -> DataFrame:
    """Rename known columns to their display headers."""
    return df.withColumnsRenamed({k: v for k, v in headers.items() if k in df.columns})


def snapshot_export(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in the legacy export layout, percent as ``99.9%`` text."""
    return with_display_headers(snapshots.withColumn("score_pct", format_percent("score_pct")))


def snapshot_order(as_text: bool = False) -> list[Column]:
    """Best score first.  ``as_text`` compares the formatted percent as text
    (so ``100.0%`` sorts after ``88.7%``), as the legacy exports did."""
    score = format_percent("score_pct") if as_text else F.col("score_pct")
    return [score.desc(), F.col("adapter_driver")]


def report_display(report: DataFrame) -> DataFrame:
    """Impact report lines for people: counts with thousands separators
    (``#,##0``), score with one decimal and ``%``, ISO dates."""
    return report.select(
        "account_id",
        "account_name",
        "line_no",
        "section",
        F.col("label").alias("Adapter-Driver"),
        thousands("client_count").alias("Client Count"),
        thousands("critical_minutes").alias("Critical Minutes"),
        thousands("total_samples").alias("Total Samples"),
        format_percent("score_pct").alias(PERCENT_HEADER),
        F.date_format("driver_vintage", "yyyy-MM-dd").alias("Driver Vintage"),
    )


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_snapshots(
    snapshots: DataFrame, path: str, replace: bool = False, order: list[Column | str] | None = None
) -> None:
    """Write daily snapshots partitioned by ``snapshot_date``.

    With ``replace`` only the days present in ``snapshots`` are replaced
    (dynamic partition overwrite); other days stay as they are.  Rows are
    ordered within each day, best score first unless ``order`` says
    otherwise.
    """
    order = order or snapshot_order()
    (
        snapshots.repartition("snapshot_date")
        .sortWithinPartitions("snapshot_date", *order)
        .write.mode(_mode(replace))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily snapshots, without the rows that only mark a day as
    empty: these have no driver."""
    return spark.read.parquet(path).where("driver IS NOT NULL")


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    order: list[Column | str] | None = None,
    replace: bool = False,
) -> None:
    """CSV with a header row, UTF-8, white space kept."""
    out = df.coalesce(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode(_mode(replace)).options(**_CSV_OPTIONS).csv(path)


def write_json_records(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """One JSON object per line; null fields are written, not dropped."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(_mode(replace)).option("ignoreNullFields", "false").json(path)


def write_json_array(df: DataFrame, *paths: str, order: list[str], replace: bool = False) -> None:
    """All rows as one indented JSON array, written to every path.

    For exports bounded by the number of keys: the array is one value.  Rows
    are sorted by the columns ``order``; null fields are written.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.struct(*order).alias("place"), F.struct(*df.columns).alias("record"))))
    records = F.transform(ordered, lambda row: row["record"])
    array = df.agg(F.to_json(records, {"pretty": "true", "ignoreNullFields": "false"}).alias("value"))
    for path in paths:
        array.coalesce(1).write.mode(_mode(replace)).text(path)


def write_json_object(one_row: DataFrame, path: str, replace: bool = False) -> None:
    """A one-row result as one indented JSON object."""
    text = one_row.select(F.to_json(F.struct(*one_row.columns), {"pretty": "true"}).alias("value"))
    text.coalesce(1).write.mode(_mode(replace)).text(path)


def write_per_key(df: DataFrame, path: str, key: str, order: list[Column | str], replace: bool = False) -> None:
    """One folder per value of ``key`` (``<path>/<key>=<value>/``), CSV
    files ordered by ``order``."""
    (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .write.mode(_mode(replace))
        .options(**_CSV_OPTIONS)
        .partitionBy(key)
        .csv(path)
    )
