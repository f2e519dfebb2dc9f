"""Legacy snapshot files read by line, for files too large for one row.

A folder's CSV exports are scanned as lines, so one large file is read by many
tasks.  A census by file finds its header, its number of rows and whether it is
to be rejected; the lines are then typed by their file's header.  Rules and
columns are those of :mod:`roamscope.sources.legacy`, and a file is accepted or
rejected as a whole.

A cell that spans lines cannot be told from a line alone.  Files with a line of
an odd number of quotes, which every such cell has, are therefore read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.functions.text import null_if_token, parse_percent
from roamscope.sources import legacy
from roamscope.sources.tables import PERCENT_HEADER

CENSUS_COLUMNS = ("path", "snapshot_date", "status", "reason", "data_rows")


def scan_lines(spark: SparkSession, folder: str, glob: str = legacy.SNAPSHOT_GLOB) -> DataFrame:
    """Every line of every snapshot file below ``folder``: ``path``, ``line``
    and, in the part that begins the file, ``place`` in order (else null)."""
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(folder)
    first_part = F.col("_metadata.file_block_start") == 0
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.when(first_part, F.monotonically_increasing_id()).alias("place"),
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """The data lines with their file's ``header``, as an array of cells.

    A file's header is its first line.  Only one line of each file is exchanged
    to find it, and Spark splits the join where one file has most lines.
    """
    first = lines.where("place IS NOT NULL").groupBy("path").agg(F.min_by("line", "place").alias("first_line"))
    header = legacy.split_csv_line(F.regexp_replace("first_line", "^\ufeff", ""))
    data = lines.drop("place").join(first.withColumn("header", header), "path")
    # A file that repeats its header further down holds no data there.
    return data.where("line <> first_line AND trim(line) <> ''").drop("first_line")


def census(spark: SparkSession, folder: str, glob: str = legacy.SNAPSHOT_GLOB) -> DataFrame:
    """One row for each snapshot file: ``CENSUS_COLUMNS`` and ``spans_lines``.

    Files without data lines are listed too: their headers come from the scan,
    and of empty files from the folder's listing.
    """
    lines = scan_lines(spark, folder, glob)
    percent = F.get(legacy.split_csv_line(F.col("line")), (F.array_position("header", F.lit(PERCENT_HEADER)) - 1).cast("int"))
    bad = null_if_token(percent).isNotNull() & parse_percent(percent).isNull()
    counted = with_headers(lines).groupBy("path").agg(F.count("*").alias("data_rows"), F.max(bad).alias("bad"))
    # A quoted header holds the column's name as well.
    headers = lines.groupBy("path").agg(
        F.min_by("line", "place").alias("first_line"), F.max(F.regexp_count("line", F.lit('"')) % 2 == 1).alias("spans_lines")
    )
    listed = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    has_percent = F.array_contains(legacy.split_csv_line(F.regexp_replace("first_line", "^\ufeff", "")), PERCENT_HEADER)
    reason = F.when(~F.coalesce(has_percent, F.lit(False)), F.lit(legacy.MISSING_PERCENT)).when(F.col("bad"), F.lit(legacy.BAD_PERCENT))
    files = listed.select(F.col("_metadata.file_path").alias("path")).join(headers, "path", "left").join(counted, "path", "left")
    return legacy.named_snapshot_files(files).withColumn("reason", reason).select(
        "path",
        "snapshot_date",
        F.when(F.col("reason").isNull(), F.lit(legacy.ACCEPTED)).otherwise(F.lit(legacy.REJECTED)).alias("status"),
        "reason",
        F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
        F.coalesce("spans_lines", F.lit(False)).alias("spans_lines"),
    )


def import_folder(spark: SparkSession, folder: str, files: DataFrame, glob: str = legacy.SNAPSHOT_GLOB) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a folder's readable files, and the verdict on each file.

    ``files`` is the stored :func:`census` of the folder.  The results equal
    ``legacy.legacy_snapshot_import`` and ``legacy.legacy_file_rejects`` over
    the same files, each held whole in a row.
    """
    by_line = files.where("NOT spans_lines")
    readable = by_line.where(F.col("reason").isNull() | (F.col("reason") == legacy.MISSING_PERCENT))
    lines = with_headers(scan_lines(spark, folder, glob)).join(readable.select("path", "snapshot_date"), "path")
    cells = lines.select("path", "snapshot_date", "header", legacy.split_csv_line(F.col("line")).alias("cells"))
    rows = cells.select("path", "snapshot_date", *legacy.typed_cells(F.col("header"), F.col("cells")))

    whole = legacy.read_snapshot_dir(spark, folder, glob).join(files.where("spans_lines").select("path"), "path", "left_semi")
    verdicts = by_line.select(*CENSUS_COLUMNS).unionByName(legacy.legacy_file_rejects(whole))
    return rows.unionByName(legacy.legacy_snapshot_import(whole)), verdicts
