"""Where collectors disagree about a day.

Several collectors may hold a snapshot file for the same day.  Before their
history is merged, this lists the lines on which they differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamscope.sources.legacy import (
    BAD_PERCENT,
    LEGACY_FILE_CTES,
    duck_rows_cte,
    split_csv_line,
    typed_cells,
    validated_snapshot_files,
)

LINE = ("adapter_driver", "adapter", "driver")


def collector_conflicts(files: DataFrame) -> DataFrame:
    """Lines that some file of their day lacks, or whose critical or total
    minutes differ between files of the day.

    A line is a key, adapter and version, missing text being a value of its
    own; a file's minutes for it are summed over its rows.  Files with
    unparsable percents or without a day are left out, files without rows
    count.  Copies agree, so a day with nothing but copies gives no rows.

    Every file adds one empty record to its own, so one pass counts the files
    of a day as well as those with a line.
    """
    readable = validated_snapshot_files(files).where(
        F.col("snapshot_date").isNotNull() & ~F.coalesce(F.col("reason") == BAD_PERCENT, F.lit(False))
    )
    records = readable.select(
        "path", "snapshot_date", "header", F.explode(F.concat(F.array(F.lit(None).cast("string")), "data_lines")).alias("record")
    )
    rows = records.select("*", split_csv_line(F.col("record")).alias("cells")).select(
        "path", "snapshot_date", F.col("record").isNull().alias("is_file"), *typed_cells(F.col("header"), F.col("cells"))
    )
    minutes = {name: F.coalesce(F.sum(f"{name}_sum"), F.lit(0).cast("bigint")).alias(name) for name in ("critical", "total")}
    of_file = rows.groupBy("snapshot_date", "is_file", *LINE, "path").agg(*minutes.values())
    of_day = of_file.groupBy("snapshot_date", "is_file", *LINE).agg(
        F.count("*").alias("files_with_line"),
        *[bound(name).alias(f"{bound.__name__}_{name}") for name in minutes for bound in (F.min, F.max)],
    )
    # One row for each line of the day, however many files hold it.
    day = Window.partitionBy("snapshot_date")
    files_of_day = F.max(F.when(F.col("is_file"), F.col("files_with_line"))).over(day)
    differs = "files_with_line < files OR min_critical < max_critical OR min_total < max_total"
    return (
        of_day.withColumn("files", files_of_day)
        .where("NOT is_file")
        .where(differs)
        .select("snapshot_date", *LINE, "files", "files_with_line", "min_critical", "max_critical", "min_total", "max_total")
    )


# Reference SQL (DuckDB) over table legacy_snapshot_files.
COLLECTOR_CONFLICTS_SQL = (
    "WITH "
    + LEGACY_FILE_CTES
    + """,
readable AS (SELECT * FROM verdict WHERE reason IS DISTINCT FROM 'bad_percent' AND snapshot_date IS NOT NULL),
"""
    + duck_rows_cte("imported", "readable")
    + """,
days AS (SELECT snapshot_date, count(*) AS files FROM readable GROUP BY snapshot_date),
of_file AS (
    SELECT snapshot_date, path, adapter_driver, adapter, driver,
           coalesce(sum(critical_sum), 0)::BIGINT AS critical, coalesce(sum(total_sum), 0)::BIGINT AS total
    FROM imported GROUP BY ALL
)
SELECT snapshot_date, adapter_driver, adapter, driver, any_value(files)::BIGINT AS files,
       count(*)::BIGINT AS files_with_line, min(critical) AS min_critical, max(critical) AS max_critical,
       min(total) AS min_total, max(total) AS max_total
FROM of_file JOIN days USING (snapshot_date)
GROUP BY snapshot_date, adapter_driver, adapter, driver
HAVING count(*) < any_value(files) OR min(critical) < max(critical) OR min(total) < max(total)"""
)
