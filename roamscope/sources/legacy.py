"""Old daily snapshot CSV exports: validation and typed import.

A legacy export is one CSV file per day named
``<metric>_data_<yyyy-MM-dd>[...].csv``, one row per raw adapter and driver
version.  Files are held as rows of a table (``path``, ``modified_at``,
``content``) so that the whole job is a Spark plan: :func:`read_snapshot_dir`
turns a folder of files into that table, and everything else works on it.

Each file is parsed and validated inside its own row: the header, the data
lines and the per-file verdict are array expressions over the file's text,
so validation needs no shuffle and no join.  Columns are matched by header
name, in any order.  Records end in LF or CRLF; double-quoted cells may hold
commas, line breaks and doubled quotes.

Files too large for one row are read by line instead, each by many tasks: see
``roamscope.sources.legacy_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.functions.text import NULL_TOKENS, null_if_token, parse_percent
from roamscope.sources.tables import PERCENT_HEADER, SNAPSHOT_PREFIX

# File names the snapshot readers accept: a prefix and a suffix.
SNAPSHOT_SUFFIX = ".csv"
SNAPSHOT_GLOB = SNAPSHOT_PREFIX + "*.csv"
# The day a file describes follows the prefix.
DATE_IN_NAME = "^" + SNAPSHOT_PREFIX + r"_(\d{4}-\d{2}-\d{2})"

# Legacy header text and the column each becomes.
HEADER_COLUMNS = (
    ("Adapter", "adapter"),
    ("Driver", "driver"),
    ("Adapter-Driver", "adapter_driver"),
    ("Good Sum", "good_sum"),
    ("Critical Sum", "critical_sum"),
    ("Warning Sum", "warning_sum"),
    ("Client Count", "client_count"),
    ("Total Sum", "total_sum"),
    (PERCENT_HEADER, "score_pct"),
)
CRITICAL_HEADER = "Critical Sum"
COUNTER_COLUMNS = ("good_sum", "critical_sum", "warning_sum", "client_count", "total_sum")

SNAPSHOT_COLUMNS = (
    "path",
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

ACCEPTED = "accepted"
REJECTED = "rejected"
MISSING_PERCENT = "missing_percent"
BAD_PERCENT = "bad_percent"

# One cell: a double-quoted text (with "" for a quote; the end of the text also
# closes it) and what may follow it, or anything else up to the next comma.
# Matching cells rather than splitting on "commas outside quotes" keeps parsing
# linear.  Possessive loops also keep long cells off the stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf',({_QUOTED}(?:"[^,]*+|\z)|[^,]*+)'
# One record, introduced by a line break.  A CR that no LF follows is text.
_TO_BREAK = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_CELL_OF_RECORD = rf'(?:{_QUOTED}(?:"{_TO_BREAK}|\z)|{_TO_BREAK})'
_RECORD = rf"\r?\n({_CELL_OF_RECORD}(?:,{_CELL_OF_RECORD})*+)"


def read_snapshot_dir(spark: SparkSession, folder: str, glob: str = SNAPSHOT_GLOB) -> DataFrame:
    """A folder of CSV exports as a files table (``path``, ``modified_at``, ``content``).

    Each file is read whole into one row; files not matching ``glob`` are
    skipped by the file listing.
    """
    return (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("content"),
        )
    )


def _unquote(cell: Column) -> Column:
    """Remove the quotes around a cell and unescape doubled ones."""
    pattern = rf'(?s)^({_QUOTED})"?(.*)$'
    quoted = F.substring(F.regexp_extract(cell, pattern, 1), 2, 2**31 - 1)
    return F.when(
        cell.startswith('"'), F.concat(F.regexp_replace(quoted, '""', '"'), F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def split_csv_line(line: Column) -> Column:
    """Cells of one CSV record, as an array of strings."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1), _unquote)


def csv_records(content: Column) -> Column:
    """The records of a CSV text.  A line break inside a quoted cell ends none."""
    text = F.regexp_replace(content, "^\ufeff", "")
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_RECORD), 1)


def file_name(path: Column | str = "path") -> Column:
    """Text after the last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"[^/]*$", 0)


def named_snapshot_files(files: DataFrame) -> DataFrame:
    """Files named like a snapshot export, with ``snapshot_date`` from the name.

    Other files in the same folders (summaries, notes) are ignored.
    """
    name = file_name("path")
    day = F.regexp_extract(name, DATE_IN_NAME, 1)
    return files.where(name.startswith(SNAPSHOT_PREFIX) & name.endswith(SNAPSHOT_SUFFIX)).withColumn(
        "snapshot_date", F.try_to_date(F.when(day != "", day), "yyyy-MM-dd")
    )


def _cell(cells: Column, header: Column, name: str) -> Column:
    """Cell under header ``name``; null when the file has no such column or
    the cell holds a missing-value token."""
    index = (F.array_position(header, F.lit(name)) - 1).cast("int")
    return null_if_token(F.get(cells, index))


def _parse_counter(cell: Column) -> Column:
    """A whole number; tools write ``12.0`` where a column has gaps."""
    return F.regexp_replace(F.trim(cell), r"^([+-]?\d+)\.0*$", "$1").try_cast("bigint")


def validated_snapshot_files(files: DataFrame) -> DataFrame:
    """Snapshot files with their parsed header, data lines and verdict.

    Columns: ``path``, ``modified_at``, ``content``, ``snapshot_date``,
    ``header``, ``data_lines``, ``data_rows``, ``status``, ``reason``.

    A file is rejected with ``missing_percent`` when its header lacks the
    percent column, and with ``bad_percent`` when any non-null percent cell
    is not a number once ``%`` is removed.  Blank lines are not data rows.
    """
    lines = csv_records(F.col("content"))
    parsed = named_snapshot_files(files).select(
        "path",
        "modified_at",
        "content",
        "snapshot_date",
        split_csv_line(F.get(lines, 0)).alias("header"),
        F.filter(
            F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))),
            lambda line: F.trim(line) != "",
        ).alias("data_lines"),
    )
    header = F.col("header")
    has_percent = F.array_contains(header, PERCENT_HEADER)

    def any_bad_cell(index: Column) -> Column:
        def bad_cell(line: Column) -> Column:
            cell = null_if_token(F.get(split_csv_line(line), index))
            return cell.isNotNull() & parse_percent(cell).isNull()

        return F.exists("data_lines", bad_cell)

    # The percent column's index is bound once per file: a filter on the
    # verdict is pushed below this projection, and a plain reference would
    # re-parse the header for every line.
    percent_index = (F.array_position(header, F.lit(PERCENT_HEADER)) - 1).cast("int")
    bad_percent = F.get(F.transform(F.array(percent_index), any_bad_cell), 0)
    reason = F.when(~has_percent, F.lit(MISSING_PERCENT)).when(bad_percent, F.lit(BAD_PERCENT))
    return parsed.select(
        "*",
        F.size("data_lines").cast("bigint").alias("data_rows"),
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"),
    )


def typed_cells(header: Column, cells: Column) -> list[Column]:
    """The snapshot columns of a record, by its file's header."""
    columns = []
    for text, name in HEADER_COLUMNS:
        value = _cell(cells, header, text)
        if name in COUNTER_COLUMNS:
            value = _parse_counter(value)
        elif name == "score_pct":
            value = parse_percent(value)
        columns.append(value.alias(name))
    return columns


def snapshot_rows(validated: DataFrame) -> DataFrame:
    """One typed row per data line of the given validated files."""
    lines = validated.select("path", "snapshot_date", "header", F.explode("data_lines").alias("line"))
    cells = lines.select("path", "snapshot_date", "header", split_csv_line(F.col("line")).alias("cells"))
    return cells.select("path", "snapshot_date", *typed_cells(F.col("header"), F.col("cells")))


def first_copies(files: DataFrame) -> DataFrame:
    """``path`` of every snapshot file but verbatim copies: of files of the
    same day, or without one, that hold the same text the smallest path stays.

    Files of one day that differ all count: collectors export their own share.
    Only digests are compared and exchanged.
    """
    digest = F.sha2("content", 256)
    return named_snapshot_files(files).groupBy("snapshot_date", digest).agg(F.min("path").alias("path")).select("path")


def legacy_snapshot_import(files: DataFrame) -> DataFrame:
    """Typed snapshot rows of every snapshot file that is readable.

    Files with an unparsable percent cell give no rows; files without the
    percent column are read with a null ``score_pct``.  Copies of a file
    give their rows again.
    """
    validated = validated_snapshot_files(files).where(
        F.col("reason").isNull() | (F.col("reason") == MISSING_PERCENT)
    )
    return snapshot_rows(validated)


def quarantined_files(validated: DataFrame) -> DataFrame:
    """Rejected snapshot files, whole, with the reason they were rejected."""
    return validated.where(F.col("status") == REJECTED).select(
        "path", "snapshot_date", "reason", "data_rows", "modified_at", "content"
    )


def legacy_file_rejects(files: DataFrame) -> DataFrame:
    """File-level validation report: one row per snapshot file."""
    return validated_snapshot_files(files).select("path", "snapshot_date", "status", "reason", "data_rows")


def legacy_duplicate_dates(files: DataFrame) -> DataFrame:
    """Snapshot days claimed by two or more files, and whether they agree.

    ``distinct_contents`` compares whole file texts by their SHA-256; ``paths`` is
    sorted.
    """
    named = named_snapshot_files(files).where(F.col("snapshot_date").isNotNull())
    return (
        named.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.countDistinct(F.sha2("content", 256)).alias("distinct_contents"),
            F.sort_array(F.collect_list("path")).alias("paths"),
        )
        .where(F.col("files") >= 2)
    )


def _counted_once(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows without those of verbatim copies.  The typed rows meet the list of
    paths, so no file's text is exchanged, and a large file can be split."""
    return rows.join(first_copies(files), "path", "left_semi").drop("path")


def legacy_scorecard_history(files: DataFrame) -> DataFrame:
    """Snapshot rows the fleet scorecard sums: accepted files only."""
    accepted = validated_snapshot_files(files).where(F.col("status") == ACCEPTED)
    return _counted_once(snapshot_rows(accepted), files)


def legacy_critical_history(files: DataFrame) -> DataFrame:
    """Snapshot rows that count toward total critical time.

    Every snapshot file with a critical column counts, whatever its
    percent column holds.
    """
    counted = validated_snapshot_files(files).where(F.array_contains("header", CRITICAL_HEADER))
    return _counted_once(snapshot_rows(counted), files)


# Reference SQL (DuckDB) for the legacy readers, over table
# legacy_snapshot_files.  Common table expressions end in ``verdict``: one
# row per snapshot file with its header, data lines, row count and reason.
_DUCK_NULL_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_DUCK_CELLS = (
    "[CASE WHEN length(c) >= 2 AND starts_with(c, '\"') AND ends_with(c, '\"') "
    "THEN replace(c[2:-2], '\"\"', '\"') ELSE c END "
    "FOR c IN regexp_extract_all(',' || {line}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)]"
)
_DUCK_CELL_OF_RECORD = r'(?:"(?:[^"]|"")*"[^,\r\n]*|[^,\r\n]*)'
_DUCK_RECORD = rf"\r?\n({_DUCK_CELL_OF_RECORD}(?:,{_DUCK_CELL_OF_RECORD})*)"
_DUCK_CELL = "(CASE WHEN {cell} IN (" + _DUCK_NULL_TOKENS + ") THEN NULL ELSE {cell} END)"
_DUCK_PERCENT_CELL = _DUCK_CELL.format(
    cell=_DUCK_CELLS.format(line="l") + "[list_position(header, '" + PERCENT_HEADER + "')]"
)

LEGACY_FILE_CTES = (
    r"""
named AS (
    SELECT path, modified_at, content, regexp_extract(path, '[^/]*$') AS name
    FROM legacy_snapshot_files
),
dated AS (
    SELECT path, modified_at, content,
           TRY_CAST(try_strptime(nullif(regexp_extract(name, '"""
    + DATE_IN_NAME
    + r"""', 1), ''),
                                 '%Y-%m-%d') AS DATE) AS snapshot_date
    FROM named
    WHERE starts_with(name, '"""
    + SNAPSHOT_PREFIX
    + r"""') AND ends_with(name, '.csv')
),
split AS (
    SELECT *, regexp_extract_all(chr(10) || regexp_replace(content, '^\x{FEFF}', ''), '"""
    + _DUCK_RECORD
    + r"""', 1) AS ls FROM dated
),
parsed AS (
    SELECT path, modified_at, content, snapshot_date,
           """
    + _DUCK_CELLS.format(line="ls[1]")
    + r""" AS header,
           list_filter(ls[2:], lambda l: trim(l) <> '') AS data_lines
    FROM split
),
verdict AS (
    SELECT *, len(data_lines)::BIGINT AS data_rows,
           CASE WHEN NOT list_contains(header, '"""
    + PERCENT_HEADER
    + r"""') THEN 'missing_percent'
                WHEN len(list_filter(data_lines, lambda l: """
    + _DUCK_PERCENT_CELL
    + " IS NOT NULL AND TRY_CAST(replace("
    + _DUCK_PERCENT_CELL
    + r""", '%', '') AS DOUBLE) IS NULL)) > 0
                THEN 'bad_percent' END AS reason
    FROM parsed
)"""
)


def duck_rows_cte(name: str, files: str) -> str:
    """A CTE ``name`` with one typed row per data line of CTE ``files``."""
    columns = []
    for text, column in HEADER_COLUMNS:
        cell = _DUCK_CELL.format(cell="cells[list_position(header, '" + text + "')]")
        if column in COUNTER_COLUMNS:
            cell = "TRY_CAST(" + cell + " AS BIGINT)"
        elif column == "score_pct":
            cell = "TRY_CAST(replace(" + cell + ", '%', '') AS DOUBLE)"
        columns.append(cell + " AS " + column)
    return (
        name + "_lines AS (SELECT path, snapshot_date, header, unnest(data_lines) AS line FROM " + files + "),\n"
        + name + "_cells AS (SELECT path, snapshot_date, header, " + _DUCK_CELLS.format(line="line")
        + " AS cells FROM " + name + "_lines),\n"
        + name + " AS (SELECT path, snapshot_date, " + ", ".join(columns) + " FROM " + name + "_cells)"
    )


LEGACY_SNAPSHOT_IMPORT_SQL = (
    "WITH " + LEGACY_FILE_CTES + ",\n"
    "readable AS (SELECT * FROM verdict WHERE reason IS NULL OR reason = 'missing_percent'),\n"
    + duck_rows_cte("imported", "readable")
    + "\nSELECT * FROM imported"
)

LEGACY_FILE_REJECTS_SQL = (
    "WITH " + LEGACY_FILE_CTES + "\n"
    "SELECT path, snapshot_date, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,\n"
    "       reason, data_rows FROM verdict"
)

LEGACY_DUPLICATE_DATES_SQL = (
    "WITH " + LEGACY_FILE_CTES + "\n"
    "SELECT snapshot_date, count(*)::BIGINT AS files, count(DISTINCT content)::BIGINT AS distinct_contents,\n"
    "       list_sort(list(path)) AS paths\n"
    "FROM dated WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date HAVING count(*) >= 2"
)

# Scorecard history: accepted files without verbatim copies.
LEGACY_SCORECARD_CTES = (
    LEGACY_FILE_CTES
    + """,
legacy_accepted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, content ORDER BY path) AS pick
        FROM verdict WHERE reason IS NULL)
    WHERE pick = 1
),
"""
    + duck_rows_cte("legacy_scorecard_rows", "legacy_accepted")
)

# Critical-time history: every file with a critical column, without verbatim copies.
LEGACY_CRITICAL_CTES = (
    LEGACY_FILE_CTES
    + """,
legacy_counted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, content ORDER BY path) AS pick
        FROM verdict WHERE list_contains(header, '"""
    + CRITICAL_HEADER
    + """'))
    WHERE pick = 1
),
"""
    + duck_rows_cte("legacy_critical_rows", "legacy_counted")
)
