"""Legacy snapshot files against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roamscope.sources import legacy, legacy_lines
from tests import example_data as ex

NULLS = {"", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"}
COLUMNS = dict(legacy.HEADER_COLUMNS)
PCT = legacy.PERCENT_HEADER
PREFIX = legacy.SNAPSHOT_PREFIX


def _number(text):
    try:
        value = float(text.replace("%", ""))
    except ValueError:
        return None
    return None if math.isnan(value) else value


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"\s*-?\d+\s*", text) else None


def brute_force(files):
    """(import rows, verdicts) computed file by file with the csv module."""
    rows, verdicts = [], []
    for path, _, content in files:
        name = path.rsplit("/", 1)[-1]
        if not (name.startswith(PREFIX) and name.endswith(".csv")):
            continue
        m = re.match(PREFIX + r"_(\d{4}-\d{2}-\d{2})", name)
        try:
            day = dt.date.fromisoformat(m.group(1)) if m else None
        except ValueError:
            day = None
        header, *data = csv.reader(io.StringIO(content, newline="")) if content else [[""]]
        data = [cells for cells in data if len(cells) > 1 or "".join(cells).strip(" ")]
        records = []
        for cells in data:
            record = {}
            for text, column in COLUMNS.items():
                cell = cells[header.index(text)] if text in header and header.index(text) < len(cells) else None
                record[column] = None if cell in NULLS else cell
            records.append(record)
        if PCT not in header:
            reason = "missing_percent"
        elif any(r["score_pct"] is not None and _number(r["score_pct"]) is None for r in records):
            reason = "bad_percent"
        else:
            reason = None
        verdicts.append((path, day, "accepted" if reason is None else "rejected", reason, len(records)))
        if reason == "bad_percent":
            continue
        for r in records:
            rows.append(
                (
                    path,
                    day,
                    r["adapter"],
                    r["driver"],
                    r["adapter_driver"],
                    *[_int(r[c]) for c in legacy.COUNTER_COLUMNS],
                    None if r["score_pct"] is None else _number(r["score_pct"]),
                )
            )
    return rows, verdicts


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


EDGE_FILES = [
    # Invented exports covering the untidy cases of the legacy folders.
    (
        f"legacy/b/{PREFIX}_2025-02-01.csv",
        "Adapter-Driver,Adapter,Driver,Client Count,Good Sum,Critical Sum,Warning Sum,Total Sum,"
        f"{PCT}\n\"Cab, OEM - 1\",\"Cab, OEM\",1,3,10,0,0,10,100.0%\n",
    ),
    (
        f"legacy/b/{PREFIX}_2025-02-02.csv",
        "Adapter,Driver,Adapter-Driver,Good Sum,Critical Sum,Warning Sum,Client Count,Total Sum\r\n"
        "Dex,2,Dex - 2,5,5,0,1,10\r\n",
    ),
    (f"legacy/b/{PREFIX}_2025-02-03.csv", ex.HEADER + '\nEel,3,Eel - 3,5,5,0,1,10,"99,9%"\n'),
    (f"legacy/b/{PREFIX}_2025-02-04.csv", ex.HEADER + "\nEel,3,Eel - 3,5,5,0,1,10,ERR%\n"),
    (f"legacy/b/{PREFIX}_2025-02-05.csv", ex.HEADER + "\nEel,3,Eel - 3,5,5,0,1,10,--\n"),
    (f"legacy/b/{PREFIX}_2025-02-06.csv", ex.HEADER + "\n"),
    (
        f"legacy/b/{PREFIX}_2025-02-07_processed.csv",
        ex.HEADER + "\nFox,N/A,Fox - 4,1,0,0,1,1,\n,,,3,1,0,1,4,75.0%\nGnu,#N/A,,0,0,0,0,0,100.0%\n",
    ),
    (f"legacy/b/{PREFIX}_2025-02-07_processed - Copy.csv", ex.HEADER + "\nFox,N/A,Fox - 4,1,0,0,1,1,\n"),
    (f"legacy/c/{PREFIX}_2025-02-07.csv", ex.HEADER + '\n"Hen ""Pro""",5,"Hen ""Pro"" - 5",1,0,0,1,1,100.0%\n'),
    (
        f"legacy/c/{PREFIX}_2025-02-10.csv",
        ex.HEADER + '\r\n"Jay\n\nLong, ""2""\r\nname",7,"J"k"l",1,0,0,1,1,100.0%\r\nKi"wi,8,K,2,0,0,1,2,50%\n\nLark,"9\n",L,3,0,0,1,3,"1\n"',
    ),
    (f"legacy/c/{PREFIX}.csv", ex.HEADER + "\nIbis,6,Ibis - 6,1,0,0,1,1,100.0%\n"),
    (f"legacy/c/{PREFIX}_2025-02-08.csv", ""),
    ("legacy/c/aggregated_critical_minutes.csv", "Total Critical Minutes\n5\n"),
    (f"legacy/c/{PREFIX}_2025-02-09.txt", ex.HEADER + "\n"),
]


def edge_rows():
    stamp = ex.ts(dt.date(2025, 3, 1))
    return [(p, stamp, c) for p, c in EDGE_FILES]


def check(spark, files):
    df = spark.createDataFrame(files, "path string, modified_at timestamp, content string")
    rows, verdicts = brute_force(files)
    got_rows = [tuple(r) for r in legacy.legacy_snapshot_import(df).collect()]
    got_verdicts = [tuple(r) for r in legacy.legacy_file_rejects(df).collect()]
    assert _sorted(got_rows) == _sorted(rows)
    assert _sorted(got_verdicts) == _sorted(verdicts)
    return df, verdicts


def test_edge_files(spark):
    df, verdicts = check(spark, edge_rows())
    reasons = {v[0].rsplit("/", 1)[-1]: v[3] for v in verdicts}
    assert reasons[f"{PREFIX}_2025-02-02.csv"] == "missing_percent"
    assert reasons[f"{PREFIX}_2025-02-03.csv"] == "bad_percent"
    assert reasons[f"{PREFIX}_2025-02-05.csv"] == "bad_percent"
    assert reasons[f"{PREFIX}_2025-02-06.csv"] is None
    dupes = {r["snapshot_date"]: r for r in legacy.legacy_duplicate_dates(df).collect()}
    assert list(dupes) == [dt.date(2025, 2, 7)]
    assert (dupes[dt.date(2025, 2, 7)]["files"], dupes[dt.date(2025, 2, 7)]["distinct_contents"]) == (3, 3)
    assert dupes[dt.date(2025, 2, 7)]["paths"] == sorted(p for p, _ in EDGE_FILES if "2025-02-07" in p)


def test_every_differing_file_of_a_day_counts_once(spark):
    day = f"{PREFIX}_2025-02-07"
    line = lambda name, minutes: f"{ex.HEADER}\n{name},1,{name} - 1,{minutes},0,0,1,{minutes},100.0%\n"
    files = [
        (f"legacy/a/{day}.csv", line("A", 1)),
        (f"legacy/b/{day}.csv", line("B", 2)),
        (f"legacy/c/{day}.csv", line("A", 4)),
        (f"legacy/c/{day} - Copy.csv", line("A", 4)),
        (f"legacy/a/{PREFIX}.csv", line("A", 8)),
        (f"legacy/b/{PREFIX}.csv", line("B", 16)),
    ]
    modified = ex.ts(dt.date(2025, 2, 8))
    df = spark.createDataFrame([(p, modified, c) for p, c in files], "path string, modified_at timestamp, content string")
    for history in (legacy.legacy_scorecard_history(df), legacy.legacy_critical_history(df)):
        assert sorted(r["good_sum"] for r in history.collect()) == [1, 2, 4, 8, 16]


def test_long_quoted_cells_and_number_forms(spark):
    name = "x," * 100_000
    content = f'{ex.HEADER}\n"{name}",1,A - 1,12.0,0,0,1,12,100.0%\n'
    number = lambda cell: f"{ex.HEADER}\nA,1,A - 1,1,0,0,1,1,{cell}\n"
    files = [(f"legacy/a/{PREFIX}_2025-02-07.csv", content)]
    files += [(f"legacy/a/{PREFIX}_2025-02-0{i}.csv", number(c)) for i, c in enumerate(("99.9d", "1f", "0x1p3", " 5.5 %"), 1)]
    modified = ex.ts(dt.date(2025, 2, 8))
    df = spark.createDataFrame([(p, modified, c) for p, c in files], "path string, modified_at timestamp, content string")
    row = legacy.legacy_snapshot_import(df).where("good_sum = 12").first()
    assert row["adapter"] == name
    status = {r["path"][-5]: r["status"] for r in legacy.legacy_file_rejects(df).collect()}
    assert status == {"7": "accepted", "1": "rejected", "2": "rejected", "3": "rejected", "4": "accepted"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_real_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder, "legacy_snapshot_files.parquet")
    table = pq.read_table(path).to_pylist()
    files = [(r["path"], r["modified_at"], r["content"]) for r in table]
    check(spark, files)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.text(alphabet=st.characters(blacklist_characters="\r", blacklist_categories=("Cs",)), max_size=12),
                 min_size=1, max_size=9),
        min_size=1,
        max_size=40,
    )
)
def test_cell_split_round_trips_csv_writer_lines(spark, rows):
    lines = []
    for cells in rows:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(cells)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["cells"] for r in df.select("i", legacy.split_csv_line(F.col("line")).alias("cells")).collect()}
    for i, cells in enumerate(rows):
        assert got[i] == cells, (lines[i], got[i], cells)
    text = spark.createDataFrame([("\r\n".join(lines),)], "content string")
    assert text.select(legacy.csv_records(F.col("content"))).first()[0] == lines


def test_snapshot_folder_reader(spark):
    folder = tempfile.mkdtemp(prefix="roamscope-legacy-")
    os.makedirs(os.path.join(folder, "collector-a"))
    # Invented exports and a note, as a collector folder holds them.
    files = {
        f"collector-a/{PREFIX}_2025-01-01.csv": ex.DAY_ONE,
        f"collector-a/{PREFIX}_2025-01-02.csv": ex.DAY_TWO,
        "collector-a/README.txt": "notes",
        "aggregated_critical_minutes.csv": "Total Critical Minutes\n5\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    table = legacy.read_snapshot_dir(spark, folder)
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in table.collect())
    assert names == [f"{PREFIX}_2025-01-01.csv", f"{PREFIX}_2025-01-02.csv"]
    rows = legacy.legacy_snapshot_import(table)
    assert rows.count() == 9
    expected, _ = brute_force([(r["path"], r["modified_at"], r["content"]) for r in table.collect()])
    assert _sorted(tuple(r) for r in rows.collect()) == _sorted(expected)


def test_folder_read_by_line_equals_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="roamscope-lines-")
    long = "".join(f"A,{i},A - {i},1,0,0,1,1,100.0%\n" for i in range(20_000))
    # The last two are made up to be large: one is accepted, one has a bad cell at its end.
    large = [(f"legacy/d/{PREFIX}_2025-03-0{i}.csv", f"{ex.HEADER}\n{long}{end}") for i, end in ((1, ""), (2, "A,1,A - 1,1,0,0,1,1,oops\n"))]
    for path, text in EDGE_FILES + large:
        os.makedirs(os.path.join(folder, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(folder, path), "w", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        scanned = legacy_lines.scan_lines(spark, folder).where(F.col("path").endswith("2025-03-01.csv"))
        assert scanned.select(F.spark_partition_id()).distinct().count() > 5
        census = legacy_lines.census(spark, folder)
        rows, verdicts = legacy_lines.import_folder(spark, folder, census)
        files = legacy.read_snapshot_dir(spark, folder)
        for found, expected in ((rows, legacy.legacy_snapshot_import(files)), (verdicts, legacy.legacy_file_rejects(files))):
            assert _sorted(tuple(r) for r in found.collect()) == _sorted(tuple(r) for r in expected.collect())
        assert rows.where("snapshot_date >= '2025-03-01'").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
