"""Catalog history, release support and collector conflicts, worked by hand on
pages and files made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from roamscope.operators.collector_conflicts import collector_conflicts
from roamscope.operators.scorecard import fleet_scorecard
from roamscope.operators.support_changes import support_changes
from roamscope.operators.vintages import catalog_history
from roamscope.sources.html_elements import parsed_pages
from roamscope.sources.tables import SNAPSHOT_PREFIX
from tests import example_data as ex


def grid(text):
    cells = "".join(f"<td>{c}</td>" for c in ("a", "b", "c", "d", text))
    return f"<table id='resultsGrid'><tr><th>h</th></tr><tr>{cells}</tr></table>"


def test_catalog_history(spark):
    rng = random.Random(4)
    dates = {"1/2/2024": dt.date(2024, 1, 2), "2024-03-04": dt.date(2024, 3, 4), "2/30/2024": None, "n/a": None}
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    captures = [
        (i, rng.choice("kl"), start + dt.timedelta(days=rng.randrange(150)), grid(rng.choice(list(dates)))) for i in range(300)
    ]
    captures.append((900, "m", start, "<p>no hit</p>"))
    table = spark.createDataFrame(captures, "capture_id long, search_text string, captured_at timestamp, html string")
    found = sorted(tuple(r) for r in catalog_history(parsed_pages(table)).collect())
    expected = []
    for key in "kl":
        own = [(c[2], c[0], next(d for t, d in dates.items() if f">{t}<" in c[3])) for c in captures if c[1] == key]
        held = itertools.groupby(sorted(c for c in own if c[2]), key=lambda c: c[2])
        runs = [(day, list(group)) for day, group in held]
        ends = [group[0][0] for _, group in runs[1:]] + [None]
        expected += [(key, n, day, len(g), g[0][0], end) for n, ((day, g), end) in enumerate(zip(runs, ends), 1)]
    plain = lambda rows: [tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in row) for row in rows]
    assert plain(found) == plain(expected) and len(expected) > 20


def release(vendor, version, *adapters):
    items = "".join(f"<li>{a}</li>" for a in adapters)
    select = f"<select id='version-driver-select'><option>{version}</option></select>"
    return (f"https://{vendor}/x", f"<ul><li>Menu</li></ul>{select}<p>Purpose</p><ul>{items}</ul>")


def test_support_changes(spark):
    pages = [
        release("A.example", "9.10", "X", "Y", ""),
        release("a.example", "9.10.0", "Z"),
        release("a.example", "9.9", "X", "W"),
        release("a.example", "10.0", "X", "W", "W"),
        release("a.example", "beta", "Q"),
        release("b.example", "1.0", "X"),
    ]
    table = spark.createDataFrame(pages * 2, "url string, html string")
    assert sorted(tuple(r) for r in support_changes(parsed_pages(table)).collect()) == [
        ("a.example", "10.0", "W", "9.10", "added"),
        ("a.example", "10.0", "Y", "9.10", "dropped"),
        ("a.example", "10.0", "Z", "9.10", "dropped"),
        ("a.example", "9.10", "W", "9.9", "dropped"),
        ("a.example", "9.10", "Y", "9.9", "added"),
        ("a.example", "9.10", "Z", "9.9", "added"),
    ]


def test_collector_conflicts(spark):
    line = lambda name, critical: f"{name},1,{name} - 1,5,{critical},0,1,{5 + critical},50.0%\n"
    texts = {
        "a/{}_2025-02-01.csv": line("A", 1) + line("A", 2) + line("B", 1) + line("C", 1),
        "b/{}_2025-02-01.csv": line("A", 3) + line("B", 2),
        "c/{}_2025-02-01.csv": line("A", 3).replace("50.0%", "bad"),
        "a/{}_2025-02-02.csv": line("A", 1),
        "b/{}_2025-02-02.csv": line("A", 1),
        "a/{}_2025-02-03.csv": line("A", 1),
        "b/{}_2025-02-03.csv": "",
        "a/{}.csv": line("A", 7),
        "b/{}.csv": line("A", 8),
    }
    rows = [(p.format(SNAPSHOT_PREFIX), ex.ts(dt.date(2025, 3, 1)), f"{ex.HEADER}\n{t}") for p, t in texts.items()]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, content string")
    first, third = dt.date(2025, 2, 1), dt.date(2025, 2, 3)
    assert sorted(tuple(r) for r in collector_conflicts(files).collect()) == [
        (first, "A - 1", "A", "1", 2, 2, 3, 3, 8, 13),
        (first, "B - 1", "B", "1", 2, 2, 1, 2, 6, 7),
        (first, "C - 1", "C", "1", 2, 1, 1, 1, 6, 6),
        (third, "A - 1", "A", "1", 2, 1, 1, 1, 6, 6),
    ]


def test_every_attribute_of_a_key(spark):
    schema = "snapshot_date date, adapter string, driver string, adapter_driver string, good_sum long, critical_sum long, warning_sum long, client_count long, total_sum long, score_pct double"
    day = dt.date(2025, 1, 1)
    history = spark.createDataFrame([(day, "A", v, "A - 1", 9000, 0, 0, 1, 9000, 100.0) for v in ("1", "1 ", "1")], schema)
    deny = spark.createDataFrame([], "value string, note string")
    rows = lambda **options: sorted((r["driver"], r["total_sum"]) for r in fleet_scorecard(history, deny, **options).collect())
    assert rows() == [("1", 27000)]
    assert rows(every_attribute=True) == [("1", 27000), ("1 ", 27000)]
