"""HTML element table, release notes and catalog release dates."""

from __future__ import annotations

import os

from roamscope.operators.release_notes import RELEASE_NOTE_COLUMNS, release_notes
from roamscope.operators.vintages import catalog_vintages, first_hit_dates, latest_hit_dates
from roamscope.sources.html_elements import html_elements, parse_elements, parsed_pages
from roamscope.sources.tables import read_table

# All pages below are invented for the tests.
NESTED = "<div id='a'><p>one <b>two</b><p>three</div><br><script>var p = '</p>';</script><!-- c --><p>x &amp; y"


def test_parser_nesting_text_and_ids():
    text, rows = parse_elements(NESTED)
    by_tag = [(r[5], r[0], r[1], r[3], text[r[8] : r[8] + r[9]]) for r in rows]
    assert by_tag == [
        ("div", 1, 4, None, "onetwothree"),
        ("p", 2, 4, 1, "onetwothree"),
        ("b", 3, 3, 2, "two"),
        ("p", 4, 4, 2, "three"),
        ("br", 5, 5, None, ""),
        ("script", 6, 6, None, ""),
        ("p", 7, 7, None, "x & y"),
    ]
    assert rows[0][6] == "a" and rows[1][4] == "div"


def test_parser_ignores_stray_end_tags_and_counts_siblings():
    text, rows = parse_elements("<table><tr><td>a</td></span><td>b</td><td>c</tr></table>")
    cells = [(r[5], r[7], text[r[8] : r[8] + r[9]]) for r in rows if r[5] == "td"]
    assert cells == [("td", 1, "a"), ("td", 2, "b"), ("td", 3, "c")]


RELEASE_PAGE = """<html><body>
<select id="version-driver-select"><option> 9.1 </option><option>9.0</option></select>
<p>Intro</p><p><strong>Purpose</strong></p><p>First purpose</p><p>Info A</p><p>Info B</p>
<ul><li> Card One </li><li>Card Two<ul><li>Card Two (OEM)</li></ul></li></ul>
<p>Purpose again</p><p>Second purpose</p><p>Info C</p>
<ul><li>Card Three</li></ul>
</body></html>"""

LONG_LIST_PAGE = "<p>Purpose</p><p>p</p><ul>" + "".join(f"<li>Adapter {i:03d}</li>" for i in range(200)) + "</ul>"


def notes(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, html string")
    return {r["page_id"]: r for r in release_notes(parsed_pages(df)).collect()}


def test_release_notes_rules(spark):
    got = notes(spark, [(1, RELEASE_PAGE), (2, "<p>No anchor here</p>"), (3, "<select id='x'></select>"), (4, LONG_LIST_PAGE)])
    one = got[1]
    assert one["latest_driver_version"] == "9.1"
    assert one["purpose"] == "Second purpose"
    assert (one["additional_info_1"], one["additional_info_2"]) == ("Info A", "Info B")
    # The nested list is a list after the anchor too, so its item repeats.
    first = ["Card One", "Card TwoCard Two (OEM)", "Card Two (OEM)", "Card Two (OEM)", "Card Three"]
    second = ["Card Three"]
    assert one["supported_adapters"] == "<br>".join(first + second)[:325]
    for page in (2, 3):
        assert tuple(got[page])[1:] == ("Not Found", "Purpose section not found.", "", "", "")
    expected = "<br>".join(f"Adapter {i:03d}" for i in range(200))[:325]
    assert got[4]["supported_adapters"] == expected and len(expected) == 325


def test_thousands_of_unclosed_tags(spark):
    # Made up for the test: each paragraph holds all that follow it.
    page = "".join(f"<p>{i} " for i in range(9_999)) + "<p>Purposeless"
    got = notes(spark, [(1, page)])[1]
    assert got["purpose"] == "Purposeless"
    assert got["additional_info_1"] == "".join(map(str, range(2, 9_999))) + "Purposeless"
    assert got["supported_adapters"] == ""


CATALOG = """<html><body><div><table class="layout"><tr><td>Results 1 - 2</td></tr></table>
<table id="resultsGrid"><tbody><tr><td></td><td>Title</td><td>P</td><td>C</td><td>Last Updated</td></tr>
<tr><td></td><td>t</td><td>p</td><td>c</td><td>
   {date}
</td></tr><tr><td></td><td>t</td><td>p</td><td>c</td><td>1/1/2001</td></tr></tbody></table></div></body></html>"""


def test_first_hit_dates_and_vintages(spark):
    import datetime as dt

    pages = [
        (1, "Acme W6 - 1.0", dt.datetime(2025, 7, 1), CATALOG.format(date="8/6/2025")),
        (2, "Acme W6 - 1.0", dt.datetime(2025, 7, 2), "<div class='noResults'>none</div>"),
        (3, "Acme W6 - 2.0", dt.datetime(2025, 7, 1), CATALOG.format(date="2019-11-27")),
        (4, "Acme W6 - 2.0", dt.datetime(2025, 7, 3), CATALOG.format(date="n/a")),
        (5, "Borel - 1", dt.datetime(2025, 7, 3), "<table id='resultsGrid'><tr><td>Last Updated</td></tr></table>"),
    ]
    captures = spark.createDataFrame(pages, "capture_id long, search_text string, captured_at timestamp, html string")
    parsed = parsed_pages(captures)
    hits = {r["capture_id"]: r["vintage_text"] for r in first_hit_dates(parsed).collect()}
    assert hits == {1: "8/6/2025", 3: "2019-11-27", 4: "n/a"}
    keys = spark.createDataFrame([("Acme W6 - 1.0",), ("Acme W6 - 2.0",), ("Borel - 1",), ("Nope",)], "adapter_driver string")
    got = {r[0]: r[1] for r in catalog_vintages(keys, latest_hit_dates(parsed)).collect()}
    assert got == {"Acme W6 - 1.0": "8/6/2025", "Acme W6 - 2.0": "n/a", "Borel - 1": "Not Found", "Nope": "Not Found"}


def test_raw_web_pages_parse(spark, small_dir):
    pages = read_table(spark, small_dir, "pages")
    elements = html_elements(pages, "page_id")
    assert elements.count() > 0
    assert elements.select("page_id").distinct().count() <= pages.count()


def test_release_pages_table(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "odd"), "release_pages")
    notes = release_notes(parsed_pages(pages))
    assert tuple(notes.columns) == RELEASE_NOTE_COLUMNS
    got = notes.collect()
    assert len(got) == pages.count()
    assert all(len(r["supported_adapters"]) <= 325 for r in got)
