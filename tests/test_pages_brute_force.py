"""Page extraction against a direct tree walk of each page, on the real tables.

The tree walk here builds a plain nested structure and follows the written
rules step by step (find the first select, walk paragraphs, collect list
items after each anchor), with no element table and no Spark.
"""

from __future__ import annotations

import os
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamscope.operators.release_notes import release_notes
from roamscope.operators.vintages import first_hit_dates
from roamscope.sources.html_elements import VOID_ELEMENTS, parsed_pages
from roamscope.sources.tables import read_table


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def walk(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def strings(self):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag not in ("script", "style", "template"):
                    yield from child.strings()
            else:
                yield child

    def text(self):
        return "".join(s.strip() for s in self.strings() if s.strip())


class Tree(HTMLParser):
    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, attrs, self.open[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def notes_by_walk(html):
    nodes = list(Tree(html).root.walk())
    version = "Not Found"
    select = next((n for n in nodes if n.tag == "select" and n.attrs.get("id") == "version-driver-select"), None)
    if select is not None:
        option = next((n for n in select.walk() if n.tag == "option"), None)
        version = option.text() if option is not None else "Not Found"
    paragraphs = [n for n in nodes if n.tag == "p"]
    purpose, extra, items = "Purpose section not found.", [], []
    for i, p in enumerate(paragraphs):
        if "Purpose" in p.text():
            if i + 1 < len(paragraphs):
                purpose = paragraphs[i + 1].text()
            extra += [q.text() for q in paragraphs[i + 2 : i + 4]]
            after = nodes[nodes.index(p) + 1 :]
            for ul in (n for n in after if n.tag == "ul"):
                items += [li.text() for li in ul.walk() if li.tag == "li"]
    return (
        version,
        purpose,
        extra[0] if extra else "",
        extra[1] if len(extra) > 1 else "",
        "<br>".join(items)[:325],
    )


def hit_by_walk(html):
    nodes = list(Tree(html).root.walk())
    grid = next((n for n in nodes if n.tag == "table" and n.attrs.get("id") == "resultsGrid"), None)
    if grid is None:
        return None
    rows = [
        n for n in grid.walk()
        if n.tag == "tr" and (n.parent is grid or (n.parent.tag in ("tbody", "thead", "tfoot") and n.parent.parent is grid))
    ]
    if len(rows) < 2:
        return None
    cells = [c for c in rows[1].children if isinstance(c, Node) and c.tag == "td"]
    return cells[4].text().strip() if len(cells) >= 5 else None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_release_notes_match_tree_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    pages = read_table(spark, tables, "release_pages")
    got = {r[0]: tuple(r[1:]) for r in release_notes(parsed_pages(pages)).collect()}
    rows = pq.read_table(os.path.join(tables, "release_pages.parquet")).to_pylist()
    assert got == {r["page_id"]: notes_by_walk(r["html"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_first_hits_match_tree_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    captures = read_table(spark, tables, "catalog_pages")
    got = {r["capture_id"]: r["vintage_text"] for r in first_hit_dates(parsed_pages(captures)).collect()}
    rows = pq.read_table(os.path.join(tables, "catalog_pages.parquet")).to_pylist()
    expected = {r["capture_id"]: hit_by_walk(r["html"]) for r in rows}
    assert got == {k: v for k, v in expected.items() if v is not None}


def test_release_note_rules_on_untidy_web_pages(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").select("page_id", "html")
    got = {r[0]: tuple(r[1:]) for r in release_notes(parsed_pages(pages)).collect()}
    rows = pq.read_table(os.path.join(small_dir, "pages.parquet"), columns=["page_id", "html"]).to_pylist()
    assert got == {r["page_id"]: notes_by_walk(r["html"] or "") for r in rows}


def _fragment():
    leaf = st.sampled_from(["Purpose", "alpha", "beta &amp; co", " gamma ", "Purposeful", "x"])
    tags = st.sampled_from(["p", "ul", "li", "b", "div", "option", "select", "span"])

    def node(children):
        return st.builds(
            lambda tag, kids, close, sel_id: f"<{tag}{' id=\"version-driver-select\"' if tag == 'select' and sel_id else ''}>"
            + "".join(kids)
            + (f"</{tag}>" if close else ""),
            tags,
            st.lists(children, max_size=4),
            st.booleans(),
            st.booleans(),
        )

    return st.recursive(leaf, node, max_leaves=25)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(_fragment(), min_size=1, max_size=6).map("".join), min_size=1, max_size=5))
def test_generated_pages_match_tree_walk(spark, documents):
    # Made-up page fragments with random nesting and unclosed tags.
    pages = spark.createDataFrame(list(enumerate(documents)), "page_id long, html string")
    got = {r[0]: tuple(r[1:]) for r in release_notes(parsed_pages(pages)).collect()}
    assert got == {i: notes_by_walk(html) for i, html in enumerate(documents)}
