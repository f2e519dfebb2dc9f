"""Captured web pages parsed into their elements.

Each page stays one row: ``page_text`` holds all its text and ``elements``
one struct per element, in document order (the element at ``pos`` is item
``pos`` of the array):

===============  ====================================================
``pos``          1-based position of the element's start tag
``end_pos``      position of its last descendant (``pos`` if it has none)
``depth``        nesting depth, 0 for top-level elements
``parent_pos``   position of the enclosing element, null at the top
``parent_tag``   tag of the enclosing element, null at the top
``tag``          lower-case tag name
``elem_id``      value of the ``id`` attribute, or null
``sibling_no``   1-based index among the parent's children of this tag
``text_start``   where the element's text starts in ``page_text``, from 0
``text_length``  its length in characters
===============  ====================================================

An element's text is its text nodes, each stripped of white space and
joined with no separator, with entities decoded; text inside ``script``,
``style`` and ``template`` and comments do not count.  It is one stretch of
the page's text, so a page takes memory in proportion to its size, however
deeply it nests.  Unclosed tags stay open until an enclosing element closes;
a stray end tag is ignored; void elements (``br``, ``img``, ``input`` ...)
never hold children.

Extraction is Spark expressions over the row's array: an element lies inside
another if its ``pos`` is in that one's (``pos``, ``end_pos``].  Nothing is
shuffled between parsing and extraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content (HTML void elements).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not part of the visible text.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style", "template"))

ELEMENT_FIELDS = {
    "pos": "INT",
    "end_pos": "INT",
    "depth": "INT",
    "parent_pos": "INT",
    "parent_tag": "STRING",
    "tag": "STRING",
    "elem_id": "STRING",
    "sibling_no": "INT",
    "text_start": "INT",
    "text_length": "INT",
}
PARSED_SCHEMA = "page_text STRING, elements ARRAY<STRUCT<" + ", ".join(f"{n}: {t}" for n, t in ELEMENT_FIELDS.items()) + ">>"


class _ElementCollector(HTMLParser):
    """Builds the element rows of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: (tag, row index, child tag counts).
        self.stack: list[tuple[str, int, dict[str, int]]] = []
        self.top_counts: dict[str, int] = {}
        self.rows: list[list] = []
        self.texts: list[str] = []
        self.length = 0
        self.hidden = 0

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        counts = self.stack[-1][2] if self.stack else self.top_counts
        counts[tag] = counts.get(tag, 0) + 1
        elem_id = None
        for name, value in attrs:
            if name == "id":
                elem_id = value if value is not None else ""
        pos = len(self.rows) + 1
        parent_tag, parent_pos = (self.stack[-1][0], self.stack[-1][1] + 1) if self.stack else (None, None)
        self.rows.append([pos, pos, len(self.stack), parent_pos, parent_tag, tag, elem_id, counts[tag], self.length, 0])
        return len(self.rows) - 1

    def _close(self, entry: tuple[str, int, dict[str, int]]) -> None:
        tag, index, _ = entry
        row = self.rows[index]
        row[1] = len(self.rows)
        row[9] = self.length - row[8]
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        index = self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            return
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden += 1
        self.stack.append((tag, index, {}))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._open(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                while len(self.stack) > depth:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        text = data.strip()
        if text:
            self.texts.append(text)
            self.length += len(text)

    def finish(self) -> tuple[str, list[list]]:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        return "".join(self.texts), self.rows


def parse_elements(html: str | None) -> tuple[str, list[list]]:
    """A page's text and its elements, each a list of ELEMENT_FIELDS."""
    if not html:
        return "", []
    collector = _ElementCollector()
    collector.feed(html)
    return collector.finish()


# Elements gathered before a batch is handed back to Spark; keeps the Python
# worker's memory bounded however many elements the pages hold.
OUTPUT_BATCH_ELEMENTS = 50_000


def _with_elements(batch: pa.RecordBatch, texts: list[str], offsets: list[int], elements: list[list]) -> pa.RecordBatch:
    """The batch's columns but the last, with the parsed columns."""
    kinds = [pa.int32() if kind == "INT" else pa.string() for kind in ELEMENT_FIELDS.values()]
    columns = list(zip(*elements)) or [()] * len(kinds)
    structs = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], list(ELEMENT_FIELDS))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
    kept = batch.num_columns - 1
    return pa.RecordBatch.from_arrays(
        [*batch.columns[:kept], pa.array(texts, pa.string()), lists], [*batch.schema.names[:kept], "page_text", "elements"]
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, texts, offsets, elements = 0, [], [0], []
        for html in batch.column(batch.num_columns - 1):
            text, rows = parse_elements(html.as_py())
            texts.append(text)
            elements += rows
            offsets.append(len(elements))
            if len(elements) >= OUTPUT_BATCH_ELEMENTS:
                yield _with_elements(batch.slice(start, len(texts)), texts, offsets, elements)
                start, texts, offsets, elements = start + len(texts), [], [0], []
        if texts:
            yield _with_elements(batch.slice(start), texts, offsets, elements)


def parsed_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``page_text`` and ``elements`` in place of the HTML
    column.  A page without HTML has no elements."""
    kept = [c for c in pages.columns if c != html_col]
    schema = T.StructType([*pages.select(*kept).schema, *T.StructType.fromDDL(PARSED_SCHEMA)])
    return pages.select(*kept, html_col).mapInArrow(_parse_batches, schema)


def element_text(element: Column) -> Column:
    """The text of an element of the row's page."""
    return F.col("page_text").substr(element["text_start"] + 1, element["text_length"])


def html_elements(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per element of ``pages``: ``page_id``, the element's place in
    its page and its ``text``."""
    source = pages.select(pages[id_col].cast("bigint").alias("page_id"), pages[html_col].alias("html"))
    element = F.col("element")
    places = [element[name].alias(name) for name in ELEMENT_FIELDS if not name.startswith("text_")]
    return (
        parsed_pages(source.where("page_id IS NOT NULL"))
        .select("page_id", "page_text", F.explode("elements").alias("element"))
        .select("page_id", *places, element_text(element).alias("text"))
    )


def _ship_by_value() -> None:
    """Send this module's code with the tasks so executors need not install it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
