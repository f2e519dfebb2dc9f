"""Release notes extracted from captured vendor driver release pages.

Per page:

* ``latest_driver_version``: text of the first option of the first select
  with id ``version-driver-select``; ``Not Found`` without one.
* Paragraphs are all ``p`` elements in document order.  A paragraph whose
  text contains ``Purpose`` (case-sensitive) is an anchor.
* ``purpose``: text of the paragraph after the last anchor that has a next
  paragraph; ``Purpose section not found.`` otherwise.
* ``additional_info_1`` / ``_2``: for each anchor in order, the second and
  third paragraphs after it (where they exist) form a list; these are its
  first two items, or the empty string.
* ``supported_adapters``: for each anchor in order, every list item inside
  every ``ul`` that starts after the anchor, in document order (items of a
  nested list appear for each enclosing list), joined with ``<br>`` and cut
  to its first 325 characters.

All of it is array work inside the row of a parsed page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamscope.functions.arrays import bind
from roamscope.sources.html_elements import element_text

VERSION_SELECT_ID = "version-driver-select"
ANCHOR_TEXT = "Purpose"
NOT_FOUND = "Not Found"
NO_PURPOSE = "Purpose section not found."
ITEM_SEPARATOR = "<br>"
ADAPTERS_MAX_CHARS = 325

RELEASE_NOTE_COLUMNS = (
    "page_id",
    "latest_driver_version",
    "purpose",
    "additional_info_1",
    "additional_info_2",
    "supported_adapters",
)


def _of_tag(tag: str) -> Column:
    return F.filter("elements", lambda e: e["tag"] == tag)


def _inside(inner: Column, outer: Column) -> Column:
    return (inner["pos"] > outer["pos"]) & (inner["pos"] <= outer["end_pos"])


def _latest_version() -> Column:
    selects = F.filter("elements", lambda e: (e["tag"] == "select") & (e["elem_id"] == VERSION_SELECT_ID))
    first_option = lambda select: F.get(F.filter("elements", lambda e: (e["tag"] == "option") & _inside(e, select)), 0)
    return bind(F.get(selects, 0), lambda select: bind(first_option(select), element_text))


def _anchor_indexes(paragraphs: Column) -> Column:
    """0-based indexes of the anchor paragraphs."""
    n = F.size(paragraphs)
    every = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(every, lambda i: element_text(F.get(paragraphs, i)).contains(ANCHOR_TEXT))


def _after_anchors(paragraphs: Column, anchors: Column, first: int, count: int) -> Column:
    """For each anchor in order, up to ``count`` paragraphs from the
    ``first`` one after it on."""
    return F.flatten(F.transform(anchors, lambda i: F.slice(paragraphs, i + 1 + first, count)))


def supported_items(anchors: Column, lists: Column) -> Column:
    """Texts of the items of every list after each anchor position."""
    after = F.flatten(F.transform(anchors, lambda anchor: F.filter(lists, lambda ul: ul["pos"] > anchor)))
    return F.transform(F.flatten(F.transform(after, lambda ul: ul["items"])), element_text)


def list_items(ul: Column) -> Column:
    """The items in a list.  Elements are in document order, so what a list
    holds is one stretch of them: other lists' items are never looked at."""
    inside = F.slice("elements", ul["pos"] + 1, ul["end_pos"] - ul["pos"])
    return F.filter(inside, lambda e: e["tag"] == "li")


def noted_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages with their ``version``, ``paragraphs``, ``anchors`` (indexes
    of anchor paragraphs) and ``items`` (texts of supported adapters)."""
    lists = F.transform(_of_tag("ul"), lambda ul: F.struct(ul["pos"].alias("pos"), list_items(ul).alias("items")))
    found = (
        pages.withColumn("version", _latest_version())
        .withColumn("paragraphs", _of_tag("p"))
        .withColumn("lists", lists)
        .withColumn("anchors", _anchor_indexes(F.col("paragraphs")))
    )
    positions = F.transform("anchors", lambda i: F.get("paragraphs", i)["pos"])
    return found.withColumn("items", supported_items(positions, F.col("lists"))).drop("elements", "lists")


def release_notes(pages: DataFrame) -> DataFrame:
    """One row per page of ``pages``, which
    :func:`roamscope.sources.html_elements.parsed_pages` has parsed."""
    paragraphs, anchors = F.col("paragraphs"), F.col("anchors")
    purpose = F.try_element_at(_after_anchors(paragraphs, anchors, 1, 1), F.lit(-1))
    extra = _after_anchors(paragraphs, anchors, 2, 2)
    return noted_pages(pages).select(
        "page_id",
        F.coalesce("version", F.lit(NOT_FOUND)).alias("latest_driver_version"),
        F.coalesce(bind(purpose, element_text), F.lit(NO_PURPOSE)).alias("purpose"),
        F.coalesce(bind(F.get(extra, F.lit(0)), element_text), F.lit("")).alias("additional_info_1"),
        F.coalesce(bind(F.get(extra, F.lit(1)), element_text), F.lit("")).alias("additional_info_2"),
        F.substring(F.array_join("items", ITEM_SEPARATOR), 1, ADAPTERS_MAX_CHARS).alias("supported_adapters"),
    )
