"""Release dates ("vintages") from captured driver-catalog search pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamscope.functions.arrays import bind
from roamscope.functions.dates import lenient_date
from roamscope.sources.html_elements import element_text

NOT_FOUND = "Not Found"
RESULTS_GRID_ID = "resultsGrid"
# The first hit is the grid's second row (the first is the header) and its
# "Last Updated" date is the row's fifth cell.
FIRST_HIT_ROW = 2
LAST_UPDATED_CELL = 5
_ROW_GROUPS = ("tbody", "thead", "tfoot")


def first_hit_dates(captures: DataFrame) -> DataFrame:
    """Captured pages with a search hit, and the "Last Updated" text of the
    first one as ``vintage_text``.

    ``captures`` are parsed pages (``html_elements.parsed_pages``) and keep
    their other columns.  The date is found in the first table with the
    results-grid id, its second row (directly inside it or inside a row
    group), that row's fifth cell.  Pages with no grid, a header-only grid or
    no fifth cell give no row.
    """

    def grid_rows(grid: Column) -> Column:
        in_group = lambda e: e["parent_tag"].isin(*_ROW_GROUPS) & (F.get("elements", e["parent_pos"] - 1)["parent_pos"] == grid)
        return F.filter("elements", lambda e: (e["tag"] == "tr") & ((e["parent_pos"] == grid) | in_group(e)))

    def date_cell(row: Column) -> Column:
        is_date = lambda e: (e["tag"] == "td") & (e["parent_pos"] == row) & (e["sibling_no"] == LAST_UPDATED_CELL)
        return F.get(F.filter("elements", is_date), 0)

    grid = F.get(F.filter("elements", lambda e: (e["tag"] == "table") & (e["elem_id"] == RESULTS_GRID_ID)), 0)["pos"]
    row = bind(grid, lambda pos: F.get(grid_rows(pos), FIRST_HIT_ROW - 1)["pos"])
    text = bind(bind(row, date_cell), element_text)
    return captures.withColumn("vintage_text", F.trim(text)).drop("page_text", "elements").where("vintage_text IS NOT NULL")


def latest_hit_dates(captures: DataFrame) -> DataFrame:
    """Per searched key: ``adapter_driver`` and the first-hit date text of
    its latest capture that has a hit (ties go to the greater capture id).

    ``captures`` are parsed pages with ``capture_id``, ``search_text`` and
    ``captured_at``.  Keys whose captures never had a hit are absent.
    """
    return (
        first_hit_dates(captures)
        .groupBy(F.col("search_text").alias("adapter_driver"))
        .agg(F.max_by("vintage_text", F.struct("captured_at", "capture_id")).alias("vintage_text"))
    )


def catalog_vintages(keys: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per key of ``keys``: ``adapter_driver`` and ``vintage_text``,
    ``Not Found`` for keys without a hit in ``dates`` (:func:`latest_hit_dates`)."""
    return (
        keys.select("adapter_driver")
        .distinct()
        .join(dates, "adapter_driver", "left")
        .select("adapter_driver", F.coalesce("vintage_text", F.lit(NOT_FOUND)).alias("vintage_text"))
    )


def _unbroken(revisions: DataFrame, *by: str) -> DataFrame:
    """Join neighbouring revisions with the same date, within each ``by``."""
    in_order = Window.partitionBy(*by).orderBy("valid_from", "capture_id")
    changed = ~F.coalesce(F.lag("release_date").over(in_order) == F.col("release_date"), F.lit(False))
    numbered = revisions.withColumn("changed", changed.cast("int")).withColumn(
        "stretch", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    first = F.min(F.struct("valid_from", "capture_id", "release_date")).alias("first")
    return numbered.groupBy(*by, "stretch").agg(first, F.sum("captures").alias("captures")).select(*by, "first.*", "captures")


def catalog_history(captures: DataFrame) -> DataFrame:
    """Each release date the catalog showed for a search, and when it held.

    ``captures`` are parsed pages with ``capture_id``, ``search_text`` and
    ``captured_at``; those without a readable date are passed over.  One row
    per search and unbroken stretch of captures with the same date:
    ``revision`` (from 1), ``release_date``, ``captures``, ``valid_from`` and
    ``valid_to`` (start of the next revision, null for the last).

    Captures are joined within each month first, so that a search captured
    very often reaches its last window as a few rows.
    """
    dated = first_hit_dates(captures).select(
        "search_text",
        F.date_trunc("month", "captured_at").alias("month"),
        F.col("captured_at").alias("valid_from"),
        "capture_id",
        lenient_date("vintage_text").alias("release_date"),
        F.lit(1).cast("bigint").alias("captures"),
    )
    revisions = _unbroken(_unbroken(dated.where("release_date IS NOT NULL"), "search_text", "month"), "search_text")
    in_order = Window.partitionBy("search_text").orderBy("valid_from", "capture_id")
    return revisions.select(
        "search_text",
        F.row_number().over(in_order).alias("revision"),
        "release_date",
        "captures",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )
