"""Physical plan shapes: what a query reads, where Python runs, which joins."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from roamscope.plans import jobs
from roamscope.sources.tables import METRIC, PAYLOADS

QUERIES = [
    "collector_conflicts",
    "support_changes",
    "catalog_history",
    "scorecard_attributes",
    "account_slugs",
    "release_notes",
    "html_elements",
    "legacy_snapshot_import",
    "legacy_file_rejects",
    "legacy_duplicate_dates",
    "client_observations",
    "payload_fetch_audit",
    "daily_snapshots",
    "fleet_scorecard",
    "driver_vintages",
    "enriched_scorecard",
    "manufacturer_share",
    "total_samples",
    "critical_time",
    "poor_drivers",
    "better_drivers",
    "impact_report",
]
PAGE_QUERIES = {"support_changes", "catalog_history", "release_notes", "driver_vintages", "enriched_scorecard", "better_drivers", "impact_report"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    return {name: plan_text(getattr(jobs, name)(spark, tables)) for name in QUERIES}


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_row_python(plans, name):
    text = plans[name]
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text, node


@pytest.mark.parametrize("name", QUERIES)
def test_pages_parsed_once_and_only_where_needed(plans, name):
    parses = plans[name].count("MapInArrow (")
    if name == "html_elements":
        assert parses == 2  # release pages and catalog pages
    elif name in PAGE_QUERIES:
        assert parses == 1
    else:
        assert parses == 0


@pytest.mark.parametrize("name", ["daily_snapshots", "fleet_scorecard", "poor_drivers", "client_observations"])
def test_payload_filters_reach_the_scan(plans, name):
    text = plans[name]
    assert f"EqualTo(metric_type,{METRIC})" in text
    assert "EqualTo(http_status,200)" in text


def test_report_window_reaches_the_scan(plans):
    assert "GreaterThan(observed_date" in plans["poor_drivers"]


def test_reads_are_pruned(plans):
    assert "ReadSchema: struct<account_id:bigint,account_name:string>" in plans["account_slugs"]
    assert PAYLOADS not in plans["legacy_file_rejects"]
    assert "ReadSchema: struct<path:string,content:string>" in plans["legacy_file_rejects"]
    assert "modified_at" not in plans["legacy_duplicate_dates"]


@pytest.mark.parametrize("name", ["daily_snapshots", "payload_fetch_audit"])
def test_page_level_work_combines_before_the_exchange(plans, name):
    # A page fetched a great many times is reduced on the map side.
    text = plans[name]
    assert "partial_max" in text
    if name == "payload_fetch_audit":
        assert "partial_count" in text


@pytest.mark.parametrize("name", ["fleet_scorecard", "critical_time"])
def test_no_file_text_crosses_an_exchange(plans, name):
    # Every exchange lists its columns on the line after its name.
    moved = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plans[name])
    assert moved and not [columns for columns in moved if "content" in columns or "data_lines" in columns]


def test_only_pages_fetched_again_are_exchanged(plans):
    text = plans["client_observations"]
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[.*(?:body|max_by|valueWithMaximum|buf)", text)) <= 1
    assert "getbit" in text
