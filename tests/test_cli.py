"""The command line runs every job into a fresh folder and reruns only on request."""

from __future__ import annotations

import os
import tempfile

import pytest

from roamscope.plans import cli, jobs


def test_cli_jobs_and_reruns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="roamscope-cli-")
    for job in ("snapshots", "legacy", "dashboard", "release-notes", "accounts"):
        cli.main([job, "--tables", tables, "--out", out])
    for name in ("snapshots", "legacy_snapshots", "legacy_rejects", "scorecard", "enriched", "critical_time",
                 "release_notes", "poor_drivers", "impact_reports"):
        assert os.path.isdir(os.path.join(out, name)), name
    with pytest.raises(Exception):
        cli.main(["dashboard", "--tables", tables, "--out", out])
    cli.main(["dashboard", "--tables", tables, "--out", out, "--replace"])
    cli.main(["accounts", "--tables", tables, "--out", out, "--replace"])
    card = spark.read.options(header="true").csv(os.path.join(out, "scorecard"))
    assert card.count() == jobs.fleet_scorecard(spark, tables).count()
    assert spark.read.parquet(os.path.join(out, "snapshots")).count() == jobs.daily_snapshots(spark, tables).count()
