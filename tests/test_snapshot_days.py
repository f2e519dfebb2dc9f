"""The daily job builds only days whose fetches changed.

The landed responses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from roamscope.operators.snapshots import daily_snapshot
from roamscope.plans.runners import run_daily_snapshots
from roamscope.sinks.writers import read_snapshots
from roamscope.sources.payloads import client_observations
from roamscope.sources.tables import METRIC, PAYLOADS
from tests import example_data as ex

D1, D2, D3 = (dt.date(2025, 2, day) for day in (1, 2, 3))


def fetch(fetch_id, day, good, hour=3):
    entry = {"driverProvider": "A - X", "driverVersion": "1", "types": [{"goodSum": good}]}
    return (fetch_id, 7, day, METRIC, 1, ex.ts(day, hour), 200, json.dumps({"results": [entry] if good else []}))


def test_later_runs_build_only_new_and_corrected_days(spark):
    base = tempfile.mkdtemp(prefix="roamscope-days-")
    out, table = os.path.join(base, "snapshots"), os.path.join(base, f"{PAYLOADS}.parquet")
    landed = []

    def run(rows, **options):
        if rows:
            ex.payloads(spark, rows).write.mode("append").parquet(table)
            landed.extend(rows)
        return run_daily_snapshots(spark, base, out, **options)

    files = lambda day: glob.glob(os.path.join(out, f"snapshot_date={day}", "part-*"))
    assert run([fetch(1, D1, 100), fetch(2, D2, 50)]) == [D1, D2]
    kept = files(D2)
    with pytest.raises(Exception):
        run([fetch(3, D1, 90, hour=9), fetch(4, D3, 10)])
    assert run([], replace=True, day="2025-02-03") == [D3]
    assert run([], replace=True) == [D1]
    assert run([], replace=True) == []
    assert files(D2) == kept
    stored = lambda: sorted((r["snapshot_date"], r["good_sum"]) for r in read_snapshots(spark, out).collect())
    assert stored() == [(D1, 90), (D2, 50), (D3, 10)]
    # Day three is corrected to empty, by a fetch older than those seen before.
    assert run([fetch(5, D3, 0, hour=8)], replace=True) == [D3]
    assert stored() == [(D1, 90), (D2, 50)]
    full = daily_snapshot(client_observations(ex.payloads(spark, landed)))
    assert sorted((r["snapshot_date"], r["good_sum"]) for r in full.collect()) == stored()
