"""Account reports from exported files, and fetch requests; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from roamscope.operators import accounts as acct
from roamscope.sources.files import read_account_files
from roamscope.sources.tables import PERCENT_HEADER


def test_exports_and_accounts_without_poor_drivers(spark):
    folder = tempfile.mkdtemp(prefix="roamscope-exports-")
    header = f" Adapter ,DRIVER,Adapter-Driver,Critical Minutes,Client Count,{PERCENT_HEADER}"
    with open(os.path.join(folder, "poor_drivers_North___Co.csv"), "w") as file:
        file.write(f"{header}\n W6 ,1,W6 - 1,50,2.0,93.5%\n")
    roster = spark.createDataFrame([(1, "North & Co"), (2, "South")], "account_id long, account_name string")
    poor = acct.exported_poor_drivers(read_account_files(spark, folder, "poor_drivers_"), roster)
    assert [tuple(r) for r in poor.collect()] == [(1, "North & Co", "w6", "1", "W6 - 1", 50, 2, None, 93.5)]
    schema = "adapter string, adapter_driver string, client_count long, critical_sum long, total_sum long, score_pct double, driver_vintage date"
    enriched = spark.createDataFrame([("W6", "W6 - 2", 9, 0, 99, 99.9, dt.date(2024, 1, 1))], schema)
    lines = lambda **options: [
        (r["account_id"], r["line_no"], r["section"], r["label"], r["client_count"])
        for r in acct.impact_report(poor, enriched, **options).orderBy("account_id", "line_no").collect()
    ]
    north = [(1, 1, "bad", "W6 - 1", 2), (1, 2, "totals", "Totals:", 2), (1, 3, "good", "W6 - 2", 9)]
    south = [(2, 1, "bad", "No bad drivers found.", None), (2, 2, "totals", "Totals:", 0), (2, 3, "good", "No good drivers found.", None)]
    assert lines() == north
    assert lines(roster=roster) == north + south


def test_fetch_requests_cover_the_window(spark):
    roster = spark.createDataFrame([(1, "North")], "account_id long, account_name string")
    row = acct.fetch_requests(roster, "2025-06-30 00:00:00", 10).first()
    assert row["to_ms"] - row["from_ms"] == 10 * 24 * 3600 * 1000
    assert row["to_ms"] == int(dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
