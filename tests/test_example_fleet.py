"""The invented two-day fleet, worked through every dashboard and account step."""

from __future__ import annotations

import datetime as dt

from roamscope.operators import accounts as acct
from roamscope.operators import scorecard as sc
from roamscope.operators.snapshots import daily_snapshot
from roamscope.sources import legacy
from roamscope.sources.payloads import client_observations
from tests import example_data as ex


def scorecard(spark):
    history = legacy.legacy_scorecard_history(ex.legacy_files(spark))
    return sc.fleet_scorecard(history, ex.deny_list(spark))


def test_fleet_scorecard_worst_first(spark):
    rows = [tuple(r) for r in sc.worst_first(scorecard(spark)).collect()]
    assert rows == [
        ("Acme(R) W6 - 1.0", 9000, 900, 100, 5, 10000, "Acme(R) W6", "1.0", 90.0),
        ("Borel X1 - 7.3", 19900, 100, 0, 6, 20000, "Borel X1", "7.3", 99.5),
        ("Acme(R) W6 - 2.0", 11985, 15, 0, 7, 12000, "Acme(R) W6", "2.0", 99.9),
    ]


def test_min_total_and_zero_score_filters(spark):
    history = legacy.legacy_scorecard_history(ex.legacy_files(spark))
    keys = [r[0] for r in sc.fleet_scorecard(history, ex.deny_list(spark), min_total=15000).collect()]
    assert keys == ["Borel X1 - 7.3"]
    everything = sc.fleet_scorecard(history, ex.deny_list(spark), min_total=0)
    assert "Borel X1 - 7.2" not in [r[0] for r in everything.collect()]
    assert "Borel X1 - 7.1" in [r[0] for r in everything.collect()]


def test_vintage_shares_and_totals(spark):
    card = scorecard(spark)
    vintages = spark.createDataFrame(
        [("Acme(R) W6 - 2.0", "3/7/2024"), ("Acme(R) W6 - 1.0", "Not Found"), ("Borel X1 - 7.3", "2/30/2024")],
        "adapter_driver string, vintage_text string",
    )
    enriched = sc.with_vintage(card, vintages)
    dates = {r["adapter_driver"]: r["driver_vintage"] for r in enriched.collect()}
    assert dates == {"Acme(R) W6 - 1.0": None, "Borel X1 - 7.3": None, "Acme(R) W6 - 2.0": dt.date(2024, 3, 7)}
    shares = {r[0]: r[1] for r in sc.manufacturer_share(enriched).collect()}
    assert shares == {"Acme": 2 / 3 * 100, "Borel": 1 / 3 * 100}
    assert sc.total_samples(enriched).first()[0] == 42_000
    assert sc.total_samples(enriched.limit(0)).first()[0] == 0


def test_critical_time_counts_unfiltered_history(spark):
    history = legacy.legacy_critical_history(ex.legacy_files(spark))
    assert tuple(sc.critical_time(history).first()) == (22_065, 0, 15, 7, 45)


def test_daily_snapshot_of_the_payload(spark):
    obs = client_observations(ex.payloads(spark))
    rows = {r["adapter_driver"]: r for r in daily_snapshot(obs).collect()}
    assert set(rows) == {"Acme(R) W6 - 1.0", "Borel X1 - 7.2", "Acme(R) W6 - 2.0", "3.0"}
    unknown = rows["3.0"]
    assert (unknown["adapter"], unknown["driver"], unknown["total_sum"], unknown["score_pct"]) == (
        "Unknown",
        "3.0",
        0,
        100.0,
    )
    acme = rows["Acme(R) W6 - 1.0"]
    assert (acme["good_sum"], acme["critical_sum"], acme["client_count"], acme["score_pct"]) == (940, 60, 4, 94.0)


def test_poor_better_and_report(spark):
    obs = client_observations(ex.payloads(spark))
    poor = acct.poor_drivers(obs, ex.accounts(spark), ex.PAYLOAD_DAY)
    got = sorted(
        (r["adapter_driver"], r["critical_minutes"], r["client_count"], r["total_minutes"], r["score_pct"], r["adapter"])
        for r in poor.collect()
    )
    assert got == [
        ("Acme(R) W6 - 1.0", 60, 4, 1000, 94.0, "acme(r) w6"),
        ("Borel X1 - 7.2", 3, 1, 100, 97.0, "borel x1"),
    ]
    vintages = spark.createDataFrame([("Acme(R) W6 - 2.0", "3/7/2024")], "adapter_driver string, vintage_text string")
    enriched = sc.with_vintage(scorecard(spark), vintages)
    better = acct.better_drivers(poor, enriched)
    assert [r["adapter_driver"] for r in better.collect()] == ["Acme(R) W6 - 2.0"]
    report = acct.impact_report(poor, enriched).orderBy("line_no").collect()
    lines = [(r["line_no"], r["section"], r["label"], r["client_count"], r["critical_minutes"]) for r in report]
    assert lines == [
        (1, "bad", "Acme(R) W6 - 1.0", 4, 60),
        (2, "bad", "Borel X1 - 7.2", 1, 3),
        (3, "totals", "Totals:", 5, 63),
        (4, "good", "Acme(R) W6 - 2.0", 7, 15),
    ]
    assert report[3]["driver_vintage"] == dt.date(2024, 3, 7)


def test_report_window_edges(spark):
    obs = client_observations(ex.payloads(spark))
    inside = acct.poor_drivers(obs, ex.accounts(spark), ex.PAYLOAD_DAY + dt.timedelta(days=9))
    outside = acct.poor_drivers(obs, ex.accounts(spark), ex.PAYLOAD_DAY + dt.timedelta(days=10))
    before = acct.poor_drivers(obs, ex.accounts(spark), ex.PAYLOAD_DAY - dt.timedelta(days=1))
    assert inside.count() == 2 and outside.count() == 0 and before.count() == 0


def test_report_placeholder_when_no_better_version(spark):
    obs = client_observations(ex.payloads(spark))
    poor = acct.poor_drivers(obs, ex.accounts(spark), ex.PAYLOAD_DAY)
    vintages = spark.createDataFrame([], "adapter_driver string, vintage_text string")
    enriched = sc.with_vintage(scorecard(spark), vintages).where("score_pct < 99")
    report = acct.impact_report(poor, enriched).orderBy("line_no").collect()
    assert [r["label"] for r in report][-1] == acct.NO_GOOD_DRIVERS
    assert len(report) == 4


def test_account_slugs_flag_collisions(spark):
    extra = [(43, "North+&+Co", ex.ts(dt.date(2024, 2, 1))), (44, "South Co", ex.ts(dt.date(2024, 2, 1)))]
    rows = {r["account_id"]: (r["slug"], r["collides"]) for r in acct.account_slugs(ex.accounts(spark, extra)).collect()}
    assert rows == {42: ("North___Co", True), 43: ("North___Co", True), 44: ("South_Co", False)}
