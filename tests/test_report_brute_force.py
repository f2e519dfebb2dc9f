"""Better versions and the impact report against a plain-Python rebuild
from the poor drivers and the enriched scorecard of the real tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from roamscope.operators import accounts as acct
from roamscope.plans import jobs


def test_better_drivers_and_report_lines(spark, small_dir):
    poor = jobs.poor_drivers(spark, small_dir)
    enriched = jobs.enriched_scorecard(spark, small_dir)
    poor_rows = [r.asDict() for r in poor.collect()]
    card = [r.asDict() for r in enriched.collect()]

    adapters = defaultdict(set)
    for r in poor_rows:
        adapters[r["account_id"]].add(r["adapter"])
    expected_better = sorted(
        (account, c["adapter_driver"])
        for account, wanted in adapters.items()
        for c in card
        if c["score_pct"] > 99.5 and c["adapter"].strip().lower() in wanted
    )
    better = acct.better_drivers(poor, enriched)
    assert sorted((r["account_id"], r["adapter_driver"]) for r in better.collect()) == expected_better

    report = [r.asDict() for r in jobs.impact_report(spark, small_dir).collect()]
    by_account = defaultdict(list)
    for line in report:
        by_account[line["account_id"]].append(line)
    assert set(by_account) == set(adapters)
    for account, lines in by_account.items():
        lines.sort(key=lambda l: l["line_no"])
        assert [l["line_no"] for l in lines] == list(range(1, len(lines) + 1))
        mine = sorted((r for r in poor_rows if r["account_id"] == account),
                      key=lambda r: (r["score_pct"], r["adapter_driver"]))
        bad = [l for l in lines if l["section"] == "bad"]
        assert [(l["label"], l["score_pct"]) for l in bad] == [(r["adapter_driver"], r["score_pct"]) for r in mine]
        totals = [l for l in lines if l["section"] == "totals"]
        assert len(totals) == 1
        assert totals[0]["client_count"] == sum(r["client_count"] for r in mine)
        assert totals[0]["critical_minutes"] == sum(r["critical_minutes"] for r in mine)
        good = [l for l in lines if l["section"] == "good"]
        wanted = sorted(b for a, b in expected_better if a == account)
        if wanted:
            assert sorted(l["label"] for l in good) == wanted
            days = [l["driver_vintage"] or dt.date.min for l in good]
            assert days == sorted(days, reverse=True)
        else:
            assert [l["label"] for l in good] == [acct.NO_GOOD_DRIVERS]
        assert [l["section"] for l in lines] == ["bad"] * len(bad) + ["totals"] + ["good"] * len(good)
