"""Choosing the latest usable fetch of each page and flattening it.

Every response body here is made up for the tests, including the failed,
truncated and error responses.
"""

from __future__ import annotations

import datetime as dt
import json

from roamscope.operators.snapshots import daily_snapshot
from roamscope.sources import payloads
from roamscope.sources.payloads import client_observations, fetch_audit, latest_usable_pages
from roamscope.sources.tables import METRIC
from tests import example_data as ex

DAY = dt.date(2025, 3, 1)


def body(provider: str, version: str, good: int, critical: int, clients: int = 1) -> str:
    entry = {
        "driverProvider": provider,
        "driverVersion": version,
        "clientCount": clients,
        "types": [{"goodSum": good, "criticalSum": critical, "warningSum": 0}],
    }
    return json.dumps({"results": [entry], "meta": {"agentCount": 3}})


def row(fetch_id, hour, status, text, page=1, account=7, metric=METRIC, day=DAY):
    return (fetch_id, account, day, metric, page, ex.ts(day + dt.timedelta(days=1), hour), status, text)


def _key(values):
    return tuple("" if v is None else str(v) for v in values)


def observed(spark, rows):
    flat = client_observations(ex.payloads(spark, rows)).drop("account_id", "observed_date")
    return sorted((tuple(r) for r in flat.collect()), key=_key)


def test_latest_usable_fetch_wins(spark):
    rows = [
        row(1, 1, 503, None),
        row(2, 2, 200, body("A - X", "1", 100, 1)),
        row(3, 3, 502, '{"error": "bad gateway", "retryAfter": 30}'),
        row(4, 4, 200, body("A - X", "1", 200, 2)),  # corrected re-fetch
        row(5, 5, 200, body("A - X", "1", 999, 9)[:40]),  # truncated, not usable
        row(6, 6, 429, "<html><body>Too many requests</body></html>"),
    ]
    assert observed(spark, rows) == [("A - X", "1", 200, 2, 0, 1)]


def test_same_instant_refetch_takes_greater_fetch_id_and_copies_count_once(spark):
    rows = [
        row(10, 4, 200, body("A - X", "1", 100, 1)),
        row(11, 4, 200, body("A - X", "1", 300, 3)),
        row(11, 4, 200, body("A - X", "1", 300, 3)),  # landed twice verbatim
    ]
    assert observed(spark, rows) == [("A - X", "1", 300, 3, 0, 1)]


def test_empty_results_replace_older_data_and_other_metrics_are_ignored(spark):
    rows = [
        row(1, 1, 200, body("A - X", "1", 100, 1)),
        row(2, 2, 200, '{"results": []}'),
        row(3, 3, 200, body("B - Y", "2", 50, 0), metric="LATENCY"),
        row(4, 1, 200, body("C - Z", "3", 10, 0), page=2),
    ]
    assert observed(spark, rows) == [("C - Z", "3", 10, 0, 0, 1)]


def test_absent_null_and_multi_element_fields(spark):
    doc = {
        "results": [
            {"driverVersion": "1", "types": [{"goodSum": 5}]},
            {"driverProvider": "A - X", "types": [{"criticalSum": None, "goodSum": 7}]},
            {"driverProvider": None, "driverVersion": "2", "types": [{"goodSum": 1}]},
            {"driverProvider": "A - X", "driverVersion": None, "types": [{"goodSum": 1}]},
            {"driverProvider": "A - X", "driverVersion": "3", "clientCount": 4, "types": [{"goodSum": 1}, {"goodSum": 2}]},
            {"driverProvider": "A - X", "driverVersion": "4", "types": None},
            {"driverProvider": "A - X", "driverVersion": "5", "types": []},
            {"driverProvider": "A - X", "driverVersion": "6"},
        ]
    }
    got = observed(spark, [row(1, 1, 200, json.dumps(doc))])
    assert got == sorted(
        [
            ("Unknown", "1", 5, 0, 0, 0),
            ("A - X", "Unknown", 7, 0, 0, 0),
            (None, "2", 1, 0, 0, 0),
            ("A - X", None, 1, 0, 0, 0),
            ("A - X", "3", 1, 0, 0, 4),
            ("A - X", "3", 2, 0, 0, 4),
        ],
        key=_key,
    )
    snap = {r["adapter_driver"]: r for r in daily_snapshot(client_observations(ex.payloads(spark, [row(1, 1, 200, json.dumps(doc))]))).collect()}
    assert set(snap) == {"1", "X - Unknown", "X - 3"}
    assert snap["X - 3"]["client_count"] == 8


def test_pages_without_usable_fetch_are_dropped(spark):
    rows = [row(1, 1, 500, None), row(2, 2, 200, "not json"), row(3, 3, 200, '{"error": "x"}')]
    assert latest_usable_pages(ex.payloads(spark, rows)).count() == 0


def test_fetch_audit_explains_every_attempt(spark):
    rows = [
        row(1, 1, 503, None),
        row(2, 2, 200, body("A - X", "1", 100, 1)),
        row(3, 3, 502, '{"error": "bad gateway", "retryAfter": 30}'),
        row(4, 4, 200, body("A - X", "1", 200, 2)),
        row(4, 4, 200, body("A - X", "1", 200, 2)),
        row(5, 5, 200, body("A - X", "1", 999, 9)[:40]),
        row(6, 6, 200, '{"error": "quota"}'),
        row(7, 7, 200, None),
    ]
    got = {r["fetch_id"]: (r["status"], r["reason"], r["copies"]) for r in fetch_audit(ex.payloads(spark, rows)).collect()}
    assert got == {
        1: ("rejected", "http_error", 1),
        2: ("rejected", "superseded", 1),
        3: ("rejected", "http_error", 1),
        4: ("used", None, 2),
        5: ("rejected", "invalid_json", 1),
        6: ("rejected", "no_results_array", 1),
        7: ("rejected", "empty_body", 1),
    }


def test_untidy_counter_elements_still_count(spark):
    # Made-up entries: a non-object element, a text counter and a null element.
    doc = {"results": [
        {"driverProvider": "A - X", "driverVersion": "1", "clientCount": 2,
         "types": [{"goodSum": "7", "criticalSum": 1}, 4, None]},
        {"driverProvider": "A - X", "driverVersion": "2", "types": [{"goodSum": 2.5, "extra": True}]},
    ]}
    got = observed(spark, [row(1, 1, 200, json.dumps(doc))])
    assert got == sorted(
        [("A - X", "1", 7, 1, 0, 2), ("A - X", "1", 0, 0, 0, 2), ("A - X", "1", 0, 0, 0, 2), ("A - X", "2", 2, 0, 0, 0)],
        key=_key,
    )


def test_hot_page_with_a_third_of_all_attempts(spark):
    # Made-up landing: page 1 of account 7 is fetched 600 times (a third of all
    # rows), the rest are single fetches of other pages; rows arrive shuffled.
    import random

    rng = random.Random(7)
    rows = [row(i, 1 + i % 20, 200 if i % 3 else 503, body("A - X", "1", i, 1) if i % 3 else None) for i in range(1, 601)]
    rows += [row(1000 + i, 1, 200, body("B - Y", "2", 10, 0), page=2 + i) for i in range(1200)]
    rng.shuffle(rows)
    df = ex.payloads(spark, rows).repartition(6)
    hot = client_observations(df).where("provider = 'A - X'").collect()
    # The latest usable attempt: greatest fetched_at, then greatest fetch_id, among status 200.
    latest = max((r for r in rows if r[4] == 1 and r[6] == 200), key=lambda r: (r[5], r[0]))
    assert [r["good"] for r in hot] == [json.loads(latest[7])["results"][0]["types"][0]["goodSum"]]
    assert client_observations(df).count() == 1 + 1200


def test_one_rule_decides_which_bodies_are_usable(spark):
    # Bodies made up for the test, with the reason they are rejected.
    good = '{"results": [{"driverProvider": "A - X", "types": [{"goodSum": 1}]}]}'
    bodies = {
        good: None,
        f" {good}\n": None,
        good + " trailing": "invalid_json",
        f"{good}, {good}": "invalid_json",
        good + "]": "invalid_json",
        '{"results": [1], "results": []}': None,
        '{"results": []}, {}] x': "invalid_json",
        '{"error": 1, "error": 2}': "no_results_array",
        '{"error": "no"}': "no_results_array",
        "[]": "no_results_array",
        "": "invalid_json",
    }
    day = dt.date(2025, 2, 1)
    rows = [(i, i, day, METRIC, 1, ex.ts(day, 1), 200, body) for i, body in enumerate(bodies)]
    audit = {r["fetch_id"]: r["reason"] for r in fetch_audit(ex.payloads(spark, rows)).collect()}
    assert [audit[i] for i in range(len(rows))] == list(bodies.values())
    used = {r["account_id"] for r in latest_usable_pages(ex.payloads(spark, rows)).collect()}
    assert used == {i for i, reason in enumerate(bodies.values()) if reason is None}


def test_the_last_of_repeated_keys_counts(spark):
    # Entries made up for the test: keys repeated in an entry and in a counter
    # element, beside fields that are absent and null.
    text = """{"meta": {"a": 1, "a": 2}, "results": [
        {"driverProvider": "old", "driverProvider": "A - X", "driverVersion": "1", "clientCount": 3,
         "types": [{"goodSum": 1, "goodSum": 5, "criticalSum": null}, {"warningSum": "4"}]},
        {"driverVersion": "2", "clientCount": 1, "clientCount": null, "types": [{"goodSum": 6}]},
        {"driverProvider": "B", "driverVersion": "1", "driverVersion": null, "types": [{"goodSum": 7}]},
        {"driverProvider": null, "driverVersion": "3", "types": [{"goodSum": 8}]}, 5, null]}"""
    rows = [row(1, 1, 200, text), row(2, 1, 503, text)]
    expected = [("A - X", "1", 5, 0, 0, 3), ("A - X", "1", 0, 0, 4, 3), ("Unknown", "2", 6, 0, 0, 0), ("B", None, 7, 0, 0, 0), (None, "3", 8, 0, 0, 0)]
    assert observed(spark, rows) == sorted(expected, key=_key)
    assert [r["reason"] for r in fetch_audit(ex.payloads(spark, rows)).orderBy("fetch_id").collect()] == [None, "http_error"]


def test_pages_fetched_once_and_again_agree_with_any_filter_size(spark, monkeypatch):
    rows = [row(100 * page + n, 1 + n, 200, body("A - X", str(page), 10 * page + n, 0), page=page) for page in range(40) for n in range(1 + page % 3)]
    expected = sorted((str(page), 10 * page + page % 3) for page in range(40))
    for size in (1 << 18, 1):
        monkeypatch.setattr(payloads, "FILTER_ROWS", size)
        assert sorted((r["version"], r["good"]) for r in client_observations(ex.payloads(spark, rows)).collect()) == expected
