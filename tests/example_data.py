"""A small invented fleet used by several tests.

Two legacy snapshot files, one account payload and a deny list.  All
names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from roamscope.sources.tables import METRIC, PERCENT_HEADER, SNAPSHOT_PREFIX

HEADER = (
    "Adapter,Driver,Adapter-Driver,Good Sum,Critical Sum,Warning Sum,Client Count,Total Sum,"
    + PERCENT_HEADER
)

DAY_ONE = "\n".join(
    [
        HEADER,
        "Acme(R) W6,1.0,Acme(R) W6 - 1.0,9000,900,100,5,10000,91.0%",
        "Acme(R) W6,2.0,Acme(R) W6 - 2.0,5990,10,0,3,6000,99.8%",
        "Borel X1,7.1,Borel X1 - 7.1,9999,0,0,2,9999,100.0%",
        "Borel X1,7.2,Borel X1 - 7.2,0,20000,0,1,20000,0.0%",
        ",,,50,50,0,1,100,50.0%",
        "",
    ]
)

DAY_TWO = "\r\n".join(
    [
        HEADER,
        "Acme(R) W6,2.0,Acme(R) W6 - 2.0,5995,5,0,4,6000,99.9%",
        "Borel X1,7.3,Borel X1 - 7.3,19900,100,0,6,20000,99.5%",
        "802.11n Card,5.0,802.11n Card - 5.0,30000,0,0,9,30000,100.0%",
        "Linux,iwlwifi,iwlwifi,39000,1000,0,7,40000,97.5%",
        "",
    ]
)

DENY = ["N/A", "nan", "iwlwifi"]

ACCOUNT_ID = 42
ACCOUNT_NAME = "North & Co"

PAYLOAD = {
    "results": [
        {
            "driverProvider": "Acme - Acme(R) W6",
            "driverVersion": "1.0",
            "clientCount": 2,
            "types": [{"goodSum": 900, "criticalSum": 50}, {"goodSum": 40, "criticalSum": 10}],
        },
        {
            "driverProvider": "Borel - Borel X1",
            "driverVersion": "7.2",
            "clientCount": 1,
            "types": [{"goodSum": 97, "criticalSum": 3}],
        },
        {
            "driverProvider": "Acme - Acme(R) W6",
            "driverVersion": "2.0",
            "clientCount": 1,
            "types": [{"goodSum": 990, "criticalSum": 10}],
        },
        {"driverVersion": "3.0", "types": [{}]},
        {"driverProvider": None, "driverVersion": "4.0", "types": [{"criticalSum": 5}]},
    ]
}

PAYLOAD_DAY = dt.date(2025, 1, 30)


def ts(day: dt.date, hour: int = 1) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def legacy_files(spark, extra=()):
    rows = [
        (f"legacy/a/{SNAPSHOT_PREFIX}_2025-01-01.csv", ts(dt.date(2025, 1, 2)), DAY_ONE),
        (f"legacy/a/{SNAPSHOT_PREFIX}_2025-01-02.csv", ts(dt.date(2025, 1, 3)), DAY_TWO),
        ("legacy/a/README.txt", ts(dt.date(2025, 1, 3)), "notes"),
        *extra,
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def deny_list(spark):
    return spark.createDataFrame([(v, "test") for v in DENY], "value string, note string")


def accounts(spark, extra=()):
    rows = [(ACCOUNT_ID, ACCOUNT_NAME, ts(dt.date(2024, 1, 1))), *extra]
    return spark.createDataFrame(rows, "account_id long, account_name string, added_at timestamp")


PAYLOAD_SCHEMA = (
    "fetch_id long, account_id long, observed_date date, metric_type string, page_no int, "
    "fetched_at timestamp, http_status int, body string"
)


def payloads(spark, rows=None):
    if rows is None:
        rows = [(1, ACCOUNT_ID, PAYLOAD_DAY, METRIC, 1, ts(PAYLOAD_DAY, 1), 200, json.dumps(PAYLOAD))]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)
