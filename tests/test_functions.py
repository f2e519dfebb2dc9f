"""Column functions: rounding, scores, prefixes, names, dates, durations."""

from __future__ import annotations

import datetime as dt

import pytest

from roamscope.functions import (
    file_safe_slug,
    format_percent,
    good_share_score,
    lenient_date,
    manufacturer,
    normalise_adapter,
    not_critical_score,
    parse_percent,
    round_by_format,
    round_by_scaling,
    split_minutes,
    strip_vendor_prefix,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "critical,total,by_format,by_scaling",
    [
        (7, 2000, 99.7, 99.6),
        (11, 2000, 99.5, 99.4),
        (7, 80, 91.2, 91.2),
        (0, 0, 100.0, 100.0),
        (115, 120, 4.2, 4.2),
    ],
)
def test_not_critical_score_and_both_roundings(spark, critical, total, by_format, by_scaling):
    df = spark.createDataFrame([(critical, total)], "c long, t long")
    row = df.select(
        round_by_format(not_critical_score("c", "t")).alias("f"),
        round_by_scaling(not_critical_score("c", "t")).alias("s"),
    ).first()
    assert (row["f"], row["s"]) == (by_format, by_scaling)


def test_good_share_score_zero_total_is_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 120), (11985, 12000)], "g long, t long")
    got = [r[0] for r in df.select(round_by_format(good_share_score("g", "t"))).collect()]
    assert got == [0.0, 0.0, 99.9]


def test_rounding_matches_python_format_and_array_rounding(spark):
    import numpy as np

    pairs = [(c, t) for t in (80, 160, 2000, 4000, 12345) for c in range(0, t, max(1, t // 400))]
    df = spark.createDataFrame(pairs, "c long, t long")
    rows = df.select(
        "c",
        "t",
        round_by_format(not_critical_score("c", "t")).alias("f"),
        round_by_scaling(not_critical_score("c", "t")).alias("s"),
    ).collect()
    for r in rows:
        x = (1 - r["c"] / r["t"]) * 100
        assert r["f"] == float(f"{x:.1f}"), (r["c"], r["t"])
        assert r["s"] == float(np.round(x, 1)), (r["c"], r["t"])


@pytest.mark.parametrize(
    "raw,stripped",
    [
        ("Acme - Acme(R) W6", "Acme(R) W6"),
        ("Wi-Fi", "Fi"),
        ("TP-Link Archer T2", "Link Archer T2"),
        ("Linux", "Linux"),
        ("Unknown - 3.0", "3.0"),
        ("Mesh - Alto-Mesh Card", "Alto-Mesh Card"),
    ],
)
def test_strip_vendor_prefix(spark, raw, stripped):
    assert one(spark, strip_vendor_prefix("v"), raw, "v string") == stripped


def test_normalise_adapter_strips_any_white_space(spark):
    assert one(spark, normalise_adapter("v"), "\t Acme(R) W6  ", "v string") == "acme(r) w6"


@pytest.mark.parametrize(
    "key,maker",
    [
        ("Acme(R) W6 - 1.0", "Acme"),
        ("Ravelle® 802.11ax - 2.1", "Ravelle"),
        ("  Borel X1 - 7.3", "Borel"),
        ("", "Unknown"),
        (None, "Unknown"),
        ("(R) - 1", ""),
    ],
)
def test_manufacturer(spark, key, maker):
    assert one(spark, manufacturer("v"), key, "v string") == maker


@pytest.mark.parametrize(
    "name,slug",
    [
        ("North & Co", "North___Co"),
        ("  Torhallo Group ", "__Torhallo_Group_"),
        ("Zürich-Bank_1", "Zürich-Bank_1"),
        ("a/b\\c.d", "a_b_c_d"),
        ("Straße ٣", "Straße_٣"),
    ],
)
def test_file_safe_slug_matches_python_isalnum_rule(spark, name, slug):
    assert one(spark, file_safe_slug("v"), name, "v string") == slug
    assert "".join(c if c.isalnum() or c in "_-" else "_" for c in name) == slug


@pytest.mark.parametrize(
    "text,day",
    [
        ("3/7/2024", dt.date(2024, 3, 7)),
        ("  8/6/2025 \n", dt.date(2025, 8, 6)),
        ("2019-11-27", dt.date(2019, 11, 27)),
        ("2/30/2024", None),
        ("n/a", None),
        ("Not Found", None),
        (None, None),
    ],
)
def test_lenient_date(spark, text, day):
    assert one(spark, lenient_date("v"), text, "v string") == day


@pytest.mark.parametrize(
    "minutes,parts",
    [(3_872_174, (7, 134, 0, 14)), (22_065, (0, 15, 7, 45)), (0, (0, 0, 0, 0)), (525_600, (1, 0, 0, 0))],
)
def test_split_minutes(spark, minutes, parts):
    df = spark.createDataFrame([(minutes,)], "m long")
    cols = split_minutes("m")
    row = df.select(*[cols[k].alias(k) for k in ("years", "days", "hours", "minutes")]).first()
    assert tuple(row) == parts


def test_percent_text_round_trip(spark):
    df = spark.createDataFrame([("99.9%",), ("ERR%",), ("99,9%",), (" 88.7%",)], "v string")
    assert [r[0] for r in df.select(parse_percent("v")).collect()] == [99.9, None, None, 88.7]
    df2 = spark.createDataFrame([(99.94,), (100.0,), (4.16,)], "v double")
    assert [r[0] for r in df2.select(format_percent("v")).collect()] == ["99.9%", "100.0%", "4.2%"]


def test_window_bounds_in_epoch_millis(spark):
    from roamscope.functions.dates import window_bounds

    df = spark.createDataFrame([(dt.datetime(2025, 1, 11, 12, 0),)], "t timestamp")
    parts = window_bounds("t", 10)
    row = df.select(*[c.alias(k) for k, c in parts.items()]).first()
    assert row["window_start"] == dt.datetime(2025, 1, 1, 12, 0)
    assert row["to_ms"] - row["from_ms"] == 10 * 24 * 3600 * 1000


def test_normalise_headers(spark):
    from roamscope.sources.files import normalise_headers

    df = spark.createDataFrame([(1, 2)], "` Adapter ` long, `Good Calculation (%)` long")
    assert normalise_headers(df).columns == ["adapter", "good calculation (%)"]
