"""Properties that hold whatever the data: conservation, shares, recomposition,
rounding, and independence from partitioning."""

from __future__ import annotations

import math
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roamscope.functions import not_critical_score, round_by_format, round_by_scaling, split_minutes
from roamscope.operators import scorecard as sc
from roamscope.operators.snapshots import daily_snapshot
from roamscope.plans import jobs


def test_minutes_are_conserved_from_observations_to_snapshots(spark, small_dir):
    obs = jobs.client_observations(spark, small_dir).where("provider is not null and version is not null")
    snaps = daily_snapshot(obs)
    a = obs.agg(F.sum("good"), F.sum("critical"), F.sum("warning"), F.sum("clients")).first()
    b = snaps.agg(F.sum("good_sum"), F.sum("critical_sum"), F.sum("warning_sum"), F.sum("client_count")).first()
    assert tuple(a) == tuple(b)
    assert snaps.where("total_sum != good_sum + critical_sum + warning_sum").count() == 0


def test_shares_add_up_and_totals_match(spark, small_dir):
    card = jobs.fleet_scorecard(spark, small_dir)
    shares = sc.manufacturer_share(card).agg(F.sum("percentage")).first()[0]
    assert math.isclose(shares, 100.0, rel_tol=1e-9)
    assert sc.total_samples(card).first()[0] == card.agg(F.sum("total_sum")).first()[0]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def scorecard_rows():
        return sorted(tuple(r) for r in jobs.fleet_scorecard(spark, small_dir).collect())

    before = scorecard_rows()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = scorecard_rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10**12))
def test_minute_split_recomposes(spark, minutes):
    parts = split_minutes(F.lit(minutes))
    row = spark.range(1).select(*[c.alias(k) for k, c in parts.items()]).first()
    assert row["years"] * 525600 + row["days"] * 1440 + row["hours"] * 60 + row["minutes"] == minutes
    assert 0 <= row["days"] < 365 and 0 <= row["hours"] < 24 and 0 <= row["minutes"] < 60


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_rounding_matches_python_on_random_ratios(spark, pairs):
    pairs = [(min(c, t), t) for c, t in pairs]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = df.select(
        round_by_format(not_critical_score("c", "t")).alias("f"),
        round_by_scaling(not_critical_score("c", "t")).alias("s"),
    ).collect()
    for (c, t), row in zip(pairs, got):
        x = (1 - c / t) * 100
        assert row["f"] == float(f"{x:.1f}")
        assert row["s"] == float(np.round(x, 1))


def test_odd_tables_keep_their_promises(spark, data_root):
    odd = os.path.join(data_root, "odd")
    audit = jobs.payload_fetch_audit(spark, odd)
    assert audit.groupBy("fetch_id").count().where("count > 1").count() == 0
    used_pages = audit.where("status = 'used'").groupBy("account_id", "observed_date", "page_no").count()
    assert used_pages.where("count > 1").count() == 0
