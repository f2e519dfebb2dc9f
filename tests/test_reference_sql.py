"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from roamscope.operators.accounts import ACCOUNT_SLUGS_SQL, POOR_DRIVERS_SQL
from roamscope.operators.collector_conflicts import COLLECTOR_CONFLICTS_SQL
from roamscope.operators.scorecard import (
    CRITICAL_TIME_SQL,
    FLEET_SCORECARD_SQL,
    MANUFACTURER_SHARE_SQL,
    SCORECARD_ATTRIBUTES_SQL,
    TOTAL_SAMPLES_SQL,
)
from roamscope.operators.snapshots import DAILY_SNAPSHOTS_SQL
from roamscope.plans import jobs
from roamscope.sources.legacy import (
    LEGACY_DUPLICATE_DATES_SQL,
    LEGACY_FILE_REJECTS_SQL,
    LEGACY_SNAPSHOT_IMPORT_SQL,
)
from roamscope.sources.payloads import FETCH_AUDIT_SQL, OBSERVATIONS_SQL
from tests.compare import assert_same_rows

CASES = [
    ("account_slugs", jobs.account_slugs, ACCOUNT_SLUGS_SQL),
    ("legacy_snapshot_import", jobs.legacy_snapshot_import, LEGACY_SNAPSHOT_IMPORT_SQL),
    ("legacy_file_rejects", jobs.legacy_file_rejects, LEGACY_FILE_REJECTS_SQL),
    ("legacy_duplicate_dates", jobs.legacy_duplicate_dates, LEGACY_DUPLICATE_DATES_SQL),
    ("collector_conflicts", jobs.collector_conflicts, COLLECTOR_CONFLICTS_SQL),
    ("scorecard_attributes", jobs.scorecard_attributes, SCORECARD_ATTRIBUTES_SQL),
    ("client_observations", jobs.client_observations, OBSERVATIONS_SQL),
    ("payload_fetch_audit", jobs.payload_fetch_audit, FETCH_AUDIT_SQL),
    ("daily_snapshots", jobs.daily_snapshots, DAILY_SNAPSHOTS_SQL),
    ("fleet_scorecard", jobs.fleet_scorecard, FLEET_SCORECARD_SQL),
    ("total_samples", jobs.total_samples, TOTAL_SAMPLES_SQL),
    ("manufacturer_share", jobs.manufacturer_share, MANUFACTURER_SHARE_SQL),
    ("critical_time", jobs.critical_time, CRITICAL_TIME_SQL),
    ("poor_drivers", jobs.poor_drivers, POOR_DRIVERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
