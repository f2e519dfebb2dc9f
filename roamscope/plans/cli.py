"""Command line: ``python -m roamscope.plans.cli <job> --tables DIR --out DIR``.

Jobs: ``snapshots`` (daily snapshot partitions of days with new fetches), ``legacy`` (validate and
import legacy snapshot files, quarantine rejected ones), ``dashboard``
(scorecard and dashboard figures; run after ``snapshots`` with the same
``--out``), ``release-notes`` (release notes CSV),
``accounts`` (per-account reports; run after ``dashboard`` with the same
``--out``), ``requests`` (which telemetry to fetch up to ``--as-of``).
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from roamscope.plans import runners
from roamscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roamscope")
    parser.add_argument("job", choices=["snapshots", "legacy", "dashboard", "release-notes", "accounts", "requests"])
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", default=None, help="report day of the account job, or the one day to build snapshots of (yyyy-MM-dd)")
    parser.add_argument("--files", default=None, help="folder of legacy snapshot files, or of exported poor drivers, to read instead of the tables")
    parser.add_argument("--every-account", action="store_true", help="report on accounts without poor drivers too")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--replace", action="store_true", help="replace outputs of an earlier run")
    args = parser.parse_args(argv)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    if args.job == "snapshots":
        runners.run_daily_snapshots(spark, args.tables, os.path.join(args.out, "snapshots"), args.replace, args.as_of)
    elif args.job == "legacy":
        if args.files:
            runners.run_legacy_folder(spark, args.files, args.out, args.replace)
        else:
            runners.run_legacy_import(spark, args.tables, args.out, args.replace)
    elif args.job == "dashboard":
        runners.run_dashboard(spark, args.tables, args.out, os.path.join(args.out, "snapshots"), args.replace)
    elif args.job == "release-notes":
        runners.run_release_notes(spark, args.tables, os.path.join(args.out, "release_notes"), args.replace)
    elif args.job == "requests":
        if not args.as_of:
            parser.error("requests needs --as-of")
        runners.run_fetch_requests(spark, args.tables, os.path.join(args.out, "requests"), args.as_of, args.replace)
    else:
        enriched = os.path.join(args.out, "enriched")
        runners.run_account_reports(
            spark, args.tables, args.out, enriched, args.as_of, args.replace, args.every_account, args.files
        )
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
