"""Per-account work: file-safe names, poor drivers, better versions and
the impact report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamscope.functions.scores import not_critical_score, round_by_scaling, total_minutes
from roamscope.functions.dates import window_bounds
from roamscope.functions.text import composite_key, file_safe_slug, normalise_adapter, parse_percent, strip_vendor_prefix
from roamscope.sources.files import normalise_headers
from roamscope.sources.payloads import OBSERVATIONS_CTES
from roamscope.sources.tables import METRIC, PAYLOADS, PERCENT_HEADER

# Trailing window and thresholds of the account report.
WINDOW_DAYS = 10
POOR_BELOW = 99.0
GOOD_ABOVE = 99.5

TOTALS_LABEL = "Totals:"
NO_GOOD_DRIVERS = "No good drivers found."
NO_BAD_DRIVERS = "No bad drivers found."

POOR_DRIVER_COLUMNS = (
    "account_id",
    "account_name",
    "adapter",
    "driver",
    "adapter_driver",
    "critical_minutes",
    "client_count",
    "total_minutes",
    "score_pct",
)


def account_slugs(accounts: DataFrame) -> DataFrame:
    """File-safe name for every roster account, with collisions flagged.

    ``slug`` replaces each character that is not a letter, a digit (any
    script), ``_`` or ``-`` with ``_``; ``collides`` is true when another
    account has the same slug.  Counting slugs is an aggregate joined back
    on the slug, which adaptive execution splits if one slug is hot.
    """
    named = accounts.select("account_id", "account_name", file_safe_slug("account_name").alias("slug"))
    counts = named.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(counts, "slug", "left").select(
        "account_id", "account_name", "slug", (F.col("_n") > 1).alias("collides")
    )


def poor_drivers(
    observations: DataFrame,
    accounts: DataFrame,
    as_of: dt.date | str,
    days: int = WINDOW_DAYS,
    below: float = POOR_BELOW,
) -> DataFrame:
    """Per account, raw provider and version: minutes in the trailing window
    and the not-critical score, kept when the score is under ``below``.

    The window is ``as_of - days < observed_date <= as_of``.  The score is
    rounded by scaling (``rint(x * 10) / 10``) before the strict
    comparison.  ``adapter`` is the vendor-stripped adapter, trimmed and
    lower-cased.  Accounts come from the roster; observations of accounts
    not on it are left out.
    """
    as_of_date = F.lit(as_of).cast("date")
    recent = observations.where(
        (F.col("observed_date") > F.date_sub(as_of_date, days))
        & (F.col("observed_date") <= as_of_date)
        & F.col("provider").isNotNull()
        & F.col("version").isNotNull()
    )
    sums = recent.groupBy("account_id", "provider", "version").agg(
        F.sum("good").alias("good"),
        F.sum("critical").alias("critical_minutes"),
        F.sum("warning").alias("warning"),
        F.sum("clients").alias("client_count"),
    )
    total = total_minutes("good", "critical_minutes", "warning")
    scored = sums.select(
        "account_id",
        normalise_adapter(strip_vendor_prefix("provider")).alias("adapter"),
        F.col("version").alias("driver"),
        strip_vendor_prefix(composite_key("provider", "version")).alias("adapter_driver"),
        "critical_minutes",
        "client_count",
        total.alias("total_minutes"),
        round_by_scaling(not_critical_score("critical_minutes", total)).alias("score_pct"),
    ).where(F.col("score_pct") < below)
    roster = accounts.select("account_id", "account_name")
    return scored.join(roster, "account_id").select(*POOR_DRIVER_COLUMNS)


def better_drivers(poor: DataFrame, enriched: DataFrame, above: float = GOOD_ABOVE) -> DataFrame:
    """For each account, fleet-wide versions scoring over ``above`` of any
    adapter on which the account has a poor version.

    Adapters match after trimming and lower-casing.  An alternative need not
    be newer than, or even different from, the poor version.  The join is
    between distinct (account, adapter) pairs and the filtered scorecard,
    both bounded by the number of keys rather than by raw rows.
    """
    wanted = poor.select("account_id", "account_name", F.col("adapter").alias("_adapter")).distinct()
    good = enriched.where(F.col("score_pct") > above).withColumn("_adapter", normalise_adapter("adapter"))
    return wanted.join(good, "_adapter").drop("_adapter")


def impact_report(
    poor: DataFrame, enriched: DataFrame, above: float = GOOD_ABOVE, roster: DataFrame | None = None
) -> DataFrame:
    """Per account with poor drivers: its poor versions (worst first), a
    totals line of clients and critical minutes, then the fleet versions
    scoring over ``above`` on the same adapters (newest release first,
    undated last), or a placeholder line when there are none.  With ``roster``
    its accounts without poor drivers are reported too: a placeholder for
    either list, and totals of zero.

    ``line_no`` numbers the lines within each account.  The plan is one
    pipeline over ``poor``, which is computed once: an account's poor lines
    are gathered (bounded by the number of keys, not by raw rows) and travel
    in a row of their own beside one row for each adapter, which meets the
    scorecard.
    """
    gathered = poor.groupBy("account_id", "account_name").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "score_pct",
                    F.col("adapter_driver").alias("label"),
                    "client_count",
                    "critical_minutes",
                    F.col("total_minutes").alias("total_samples"),
                )
            )
        ).alias("bad"),
        F.sum("client_count").alias("total_clients"),
        F.sum("critical_minutes").alias("total_critical"),
        F.collect_set("adapter").alias("adapters"),
    )
    good = enriched.where(F.col("score_pct") > above).select(
        normalise_adapter("adapter").alias("_adapter"),
        F.struct(
            F.col("driver_vintage").isNull().alias("undated"),
            F.negative(F.datediff("driver_vintage", F.lit("1970-01-01").cast("date"))).alias("age"),
            F.col("adapter_driver").alias("label"),
            "client_count",
            F.col("critical_sum").alias("critical_minutes"),
            F.col("total_sum").alias("total_samples"),
            "score_pct",
            "driver_vintage",
        ).alias("g"),
    )
    # Place 0 has no adapter and carries the account's own lines.
    places = gathered.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "adapters")).alias("place", "_adapter"))
    own = [F.when(F.col("place") == 0, F.col(c)).alias(c) for c in ("bad", "total_clients", "total_critical")]
    accounts = (
        places.select("account_id", "account_name", "_adapter", *own)
        .join(good, "_adapter", "left")
        .groupBy("account_id", "account_name")
        .agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in ("bad", "total_clients", "total_critical")],
            F.sort_array(F.collect_list("g")).alias("good"),
        )
    )
    line = "struct<section:string,label:string,client_count:bigint,critical_minutes:bigint," \
        "total_samples:bigint,score_pct:double,driver_vintage:date>"

    def bad_line(b: Column) -> Column:
        return F.struct(
            F.lit("bad").alias("section"),
            b["label"].alias("label"),
            b["client_count"].alias("client_count"),
            b["critical_minutes"].alias("critical_minutes"),
            b["total_samples"].alias("total_samples"),
            b["score_pct"].alias("score_pct"),
            F.lit(None).cast("date").alias("driver_vintage"),
        ).cast(line)

    def good_line(g: Column) -> Column:
        return F.struct(
            F.lit("good").alias("section"),
            g["label"].alias("label"),
            g["client_count"].alias("client_count"),
            g["critical_minutes"].alias("critical_minutes"),
            g["total_samples"].alias("total_samples"),
            g["score_pct"].alias("score_pct"),
            g["driver_vintage"].alias("driver_vintage"),
        ).cast(line)

    totals = F.struct(
        F.lit("totals").alias("section"),
        F.lit(TOTALS_LABEL).alias("label"),
        F.col("total_clients").alias("client_count"),
        F.col("total_critical").alias("critical_minutes"),
        F.lit(None).cast("bigint").alias("total_samples"),
        F.lit(None).cast("double").alias("score_pct"),
        F.lit(None).cast("date").alias("driver_vintage"),
    ).cast(line)
    def placeholder(section: str, label: str) -> Column:
        nothing = [F.lit(None).alias(n) for n in ("clients", "critical", "samples", "score", "vintage")]
        return F.struct(F.lit(section), F.lit(label), *nothing).cast(line)

    good_lines = F.when(F.size("good") > 0, F.transform("good", good_line)).otherwise(
        F.array(placeholder("good", NO_GOOD_DRIVERS))
    )
    lines = F.concat(F.transform("bad", bad_line), F.array(totals), good_lines)
    reports = accounts.select("account_id", "account_name", lines.alias("lines"))
    if roster is not None:
        quiet = roster.select("account_id", "account_name").join(poor.select("account_id"), "account_id", "left_anti")
        zero = F.lit(0).cast("bigint")
        no_totals = F.struct(F.lit("totals"), F.lit(TOTALS_LABEL), zero, zero, F.lit(None), F.lit(None), F.lit(None)).cast(line)
        empty = F.array(placeholder("bad", NO_BAD_DRIVERS), no_totals, placeholder("good", NO_GOOD_DRIVERS))
        reports = reports.unionByName(quiet.withColumn("lines", empty))
    return reports.select("account_id", "account_name", F.posexplode("lines").alias("_pos", "_line")).select(
        "account_id",
        "account_name",
        (F.col("_pos") + 1).alias("line_no"),
        "_line.*",
    )


def fetch_requests(accounts: DataFrame, as_of: dt.datetime | str, days: int = WINDOW_DAYS) -> DataFrame:
    """What to ask the telemetry service for: for every roster account the
    window of ``days`` days up to ``as_of``, as times and in milliseconds."""
    window = window_bounds(F.lit(as_of), days)
    return accounts.select("account_id", "account_name", *[bound.alias(name) for name, bound in window.items()])


def exported_poor_drivers(exports: DataFrame, accounts: DataFrame) -> DataFrame:
    """Poor drivers as other tools exported them, one file per account
    (``sources.files.read_account_files``), in the form :func:`impact_report`
    takes.

    Headers match whatever their case and outer spaces.  An account is found by
    its file-safe name; files of no roster account are left out, and accounts
    that share a name share the file.
    """
    rows = normalise_headers(exports)
    number = lambda name: F.col(f"`{name}`").try_cast("double").cast("bigint")
    total = number("total minutes") if "total minutes" in rows.columns else F.lit(None).cast("bigint")
    read = rows.select(
        "slug",
        normalise_adapter("adapter").alias("adapter"),
        "driver",
        F.col("adapter-driver").alias("adapter_driver"),
        number("critical minutes").alias("critical_minutes"),
        number("client count").alias("client_count"),
        total.alias("total_minutes"),
        parse_percent(F.col(f"`{PERCENT_HEADER.lower()}`")).alias("score_pct"),
    )
    return read.join(account_slugs(accounts), "slug").select(*POOR_DRIVER_COLUMNS)


# Reference SQL (DuckDB) over table accounts.
ACCOUNT_SLUGS_SQL = r"""
SELECT account_id, account_name, slug, count(*) OVER (PARTITION BY slug) > 1 AS collides
FROM (SELECT account_id, account_name, regexp_replace(account_name, '[^\p{L}\p{N}_-]', '_', 'g') AS slug
      FROM accounts)"""

# Reference SQL (DuckDB) for the poor drivers as of the latest observed day,
# over the payload table and accounts.
POOR_DRIVERS_SQL = (
    "WITH "
    + OBSERVATIONS_CTES
    + r""",
report_day AS (
    SELECT max(observed_date) AS as_of FROM """
    + PAYLOADS
    + r""" WHERE metric_type = '"""
    + METRIC
    + r"""' AND http_status = 200
),
recent AS (
    SELECT o.* FROM observations o, report_day r
    WHERE o.observed_date > r.as_of - 10 AND o.observed_date <= r.as_of
      AND provider IS NOT NULL AND version IS NOT NULL
),
account_sums AS (
    SELECT account_id, provider, version, sum(good) AS g, sum(critical) AS c, sum(warning) AS w,
           sum(clients) AS cl
    FROM recent GROUP BY account_id, provider, version
),
scored AS (
    SELECT account_id,
           lower(regexp_replace(regexp_replace(provider, '^[^-]*-\s*', ''), '^\s+|\s+$', '', 'g')) AS adapter,
           version AS driver,
           regexp_replace(provider || ' - ' || version, '^[^-]*-\s*', '') AS adapter_driver,
           c::BIGINT AS critical_minutes, cl::BIGINT AS client_count, (g + c + w)::BIGINT AS total_minutes,
           CASE WHEN g + c + w = 0 THEN 100.0
                ELSE round_even((1 - c::DOUBLE / (g + c + w)::DOUBLE) * 100 * 10, 0) / 10 END AS score_pct
    FROM account_sums
)
SELECT s.account_id, a.account_name, adapter, driver, adapter_driver, critical_minutes, client_count,
       total_minutes, score_pct
FROM scored s JOIN accounts a ON s.account_id = a.account_id
WHERE score_pct < 99.0"""
)
