"""Landed telemetry responses to flat observations.

A row of the payload table is one fetch attempt of one page of one
account's daily metrics.  Attempts fail (error status, empty or HTML body,
truncated JSON), are repeated, land twice verbatim, and are corrected by
later re-fetches.  For each page we keep the latest usable response and
flatten it:

``results[]`` entries -> ``types[]`` elements -> one observation each.

Missing fields follow the service's conventions: an absent provider or
version reads ``Unknown`` and an absent counter reads 0, while an
explicit JSON ``null`` provider or version leaves the value missing, so
the row drops out of every grouping on it.  Response entries are read as
VARIANT values, which tell absent from null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamscope.functions.arrays import bind
from roamscope.sources.tables import METRIC, PAYLOADS

UNKNOWN = "Unknown"

PAGE_KEY = ("account_id", "observed_date", "page_no")

# What is read of a response body: its entries, and what was put behind it.
RESPONSE_SCHEMA = "array<struct<results: array<{entry}>, {end}: bigint>>"
END = "textLength"
ABSENT = {"EXISTS_DEFAULT": f"'{UNKNOWN}'"}
# An entry read field by field: the last of repeated keys counts, an absent
# text field reads as its default and a null one as null.
ENTRY_SCHEMA = T.StructType([
    T.StructField("driverProvider", T.StringType(), True, ABSENT),
    T.StructField("driverVersion", T.StringType(), True, ABSENT),
    T.StructField("clientCount", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])


def _followed(text: Column) -> Column:
    """``text`` as the first of two items of a JSON array; the second has its
    length.  That one is found in its place if and only if the text is one JSON
    value, with nothing after it."""
    return F.concat(F.lit("["), text, F.lit(f', {{"{END}": '), F.length(text), F.lit("}]"))


def _results(body: Column, entry: str) -> Column:
    def complete(read: Column) -> Column:
        return F.when((F.size(read) == 2) & (F.get(read, F.lit(1))[END] == F.length(body)), F.get(read, F.lit(0))["results"])

    return bind(F.from_json(_followed(body), RESPONSE_SCHEMA.format(entry=entry, end=END)), complete)


def _forgiving_entry(text: Column) -> Column:
    """An entry's JSON text as VARIANT, also if it repeats keys."""
    counters = "goodSum STRING, criticalSum STRING, warningSum STRING"

    def read(entry: Column) -> Column:
        fields = [entry[name].alias(name) for name in ENTRY_SCHEMA.names[:-1]]
        types = F.transform(entry["types"], lambda counted: F.from_json(counted, counters))
        return F.when(entry.isNotNull(), F.to_variant_object(F.struct(*fields, types.alias("types"))))

    return F.coalesce(F.try_parse_json(text), bind(F.from_json(text, ENTRY_SCHEMA), read))


def response_entries(body: Column) -> Column:
    """The entries of a usable response body, null for any other text.

    Usable is one JSON object, with nothing after it, whose ``results`` is an
    array (possibly empty).  Where a key is repeated, at any level, the last
    one counts.  VARIANT values cannot be read from such text at once, so only
    then are the entries read one by one.
    """
    one_by_one = F.transform(_results(body, "string"), _forgiving_entry)
    return F.coalesce(_results(body, "variant"), one_by_one)


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value, with nothing after it."""
    end = F.concat(F.lit(f'{{"{END}":'), F.length(text), F.lit("}"))
    whole = lambda read: (F.size(read) == 2) & (F.get(read, F.lit(1)) == end)
    return F.coalesce(bind(F.from_json(_followed(text), "array<string>"), whole), F.lit(False))


def _text_field(obj: Column, name: str) -> Column:
    """Text field with the ``Unknown`` default for an absent key only."""
    present = F.variant_get(obj, f"$.{name}", "variant").isNotNull()
    return F.when(present, F.try_variant_get(obj, f"$.{name}", "string")).otherwise(F.lit(UNKNOWN))


def _counter(obj: Column, name: str) -> Column:
    """Counter field; absent or null reads 0."""
    return F.coalesce(F.try_variant_get(obj, f"$.{name}", "bigint"), F.lit(0).cast("bigint"))


# The filter of pages fetched again: 64 bits in each of so many rows at most.
FILTER_ROWS = 1 << 18


def _fetched_again(landed: DataFrame) -> DataFrame:
    """Which pages may have several attempts, as ``place`` and ``bits``.

    A page sets the bit its key hashes to.  Only the key columns are read, and
    the result has at most ``FILTER_ROWS`` rows however many pages there are.
    """
    bit = F.pmod(F.xxhash64(*PAGE_KEY), F.lit(64 * FILTER_ROWS))
    again = landed.groupBy(*PAGE_KEY).count().where("count > 1").select(bit.alias("bit"))
    return again.groupBy(F.expr("bit DIV 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits"))


def latest_usable_pages(payloads: DataFrame, metric_type: str = METRIC) -> DataFrame:
    """One row per (account, observed day, page): the entries of its latest
    usable response, as ``results`` (``array<variant>``).

    Usable means HTTP 200 and a usable body (:func:`response_entries`).  Among
    usable attempts the latest ``fetched_at`` wins, then the highest
    ``fetch_id``, so verbatim copies and same-instant re-fetches resolve
    the same way on every run.

    Most pages are fetched once.  Their responses are parsed where they are
    read and stay there.  Only those of pages fetched again (and of the few
    others that share a bit with one) are exchanged, for a ``max_by`` that
    combines on the map side: however often one page is re-fetched, its
    attempts are reduced to one per task before the exchange.
    """
    landed = payloads.where((F.col("metric_type") == metric_type) & (F.col("http_status") == 200)).select(
        *PAGE_KEY, "fetched_at", "fetch_id", "body"
    )
    place = F.pmod(F.xxhash64(*PAGE_KEY), F.lit(64 * FILTER_ROWS))
    marked = landed.withColumn("bit", place).withColumn("place", F.expr("bit DIV 64"))
    marked = marked.join(F.broadcast(_fetched_again(landed)), "place", "left")
    again = F.expr("coalesce(getbit(bits, CAST(bit % 64 AS INT)), 0) = 1")
    entries = response_entries(F.col("body")).alias("results")
    # A filter on the entries would be moved before them and parse all twice.
    once = marked.where(~again).select(*PAGE_KEY, F.explode(F.array_compact(F.array(entries))).alias("results"))
    # Usable attempts outrank failed ones; a page with none keeps a null
    # and is dropped after the pick.
    picked = (
        marked.where(again)
        .select(*PAGE_KEY, "fetched_at", "fetch_id", entries)
        .groupBy(*PAGE_KEY)
        .agg(F.max_by("results", F.struct(F.col("results").isNotNull().alias("usable"), "fetched_at", "fetch_id")).alias("results"))
    )
    return once.unionByName(picked.where(F.col("results").isNotNull()))


# An entry read in one cast, which most entries fit.
_TYPED_COUNTERS = "array<struct<goodSum:bigint,criticalSum:bigint,warningSum:bigint>>"
_TYPED_ENTRY = f"struct<driverProvider:string,driverVersion:string,clientCount:bigint,types:{_TYPED_COUNTERS}>"


def _counter_elements(entry: Column) -> Column:
    """The entry's ``types`` elements as counter structs, each element read
    on its own: one that is not an object, or has a counter that is not a
    number, still counts with zeros.  An absent, null or non-array ``types``
    gives no elements.
    """
    elements = F.try_variant_get(entry, "$.types", "array<variant>")
    one_by_one = F.transform(
        elements,
        lambda t: F.struct(
            F.try_variant_get(t, "$.goodSum", "bigint").alias("goodSum"),
            F.try_variant_get(t, "$.criticalSum", "bigint").alias("criticalSum"),
            F.try_variant_get(t, "$.warningSum", "bigint").alias("warningSum"),
        ),
    )
    return F.coalesce(one_by_one, F.array().cast(_TYPED_COUNTERS))


def observations(pages: DataFrame) -> DataFrame:
    """Flatten ``results[].types[]`` into one row per counter element.

    The entry's client count repeats on each of its ``types`` elements; an
    entry with an empty, null or absent ``types`` contributes nothing.  Only
    what the cast leaves null is looked up by itself, to tell absent from
    null or to read an untidy value.
    """
    entries = pages.select("account_id", "observed_date", F.explode("results").alias("entry"))
    entry = F.col("entry")
    typed = entries.withColumn("typed", F.try_variant_get(entry, "$", _TYPED_ENTRY))
    fields = F.struct(
        F.coalesce("typed.driverProvider", _text_field(entry, "driverProvider")).alias("provider"),
        F.coalesce("typed.driverVersion", _text_field(entry, "driverVersion")).alias("version"),
        F.coalesce("typed.clientCount", _counter(entry, "clientCount")).alias("clients"),
        F.coalesce("typed.types", _counter_elements(entry)).alias("types"),
    )
    # Exploding the fields keeps filters on them from reading every entry twice.
    read = typed.select("account_id", "observed_date", F.explode(F.array(fields)).alias("e"))
    elements = read.select("account_id", "observed_date", "e.provider", "e.version", "e.clients", F.explode("e.types").alias("t"))
    zero = F.lit(0).cast("bigint")
    return elements.select(
        "account_id",
        "observed_date",
        "provider",
        "version",
        F.coalesce(F.col("t.goodSum"), zero).alias("good"),
        F.coalesce(F.col("t.criticalSum"), zero).alias("critical"),
        F.coalesce(F.col("t.warningSum"), zero).alias("warning"),
        "clients",
    )


def client_observations(payloads: DataFrame, metric_type: str = METRIC) -> DataFrame:
    """Payload table to observations, keeping the latest usable page fetches."""
    return observations(latest_usable_pages(payloads, metric_type))


USED = "used"
REJECTED = "rejected"


def fetch_audit(payloads: DataFrame, metric_type: str = METRIC) -> DataFrame:
    """One row per fetch attempt of the metric: whether its response is the
    one used for its page, and why not otherwise.

    ``reason`` is ``http_error`` (status other than 200), ``empty_body``,
    ``invalid_json``, ``no_results_array`` (valid JSON that is not a
    response, such as an error document) or ``superseded`` (usable, but a
    later usable fetch of the same page is used); null when used.
    ``copies`` counts how often the attempt landed verbatim.

    Bodies are parsed where they are read and dropped at once.  The copy
    count and the pick per page are aggregates that combine on the map
    side; the pick is joined back to the attempts, and adaptive execution
    splits the join for a page with a great many attempts.
    """
    landed = payloads.where(F.col("metric_type") == metric_type)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(response_entries(F.col("body")).isNotNull(), F.lit(None))
        .when(is_json(F.col("body")), F.lit("no_results_array"))
        .otherwise(F.lit("invalid_json"))
    )
    attempts = landed.select(
        *PAGE_KEY, "fetch_id", "fetched_at", "http_status", reason.alias("failure")
    )
    distinct = attempts.groupBy(*PAGE_KEY, "fetch_id", "fetched_at", "http_status", "failure").agg(
        F.count(F.lit(1)).alias("copies")
    )
    usable = F.col("failure").isNull()
    picks = distinct.groupBy(*PAGE_KEY).agg(
        F.max(F.struct(usable.alias("usable"), "fetched_at", "fetch_id"))["fetch_id"].alias("picked_id")
    )
    distinct = distinct.join(picks, list(PAGE_KEY))
    used = usable & (F.col("fetch_id") == F.col("picked_id"))
    return distinct.select(
        "fetch_id",
        *PAGE_KEY,
        "fetched_at",
        "http_status",
        "copies",
        F.when(used, F.lit(USED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(used, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("failure"), F.lit("superseded")))
        .alias("reason"),
    )


# Reference SQL (DuckDB) for the same selection and flattening, over the
# payload table.  Common table expressions end in ``observations``.
OBSERVATIONS_CTES = (
    r"""
landed AS (
    SELECT account_id, observed_date, page_no, fetched_at, fetch_id, body
    FROM """
    + PAYLOADS
    + r"""
    WHERE metric_type = '"""
    + METRIC
    + r"""' AND http_status = 200 AND body IS NOT NULL
),
usable AS (
    SELECT * FROM landed
    WHERE (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id, observed_date, page_no
            ORDER BY fetched_at DESC, fetch_id DESC) AS pick
        FROM usable)
    WHERE pick = 1
),
entries AS (
    SELECT account_id, observed_date, unnest(json_extract(body, '$.results[*]')) AS e
    FROM latest
),
elements AS (
    SELECT account_id, observed_date,
           CASE WHEN json_exists(e, '$.driverProvider')
                THEN json_extract_string(e, '$.driverProvider') ELSE 'Unknown' END AS provider,
           CASE WHEN json_exists(e, '$.driverVersion')
                THEN json_extract_string(e, '$.driverVersion') ELSE 'Unknown' END AS version,
           coalesce(TRY_CAST(json_extract_string(e, '$.clientCount') AS BIGINT), 0) AS clients,
           unnest(CASE WHEN json_type(e, '$.types') = 'ARRAY'
                       THEN json_extract(e, '$.types[*]') ELSE [] END) AS t
    FROM entries
),
observations AS (
    SELECT account_id, observed_date, provider, version,
           coalesce(TRY_CAST(json_extract_string(t, '$.goodSum') AS BIGINT), 0) AS good,
           coalesce(TRY_CAST(json_extract_string(t, '$.criticalSum') AS BIGINT), 0) AS critical,
           coalesce(TRY_CAST(json_extract_string(t, '$.warningSum') AS BIGINT), 0) AS warning,
           clients
    FROM elements
)"""
)

OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTES + "\nSELECT * FROM observations"

FETCH_AUDIT_SQL = (
    r"""
WITH attempts AS (
    SELECT account_id, observed_date, page_no, fetch_id, fetched_at, http_status,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN body IS NULL THEN 'empty_body'
                WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) IS DISTINCT FROM 'ARRAY'
                    THEN 'no_results_array' END AS failure
    FROM """
    + PAYLOADS
    + r"""
    WHERE metric_type = '"""
    + METRIC
    + r"""'
),
distinct_attempts AS (
    SELECT account_id, observed_date, page_no, fetch_id, fetched_at, http_status, failure, count(*)::BIGINT AS copies
    FROM attempts GROUP BY ALL
),
picked AS (
    SELECT *, first(fetch_id ORDER BY failure IS NULL DESC, fetched_at DESC, fetch_id DESC)
              OVER (PARTITION BY account_id, observed_date, page_no) AS picked_id
    FROM distinct_attempts
)
SELECT fetch_id, account_id, observed_date, page_no, fetched_at, http_status, copies,
       CASE WHEN failure IS NULL AND fetch_id = picked_id THEN 'used' ELSE 'rejected' END AS status,
       CASE WHEN failure IS NULL AND fetch_id = picked_id THEN NULL ELSE coalesce(failure, 'superseded') END AS reason
FROM picked"""
)
