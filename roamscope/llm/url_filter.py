"""Judging URLs by rules and, where none fits, by two character models.

Variable-order Markov models are counted from URLs that the rules allow and
from those that they block.  The probability of a character after a context
is smoothed with that after the next shorter context:

    P(c | context) = (n(context c) + a P(c | shorter)) / (n(context) + a)

The logarithm of a URL's probability then is a sum over its substrings, since
one that was never counted adds nothing.  With the difference of both models
as its weight, each substring is looked up once and a URL's score is the sum
of the weights over its length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.frames import sized, staged
from roamscope.sources.tables import read_table

ORDER = 4
SMOOTHING = 2.0
CHARACTERS = 256
END = "\n"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> F.Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_parts(url: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """What follows the first ``://``, its host (A-Z lower-cased) and path;
    all are empty for null and where there is no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(rest, F.lit("")), F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def substrings(address: str) -> F.Column:
    """Every substring of up to ORDER + 1 characters, with the end marked."""
    return F.expr(
        f"""flatten(transform(sequence(1, size(letters)), i ->
            transform(sequence(1, least({ORDER + 1}, size(letters) - i + 1)), n -> array_join(slice(letters, i, n), ''))))""".replace(
            "letters", f"split({address} || '{END}', '')"
        )
    )


def substring_weights(examples: DataFrame) -> DataFrame:
    """``part`` and ``weight`` from ``address`` and ``allowed``."""
    counts = staged(
        examples.select("allowed", F.explode(substrings("address")).alias("part"))
        .groupBy("part")
        .agg(F.count_if("allowed").alias("n_allow"), F.count_if(~F.col("allowed")).alias("n_block")),
        "substrings",
    )
    total = counts.where("length(part) = 1").agg(F.sum("n_allow").alias("all_allow"), F.sum("n_block").alias("all_block"))
    levels = []
    for length in range(1, ORDER + 2):
        level = counts.where(F.length("part") == length)
        if length == 1:
            level = level.join(F.broadcast(total)).withColumns({f"shorter_{c}": F.lit(1 / CHARACTERS) for c in ("allow", "block")})
        else:
            context = counts.select(F.col("part").alias("context"), *(F.col(f"n_{c}").alias(f"all_{c}") for c in ("allow", "block")))
            shorter = levels[-1].select(F.col("part").alias("shorter"), *(F.col(f"p_{c}").alias(f"shorter_{c}") for c in ("allow", "block")))
            level = (
                level.withColumn("context", F.expr("left(part, length(part) - 1)"))
                .withColumn("shorter", F.expr("substring(part, 2)"))
                .join(context, "context")
                .join(shorter, "shorter")
            )
        smoothed = lambda c: (F.col(f"n_{c}") + SMOOTHING * F.col(f"shorter_{c}")) / (F.col(f"all_{c}") + SMOOTHING)
        # A counted substring is also the context of what follows it.
        follows = (F.lit(length <= ORDER) & ~F.col("part").endswith(END)).cast("int")
        gain = lambda c: F.log1p(F.col(f"n_{c}") / (SMOOTHING * F.col(f"shorter_{c}"))) - follows * F.log1p(F.col(f"n_{c}") / SMOOTHING)
        level = level.select("part", smoothed("allow").alias("p_allow"), smoothed("block").alias("p_block"), (gain("allow") - gain("block")).alias("weight"))
        levels.append(staged(level, "weights"))
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every.select("part", "weight")


def scored(addresses: DataFrame, weights: DataFrame) -> DataFrame:
    """``address`` and ``score``, the log-likelihood difference per character
    (up to a constant, which the calibration takes in)."""
    return (
        addresses.select("address", F.explode(substrings("address")).alias("part"))
        .join(sized(weights), "part", "left")
        .groupBy("address")
        .agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / (F.length("address") + 1)).alias("score"))
    )


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block every URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    written as host and path), ``verdict`` and ``score``, one row for each
    input row.  Models learn from three quarters of the distinct URLs that a
    rule decides.  The threshold is calibrated on the others: it lies as many
    standard deviations below the allowed ones' mean as above the blocked
    ones'.  Without examples of both kinds, what no rule fits is allowed.
    """
    address, host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", address.alias("address"), host.alias("host"), path.alias("path"))
    fitting = sorted(rules, key=lambda r: -len(r.host + r.path))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(fitting):
        rule, verdict = F.when(r.fits(), r.host + r.path).otherwise(rule), F.when(r.fits(), r.verdict).otherwise(verdict)
    decided = parts.withColumns({"rule": rule, "by_rule": verdict})

    addresses = staged(decided.groupBy("address").agg(F.first("by_rule").alias("by_rule")), "addresses")
    examples = addresses.where("by_rule IS NOT NULL").withColumn("allowed", F.col("by_rule") == "allow")
    learned = F.pmod(F.xxhash64("address"), F.lit(4)) != 0
    scores = staged(scored(addresses, substring_weights(examples.where(learned))), "scores")
    of_kind = lambda f, kind: f(F.when(F.col("by_rule") == kind, F.col("score")))
    high, high_spread = of_kind(F.avg, "allow"), of_kind(F.stddev_pop, "allow") + 1e-9
    low, low_spread = of_kind(F.avg, "block"), of_kind(F.stddev_pop, "block") + 1e-9
    threshold = (
        scores.join(addresses.where(~learned), "address")
        .agg(((high * low_spread + low * high_spread) / (high_spread + low_spread)).alias("threshold"))
    )
    likely = F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")
    return (
        decided.join(scores, "address")
        .join(F.broadcast(threshold))
        .select("page_id", "host", "path", "rule", F.coalesce("by_rule", likely).alias("verdict"), "score")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judged_urls(read_table(spark, tables_dir, "pages"))
