"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mixture over its
share of the corpus.  A document's number of copies is Poisson distributed
with that mean; it is found by inverting the distribution at a number hashed
from the seed and the document, so that reruns and retried tasks draw the same
copies.  A sort by another hash shuffles the copies globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.frames import sized, staged
from roamscope.sources.tables import read_table


def uniform(*parts) -> F.Column:
    """A number from 0 up to 1 (not included) from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def tempered_rates(documents: DataFrame, temperature: float, epochs: float) -> DataFrame:
    """``source`` and the mean copies of its documents.

    A source's target weight is its size in characters to the power of
    1 / ``temperature``: 1 keeps the corpus's proportions, larger values lift
    small sources.  The mixture has ``epochs`` times the corpus's characters.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")).where("size > 0")
    weighted = sizes.withColumn("weight", F.pow(F.col("size"), F.lit(1 / temperature)))
    totals = weighted.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    return weighted.join(F.broadcast(totals)).select(
        "source", (epochs * F.col("weight") / F.col("all_weights") * F.col("all_sizes") / F.col("size")).alias("rate")
    )


def cumulative_poisson(rate: str) -> F.Column:
    """The distribution function for the mean in column ``rate``: ``below``,
    and ``sums`` for the counts from ``below`` on.  It covers all counts where
    it differs from 0 and 1 by more than a double can tell."""
    spread = f"12 * sqrt({rate}) + 30"
    return F.expr(
        f"""transform(array(CAST(greatest(0, floor({rate} - ({spread}))) AS INT)), below -> named_struct(
            'below', below,
            'sums', aggregate(
                sequence(below + 1, CAST(ceil({rate} + {spread}) AS INT)),
                aggregate(
                    sequence(0, below), -{rate}, (log, k) -> log + IF(k = 0, 0D, ln({rate}) - ln(k)),
                    log -> named_struct('log', log, 'sums', array(exp(log)))),
                (so_far, k) -> named_struct(
                    'log', so_far.log + ln({rate}) - ln(k),
                    'sums', so_far.sums || array(element_at(so_far.sums, -1) + exp(so_far.log + ln({rate}) - ln(k)))),
                so_far -> so_far.sums)))[0]"""
    )


def mixed_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document by its source's mean in ``rates`` (``source``,
    ``rate``; one row for each source) and shuffle the copies globally.

    Returns the columns of ``documents``; copies are equal rows.  A null
    source is a source like others.  Documents of sources without a positive
    rate get no copies; rows that repeat another draw the same number.
    """
    tables = staged(rates.where("rate > 0").select("source", cumulative_poisson("rate").alias("counts")), "rates")
    tables = sized(tables.select(F.col("source").alias("of_source"), "counts"))
    key = [F.col("document.doc_id"), F.col("document.text")]
    drawn = uniform(F.lit(seed), *key)
    copies = F.col("counts.below") + F.size(F.filter("counts.sums", lambda reached: reached <= F.col("drawn")))
    return (
        documents.select(F.struct("*").alias("document"))
        .join(tables, F.col("document.source").eqNullSafe(F.col("of_source")))
        .withColumn("drawn", drawn)
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), *key, "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("document.*")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of all documents with small sources lifted (temperature 2)."""
    documents = read_table(spark, tables_dir, "documents")
    return mixed_sources(documents, tempered_rates(documents, temperature=2, epochs=1))
