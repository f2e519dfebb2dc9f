"""Adapters that each vendor driver release adds or drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamscope.operators.release_notes import noted_pages

# Versions that can be put in order: numbers joined by dots.
COMPARABLE = r"^[0-9]{1,18}(\.[0-9]{1,18})*$"


def version_order(version: Column) -> Column:
    """The numbers of a dotted version.  Zeros at its end do not count, so
    ``23.10`` and ``23.10.0`` are equal."""
    significant = F.regexp_replace(version, r"(\.0+)+$", "")
    return F.transform(F.split(significant, r"\."), lambda part: part.cast("bigint"))


def support_changes(pages: DataFrame) -> DataFrame:
    """Adapters that only one of two neighbouring releases supports.

    ``pages`` are parsed release pages with ``url``.  The vendor is the host of
    the address.  A vendor's pages of one version are one release, which
    supports what any of them lists; pages without a comparable version are
    passed over.  Each release is compared with the next lower one.  Returns
    ``vendor``, ``driver``, ``adapter``, ``previous_driver`` and ``change``
    (``added`` or ``dropped``).

    Captures of a release are gathered into one row with its set of adapters,
    which then meets the set of the release before.
    """
    listed = noted_pages(pages).select(F.lower(F.regexp_extract("url", "//([^/]*)", 1)).alias("vendor"), "version", "items")
    releases = (
        listed.where(F.col("version").rlike(COMPARABLE))
        .groupBy("vendor", version_order(F.col("version")).alias("place"))
        .agg(F.min("version").alias("driver"), F.array_remove(F.array_distinct(F.flatten(F.collect_set("items"))), "").alias("adapters"))
    )
    before = F.lag(F.struct("driver", "adapters")).over(Window.partitionBy("vendor").orderBy("place"))
    compared = releases.withColumn("previous", before).where("previous IS NOT NULL")

    def only(ours: str, theirs: str, change: str) -> Column:
        named = lambda adapter: F.struct(adapter.alias("adapter"), F.lit(change).alias("change"))
        return F.transform(F.array_except(ours, theirs), named)

    changes = F.concat(only("adapters", "previous.adapters", "added"), only("previous.adapters", "adapters", "dropped"))
    return compared.select("vendor", "driver", F.col("previous.driver").alias("previous_driver"), F.explode(changes).alias("c")).select(
        "vendor", "driver", "c.adapter", "previous_driver", "c.change"
    )
