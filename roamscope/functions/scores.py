"""Connection quality scores and the two rounding rules.

Two scores exist and both are kept on purpose:

* the *not-critical* score ``(1 - critical / total) * 100`` counts warning
  minutes as good; a day or account with no minutes scores 100;
* the *good-share* score ``good / total * 100`` counts only good minutes;
  a key with no minutes scores 0.

Thresholds are applied after rounding, and the two reports round
differently, so both rounding rules are exposed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_minutes(*counters: Column | str) -> Column:
    """Row sum of minute counters; a null counter counts as 0."""
    total = F.lit(0).cast("bigint")
    for c in counters:
        total = total + F.coalesce(_col(c), F.lit(0).cast("bigint"))
    return total


def not_critical_score(critical: Column | str, total: Column | str) -> Column:
    """``(1 - critical / total) * 100``; 0 / 0 scores 100."""
    ratio = F.try_divide(_col(critical).cast("double"), _col(total).cast("double"))
    return F.coalesce((F.lit(1.0) - ratio) * F.lit(100.0), F.lit(100.0))


def good_share_score(good: Column | str, total: Column | str) -> Column:
    """``good / total * 100``; 0 / 0 scores 0."""
    ratio = F.try_divide(_col(good).cast("double"), _col(total).cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


def round_by_format(c: Column | str) -> Column:
    """Round to one decimal the way a ``%.1f`` format does.

    Formatting rounds the exact binary value half-to-even, which is not what
    ``round`` or ``bround`` do; ``format_number`` matches it.
    """
    text = F.regexp_replace(F.format_number(_col(c), 1), ",", "")
    return text.try_cast("double")


def round_by_scaling(c: Column | str) -> Column:
    """Round to one decimal by scaling: ``rint(x * 10) / 10``.

    This is how array libraries round (half to even on the scaled value).
    """
    return F.rint(_col(c) * F.lit(10.0)) / F.lit(10.0)
