"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from native Spark
functions, so it stays inside whole-stage code generation.
"""

from roamscope.functions.dates import lenient_date, split_minutes
from roamscope.functions.scores import (
    good_share_score,
    not_critical_score,
    round_by_format,
    round_by_scaling,
    total_minutes,
)
from roamscope.functions.text import (
    composite_key,
    file_safe_slug,
    format_percent,
    manufacturer,
    normalise_adapter,
    null_if_token,
    parse_percent,
    strip_vendor_prefix,
    thousands,
)

__all__ = [
    "composite_key",
    "file_safe_slug",
    "format_percent",
    "good_share_score",
    "lenient_date",
    "manufacturer",
    "normalise_adapter",
    "not_critical_score",
    "null_if_token",
    "parse_percent",
    "round_by_format",
    "round_by_scaling",
    "split_minutes",
    "strip_vendor_prefix",
    "thousands",
    "total_minutes",
]
