"""String expressions: keys, vendor prefixes, manufacturers, slugs, percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything up to and including the first hyphen, plus the spaces after it.
# "Acme - Acme(R) W6" becomes "Acme(R) W6"; "Wi-Fi" becomes "Fi".
VENDOR_PREFIX = r"(?U)^[^-]*-\s*"

# Leading or trailing white space of any script.
OUTER_SPACE = r"(?U)^\s+|\s+$"

# Trademark marks removed from a manufacturer name.
TRADEMARK_MARKS = r"\(R\)|®"

# A character that may not appear in a file name: not a letter, not a
# digit of any script, not '_' and not '-'.
UNSAFE_FILE_CHAR = r"[^\p{L}\p{N}_-]"

# Cell texts that legacy snapshot files use for a missing value.
NULL_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(provider: Column | str, version: Column | str) -> Column:
    """``"<provider> - <version>"``, the adapter-driver key."""
    return F.concat(_col(provider), F.lit(" - "), _col(version))


def strip_vendor_prefix(c: Column | str, pattern: str = VENDOR_PREFIX) -> Column:
    """Remove the vendor prefix (everything through the first hyphen)."""
    return F.regexp_replace(_col(c), F.lit(pattern), F.lit(""))


def normalise_adapter(c: Column | str) -> Column:
    """Adapter name trimmed of white space of any script and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), F.lit(OUTER_SPACE), F.lit("")))


def manufacturer(key: Column | str) -> Column:
    """First white-space separated token of ``key`` without trademark marks.

    A null or blank key gives ``Unknown``.
    """
    token = F.regexp_extract(_col(key), r"(?U)\S+", 0)
    return F.coalesce(
        F.when(token != "", F.regexp_replace(token, F.lit(TRADEMARK_MARKS), F.lit(""))),
        F.lit("Unknown"),
    )


def file_safe_slug(name: Column | str) -> Column:
    """Replace each character that is unsafe in a file name with ``_``.

    Nothing is trimmed, so leading spaces become underscores.
    """
    return F.regexp_replace(_col(name), F.lit(UNSAFE_FILE_CHAR), F.lit("_"))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_percent(c: Column | str) -> Column:
    """``"99.9%"`` to 99.9; text that is not a decimal number after removing
    ``%`` gives null.  A cast alone would also take suffixes like ``99.9d`` and
    hexadecimal numbers."""
    text = F.trim(F.regexp_replace(_col(c), "%", ""))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def format_percent(c: Column | str) -> Column:
    """99.94 to ``"99.9%"``: one decimal, rounded like Python's ``.1f``."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), 1), ",", ""), F.lit("%"))


def thousands(c: Column | str) -> Column:
    """Whole number with thousands separators, ``#,##0``."""
    return F.format_number(_col(c), 0)
