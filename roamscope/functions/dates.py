"""Date and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted for release dates, tried in this order.
VINTAGE_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

MINUTES_PER_YEAR = 365 * 24 * 60
MINUTES_PER_DAY = 24 * 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: Column | str, formats: tuple[str, ...] = VINTAGE_DATE_FORMATS) -> Column:
    """Parse trimmed text with the first layout that fits; otherwise null.

    Impossible dates such as ``2/30/2024`` and words such as ``Not Found``
    give null.
    """
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def split_minutes(total: Column | str) -> dict[str, Column]:
    """Split a non-negative minute count into years, days, hours and minutes.

    A year is 365 days.
    """
    t = _col(total).cast("bigint")
    rest = t % MINUTES_PER_YEAR
    return {
        "years": F.floor(t / MINUTES_PER_YEAR).cast("bigint"),
        "days": F.floor(rest / MINUTES_PER_DAY).cast("bigint"),
        "hours": F.floor((rest % MINUTES_PER_DAY) / 60).cast("bigint"),
        "minutes": (rest % 60).cast("bigint"),
    }


def window_bounds(as_of: Column | str, days: int) -> dict[str, Column]:
    """Trailing window of ``days`` days ending at timestamp ``as_of``: its
    start and end as timestamps and as epoch milliseconds, the form a
    telemetry service takes in its request."""
    end = _col(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(days))
    return {
        "window_start": start,
        "window_end": end,
        "from_ms": F.unix_millis(start),
        "to_ms": F.unix_millis(end),
    }
