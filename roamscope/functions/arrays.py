"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda
    variable.

    Referring to a column expression inside a higher-order function's
    lambda re-evaluates it for every element once the optimizer inlines
    it; binding it first keeps such lookups linear.
    """
    return F.get(F.transform(F.array(value), body), 0)
