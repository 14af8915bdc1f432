"""Numeric expressions that treat NaN and infinity as missing and return null for undefined results."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    exp,
    from_json,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    try_divide,
    when,
)


def is_finite(column: Column | str) -> Column:
    """Return whether the value is finite. Uses two comparisons to allow predicate pushdown."""
    value = col(column) if isinstance(column, str) else column
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    value = col(column) if isinstance(column, str) else column
    return when(F.abs(value.cast("double")) < math.inf, value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(probability) - log1p(-probability)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate the non-null pairs to their Pearson correlation, or null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def double_array(values: Sequence[float | None]) -> Column:
    """Build an ``array<double>`` literal from one JSON string, since ``lit`` would send each element separately."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
