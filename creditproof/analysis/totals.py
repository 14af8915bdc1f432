"""Additive sums and counts that can be rolled up to several levels of granularity from a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from creditproof.functions.numeric import finite_or_null


def outcome_totals(
    portfolio: DataFrame, by: Sequence[Column | str], **extra_measures: Column
) -> DataFrame:
    """Compute per-group ``n_rows`` and the sum and count of the default ``flag``, ``pd`` and ``extra_measures``."""
    measures = {
        "flag": col("default_12m"),
        "pd": finite_or_null("predicted_pd"),
        **extra_measures,
    }
    return portfolio.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items()),
        *(count(value).alias(f"{name}_count") for name, value in measures.items()),
    )


def pooled_row_count() -> Column:
    """Aggregate :func:`outcome_totals` into the total number of source rows."""
    return zeroifnull(F.sum("n_rows"))


def pooled_percent(measure: str) -> Column:
    """Aggregate :func:`outcome_totals` into the mean of ``measure``, as a percentage."""
    return 100 * try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
