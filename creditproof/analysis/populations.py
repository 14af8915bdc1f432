"""Predicates and filters that select the portfolio subsets used in validation tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from creditproof.functions.numeric import is_finite


def is_default() -> Column:
    """Return whether the facility defaulted within a year of the snapshot."""
    return col("default_12m") == 1


def has_outcome() -> Column:
    """Return whether the default flag is valid (0 or 1)."""
    return col("default_12m").isin(0, 1)


def filter_rankable(portfolio: DataFrame) -> DataFrame:
    """Return snapshots with an outcome and a finite PD. Ranking does not require the PD to be in range."""
    return portfolio.filter(has_outcome() & is_finite("predicted_pd"))


def filter_valid_pd(portfolio: DataFrame) -> DataFrame:
    """Return snapshots with an outcome and a PD strictly between 0 and 1, as required by likelihood-based tests."""
    return portfolio.filter(
        has_outcome() & (col("predicted_pd") > 0) & (col("predicted_pd") < 1)
    )


def filter_resolved_defaults(portfolio: DataFrame) -> DataFrame:
    """Return defaults whose workout has produced a realized LGD."""
    return portfolio.filter(is_default() & is_finite("realized_lgd"))
