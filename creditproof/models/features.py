"""Feature expressions shared across models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from creditproof.functions.labels import normalize_label
from creditproof.functions.numeric import finite_or_null

MISSING_LEVEL = "(missing)"


def utilization() -> Column:
    """Return the drawn amount as a fraction of the credit limit, or null if there is no positive limit."""
    return when(
        finite_or_null("credit_limit") > 0,
        finite_or_null(try_divide("current_drawn", "credit_limit")),
    )


def normalize_category(column: str) -> Column:
    """Cast a categorical column to string, normalize case and padding, and fill nulls with ``MISSING_LEVEL``."""
    return coalesce(normalize_label(col(column).cast("string")), lit(MISSING_LEVEL))
