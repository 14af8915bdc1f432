"""Text labels and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, month, nullif, quarter, trim, upper, year


def normalize_label(column: Column | str) -> Column:
    """Trim and uppercase a label, returning null if it is blank."""
    return upper(nullif(trim(column), lit("")))


def month_number(date: Column | str) -> Column:
    """Return the number of calendar months since year 0, so differences ignore the day of the month."""
    return 12 * year(date) + month(date) - 1


def quarter_number(date: Column | str) -> Column:
    """Return the number of calendar quarters since year 0."""
    return 4 * year(date) + quarter(date) - 1


def quarter_label(date: Column | str) -> Column:
    """Format a date as its calendar quarter, e.g. ``2022Q3``."""
    return concat(year(date).cast("string"), lit("Q"), quarter(date).cast("string"))
