"""Parsing of text extracts: one snapshot per line, with 15 pipe-delimited, display-formatted fields."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    get,
    lit,
    replace,
    split,
    transform,
    trim,
    try_to_date,
    when,
)

from creditproof.functions.numeric import finite_or_null

OK = "OK"

_HEADER_LINE = 1
_NULL_MARKERS = ("", ".")
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _parse_text(text: Column) -> Column:
    return text


def _parse_integer(data_type: str, text: Column) -> Column:
    return _match_or_null(text, "[0-9]+").try_cast(data_type)


def _parse_date(text: Column) -> Column:
    return try_to_date(
        _match_or_null(text, "[0-9]{2}[A-Za-z]{3}(?!0000)[0-9]{4}"), "ddMMMyyyy"
    )


def _parse_rate(text: Column) -> Column:
    # Use an exponent instead of dividing by 100 so that 0.03% parses to exactly the double 0.0003, a threshold value.
    return finite_or_null(
        replace(
            _match_or_null(text, f"{_DECIMAL_PATTERN}%"), lit("%"), lit("e-2")
        ).try_cast("double")
    )


def _parse_amount(text: Column) -> Column:
    return finite_or_null(
        _match_or_null(replace(text, lit(",")), _DECIMAL_PATTERN).try_cast("double")
    )


# The parser for each field, in field order. Parsers return null for malformed values.
FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "customer_id": partial(_parse_integer, "bigint"),
    "obs_date": _parse_date,
    "cohort_quarter": _parse_text,
    "segment": _parse_text,
    "industry": _parse_text,
    "region": _parse_text,
    "rating_grade": partial(_parse_integer, "bigint"),
    "predicted_pd": _parse_rate,
    "default_12m": partial(_parse_integer, "int"),
    "predicted_lgd": _parse_rate,
    "realized_lgd": _parse_rate,
    "recovery_months": partial(_parse_integer, "int"),
    "credit_limit": _parse_amount,
    "current_drawn": _parse_amount,
    "predicted_ccf": _parse_rate,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed ``FIELD_PARSERS`` columns and a ``status`` to each line, skipping headers and blank lines.

    The status is FIELD_COUNT, BAD_VALUE, MISSING_KEY or OK, in that order of precedence. Malformed lines
    never fail the job.
    """
    raw_fields = transform(
        split("line_text", r"\|"),
        lambda field: when(~trim(field).isin(*_NULL_MARKERS), trim(field)),
    )
    n_parsed = sum(col(name).isNotNull().cast("int") for name in FIELD_PARSERS)
    status = (
        when(array_size("_texts") != len(FIELD_PARSERS), "FIELD_COUNT")
        .when(n_parsed < col("_n_filled"), "BAD_VALUE")
        .when(col("customer_id").isNull() | col("obs_date").isNull(), "MISSING_KEY")
        .otherwise(OK)
    )
    return (
        lines.filter((col("line_no") != _HEADER_LINE) & (trim("line_text") != ""))
        .withColumn("_texts", raw_fields)
        .withColumn("_n_filled", array_size(array_compact("_texts")))
        .withColumns(
            {
                name: parser(get("_texts", i))
                for i, (name, parser) in enumerate(FIELD_PARSERS.items())
            }
        )
        .select(*lines.columns, status.alias("status"), *FIELD_PARSERS)
    )
