"""Data quality checks for validation input: sample size, missing values, duplicate keys and value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, FractionalType, NumericType

from creditproof.config import DEFAULT_POLICY, Bounds, Policy
from creditproof.functions.grading import FAIL, PASS, WARNING
from creditproof.functions.numeric import finite_or_null, percent
from creditproof.sources.workspace import materialize


def record_summary(
    table: DataFrame, date: str = "obs_date", policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with the record count, date range, distinct date count and a small-sample flag."""
    return _grade_sample_size(table.agg(*_sample_size_aggregates(date)), policy)


def missing_values(table: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grade the percentage of null, NaN and infinite values in each numeric or date column in a single scan."""
    return _grade_missing_values(
        table.agg(count("*").alias("n_records"), _count_missing_values(table)), policy
    )


def range_checks(table: DataFrame, rules: Mapping[str, Bounds]) -> DataFrame:
    """Count the values below and above the bounds of each column in ``rules`` in a single scan."""
    return _grade_range_violations(table.agg(_count_range_violations(rules)))


def profile(
    table: DataFrame,
    date: str,
    rules: Mapping[str, Bounds],
    policy: Policy,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute :func:`record_summary`, :func:`missing_values` and :func:`range_checks` per group in a single scan."""
    counts = materialize(
        table.groupBy(*by).agg(
            *_sample_size_aggregates(date),
            _count_missing_values(table.drop(*by)),
            _count_range_violations(rules),
        )
    )
    return (
        _grade_sample_size(counts, policy),
        _grade_missing_values(counts, policy, by),
        _grade_range_violations(counts, by),
    )


def duplicate_keys(
    table: DataFrame,
    key: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count and grade duplicates on ``key`` per group, omitting groups that have none. Nulls compare as equal."""
    grouped_key_counts = (
        table.groupBy(*dict.fromkeys([*by, *key]))
        .agg(count("*").alias("_rows"))
        .groupBy(*by)
    )
    n_duplicates = col("n_total") - col("n_unique")
    pct_duplicates = percent(n_duplicates, col("n_total"))
    return (
        grouped_key_counts.agg(
            F.sum("_rows").alias("n_total"), count("*").alias("n_unique")
        )
        .filter(n_duplicates > 0)
        .select(
            *by,
            lit(" ".join(key)).alias("variable"),
            "n_total",
            "n_unique",
            n_duplicates.alias("n_duplicates"),
            pct_duplicates.alias("pct_duplicates"),
            when(pct_duplicates > policy.duplicate_fail_pct, FAIL)
            .otherwise(WARNING)
            .alias("result"),
        )
    )


def get_default_range_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, Bounds]:
    """Return the valid ranges for a portfolio's PDs, CCF, rating grade and default flag."""
    return {
        "predicted_pd": policy.pd_bounds,
        "pd_post_override": policy.pd_bounds,
        "predicted_ccf": policy.ccf_bounds,
        "rating_grade": policy.grade_bounds,
        "default_12m": Bounds(0, 1),
    }


def _sample_size_aggregates(date: str) -> list[Column]:
    return [
        count("*").alias("n_records"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        count_distinct(date).alias("n_periods"),
    ]


def _grade_sample_size(counts: DataFrame, policy: Policy) -> DataFrame:
    return counts.drop("gaps", "breaches").withColumn(
        "sample_too_small", col("n_records") < policy.min_records
    )


def _count_missing_values(table: DataFrame) -> Column:
    checked_cols = {
        field.name: (
            finite_or_null(field.name)
            if isinstance(field.dataType, FractionalType)
            else col(field.name)
        )
        for field in table.schema
        if isinstance(field.dataType, (NumericType, DateType))
    }
    missing_counts = [
        struct(
            lit(name).alias("variable"), (count("*") - count(value)).alias("n_missing")
        )
        for name, value in checked_cols.items()
    ]
    return array(*missing_counts).alias("gaps")


def _grade_missing_values(
    counts: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    pct_missing = coalesce(percent(col("n_missing"), col("n_records")), lit(0.0))
    result = when(pct_missing > policy.missing_fail_pct, FAIL).when(
        pct_missing > policy.missing_warning_pct, WARNING
    )
    return counts.select(*by, "n_records", inline("gaps")).select(
        *by,
        "variable",
        "n_missing",
        pct_missing.alias("pct_missing"),
        result.otherwise(PASS).alias("result"),
    )


def _count_range_violations(rules: Mapping[str, Bounds]) -> Column:
    checks = [
        struct(
            lit(name).alias("variable"),
            lit(float(lower)).alias("lower_bound"),
            lit(float(upper)).alias("upper_bound"),
            count(finite_or_null(name)).alias("n_checked"),
            count_if(finite_or_null(name) < lower).alias("n_below"),
            count_if(finite_or_null(name) > upper).alias("n_above"),
        )
        for name, (lower, upper) in rules.items()
    ]
    return array(*checks).alias("breaches")


def _grade_range_violations(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    result = when(col("n_below") + col("n_above") > 0, FAIL).otherwise(PASS)
    return counts.select(*by, inline("breaches")).withColumn("result", result)
