"""Outlier detection using Tukey's fences, set a multiple of the interquartile range (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
)
from pyspark.sql.types import DoubleType

from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.grading import PASS, WARNING
from creditproof.functions.numeric import (
    double_array,
    finite_or_null,
    is_finite,
    percent,
)
from creditproof.operators.joins import lookup_join
from creditproof.operators.ranking import exact_quantiles
from creditproof.session import task_count
from creditproof.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}
# Approximate quartiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2500


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the double-typed columns, which hold measures rather than IDs, flags or grades."""
    return [field.name for field in df.schema if isinstance(field.dataType, DoubleType)]


def exact_outliers(
    df: DataFrame, columns: Sequence[str], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each column's exact quartiles, fences, outlier percentage and check result."""
    values = df.select(posexplode(array(*columns)).alias("position", "value")).filter(
        is_finite("value")
    )
    quartile_rows = exact_quantiles(
        values, "value", QUARTILES, by=["position"]
    ).collect()
    quartiles = {row.position: [row.q1, row.q3] for row in quartile_rows}
    return _count_table_outliers(
        df,
        [quartiles.get(i, [None, None]) for i in range(len(columns))],
        columns,
        policy,
    )


def _count_table_outliers(
    df: DataFrame,
    quartiles: Sequence[Sequence[float | None]],
    columns: Sequence[str],
    policy: Policy,
) -> DataFrame:
    quartile_pairs = array(*map(double_array, quartiles))
    counts = df.withColumns(_fence_columns(quartile_pairs, columns, policy)).agg(
        *_outlier_count_aggregates(columns)
    )
    return _grade_outlier_counts(
        counts.withColumn("quartiles", quartile_pairs), columns, [], policy
    )


def approximate_outliers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute :func:`exact_outliers` metrics from approximate quartiles, per ``by`` group and non-empty column."""
    projected = df.select(*by, *columns)
    quartile_aggs = [
        percentile_approx(
            finite_or_null(name), list(QUARTILES.values()), _SKETCH_ACCURACY
        )
        for name in columns
    ]
    quartiles = (
        projected.coalesce(task_count(df.sparkSession))
        .groupBy(*by)
        .agg(array(*quartile_aggs).alias("quartiles"))
    )
    return count_outliers_by_group(
        projected, materialize(quartiles), columns, by, policy
    )


def count_outliers_by_group(
    df: DataFrame,
    quartiles: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    policy: Policy,
) -> DataFrame:
    """Count outliers per ``by`` group, given each group's ``quartiles`` array with one (Q1, Q3) pair per column."""
    if not by:
        return _count_table_outliers(df, quartiles.first().quartiles, columns, policy)
    fences = quartiles.withColumns(
        _fence_columns(col("quartiles"), columns, policy)
    ).drop("quartiles")
    counts = (
        lookup_join(df, fences, by)
        .groupBy(*by)
        .agg(*_outlier_count_aggregates(columns))
    )
    return _grade_outlier_counts(
        lookup_join(counts, quartiles, by), columns, by, policy
    ).filter("n_valid > 0")


def _iqr_fences(quartiles: Column, policy: Policy) -> tuple[Column, Column]:
    margin = policy.outlier_iqr_multiple * (quartiles[1] - quartiles[0])
    return quartiles[0] - margin, quartiles[1] + margin


def _fence_columns(
    quartile_pairs: Column, columns: Sequence[str], policy: Policy
) -> dict[str, Column]:
    """Build the ``<column>_lower`` and ``<column>_upper`` fences from an array with one (Q1, Q3) pair per column."""
    return {
        f"{name}_{side}": fence
        for i, name in enumerate(columns)
        for side, fence in zip(
            ("lower", "upper"), _iqr_fences(quartile_pairs[i], policy)
        )
    }


def _outlier_count_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build array aggregates counting each column's finite values and those outside its :func:`_fence_columns`."""
    outlier_conditions = [
        ~finite_or_null(name).between(col(f"{name}_lower"), col(f"{name}_upper"))
        for name in columns
    ]
    return [
        array(*(count(finite_or_null(name)) for name in columns)).alias("n_valid"),
        array(*map(count_if, outlier_conditions)).alias("n_outliers"),
    ]


def _grade_outlier_counts(
    counts: DataFrame, columns: Sequence[str], by: Sequence[str], policy: Policy
) -> DataFrame:
    """Explode the quartile and count arrays into one row per variable and check its outlier percentage."""
    entries = inline(arrays_zip("variable", "quartiles", "n_valid", "n_outliers"))
    exploded = counts.withColumn("variable", lit(list(columns))).select(*by, entries)
    lower, upper = _iqr_fences(col("quartiles"), policy)
    outlier_pct = percent(col("n_outliers"), col("n_valid"))
    return exploded.select(
        *by,
        "variable",
        "n_valid",
        *(col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        "n_outliers",
        outlier_pct.alias("pct_outliers"),
        when(outlier_pct > policy.outlier_warning_pct, WARNING)
        .when(outlier_pct.isNotNull(), PASS)
        .alias("result"),
    )
