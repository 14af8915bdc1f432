"""Univariate discriminatory power of scores and risk drivers."""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from creditproof.analysis.discrimination import with_score_and_target
from creditproof.analysis.stability import bin_share, index_component
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.operators.auc import count_wins, aggregate_pd_counts, auc_from_totals
from creditproof.operators.ranking import rank_group_totals
from creditproof.operators.rows import to_long
from creditproof.session import run_in_parallel


class Direction(Enum):
    """Direction of the relationship between a variable and risk."""

    HIGHER_IS_RISKIER = auto()
    LOWER_IS_RISKIER = auto()
    CATEGORICAL = auto()


def driver_power(
    df: DataFrame,
    target: str,
    variables: Mapping[str, Direction],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each variable's exact AUC, Gini and information value against the 0/1 ``target``.

    Numeric variables are binned by rank and categorical ones by string value, with a separate bin for missing values.
    Categorical variables have no AUC, and a metric is null if either class is absent from its rows.
    """
    rows = df.filter(col(target).isin(0, 1))
    numeric_vars = {
        name: direction
        for name, direction in variables.items()
        if direction is not Direction.CATEGORICAL
    }
    categorical_vars = [name for name in variables if name not in numeric_vars]
    jobs = [
        partial(_compute_driver_auc, rows, target, name, direction)
        for name, direction in numeric_vars.items()
    ]
    jobs += (
        [partial(_bin_numeric_variables, rows, target, list(numeric_vars), policy)]
        if numeric_vars
        else []
    )
    jobs += (
        [partial(_bin_categorical_variables, rows, target, categorical_vars)]
        if categorical_vars
        else []
    )
    count_classes = rows.agg(count("*"), zeroifnull(F.sum(target))).first
    (n_rows, n_defaults), *results = run_in_parallel(
        df.sparkSession, [count_classes, *jobs]
    )

    schema = "variable string, has_value boolean, n bigint, defaults bigint, auc double"
    combined = df.sparkSession.createDataFrame(
        [{"variable": name} for name in variables], schema
    )
    for result in results:
        combined = combined.unionByName(result, allowMissingColumns=True)
    n, defaults = col("n"), col("defaults")
    shares = bin_share(n - defaults, n_rows - n_defaults, policy), bin_share(
        defaults, n_defaults, policy
    )
    iv_component = index_component(*shares)
    return combined.groupBy("variable").agg(
        zeroifnull(F.sum(when(col("has_value"), n))).alias("n_obs"),
        F.max("auc").alias("auc"),
        (2 * F.max("auc") - 1).alias("gini"),
        count(n).alias("n_bins"),
        when(lit(0 < n_defaults < n_rows), F.sum(iv_component)).alias(
            "information_value"
        ),
    )


def _compute_driver_auc(
    rows: DataFrame, target: str, name: str, direction: Direction
) -> DataFrame:
    scored = with_score_and_target(
        rows, name, target, higher_is_safer=direction is Direction.LOWER_IS_RISKIER
    )
    return count_wins(aggregate_pd_counts(scored), []).select(
        lit(name).alias("variable"), auc_from_totals().alias("auc")
    )


def _bin_numeric_variables(
    rows: DataFrame, target: str, names: list[str], policy: Policy
) -> DataFrame:
    unpivoted = _unpivot_variables(
        rows, target, {name: col(name).cast("double") for name in names}
    )
    bin_counts = rank_group_totals(
        unpivoted, "value", policy.n_bins, ["variable"], {"defaults": col("defaults")}
    )
    return bin_counts.select(
        "variable", col("rank_group").isNotNull().alias("has_value"), "n", "defaults"
    )


def _bin_categorical_variables(
    rows: DataFrame, target: str, names: list[str]
) -> DataFrame:
    unpivoted = _unpivot_variables(
        rows, target, {name: col(name).cast("string") for name in names}
    )
    bin_counts = unpivoted.groupBy("variable", "value").agg(
        count("*").alias("n"), F.sum("defaults").alias("defaults")
    )
    return bin_counts.select(
        "variable", col("value").isNotNull().alias("has_value"), "n", "defaults"
    )


def _unpivot_variables(
    rows: DataFrame, target: str, values: Mapping[str, Column]
) -> DataFrame:
    return to_long(rows, values, "variable", "value", keep=[target]).toDF(
        "defaults", "variable", "value"
    )
