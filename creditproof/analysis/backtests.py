"""PD back-tests by dimension, rolling time window, obligor and slice."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    grouping,
    grouping_id,
    least,
    lit,
    make_date,
    pmod,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    year,
)

from creditproof.analysis.populations import filter_rankable, filter_valid_pd
from creditproof.config import DIMENSIONS, DEFAULT_POLICY, Policy
from creditproof.functions.grading import rag_at_least, rag_of_bias
from creditproof.functions.labels import month_number
from creditproof.operators.auc import (
    count_wins,
    aggregate_pd_counts,
    pd_performance,
    auc_from_totals,
)
from creditproof.operators.ranges import RANGE_COLUMN, balanced_cuts
from creditproof.operators.rows import to_long


def backtest_by_dimension(
    portfolio: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute discrimination, calibration and RAG statuses per dimension value, shuffling one copy of the input."""
    pd_counts = aggregate_pd_counts(portfolio, dimensions)
    dimension_cols = {name: col(name).cast("string") for name in dimensions}
    unpivoted = to_long(
        pd_counts,
        dimension_cols,
        "dimension",
        "dimension_value",
        keep=pd_counts.drop(*dimensions).columns,
    )
    auc = col("auc")
    return pd_performance(
        unpivoted.dropna(subset="dimension_value"), ["dimension", "dimension_value"]
    ).select(
        "dimension",
        "dimension_value",
        col("n_rows").alias("n_obs"),
        col("flag_sum").alias("n_defaults"),
        auc,
        (2 * auc - 1).alias("gini"),
        rag_at_least(auc, *policy.auc).alias("auc_status"),
        # Compare on the AUC scale: in floating point, 2 * 0.7 - 1 is slightly less than 0.4.
        (auc >= (1 + policy.min_gini) / 2).alias("gini_acceptable"),
        "bias_pct",
        rag_of_bias("bias_pct", policy.pd_bias).alias("bias_status"),
    )


def rolling_backtest(
    portfolio: DataFrame, n_months: int = 12, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each segment's exact AUC and bias over the trailing ``n_months``, for every month in which it has rows.

    To avoid re-ranking every window, concordant pairs are counted once per pair of months. Each window then sums
    the counts of the month pairs it covers.
    """
    month = col("month")
    default_month = col("default_month")
    window_ends = sequence(
        greatest(month, default_month), least(month, default_month) + (n_months - 1)
    )
    monthly_total_cols = ["defaults", "survivors", "pd_sum"]
    window_totals = (
        _count_concordant_by_month_pair(
            filter_rankable(portfolio).dropna(subset=["segment", "obs_date"]),
            n_months - 1,
        )
        .withColumn("end", explode(window_ends))
        .groupBy("segment", "end")
        .agg(
            F.sum("wins").alias("wins"),
            F.max(default_month).alias("last_month_with_rows"),
            *(
                F.sum(when(month == default_month, col(name))).alias(name)
                for name in monthly_total_cols
            ),
        )
        .filter("last_month_with_rows = end")
    )
    n_obs = col("defaults") + col("survivors")
    bias = 100 * (col("defaults") / n_obs - col("pd_sum") / n_obs)
    return window_totals.select(
        "segment",
        make_date(floor(col("end") / 12), pmod("end", lit(12)) + 1, lit(1)).alias(
            "obs_month"
        ),
        n_obs.alias("n_obs"),
        col("defaults").alias("n_defaults"),
        auc_from_totals().alias("auc"),
        rag_at_least(auc_from_totals(), *policy.auc).alias("auc_status"),
        bias.alias("bias_pct"),
        rag_of_bias(bias, policy.pd_bias).alias("bias_status"),
    )


def _count_concordant_by_month_pair(df: DataFrame, max_month_offset: int) -> DataFrame:
    """Count concordant pairs of ``default_month`` defaults and ``month`` non-defaults within ``max_month_offset``.

    Only defaults, which are rare, are replicated across months.
    """
    default_month = col("default_month")
    pd_counts = aggregate_pd_counts(
        df.withColumn("default_month", month_number("obs_date")),
        ["segment", "default_month"],
    )
    offset = when(col("defaults") > 0, max_month_offset).otherwise(0)
    exploded = pd_counts.withColumn(
        "month", explode(sequence(default_month - offset, default_month + offset))
    ).select(
        *["segment", "month", "default_month", RANGE_COLUMN, "pd", "defaults"],
        when(col("month") == default_month, col("survivors"))
        .otherwise(0)
        .alias("survivors"),
    )
    pd_sum = col("pd") * (col("defaults") + col("survivors"))
    return count_wins(exploded, ["segment", "month"], ["default_month"], pd_sum=pd_sum)


def obligor_backtest(portfolio: DataFrame) -> DataFrame:
    """Compute yearly AUC and bias with one observation per customer, to avoid overweighting multi-facility customers.

    Uses each customer's earliest observation date in the year, with the maximum PD and default flag on that date.
    """
    rankable = filter_rankable(portfolio).dropna(subset=["customer_id", "obs_date"])
    negated_date = -unix_date("obs_date")
    obligors = rankable.groupBy("customer_id", year("obs_date").alias("obs_year")).agg(
        *(
            F.max(struct(negated_date, name))[name].alias(name)
            for name in ["predicted_pd", "default_12m"]
        )
    )
    pd_counts = aggregate_pd_counts(
        obligors, ["obs_year"], balanced_cuts(rankable, "predicted_pd")
    )
    return pd_performance(pd_counts, ["obs_year"]).select(
        "obs_year",
        col("n_rows").alias("n_customers"),
        col("defaults").alias("n_defaulted"),
        "auc",
        (100 * col("mean_pd")).alias("predicted_pd_pct"),
        (100 * col("default_rate")).alias("observed_dr_pct"),
        "bias_pct",
    )


def weak_slices(
    portfolio: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    min_rows: int = 30,
    min_z_score: float = 3.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find all combinations of dimension values whose PD bias is both RED and statistically significant.

    Rolled-up dimensions are null. The cube is built on the finest-grained aggregates rather than the raw rows.
    """
    pd = col("predicted_pd")
    sums = {
        "n_obs": lit(1),
        "n_defaults": col("default_12m"),
        "expected_defaults": pd,
        "variance": pd * (1 - pd),
    }
    base_totals = (
        filter_valid_pd(portfolio)
        .groupBy(*dimensions)
        .agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    )
    rolled_up_or_not_null = [
        (grouping(name) == 1) | col(name).isNotNull() for name in dimensions
    ]
    is_slice = reduce(
        and_, rolled_up_or_not_null, grouping_id() < 2 ** len(dimensions) - 1
    )
    residual = col("n_defaults") - col("expected_defaults")
    return (
        base_totals.cube(*dimensions)
        .agg(is_slice.alias("is_slice"), *(F.sum(name).alias(name) for name in sums))
        .withColumns(
            {
                "bias_pct": 100 * residual / col("n_obs"),
                "z_score": residual / sqrt("variance"),
            }
        )
        .filter(col("is_slice") & (col("n_obs") >= min_rows))
        .filter(
            (F.abs("bias_pct") > 100 * policy.pd_bias.amber)
            & (F.abs("z_score") > min_z_score)
        )
        .drop("is_slice", "variance")
    )
