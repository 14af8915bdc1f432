"""Compute the exact AUC for many groups at once without materializing pairs.

A *win* is a pair of a default and a survivor (a non-default) in which the default has the higher PD; a
tie counts as half a win. The AUC is the share of wins among all such pairs. Rows are pre-aggregated by
PD, which removes skew from heavy ties before the shuffle. Wins within a PD range are counted by the task
that sorts that range, and wins across ranges are derived from the per-range totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from creditproof.functions.numeric import finite_or_null
from creditproof.operators.ranges import (
    RANGE_COLUMN,
    balanced_cuts,
    sum_below,
    with_range,
)
from creditproof.session import task_count


def aggregate_pd_counts(
    df: DataFrame, by: Sequence[str] = (), cuts: Sequence[float] | None = None
) -> DataFrame:
    """Aggregate counts per group and PD, partitioned by PD range.

    ``defaults`` and ``survivors`` count the rows that can be ranked. The other counts are for calibration,
    and Spark prunes them when unused. An output row can later be replicated into several overlapping
    groups without increasing shuffle volume.
    """
    pd = finite_or_null("predicted_pd")
    default_flag = col("default_12m")
    pd_counts = df.groupBy(*by, pd.alias("pd")).agg(
        count(when(default_flag == 1, pd)).alias("defaults"),
        count(when(default_flag == 0, pd)).alias("survivors"),
        count("*").alias("n_rows"),
        count(default_flag).alias("n_flags"),
        F.sum(default_flag).alias("flag_sum"),
    )
    cuts = balanced_cuts(df, "predicted_pd") if cuts is None else cuts
    # Assign ranges round-robin; hash partitioning would give some tasks several ranges and others none.
    partitioned = with_range(pd_counts, "pd", cuts).repartitionById(
        min(len(cuts) + 1, task_count(df.sparkSession)), RANGE_COLUMN
    )
    # Presorting on one numeric column is cheap and speeds up the later sort by group and PD.
    return partitioned.sortWithinPartitions("pd")


def pd_performance(pd_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, ``auc``, ``mean_pd``, ``default_rate`` and ``bias_pct`` per group.

    Expects the output of :func:`aggregate_pd_counts`.
    """
    n_rows = col("n_rows")
    sums = {name: col(name) for name in ["n_rows", "n_flags", "flag_sum"]}
    sums |= {"n_pds": when(col("pd").isNotNull(), n_rows), "pd_sum": col("pd") * n_rows}
    mean_pd = try_divide("pd_sum", "n_pds")
    default_rate = try_divide("flag_sum", "n_flags")
    return count_wins(pd_counts, by, **sums).withColumns(
        {
            "auc": auc_from_totals(),
            "mean_pd": mean_pd,
            "default_rate": default_rate,
            "bias_pct": 100 * (default_rate - mean_pd),
        }
    )


def count_wins(
    pd_counts: DataFrame,
    by: Sequence[str],
    split_by: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Compute ``wins``, ``defaults``, ``survivors`` and the totals of any additional ``sums`` per group.

    With ``split_by``, defaults are still compared with all survivors in their ``by`` group, but the totals
    are broken down by the ``split_by`` columns.
    """
    sums = {
        "defaults": col("defaults"),
        "survivors": col("survivors"),
        "wins": col("wins"),
        **sums,
    }
    survivors_below = sum_below(
        "survivors", Window.partitionBy(RANGE_COLUMN, *by).orderBy("pd"), tie_weight=0.5
    )
    range_counts = (
        pd_counts.withColumn("wins", col("defaults") * survivors_below)
        .groupBy(*by, *split_by, RANGE_COLUMN)
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
    )
    return aggregate_range_counts(range_counts, by, split_by)


def aggregate_range_counts(
    range_counts: DataFrame, by: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Sum per-range counts by group, adding the wins of defaults over survivors in lower ranges."""
    keys = [*by, *split_by]
    cross_range_wins = col("defaults") * sum_below(
        "survivors", Window.partitionBy(*by).orderBy(RANGE_COLUMN), tie_weight=0.0
    )
    totals = [
        F.sum(name).alias(name)
        for name in range_counts.columns
        if name not in (*keys, RANGE_COLUMN)
    ]
    return (
        range_counts.withColumn("wins", col("wins") + cross_range_wins)
        .groupBy(*keys)
        .agg(*totals)
    )


def auc_from_totals() -> Column:
    """Compute the AUC from totals, or null if a class is missing. Uses doubles as pair counts can overflow bigint."""
    return try_divide(col("wins"), col("defaults").cast("double") * col("survivors"))
