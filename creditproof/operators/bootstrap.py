"""Cluster bootstrap of the AUC, using a single sort to rank every resample exactly.

In each resample, a cluster's rows share a Poisson-distributed weight (Hanley and MacGibbon, 2006). The weight
is derived from the cluster's hash, so it is consistent across tasks without coordination.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id, when, xxhash64

from creditproof.operators.auc import aggregate_range_counts, auc_from_totals
from creditproof.operators.joins import salts_needed
from creditproof.operators.kernels import resample_wins
from creditproof.operators.ranges import (
    RANGE_COLUMN,
    balanced_cuts,
    with_isolating_range,
)
from creditproof.session import run_in_parallel, task_count


def bootstrap_aucs(
    df: DataFrame,
    score_col: str,
    label_col: str,
    cluster_col: str,
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``auc`` of a finite score against a 0/1 label per ``resample``. Resample 0 is the original sample."""
    spark = df.sparkSession
    cluster_hash = xxhash64(cluster_col).alias("cluster")
    scores = df.select(
        col(score_col).alias("score"),
        (col(label_col) == 1).alias("is_default"),
        cluster_hash,
    )
    profiling_jobs = [
        partial(balanced_cuts, scores, "score"),
        partial(salts_needed, scores, ["score"]),
    ]
    cuts, n_salts = run_in_parallel(spark, profiling_jobs)
    # All pairs in a single-value range are tied, so it can be salted across tasks regardless of its size.
    is_single_value = col("is_single_value")
    salt = (
        lit(0)
        if n_salts is None
        else when(is_single_value, spark_partition_id() % n_salts)
    )
    salted = with_isolating_range(scores, "score", cuts).withColumn("salt", salt)
    sorted_scores = salted.repartition(
        task_count(spark), RANGE_COLUMN, "salt"
    ).sortWithinPartitions("score", "is_default")
    partial_counts = sorted_scores.mapInArrow(
        partial(
            resample_wins,
            keys=[RANGE_COLUMN, "is_single_value"],
            n_resamples=n_resamples,
            seed=seed,
        ),
        f"{RANGE_COLUMN} int, is_single_value boolean, resample bigint, defaults double, survivors double, wins double",
    )
    defaults = F.sum("defaults")
    survivors = F.sum("survivors")
    wins = when(bool_or(is_single_value), defaults * survivors / 2).otherwise(
        F.sum("wins")
    )
    totals = (
        defaults.alias("defaults"),
        survivors.alias("survivors"),
        wins.alias("wins"),
    )
    range_counts = partial_counts.groupBy("resample", RANGE_COLUMN).agg(*totals)
    return aggregate_range_counts(range_counts, ["resample"]).select(
        "resample", auc_from_totals().alias("auc")
    )
