"""Discriminatory power of the PD model: AUC, Gini, the ROC curve and uncertainty estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    first,
    get,
    greatest,
    lit,
    percentile,
    percentile_approx,
    stddev,
    try_divide,
    when,
    zeroifnull,
)

from creditproof.analysis.populations import is_default, filter_rankable
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.grading import rag_at_least
from creditproof.functions.numeric import clamp, double_array
from creditproof.operators import ranking
from creditproof.operators.auc import (
    aggregate_range_counts,
    count_wins,
    aggregate_pd_counts,
    pd_performance,
    auc_from_totals,
)
from creditproof.operators.bootstrap import bootstrap_aucs
from creditproof.operators.joins import lookup_join
from creditproof.operators.logistic import fit_logistic
from creditproof.operators.ranges import RANGE_COLUMN, with_sorted_position
from creditproof.operators.scopes import (
    OVERALL,
    ensure_overall_row,
    with_overall_segment,
)
from creditproof.session import task_count
from creditproof.sources.workspace import materialize, materialize_all

# These settings keep fewer than 0.3% of a group's defaults strictly between two adjacent bin edges.
_APPROX_AUC_BINS = 400
_SKETCH_ACCURACY = 10_000


def graded_auc(
    performance: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Build the AUC table, with Gini and RAG status, from per-segment :func:`pd_performance` output."""
    auc = col("auc")
    return performance.select(
        *by,
        "segment",
        (col("defaults") + col("survivors")).alias("n_obs"),
        col("defaults").alias("n_defaults"),
        auc,
        (2 * auc - 1).alias("gini"),
        rag_at_least(auc, *policy.auc).alias("rag_status"),
    )


def select_overall_performance(
    performance: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Label portfolio-wide performance as segment OVERALL. Without ``by``, empty input still produces a row."""
    counts = [zeroifnull(first(name)).alias(name) for name in ("defaults", "survivors")]
    return performance.groupBy(*by).agg(
        lit(OVERALL).alias("segment"), *counts, first("auc").alias("auc")
    )


def with_score_and_target(
    df: DataFrame, score: str, target: str, higher_is_safer: bool = False
) -> DataFrame:
    """Map a numeric ``score`` and a 0/1 ``target`` to the standard PD and default flag columns."""
    risk_score = col(score).cast("double")
    return df.withColumns(
        {
            "predicted_pd": -risk_score if higher_is_safer else risk_score,
            "default_12m": col(target),
        }
    )


def auc_overall(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row with the exact AUC, Gini and RAG status of the whole portfolio."""
    return graded_auc(
        select_overall_performance(
            pd_performance(aggregate_pd_counts(filter_rankable(portfolio)))
        ),
        policy,
    )


def auc_by_segment(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the exact AUC, Gini and RAG status per segment, including segments with no rankable rows."""
    pd_counts = aggregate_pd_counts(
        portfolio.filter(col("segment").isNotNull()), ["segment"]
    )
    return graded_auc(pd_performance(pd_counts, ["segment"]), policy)


def roc_curve(portfolio: DataFrame, n_points: int = 100) -> DataFrame:
    """Compute the ROC and CAP curves at equal-frequency cut-offs, with the Kolmogorov-Smirnov (KS) statistic.

    The KS statistic is exact over all cut-offs: a PD range is expanded into individual values whenever its counts
    allow a larger distance than the maximum found at the range boundaries.
    """

    def share(name: str, count: Column) -> Column:
        return try_divide(count, col(f"{name}_total"))

    def share_at_or_above(name: str) -> Column:
        return F.max(share(name, col(f"{name}_total") - col(f"{name}_below")))

    cdf_diff = share("survivors", col("survivors_below")) - share(
        "defaults", col("defaults_below")
    )
    ks_upper_bound = greatest(
        cdf_diff + share("survivors", col("survivors")),
        share("defaults", col("defaults")) - cdf_diff,
    )
    # This unpartitioned window only processes one row per PD range or curve point, never the raw snapshots.
    global_window = Window.partitionBy()
    runs = ranking.build_sorted_runs(
        filter_rankable(portfolio),
        "predicted_pd",
        open_if=ranking.spans_rank_groups(n_points)
        | (ks_upper_bound >= F.max(F.abs(cdf_diff)).over(global_window)),
        sums={"defaults": col("default_12m"), "survivors": 1 - col("default_12m")},
    )
    points = runs.groupBy(ranking.rank_group_of_run(n_points).alias("rank_group")).agg(
        F.min("lowest").alias("cutoff_pd"),
        share_at_or_above("n").alias("population_share"),
        share_at_or_above("defaults").alias("hit_rate"),
        share_at_or_above("survivors").alias("false_alarm_rate"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )
    return points.withColumn("ks", F.max("ks").over(global_window))


def logistic_fit(portfolio: DataFrame) -> DataFrame:
    """Fit a logistic regression of default on PD and compute its c-statistic, overall and by segment."""
    rankable = filter_rankable(portfolio)
    fits, performance = materialize_all(
        rankable.sparkSession,
        fits=lambda: fit_logistic(
            with_overall_segment(rankable),
            col("predicted_pd"),
            col("default_12m"),
            ["segment"],
        ),
        performance=lambda: count_wins(
            with_overall_segment(aggregate_pd_counts(rankable, ["segment"])),
            ["segment"],
        ),
    ).values()
    auc, slope = auc_from_totals(), col("slope")
    return (
        ensure_overall_row(performance, ["defaults", "survivors"])
        .join(fits.withColumn("has_fit", lit(True)), "segment", "left")
        .select(
            "segment",
            (col("defaults") + col("survivors")).alias("n_obs"),
            col("has_fit").isNotNull().alias("has_fit"),
            "intercept",
            "slope",
            "log_likelihood",
            when(slope < 0, 1 - auc).when(slope >= 0, auc).alias("c_statistic"),
        )
    )


def approximate_auc(portfolio: DataFrame) -> DataFrame:
    """Estimate the AUC with guaranteed bounds under 0.004 apart, overall and by segment, without shuffling raw rows.

    Each group's PDs are binned at approximate quantiles of its defaults. Pairs in different bins or tied on a bin
    edge are scored exactly. The remaining pairs count as discordant in the lower bound and concordant in the upper.
    """
    rankable = filter_rankable(portfolio).select(
        "segment", "predicted_pd", "default_12m"
    )
    probabilities = double_array(
        [i / _APPROX_AUC_BINS for i in range(_APPROX_AUC_BINS + 1)]
    )
    defaults = with_overall_segment(
        rankable.filter(is_default()).coalesce(task_count(rankable.sparkSession))
    )
    quantiles_expr = percentile_approx("predicted_pd", probabilities, _SKETCH_ACCURACY)
    bin_edges = materialize(
        defaults.groupBy("segment").agg(quantiles_expr.alias("cuts"))
    )

    joined = lookup_join(with_overall_segment(rankable), bin_edges, ["segment"], "left")
    binned = with_sorted_position(
        joined, "predicted_pd", "cuts", _APPROX_AUC_BINS + 1, "position"
    )
    is_on_edge = (
        get("cuts", col("position")).eqNullSafe(col("predicted_pd")).cast("int")
    )
    bin_counts = binned.groupBy(
        "segment", (2 * col("position") + is_on_edge).alias(RANGE_COLUMN)
    ).agg(*_class_counts())
    half_pair_count = col("defaults") * (col("survivors") / 2)
    error_bound = when(col(RANGE_COLUMN) % 2 == 0, half_pair_count).otherwise(0.0)
    totals = aggregate_range_counts(
        bin_counts.withColumns({"wins": half_pair_count, "doubt": error_bound}),
        ["segment"],
    )

    n_pairs = col("defaults").cast("double") * col("survivors")
    return ensure_overall_row(totals, ["defaults", "survivors"]).select(
        "segment",
        (col("defaults") + col("survivors")).alias("n_obs"),
        col("defaults").alias("n_defaults"),
        auc_from_totals().alias("auc"),
        clamp(try_divide(col("wins") - col("doubt"), n_pairs), 0.0, 1.0).alias(
            "auc_low"
        ),
        clamp(try_divide(col("wins") + col("doubt"), n_pairs), 0.0, 1.0).alias(
            "auc_high"
        ),
    )


def bootstrap_auc(
    portfolio: DataFrame, n_resamples: int = 1000, seed: int = 1
) -> DataFrame:
    """Compute the exact AUC with a bootstrap standard error and 95% confidence interval, clustered by facility.

    Each resample draws individual facilities and ranks their PDs exactly. Resamples missing a class are ignored.
    """
    rankable = filter_rankable(portfolio)
    resamples, facility_count = materialize_all(
        rankable.sparkSession,
        resamples=lambda: bootstrap_aucs(
            rankable, "predicted_pd", "default_12m", "facility_id", n_resamples, seed
        ),
        facilities=lambda: rankable.agg(count_distinct("facility_id")),
    ).values()
    resampled_auc = when(col("resample") > 0, col("auc"))
    # Aggregate the resamples in a fixed order to keep floating-point results deterministic across runs.
    auc_stats = (
        resamples.coalesce(1)
        .sortWithinPartitions("resample")
        .agg(
            first("auc").alias("auc"),
            stddev(resampled_auc).alias("std_error"),
            percentile(resampled_auc, 0.025).alias("ci_low"),
            percentile(resampled_auc, 0.975).alias("ci_high"),
        )
    )
    return auc_stats.select(facility_count.scalar().alias("n_facilities"), "*")


def _class_counts() -> list[Column]:
    return [
        count_if(is_default()).alias("defaults"),
        count_if(~is_default()).alias("survivors"),
    ]
