"""Summaries of the main metrics across all validation modules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from creditproof.analysis.exposure import is_ccf_eligible, raw_ccf
from creditproof.analysis.populations import is_default
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.distributions import chi_square_tail
from creditproof.functions.grading import rag_at_least, rag_at_most
from creditproof.functions.numeric import clamp, finite_or_null, is_finite
from creditproof.operators.auc import aggregate_pd_counts, pd_performance
from creditproof.operators.joins import lookup_join
from creditproof.operators.rows import latest_per_key, to_long
from creditproof.operators.scopes import ensure_overall_row, with_overall_segment


def validation_summary(
    portfolio: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the AUC and the PD, LGD and CCF biases in long format, overall and by segment.

    Biases are in percentage points, and ``as_of`` is recorded as the calculation date.
    """
    pd_counts = with_overall_segment(aggregate_pd_counts(portfolio, ["segment"]))
    metrics = ensure_overall_row(
        _compute_main_metrics(with_overall_segment(portfolio), pd_counts, policy)
    )

    def build_metric_struct(
        module: str, name: str, value: Column, count_col: str
    ) -> Column:
        return struct(
            lit(module).alias("module_name"),
            "segment",
            lit(name).alias("metric_name"),
            value.alias("metric_value"),
            zeroifnull(count_col).alias("n_observations"),
        )

    metric_structs = array(
        build_metric_struct("PD", "AUC", col("auc"), "n_ranked"),
        build_metric_struct("PD", "Bias_Pct", 100 * col("pd_bias"), "n_rows"),
        build_metric_struct("LGD", "LGD_Bias", 100 * col("lgd_bias"), "n_resolved"),
        build_metric_struct(
            "EAD_CCF", "CCF_Bias", 100 * col("ccf_bias"), "n_drawdowns"
        ),
    )
    return metrics.select(inline(metric_structs), lit(as_of).alias("calculation_date"))


def grade_under_profiles(
    portfolio: DataFrame, profiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Grade each segment's main metrics, as fractions, against every alternative threshold profile.

    If a profile lists a metric more than once, the row with the highest ``threshold_id`` is used.
    """
    snapshots = portfolio.filter(col("segment").isNotNull())
    metrics = _compute_main_metrics(
        snapshots, aggregate_pd_counts(snapshots, ["segment"]), policy
    )
    metric_cols = {
        name.upper(): col(name) for name in ["auc", "pd_bias", "lgd_bias", "ccf_bias"]
    }
    limits = latest_per_key(profiles, ["profile_name", "metric"], ["threshold_id"])
    value = col("metric_value")
    green = col("green_limit")
    amber = col("amber_limit")
    status = when(col("metric") == "AUC", rag_at_least(value, green, amber))
    return lookup_join(
        to_long(metrics, metric_cols, "metric", "metric_value", ["segment"]),
        limits,
        ["metric"],
    ).select(
        "profile_name",
        "segment",
        "metric",
        value,
        status.otherwise(rag_at_most(F.abs(value), green, amber)).alias("rag_status"),
    )


def loss_bias_significance(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run a one-sided z-test for underestimation of LGD and CCF, overall and by segment.

    A default appears in several snapshots, which are not independent, so errors are first averaged per
    facility. ``bias`` is realized minus predicted; both it and ``std_error`` are in percentage points.
    """
    error_cols = {
        "LGD": finite_or_null("realized_lgd") - finite_or_null("predicted_lgd"),
        "CCF": when(
            is_ccf_eligible(),
            clamp(raw_ccf(), *policy.ccf_bounds) - finite_or_null("predicted_ccf"),
        ),
    }
    errors = to_long(
        portfolio.filter(is_default()),
        error_cols,
        "parameter",
        "error",
        keep=["segment", "facility_id"],
    )
    z_score = col("z_score")
    tail_prob = chi_square_tail(z_score * z_score, lit(1)) / 2
    return (
        with_overall_segment(errors.dropna(subset="error"))
        .groupBy("parameter", "segment", "facility_id")
        .agg((100 * avg("error")).alias("error"))
        .groupBy("parameter", "segment")
        .agg(
            count("*").alias("n_facilities"),
            avg("error").alias("bias"),
            (stddev("error") / sqrt(count("*"))).alias("std_error"),
        )
        .withColumn("z_score", try_divide("bias", "std_error"))
        .withColumn("p_value", when(z_score > 0, tail_prob).otherwise(1 - tail_prob))
        .withColumn("underestimated", col("p_value") < policy.significance)
    )


def _compute_main_metrics(
    snapshots: DataFrame, pd_counts: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each segment's AUC from ``pd_counts`` and its PD, LGD and CCF biases (fractions) from ``snapshots``."""

    def compute_bias(condition: Column, realized: Column, predicted_col: str) -> Column:
        return avg(when(condition, realized)) - avg(
            when(condition, finite_or_null(predicted_col))
        )

    is_resolved = is_default() & is_finite("realized_lgd")
    biases = snapshots.groupBy("segment").agg(
        count("*").alias("n_rows"),
        count_if(is_resolved).alias("n_resolved"),
        count_if(is_ccf_eligible()).alias("n_drawdowns"),
        compute_bias(lit(True), col("default_12m"), "predicted_pd").alias("pd_bias"),
        compute_bias(is_resolved, col("realized_lgd"), "predicted_lgd").alias(
            "lgd_bias"
        ),
        compute_bias(
            is_ccf_eligible(), clamp(raw_ccf(), *policy.ccf_bounds), "predicted_ccf"
        ).alias("ccf_bias"),
    )
    n_ranked = (col("defaults") + col("survivors")).alias("n_ranked")
    return biases.join(
        pd_performance(pd_counts, ["segment"]).select("segment", "auc", n_ranked),
        "segment",
    )
