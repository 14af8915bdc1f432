"""Calibration of predicted PDs against observed default rates: bias, quantile-bin tests and recalibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    first,
    get,
    percentile_approx,
    regr_intercept,
    regr_slope,
    signum,
    try_divide,
)

from creditproof.analysis.populations import filter_rankable, filter_valid_pd
from creditproof.analysis.totals import outcome_totals, pooled_percent, pooled_row_count
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.distributions import chi_square_tail
from creditproof.functions.grading import rag_of_bias
from creditproof.functions.numeric import (
    double_array,
    finite_or_null,
    is_finite,
    logit,
    percent,
)
from creditproof.operators import ranking
from creditproof.operators.isotonic import fit_isotonic
from creditproof.operators.joins import lookup_join
from creditproof.operators.logistic import fit_logistic
from creditproof.operators.ranges import count_edges_below
from creditproof.operators.scopes import ensure_overall_row, with_overall_segment
from creditproof.session import task_count

# The relative rank error of the approximate cut points is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 4000


def calibration_by(portfolio: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare mean PD with the observed default rate per group, in percent. Each mean ignores nulls independently."""
    return pooled_calibration(outcome_totals(portfolio, by), by)


def pooled_calibration(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`calibration_by` from outcome totals at the same or a finer grain."""
    rates = totals.groupBy(*by).agg(
        pooled_row_count().alias("n_obs"),
        F.sum("flag_sum").alias("n_defaults"),
        pooled_percent("pd").alias("predicted_pd_pct"),
        pooled_percent("flag").alias("observed_dr_pct"),
    )
    return rates.withColumn(
        "bias_pct", col("observed_dr_pct") - col("predicted_pd_pct")
    )


def calibration_overall(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with the portfolio's calibration bias, RAG status and observed-to-predicted default ratio."""
    return graded_calibration(outcome_totals(portfolio, []), policy)


def graded_calibration(
    totals: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`calibration_overall` metrics per group from outcome totals."""
    return pooled_calibration(totals, by).select(
        *by,
        col("n_obs").alias("n_total"),
        "n_defaults",
        "observed_dr_pct",
        "predicted_pd_pct",
        "bias_pct",
        try_divide("observed_dr_pct", "predicted_pd_pct").alias("accuracy_ratio"),
        rag_of_bias("bias_pct", policy.pd_bias).alias("rag_status"),
    )


def assign_deciles(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assign each row to an equal-frequency PD bin, both portfolio-wide and within its segment."""
    records = portfolio.select(
        "record_id", "segment", finite_or_null("predicted_pd").alias("predicted_pd")
    )
    return ranking.with_rank_groups(
        records,
        "predicted_pd",
        policy.n_bins,
        {"decile": [], "segment_decile": ["segment"]},
    )


def calibration_deciles(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare mean PD with the default rate per PD decile, in percent. Rows without a PD form a null decile."""
    return decile_table(
        ranking.rank_group_totals(
            portfolio, "predicted_pd", policy.n_bins, sums=default_flag_sums()
        )
    )


def default_flag_sums() -> dict[str, Column]:
    """Return the expressions to sum per rank group for :func:`decile_table`."""
    return {
        "n_defaults": col("default_12m"),
        "n_flags": col("default_12m").isNotNull().cast("int"),
    }


def decile_table(deciles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the :func:`calibration_deciles` table per group from rank group totals."""
    predicted = percent(col("value_sum"), col("n"))
    observed = percent(col("n_defaults"), col("n_flags"))
    return deciles.select(
        *by,
        col("rank_group").alias("decile"),
        col("n").alias("n_obs"),
        "n_defaults",
        predicted.alias("predicted_pd"),
        observed.alias("observed_dr"),
        (observed - predicted).alias("bias"),
        (100 * col("lowest")).alias("pd_min"),
        (100 * col("highest")).alias("pd_max"),
    )


def approximate_deciles(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the decile table from approximate quantiles in two scans, including deciles left empty by ties."""
    scored = portfolio.filter(is_finite("predicted_pd"))
    n_bins = policy.n_bins
    quantiles_expr = percentile_approx(
        "predicted_pd", [i / n_bins for i in range(1, n_bins)], _SKETCH_ACCURACY
    )
    quantiles = (
        scored.coalesce(task_count(scored.sparkSession)).agg(quantiles_expr).first()[0]
    )
    bin_edges = double_array(quantiles or [None] * n_bins)
    decile_stats = scored.groupBy(
        count_edges_below(col("predicted_pd"), bin_edges, n_bins - 1).alias("decile")
    ).agg(
        count("*").alias("n_obs"),
        F.sum("default_12m").alias("n_defaults"),
        (100 * avg("predicted_pd")).alias("predicted_pd"),
        (100 * avg("default_12m")).alias("observed_dr"),
    )
    deciles = scored.sparkSession.range(0, n_bins if quantiles else 0, 1, 1).select(
        col("id").cast("int").alias("decile")
    )
    decile_bounds = deciles.withColumn("upper_cut", get(bin_edges, col("decile")))
    return decile_bounds.join(decile_stats, "decile", "left").fillna(0, ["n_obs"])


def calibration_slope(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit a least-squares regression of default rate on mean PD across deciles, overall and by segment."""
    x = col("value_sum") / col("n")
    y = col("defaults") / col("n")
    fits = (
        _deciles_by_segment(filter_rankable(portfolio), policy)
        .groupBy("segment")
        .agg(
            count("*").cast("int").alias("n_bins"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
        )
    )
    return ensure_overall_row(fits, ["n_bins"]).withColumns(
        {
            "slope_ok": col("slope").between(*policy.calibration_slope),
            "intercept_ok": F.abs("intercept") <= policy.calibration_intercept,
        }
    )


def hosmer_lemeshow(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run the Hosmer-Lemeshow test on observed versus expected defaults per decile, overall and by segment."""
    expected = col("value_sum")
    residual = col("defaults") - col("value_sum")
    test_stats = (
        _deciles_by_segment(filter_valid_pd(portfolio), policy)
        .groupBy("segment")
        .agg(
            F.sum("n").alias("n_obs"),
            count("*").cast("int").alias("n_bins"),
            F.sum(
                try_divide(residual * residual, expected * (1 - expected / col("n")))
            ).alias("statistic"),
        )
    )
    return (
        ensure_overall_row(test_stats, ["n_obs", "n_bins"])
        .withColumn("p_value", chi_square_tail(col("statistic"), col("n_bins") - 2))
        .withColumn("passed", col("p_value") >= policy.significance)
    )


def _deciles_by_segment(df: DataFrame, policy: Policy) -> DataFrame:
    sums = {"defaults": col("default_12m")}
    return ranking.rank_group_totals(
        with_overall_segment(df), "predicted_pd", policy.n_bins, ["segment"], sums
    )


def scaling_adjustment(portfolio: DataFrame) -> DataFrame:
    """Compute the default odds multiplier that removes the bias, and its effect on the Brier score.

    The log of the multiplier is the intercept of a logistic regression with the PD's log-odds as a fixed offset,
    because that fit makes the mean fitted PD equal the default rate.
    """
    records = with_overall_segment(
        filter_valid_pd(portfolio).select("segment", "predicted_pd", "default_12m")
    )
    pd = col("predicted_pd")
    default_flag = col("default_12m")
    factor = exp("intercept")
    fits = fit_logistic(records, logit(pd), default_flag, ["segment"], fit_slope=False)
    # Take the sign from the bias so that rounding error cannot put the factor on the wrong side of 1.
    log_factor = signum(avg(default_flag) - avg(pd)) * F.abs(first("intercept"))
    adjustments = (
        lookup_join(records, fits, ["segment"], "left")
        .groupBy("segment")
        .agg(
            count("*").alias("n_obs"),
            avg(default_flag).alias("observed_dr"),
            avg(pd).alias("mean_pd"),
            exp(log_factor).alias("odds_factor"),
            avg((default_flag - pd) ** 2).alias("brier_before"),
            avg((default_flag - factor * pd / (1 - pd + factor * pd)) ** 2).alias(
                "brier_after"
            ),
        )
    )
    return ensure_overall_row(adjustments, ["n_obs"])


def isotonic_recalibration(portfolio: DataFrame) -> DataFrame:
    """Fit a monotonic step function from PD to observed default rate using isotonic regression."""
    return fit_isotonic(
        filter_rankable(portfolio), "predicted_pd", "default_12m"
    ).select(
        "step_no",
        col("lowest").alias("pd_min"),
        col("highest").alias("pd_max"),
        col("n").alias("n_obs"),
        col("events").alias("n_defaults"),
        (col("events") / col("n")).alias("calibrated_pd"),
    )
