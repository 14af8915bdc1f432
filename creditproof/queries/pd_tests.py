"""Queries for PD model discrimination, calibration and overrides."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import (
    backtests,
    calibration,
    discrimination,
    grades,
    outcomes,
    overrides,
)
from creditproof.analysis.drivers import Direction, driver_power
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.models.challengers import challenge_pd
from creditproof.queries.dates import CHALLENGER_CUTOFF
from creditproof.sources.tables import read_portfolio, read_table

_DRIVERS = {
    "pd_score": Direction.LOWER_IS_RISKIER,
    **dict.fromkeys(
        ("predicted_pd", "rating_grade", "credit_limit", "current_drawn"),
        Direction.HIGHER_IS_RISKIER,
    ),
    **dict.fromkeys(("segment", "industry", "region"), Direction.CATEGORICAL),
}


def pd_auc_overall(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    score: str = "predicted_pd",
    target: str = "default_12m",
    higher_is_safer: bool = False,
) -> DataFrame:
    """Compute the exact AUC, Gini and RAG status for the whole portfolio."""
    scored = discrimination.with_score_and_target(
        read_portfolio(spark, data_dir), score, target, higher_is_safer
    )
    return discrimination.auc_overall(scored, policy)


def pd_auc_by_segment(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    score: str = "predicted_pd",
    target: str = "default_12m",
    higher_is_safer: bool = False,
) -> DataFrame:
    """Compute the exact AUC, Gini and RAG status for each segment."""
    scored = discrimination.with_score_and_target(
        read_portfolio(spark, data_dir), score, target, higher_is_safer
    )
    return discrimination.auc_by_segment(scored, policy)


def risk_driver_power(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    target: str = "default_12m",
) -> DataFrame:
    """Compute the univariate AUC, Gini and information value of each score and risk driver."""
    return driver_power(read_portfolio(spark, data_dir), target, _DRIVERS, policy)


def default_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative default rates by initial grade and year with those implied by the master scale."""
    register, master_scale = (
        read_table(spark, data_dir, name)
        for name in ("default_register", "master_scale")
    )
    return outcomes.default_term_structure(
        read_portfolio(spark, data_dir), register, master_scale
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC with guaranteed bounds, overall and by segment, without shuffling the input rows."""
    return discrimination.approximate_auc(read_portfolio(spark, data_dir))


def pd_auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an AUC confidence interval, accounting for repeated observations of each facility."""
    return discrimination.bootstrap_auc(read_portfolio(spark, data_dir))


def pd_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and CAP curves at percentile cutoffs, with the Kolmogorov-Smirnov statistic."""
    return discrimination.roc_curve(read_portfolio(spark, data_dir))


def pd_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of default on PD and report its c-statistic, overall and by segment."""
    return discrimination.logistic_fit(read_portfolio(spark, data_dir))


def rank_groups(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each snapshot a PD decile within the whole portfolio and within its segment."""
    return calibration.assign_deciles(read_portfolio(spark, data_dir), policy)


def pd_calibration_overall(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the portfolio's mean PD with its default rate and assign a RAG status to the bias."""
    return calibration.calibration_overall(read_portfolio(spark, data_dir), policy)


def pd_calibration_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean PD with the default rate by segment."""
    return calibration.calibration_by(read_portfolio(spark, data_dir), ["segment"])


def pd_calibration_deciles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare mean PD with the default rate by PD decile."""
    return calibration.calibration_deciles(read_portfolio(spark, data_dir), policy)


def approx_calibration_deciles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the calibration decile table using approximate quantiles."""
    return calibration.approximate_deciles(read_portfolio(spark, data_dir), policy)


def pd_calibration_slope(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Regress the default rate on PD across deciles and check the slope and intercept against their thresholds."""
    return calibration.calibration_slope(read_portfolio(spark, data_dir), policy)


def pd_hosmer_lemeshow(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the Hosmer-Lemeshow test over deciles, overall and by segment."""
    return calibration.hosmer_lemeshow(read_portfolio(spark, data_dir), policy)


def pd_scaling_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds scaling factor that removes the calibration bias, overall and by segment."""
    return calibration.scaling_adjustment(read_portfolio(spark, data_dir))


def pd_isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic step function from PD to default rate using isotonic regression."""
    return calibration.isotonic_recalibration(read_portfolio(spark, data_dir))


def pd_backtest_by_dimension(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest discrimination and calibration by segment, grade, industry and region."""
    return backtests.backtest_by_dimension(
        read_portfolio(spark, data_dir), policy=policy
    )


def pd_rolling_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each segment's monthly AUC and bias over a trailing twelve-month window."""
    return backtests.rolling_backtest(read_portfolio(spark, data_dir), policy=policy)


def pd_grade_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run a binomial test of the master-scale PD by grade and year, and flag inversions between grades."""
    master_scale = read_table(spark, data_dir, "master_scale")
    return grades.grade_backtest(read_portfolio(spark, data_dir), master_scale, policy)


def pd_long_run_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each grade's master-scale PD covers the long-run average of its yearly default rates."""
    master_scale = read_table(spark, data_dir, "master_scale")
    return grades.long_run_calibration(read_portfolio(spark, data_dir), master_scale)


def pd_obligor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly AUC and bias using one observation per customer."""
    return backtests.obligor_backtest(read_portfolio(spark, data_dir))


def pd_weak_slices(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the combinations of segment, grade, industry and region where PD is significantly miscalibrated."""
    return backtests.weak_slices(read_portfolio(spark, data_dir), policy=policy)


def pd_override_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates and PDs for accounts with and without overrides."""
    return overrides.override_summary(read_portfolio(spark, data_dir))


def pd_override_direction(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize overrides by direction of PD change: decrease, increase or no material change."""
    return overrides.override_direction(read_portfolio(spark, data_dir), policy)


def pd_override_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether overrides significantly change the AUC, overall and by segment."""
    return overrides.override_auc_test(read_portfolio(spark, data_dir))


def pd_override_outcomes_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether overrides reduced the PD prediction error, by override reason."""
    override_requests = read_table(spark, data_dir, "pd_overrides")
    return overrides.outcomes_by_reason(
        read_portfolio(spark, data_dir), override_requests
    )


def pd_challenger_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CHALLENGER_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a challenger PD model on snapshots before ``cutoff`` and score those on or after it."""
    return challenge_pd(read_portfolio(spark, data_dir), cutoff, policy)
