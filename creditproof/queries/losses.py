"""Queries for the LGD and EAD/CCF models, expected loss and capital."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import capital, exposure, lgd, loss, summary, workout
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.models.challengers import challenge_ccf, challenge_lgd
from creditproof.queries.dates import CHALLENGER_CUTOFF, VALIDATION_DATE
from creditproof.sources.tables import read_portfolio, read_table


def lgd_accuracy_overall(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the bias, error metrics, correlation and RAG status for predicted vs. realized LGD."""
    return lgd.lgd_accuracy(read_portfolio(spark, data_dir), policy).drop("avg_months")


def lgd_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and realized LGD by segment."""
    return lgd.lgd_by_segment(read_portfolio(spark, data_dir))


def lgd_backtest_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and realized LGD by workout duration."""
    return lgd.lgd_by_horizon(read_portfolio(spark, data_dir))


def lgd_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and realized LGD by observation year."""
    return lgd.lgd_by_year(read_portfolio(spark, data_dir))


def lgd_stress_test(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare predicted and realized LGD under recovery haircuts of 10, 20 and 30 percent."""
    return lgd.lgd_stress_test(
        lgd.lgd_accuracy(read_portfolio(spark, data_dir), policy), policy
    )


def lgd_mape(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check the LGD model's mean absolute percentage error against its threshold, overall and by segment."""
    return lgd.lgd_mape(read_portfolio(spark, data_dir), policy)


def lgd_rank_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank concordance of predicted and realized LGD over all pairs of defaults."""
    return lgd.lgd_concordance(read_portfolio(spark, data_dir))


def lgd_downturn_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each segment's worst year and check whether predicted LGD covered its losses."""
    return lgd.downturn_periods(read_portfolio(spark, data_dir))


def lgd_challenger_model(
    spark: SparkSession, data_dir: str, cutoff: date = CHALLENGER_CUTOFF
) -> DataFrame:
    """Train a challenger LGD model on defaults observed before ``cutoff`` and score those on or after it."""
    return challenge_lgd(read_portfolio(spark, data_dir), cutoff)


def workout_lgd(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each default's economic loss from its discounted cash flows."""
    register = read_table(spark, data_dir, "default_register")
    return workout.economic_lgd(
        register, read_table(spark, data_dir, "workout_cashflows"), policy
    )


def recovery_curve_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cumulative recovery curve for each year of default."""
    register = read_table(spark, data_dir, "default_register")
    return workout.recovery_curves(
        register, read_table(spark, data_dir, "workout_cashflows")
    )


def workout_resolution_curve(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Estimate time to workout resolution by outcome, treating open cases as censored."""
    return workout.resolution_curve(
        read_table(spark, data_dir, "default_register"), as_of
    )


def realized_ccf(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each default's realized CCF and its predicted and realized EAD."""
    columns = [
        "record_id",
        "facility_id",
        "undrawn",
        "realized_ccf",
        "ead_predicted",
        "ead_realized",
    ]
    return exposure.drawdowns(read_portfolio(spark, data_dir), policy).select(*columns)


def ccf_accuracy(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the bias, error, correlation and RAG status for predicted vs. realized CCF."""
    return exposure.drawdown_accuracy(
        read_portfolio(spark, data_dir), policy=policy
    ).select(*exposure.CCF_COLUMNS)


def ccf_by_segment(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare predicted and realized CCF by segment."""
    accuracy = exposure.drawdown_accuracy(
        read_portfolio(spark, data_dir), ["segment"], policy
    )
    return accuracy.select("segment", *exposure.CCF_COLUMNS)


def ead_accuracy(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare mean predicted and mean realized exposure at default."""
    return exposure.drawdown_accuracy(
        read_portfolio(spark, data_dir), policy=policy
    ).select(*exposure.EAD_COLUMNS)


def ccf_by_utilization(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the CCF bias and how often the floor and cap apply, by credit limit utilization."""
    return exposure.ccf_by_utilization(read_portfolio(spark, data_dir), policy)


def ccf_rank_concordance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the rank concordance of predicted and realized CCF over all pairs of defaults."""
    return exposure.ccf_concordance(read_portfolio(spark, data_dir), policy)


def ccf_challenger_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CHALLENGER_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a challenger CCF model on defaults observed before ``cutoff`` and score those on or after it."""
    return challenge_ccf(read_portfolio(spark, data_dir), cutoff, policy)


def loss_bias_significance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Test for statistically significant underestimation of LGD and CCF, overall and by segment."""
    return summary.loss_bias_significance(read_portfolio(spark, data_dir), policy)


def expected_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest expected loss from PD, LGD and EAD against realized loss, by segment and year."""
    return loss.expected_loss_backtest(read_portfolio(spark, data_dir))


def stressed_loss_by_scenario(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute expected loss under stress scenarios that shock PD, recoveries and drawdown."""
    scenarios = read_table(spark, data_dir, "stress_scenarios")
    return loss.stressed_loss(read_portfolio(spark, data_dir), scenarios, policy)


def facility_rwa(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each facility's quarterly risk-weighted assets using the supervisory formula."""
    return capital.facility_rwa(*_read_capital_inputs(spark, data_dir), policy)


def capital_impact(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare risk-weighted assets under predicted vs. realized PD, LGD and CCF."""
    return capital.capital_impact(*_read_capital_inputs(spark, data_dir), policy)


def _read_capital_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("raw_portfolio", "facility_terms", "lgd_estimates")
    ]
