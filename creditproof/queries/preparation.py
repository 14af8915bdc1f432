"""Portfolio ingestion, cleaning, correction and summary queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import outcomes, portfolio, restatements
from creditproof.analysis.restatements import RESTATED_COLUMNS, SNAPSHOT_KEY
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.plans.corrections import CorrectedPortfolio
from creditproof.plans.preparation import (
    clean_portfolio,
    load_extract,
    store_validation_base,
)
from creditproof.queries.dates import BASE_START, VALIDATION_DATE
from creditproof.sources.tables import read_portfolio, read_table, write_table
from creditproof.sources.workspace import resolve_output_dir


def portfolio_since(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = BASE_START,
) -> DataFrame:
    """Write and return the validation base: the unmodified rows observed on or after ``start``."""
    return store_validation_base(
        read_portfolio(spark, data_dir), start, resolve_output_dir(spark, out_dir)
    )


def portfolio_extract_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the text extracts into a typed table, quarantine malformed lines, and return each line's status."""
    return load_extract(
        read_table(spark, data_dir, "portfolio_extract"),
        resolve_output_dir(spark, out_dir),
    )


def portfolio_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate snapshots, normalize labels, apply the PD floor and quarantine rejected rows."""
    clean_df = clean_portfolio(
        read_portfolio(spark, data_dir), resolve_output_dir(spark, out_dir), policy
    )
    return clean_df.select(
        *SNAPSHOT_KEY,
        *["record_id", "customer_id", "segment", "industry", "region"],
        *["predicted_pd", "pd_floored", "default_12m", "n_versions"],
    )


def portfolio_corrections_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the portfolio, merge in its corrections, and return each snapshot with its origin."""
    target_table = CorrectedPortfolio(spark, resolve_output_dir(spark, out_dir))
    target_table.store_initial(read_portfolio(spark, data_dir))
    corrected_df = target_table.merge(
        read_table(spark, data_dir, "portfolio_corrections")
    )
    return corrected_df.select(
        *SNAPSHOT_KEY, *RESTATED_COLUMNS, "origin", "correction_id"
    )


def validation_sample_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the snapshots with outcomes derived from the default register and cash flows, and return the outcomes."""
    register, cashflows = (
        read_table(spark, data_dir, name)
        for name in ("default_register", "workout_cashflows")
    )
    sample = outcomes.validation_sample(
        read_portfolio(spark, data_dir), register, cashflows, as_of, policy
    )
    return write_table(
        sample, resolve_output_dir(spark, out_dir), "validation_sample"
    ).select(
        *SNAPSHOT_KEY,
        *["record_id", "predicted_pd", "default_id"],
        *["default_12m", "ead_at_default", "realized_lgd", "recovery_months"],
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare yearly AUC and bias before and after corrections to check whether a validation must be reissued."""
    corrections = read_table(spark, data_dir, "portfolio_corrections")
    return restatements.restatement_impact(
        read_portfolio(spark, data_dir), corrections, policy
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's record count, default count, default rate, mean PD and date range."""
    return portfolio.summarize(read_portfolio(spark, data_dir))


def segment_cohort_summary(
    spark: SparkSession, data_dir: str, start: date = BASE_START
) -> DataFrame:
    """Return the validation base's observation count, mean PD and default rate by segment and cohort quarter."""
    return portfolio.summarize_cohorts(
        portfolio.observed_since(read_portfolio(spark, data_dir), start)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer and facility counts by segment and cohort."""
    return portfolio.estimate_distinct_counts(read_portfolio(spark, data_dir))
