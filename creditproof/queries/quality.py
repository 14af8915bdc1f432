"""Data quality checks and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import audits, outliers, quality
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.operators.rows import union_all
from creditproof.plans.book import Book
from creditproof.plans.quality_module import assess_quality
from creditproof.sources.tables import read_portfolio, read_table

_CANDIDATE_KEYS = (
    ("customer_id", "obs_date"),
    ("facility_id", "obs_date"),
    ("record_id",),
)


def dq_record_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count records and observation dates, and flag an insufficient sample size."""
    return quality.record_summary(read_portfolio(spark, data_dir), policy=policy)


def dq_missing_values(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute and grade the missing value rate of each numeric or date column."""
    return quality.missing_values(read_portfolio(spark, data_dir), policy)


def dq_duplicates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute and grade the duplicate rate of each candidate key that has duplicates."""
    portfolio = read_portfolio(spark, data_dir)
    return union_all(
        *(quality.duplicate_keys(portfolio, key, policy) for key in _CANDIDATE_KEYS)
    )


def dq_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect values outside the 3 x IQR fences in each measure column, using exact quartiles."""
    portfolio = read_portfolio(spark, data_dir)
    return outliers.exact_outliers(
        portfolio, outliers.get_measure_columns(portfolio), policy
    )


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect outliers in each measure column by segment, using approximate quartiles."""
    portfolio = read_portfolio(spark, data_dir)
    fences = outliers.approximate_outliers(
        portfolio, outliers.get_measure_columns(portfolio), ["segment"], policy
    )
    return fences.drop("pct_outliers")


def dq_range_checks(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check PDs, CCFs, rating grades and default flags for out-of-range values."""
    return quality.range_checks(
        read_portfolio(spark, data_dir), quality.get_default_range_rules(policy)
    )


def dq_findings(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Return the findings from failed data quality checks, with severity and RAG status."""
    book = Book(read_portfolio(spark, data_dir), policy=policy, key=key)
    return assess_quality(book, details=False).outcomes.drop(
        "finding_text", "recommendation"
    )


def dq_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing quarters between consecutive snapshots of each facility."""
    return audits.snapshot_gaps(read_portfolio(spark, data_dir))


def default_flag_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return records whose one-year default flag does not match the default register."""
    register = read_table(spark, data_dir, "default_register")
    return audits.reconcile_default_flags(
        read_portfolio(spark, data_dir), register, policy
    )


def lgd_cashflow_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return records whose realized LGD does not reconcile with the default register or workout cash flows."""
    register = read_table(spark, data_dir, "default_register")
    cashflows = read_table(spark, data_dir, "workout_cashflows")
    return audits.reconcile_realized_lgd(
        read_portfolio(spark, data_dir), register, cashflows, policy
    )


def override_approval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each PD override has an active approval and that each active approval was applied."""
    override_requests = read_table(spark, data_dir, "pd_overrides")
    return audits.audit_override_approvals(
        read_portfolio(spark, data_dir), override_requests
    )
