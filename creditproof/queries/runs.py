"""Validation runs and their summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import summary
from creditproof.config import DEFAULT_POLICY, DEFAULT_ROLES, ColumnRoles, Policy
from creditproof.plans.book import Book
from creditproof.plans.cycle import run_cycle
from creditproof.plans.exposure_module import assess_exposure
from creditproof.plans.lgd_module import assess_lgd
from creditproof.plans.pd_module import assess_pd
from creditproof.plans.quality_module import assess_quality
from creditproof.plans.validation import (
    ALL_MODULES,
    ValidationRun,
    assess,
    build_executive_summary,
    run_validation,
)
from creditproof.queries.dates import VALIDATION_DATE
from creditproof.sources.tables import (
    read_mapped_portfolio,
    read_portfolio,
    read_table,
    table_path,
)
from creditproof.sources.workspace import resolve_output_dir


def run_full_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Run all four modules, write the report and return the numbered findings log."""
    return _validate_portfolio(
        spark, data_dir, out_dir, ALL_MODULES, as_of, policy, key
    ).findings


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Run all four modules, write the report and return its manifest of 17 sheets."""
    return _validate_portfolio(
        spark, data_dir, out_dir, ALL_MODULES, as_of, policy, key
    ).manifest


def run_module_standalone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    module: str = "PD",
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Run one module, export its sheets and return the manifest with the other modules' sheets marked MISSING."""
    return _validate_portfolio(
        spark, data_dir, out_dir, module, as_of, policy, key
    ).manifest


def _validate_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    module: str,
    as_of: date,
    policy: Policy,
    key: Sequence[str] | None,
) -> ValidationRun:
    portfolio_path = table_path(data_dir, "raw_portfolio")
    return run_validation(
        spark,
        portfolio_path,
        resolve_output_dir(spark, out_dir),
        as_of,
        module,
        policy=policy,
        key=key,
    )


def run_validation_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
    key: Sequence[str] | None = None,
    roles: ColumnRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Validate and report on each model, update the history, and classify findings as new, persisting or cleared."""
    portfolio = read_mapped_portfolio(
        spark, table_path(data_dir, "raw_portfolio"), roles
    )
    terms, history = (
        read_table(spark, data_dir, name)
        for name in ("facility_terms", "finding_history")
    )
    return run_cycle(
        portfolio,
        terms,
        history,
        resolve_output_dir(spark, out_dir),
        as_of,
        roles,
        key,
        policy,
    )


def run_data_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Write the data quality tables and findings, and return the report of failed checks."""
    return assess_quality(_load_book(spark, data_dir, policy, key)).store(
        resolve_output_dir(spark, out_dir)
    )


def run_pd_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the eight PD tables and the findings, and return all graded test results."""
    return assess_pd(_load_book(spark, data_dir, policy)).store(
        resolve_output_dir(spark, out_dir)
    )


def run_lgd_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the five LGD tables and the findings, and return the union of the tables."""
    return assess_lgd(_load_book(spark, data_dir, policy)).store(
        resolve_output_dir(spark, out_dir)
    )


def run_ead_ccf_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the three CCF and EAD tables and the findings, and return overall and per-segment accuracy."""
    return assess_exposure(_load_book(spark, data_dir, policy)).store(
        resolve_output_dir(spark, out_dir)
    )


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the six key validation metrics with their RAG statuses."""
    return build_executive_summary(
        assess(_load_book(spark, data_dir, policy), as_of, details=False)
    )


def validation_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = VALIDATION_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each module's main metric, overall and by segment, in long format with the validation date."""
    return summary.validation_summary(read_portfolio(spark, data_dir), as_of, policy)


def rag_by_threshold_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the RAG status of each segment's main metrics under each threshold profile."""
    profiles = read_table(spark, data_dir, "threshold_profiles")
    return summary.grade_under_profiles(
        read_portfolio(spark, data_dir), profiles, policy
    )


def _load_book(
    spark: SparkSession, data_dir: str, policy: Policy, key: Sequence[str] | None = None
) -> Book:
    return Book(read_portfolio(spark, data_dir), policy=policy, key=key)
