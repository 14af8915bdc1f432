"""Stability queries for scores, characteristics and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import grades, stability
from creditproof.config import DEFAULT_POLICY, Binning, Policy
from creditproof.models.shift import explain_shift
from creditproof.operators.rows import ensure_min_partitions
from creditproof.sources.extract import OK, parse_lines
from creditproof.sources.tables import read_portfolio, read_table
from creditproof.sources.workspace import materialize

_COMPARED_COLUMNS = (
    "predicted_pd",
    "predicted_ccf",
    "rating_grade",
    "credit_limit",
    "current_drawn",
)


def pd_psi_summary_base_edges(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the yearly score PSI and RAG status, using base-year bin edges."""
    return stability.psi_summary(
        read_portfolio(spark, data_dir), Binning.BASE_EDGES, policy
    )


def pd_psi_summary_independent(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the yearly score PSI and RAG status, binning each year independently as in the standard report."""
    return stability.psi_summary(
        read_portfolio(spark, data_dir), Binning.INDEPENDENT, policy
    )


def psi_detail_base_edges(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each bin's contribution to the yearly PSI, using base-year bin edges."""
    return stability.psi_detail(
        read_portfolio(spark, data_dir), Binning.BASE_EDGES, policy
    )


def psi_detail_independent(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each bin's contribution to the yearly PSI, binning each year independently."""
    return stability.psi_detail(
        read_portfolio(spark, data_dir), Binning.INDEPENDENT, policy
    )


def psi_by_segment_quarter(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the score PSI by segment and quarter against each segment's base-year distribution."""
    return stability.psi_by_segment_quarter(read_portfolio(spark, data_dir), policy)


def psi_between_tables(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute per-bin PSI between the validated portfolio and the subsidiary's extract for five columns."""
    lines = parse_lines(
        ensure_min_partitions(read_table(spark, data_dir, "portfolio_extract"))
    )
    parsed = materialize(lines.select("status", *_COMPARED_COLUMNS))
    valid_extract = parsed.filter(parsed.status == OK)
    return stability.psi_between(
        read_portfolio(spark, data_dir), valid_extract, _COMPARED_COLUMNS, policy
    )


def csi_by_characteristic(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the characteristic stability index against the base year for segment, grade, industry and region."""
    return stability.characteristic_stability(
        read_portfolio(spark, data_dir), policy=policy
    )


def rating_migration_matrix(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the year-over-year rating migration matrix for facilities, including defaults and exits."""
    return grades.rating_migration(read_portfolio(spark, data_dir), policy)


def rating_concentration(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure the portfolio's rating grade concentration by year."""
    return grades.rating_concentration(read_portfolio(spark, data_dir), policy)


def population_shift_drivers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank the characteristics and interactions that distinguish later snapshots from base-year snapshots."""
    return explain_shift(read_portfolio(spark, data_dir), policy)
