"""Queries over historical validation findings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditproof.analysis import history
from creditproof.queries.dates import VALIDATION_DATE
from creditproof.sources.tables import read_table


def findings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings from each model's latest validation, with their alert level."""
    return history.latest_findings(read_table(spark, data_dir, "finding_history"))


def findings_by_rag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by RAG status, severity and module, with subtotals."""
    return history.count_findings(read_table(spark, data_dir, "finding_history"))


def findings_remediation_status(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Check each model's findings against their severity-based remediation deadlines."""
    return history.remediation_status(
        read_table(spark, data_dir, "finding_history"), as_of
    )


def findings_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that recurred in consecutive quarters."""
    return history.recurring_findings(read_table(spark, data_dir, "finding_history"))
