"""Validation cycle: validate every model in the inventory and track its findings against the finding history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from creditproof.config import DEFAULT_POLICY, DEFAULT_ROLES, ColumnRoles, Policy
from creditproof.operators.joins import lookup_join
from creditproof.plans.book import Book
from creditproof.plans.validation import assess
from creditproof.sources.report import Report
from creditproof.sources.tables import table_path
from creditproof.sources.workspace import exists, write_temp_table

UNASSIGNED = "UNASSIGNED"

_ISSUE_KEY = ["model_name", "module_name", "test_name", "segment"]


def run_cycle(
    portfolio: DataFrame,
    facility_terms: DataFrame,
    history: DataFrame,
    out_dir: str,
    as_of: date,
    roles: ColumnRoles = DEFAULT_ROLES,
    key: Sequence[str] | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate the portfolio by model, write the report, update the history and return each issue's follow-up status.

    ``facility_terms`` maps facilities to models; unmatched rows get the model ``UNASSIGNED``. All models share the
    same scans, and every sheet identifies them by ``model_name``. Duplicates are counted on ``key``, which defaults
    to facility and date. The ``finding_history`` table in ``out_dir`` is seeded from ``history`` and gets one
    partition per validation date, which a rerun overwrites.
    """
    report = Report(portfolio.sparkSession, out_dir)
    key = key or ("facility_id", roles.obs_date)
    unused_cols = [
        name
        for name, dtype in portfolio.dtypes
        if dtype == "string" and name not in (*key, *vars(roles).values())
    ]
    joined = lookup_join(
        portfolio.drop(*unused_cols),
        facility_terms.select("facility_id", "model_name"),
        ["facility_id"],
        "left",
    )
    staged = write_temp_table(joined.fillna(UNASSIGNED, ["model_name"]))
    tables = assess(Book(staged, roles, policy, key, by=["model_name"]), as_of)
    report.write(tables)
    updated_history = _extend_history(
        history, tables["findings"], table_path(out_dir, "finding_history"), as_of
    )
    return follow_up(
        tables["findings"],
        updated_history,
        tables["dq_record_summary"].select("model_name"),
        as_of,
    )


def follow_up(
    findings: DataFrame, history: DataFrame, tested_models: DataFrame, as_of: date
) -> DataFrame:
    """Return the follow-up status of each issue that has a current finding or an open prior finding.

    An issue with a current finding is PERSISTING if a prior finding is open, REOPENED if all are closed, or NEW if
    there are none. Any other issue is CLEARED if its model was tested, and NOT_RETESTED otherwise.
    """
    is_open = col("closed_date").isNull() | (col("closed_date") > as_of)
    prior_findings = history.filter(col("finding_date") < as_of).select(
        *_ISSUE_KEY, "finding_date", "closed_date"
    )
    details = struct("finding_id", "severity", "metric_value", "rag_status")
    current_findings = findings.select(*_ISSUE_KEY, details.alias("current"))
    issues = (
        prior_findings.unionByName(current_findings, allowMissingColumns=True)
        .groupBy(*_ISSUE_KEY)
        .agg(
            F.max("current").alias("current"),
            count("finding_date").alias("n_earlier"),
            F.min(when(is_open, col("finding_date"))).alias("open_since"),
        )
    )
    is_current = col("current").isNotNull()
    was_open = col("open_since").isNotNull()
    status = (
        when(~is_current, when(col("tested"), "CLEARED").otherwise("NOT_RETESTED"))
        .when(was_open, "PERSISTING")
        .when(col("n_earlier") > 0, "REOPENED")
        .otherwise("NEW")
    )
    return (
        issues.filter(is_current | was_open)
        .join(tested_models.withColumn("tested", lit(True)), "model_name", "left")
        .select(*_ISSUE_KEY, status.alias("follow_up"), "current.*", "open_since")
    )


def _extend_history(
    history: DataFrame, findings: DataFrame, path: str, as_of: date
) -> DataFrame:
    spark = history.sparkSession
    seed_path = f"{path}/cycle=inherited"
    if not exists(spark, f"{seed_path}/_SUCCESS"):
        history.write.parquet(seed_path, mode="overwrite")
    aligned_findings = history.limit(0).unionByName(findings, allowMissingColumns=True)
    aligned_findings.hint("rebalance").write.parquet(
        f"{path}/cycle={as_of}", mode="overwrite"
    )
    return spark.read.schema(history.schema).parquet(path)
