"""Tracking of findings from previous validation runs.

Finding IDs are not unique, so findings are deduplicated on all columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    row_number,
    when,
)

from creditproof.functions.grading import (
    AMBER,
    CRITICAL,
    GREEN,
    HIGH,
    MEDIUM,
    RED,
    alert_level,
)
from creditproof.functions.labels import quarter_number, normalize_label
from creditproof.operators.joins import lookup_join
from creditproof.sources.workspace import materialize

# Months allowed for remediation, by severity. Lower severities have no deadline.
REMEDIATION_MONTHS = {CRITICAL: 0, HIGH: 3, MEDIUM: 6}

_ISSUE_KEY = ("model_name", "module_name", "test_name", "segment")


def latest_findings(history: DataFrame) -> DataFrame:
    """Return the findings from each model's latest validation run, with severity mapped to an alert level."""
    latest_runs = materialize(
        history.groupBy("model_name").agg(F.max("finding_date").alias("finding_date"))
    )
    return (
        lookup_join(history, latest_runs, ["model_name", "finding_date"], "left_semi")
        .distinct()
        .select(
            *[
                "model_name",
                "finding_date",
                "finding_id",
                "module_name",
                "test_name",
                "segment",
                "severity",
            ],
            _normalize_rag_status().alias("rag_status"),
            "finding_text",
            alert_level(col("severity")).alias("log_level"),
        )
    )


def count_findings(history: DataFrame) -> DataFrame:
    """Count findings, open findings and models, rolled up by RAG status, severity and module."""
    rollup_columns = ["rag_status", "severity", "module_name"]
    model_counts = (
        history.distinct()
        .withColumn("rag_status", _normalize_rag_status())
        .groupBy(*rollup_columns, "model_name")
        .agg(
            count("*").alias("n_findings"),
            count_if(col("closed_date").isNull()).alias("n_open"),
        )
    )
    # A rollup over empty input has no grand total, so add a placeholder row with zero counts.
    placeholder_row = history.sparkSession.sql("SELECT 0L AS n_findings, 0L AS n_open")
    level_names = lit(["MODULE", "SEVERITY", "RAG", "TOTAL"])
    return (
        model_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            level_names[bit_count(grouping_id())].alias("rollup_level"),
            F.sum("n_findings").alias("n_findings"),
            F.sum("n_open").alias("n_open"),
            count_distinct("model_name").alias("n_models"),
        )
        .filter("n_findings > 0 OR rollup_level = 'TOTAL'")
        .select("rollup_level", *rollup_columns, "n_findings", "n_open", "n_models")
    )


def remediation_status(history: DataFrame, as_of: date) -> DataFrame:
    """Summarize each model's open, overdue and late-closed findings on the ``as_of`` date."""
    as_of_date = lit(as_of)
    closed_date = col("closed_date")
    remediation_months = coalesce(
        *(when(col("severity") == level, n) for level, n in REMEDIATION_MONTHS.items())
    )
    due_date = add_months("finding_date", remediation_months)
    is_open = closed_date.isNull() | (closed_date > as_of_date)
    is_overdue = is_open & (due_date < as_of_date)
    return (
        history.filter(col("finding_date") <= as_of_date)
        .distinct()
        .groupBy("model_name")
        .agg(
            count("*").alias("n_findings"),
            count_if(is_open).alias("n_open"),
            count_if(is_overdue).alias("n_overdue"),
            F.max(when(is_overdue, datediff(as_of_date, due_date))).alias(
                "max_days_overdue"
            ),
            count_if(~is_open & (closed_date > due_date)).alias("n_closed_late"),
            F.min(when(is_open & (due_date >= as_of_date), due_date)).alias(
                "next_due_date"
            ),
        )
    )


def recurring_findings(history: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Return one row per streak of at least ``min_quarters`` consecutive calendar quarters with the same issue."""
    date_aggs = {"first_date": F.min, "last_date": F.max}
    quarterly_findings = history.groupBy(
        *_ISSUE_KEY, quarter_number("finding_date").alias("quarter")
    ).agg(
        *(agg_fn("finding_date").alias(name) for name, agg_fn in date_aggs.items()),
        F.min("severity").alias("severity"),
    )
    # Gaps and islands: quarter minus row number is constant across consecutive quarters, so it identifies the streak.
    streak_id = col("quarter") - row_number().over(
        Window.partitionBy(*_ISSUE_KEY).orderBy("quarter")
    )
    return (
        quarterly_findings.withColumn("streak", streak_id)
        .groupBy(*_ISSUE_KEY, "streak")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in date_aggs.items()),
            count("*").cast("int").alias("n_quarters"),
            F.min("severity").alias("worst_severity"),
        )
        .filter(col("n_quarters") >= min_quarters)
        .drop("streak")
    )


def _normalize_rag_status() -> Column:
    status = normalize_label("rag_status")
    return when(status.isin(RED, AMBER, GREEN), status).otherwise("UNKNOWN")
