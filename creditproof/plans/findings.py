"""Graded checks, the findings they raise, and the result type returned by validation modules."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from creditproof.functions.grading import alert_level, rag_to_severity
from creditproof.operators.scopes import OVERALL
from creditproof.sources.tables import write_tables

log = logging.getLogger(__name__)

_LOG_LEVELS = {"ERROR": logging.ERROR, "WARNING": logging.WARNING, "NOTE": logging.INFO}


@dataclass(frozen=True)
class Check:
    """A test that can raise a finding. ``statement`` is a printf format string taking the segment and metric value."""

    test_name: str
    metric_name: str
    statement: str
    recommendation: str

    def outcomes(
        self,
        results: DataFrame,
        metric_col: str,
        threshold: float,
        segment: str | None = None,
        rag_status: Column | None = None,
        severity: Column | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return one outcome per row of ``results``. Outcomes with a non-null severity are findings.

        By default, the status comes from the row's ``rag_status`` and the severity is derived from the status.
        """
        metric = col(metric_col).cast("double")
        segment_label = lit(OVERALL) if segment is None else col(segment).cast("string")
        status = col("rag_status")
        graded = (
            results
            if rag_status is None
            else results.withColumn("rag_status", rag_status)
        )
        return graded.select(
            *by,
            lit(self.test_name).alias("test_name"),
            segment_label.alias("segment"),
            (rag_to_severity(status) if severity is None else severity).alias(
                "severity"
            ),
            lit(self.metric_name).alias("metric_name"),
            metric.alias("metric_value"),
            lit(float(threshold)).alias("threshold"),
            status,
            format_string(self.statement, segment_label, metric).alias("finding_text"),
            lit(self.recommendation).alias("recommendation"),
        )


@dataclass(frozen=True)
class ModuleResult:
    """A module's materialized result ``tables``, its test ``outcomes`` and a single-table ``overview``."""

    name: str
    tables: Mapping[str, DataFrame]
    outcomes: DataFrame
    overview: DataFrame

    @property
    def findings(self) -> DataFrame:
        """The outcomes with a non-null severity, tagged with the module name."""
        return self.outcomes.dropna(subset="severity").select(
            lit(self.name).alias("module_name"), "*"
        )

    def store(self, out_dir: str) -> DataFrame:
        """Write the tables and findings to ``out_dir``, log the findings and return the overview."""
        write_tables(
            {**self.tables, f"{self.name.lower()}_findings": self.findings}, out_dir
        )
        log_findings(self.findings)
        return self.overview


def assign_finding_ids(
    findings: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Add the finding date and per-group IDs (F001, F002, ...), ordered so that IDs are stable across reruns."""
    # A test raises at most one finding per segment, year or column, so each window partition fits in one task.
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy("module_name", "test_name", "segment")
    )
    finding_id = format_string("F%03d", row_number).alias("finding_id")
    return findings.select(
        *by, finding_id, *findings.drop(*by).columns, lit(as_of).alias("finding_date")
    )


def log_findings(findings: DataFrame) -> None:
    """Write every finding to the application log, the most severe first."""
    sorted_findings = findings.coalesce(1).sortWithinPartitions(
        "severity", "module_name", "test_name", "segment"
    )
    for finding in sorted_findings.withColumn(
        "level", alert_level(col("severity"))
    ).collect():
        log.log(
            _LOG_LEVELS[finding.level],
            "%s, %s: %s",
            finding.module_name,
            finding.test_name,
            finding.finding_text,
        )
