"""Run the selected validation modules and produce the findings log, report and executive summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from creditproof.config import DEFAULT_POLICY, DEFAULT_ROLES, ColumnRoles, Policy
from creditproof.functions.grading import worst_rag
from creditproof.operators.rows import union_all
from creditproof.plans.book import Book
from creditproof.plans.exposure_module import assess_exposure
from creditproof.plans.findings import log_findings, assign_finding_ids
from creditproof.plans.lgd_module import assess_lgd
from creditproof.plans.pd_module import assess_pd
from creditproof.plans.quality_module import assess_quality
from creditproof.session import run_in_parallel
from creditproof.sources.report import Report
from creditproof.sources.tables import read_mapped_portfolio
from creditproof.sources.workspace import materialize

MODULES = {
    "DQ": assess_quality,
    "PD": assess_pd,
    "LGD": assess_lgd,
    "EAD_CCF": assess_exposure,
}
ALL_MODULES = "ALL"


@dataclass(frozen=True)
class ValidationRun:
    """The output of a validation run: result ``tables`` keyed by name and the report ``manifest``."""

    tables: Mapping[str, DataFrame]
    manifest: DataFrame

    @property
    def findings(self) -> DataFrame:
        """The findings log, with finding IDs assigned."""
        return self.tables["findings"]


def run_validation(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    as_of: date,
    module: str = ALL_MODULES,
    roles: ColumnRoles = DEFAULT_ROLES,
    policy: Policy = DEFAULT_POLICY,
    sheet_format: str = "parquet",
    key: Sequence[str] | None = None,
) -> ValidationRun:
    """Validate the Parquet portfolio at ``input_path`` as of a date and write the report to ``out_dir``.

    ``module`` is a key of ``MODULES`` or ALL. Each run starts with an empty findings log and overwrites
    any previous output. Duplicates are counted on the ``key`` columns, which default to customer and date.
    """
    if not input_path or not str(input_path).strip():
        raise ValueError("The input of the validation is not set")
    if module not in (*MODULES, ALL_MODULES):
        raise ValueError(
            f"Unknown module {module!r}; choose one of {', '.join(MODULES)} or {ALL_MODULES}"
        )
    report = Report(spark, out_dir, sheet_format)

    tables = assess(
        Book(read_mapped_portfolio(spark, str(input_path), roles), roles, policy, key),
        as_of,
        module,
    )
    if module == ALL_MODULES:
        tables["executive_summary"] = build_executive_summary(tables)
    log_findings(tables["findings"])
    return ValidationRun(tables, report.write(tables))


def assess(
    book: Book, as_of: date, module: str = ALL_MODULES, details: bool = True
) -> dict[str, DataFrame]:
    """Run one module or ALL and return the result tables along with ``findings``.

    If ``details`` is false, the modules build only their graded tables.
    """
    selected_modules = MODULES.values() if module == ALL_MODULES else [MODULES[module]]
    results = run_in_parallel(
        book.spark,
        [partial(run_module, book, details) for run_module in selected_modules],
    )
    findings = assign_finding_ids(
        union_all(*(result.findings for result in results)), as_of, book.by
    )
    tables = {
        name: table for result in results for name, table in result.tables.items()
    }
    return tables | {"findings": materialize(findings)}


def build_executive_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the executive summary KPIs from the graded tables of all modules."""

    def select_kpi(
        kpi: str, table_name: str, value: Column, status: Column
    ) -> DataFrame:
        return tables[table_name].select(
            lit(kpi).alias("kpi"),
            value.cast("double").alias("kpi_value"),
            status.cast("string").alias("status"),
        )

    status = col("rag_status")
    return union_all(
        select_kpi("Overall AUC", "pd_auc_overall", col("auc"), status),
        select_kpi("Gini", "pd_auc_overall", col("gini"), status),
        select_kpi(
            "Calibration Bias", "pd_calibration_overall", col("bias_pct"), status
        ),
        select_kpi("LGD Bias", "lgd_accuracy_overall", col("bias"), status),
        select_kpi("EAD Ratio", "ead_accuracy", col("ead_ratio"), lit(None)),
        select_kpi("Findings", "findings", count("*"), worst_rag(status)),
    )
