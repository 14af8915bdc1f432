"""The data quality module. Failed checks are reported but do not abort the validation or drop rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, when

from creditproof.analysis import quality
from creditproof.analysis.outliers import QUARTILES, count_outliers_by_group
from creditproof.functions.grading import AMBER, FAIL, GREEN, HIGH, LOW, RED, WARNING
from creditproof.operators.ranking import quantiles_from_runs
from creditproof.operators.rows import union_all
from creditproof.plans.book import Book
from creditproof.plans.findings import Check, ModuleResult
from creditproof.session import run_in_parallel
from creditproof.sources.workspace import materialize

_SAMPLE_SIZE_CHECK = Check(
    "Sample Size",
    "N_Records",
    "Only %2$.0f records are available, too few for reliable tests",
    "Widen the sample with further observation periods",
)
_MISSING_VALUES_CHECK = Check(
    "Missing Values",
    "Missing_Pct",
    "Column %s is empty in %.1f%% of the records",
    "Trace the gaps to their source, or document why the column does not always apply",
)
_DUPLICATES_CHECK = Check(
    "Duplicates",
    "Duplicate_Pct",
    "%2$.2f%% of the records repeat the key of another",
    "Keep one version of each snapshot before validating",
)
_PD_RANGE_CHECK = Check(
    "PD Range Check",
    "PD_Violations",
    "%2$.0f PDs lie below the floor or above the cap",
    "Enforce the PD bounds in the systems that deliver the estimates",
)


def assess_quality(book: Book, details: bool = True) -> ModuleResult:
    """Profile the book and check for missing values, duplicates and out-of-range PDs.

    If ``details`` is set, also check for PD outliers. The overview is the report of failed checks.
    """
    table = book.table
    roles = book.roles
    policy = book.policy
    checks = [
        partial(
            quality.profile,
            table,
            roles.obs_date,
            {roles.predicted_pd: policy.pd_bounds},
            policy,
            book.by,
        ),
        lambda: materialize(quality.duplicate_keys(table, book.key, policy, book.by)),
        lambda: (
            {"dq_outliers": materialize(_find_pd_outliers(book))} if details else {}
        ),
    ]
    profile, duplicates, tables = run_in_parallel(book.spark, checks)
    tables |= zip(
        ("dq_record_summary", "dq_missing_values", "dq_range_checks"), profile
    )
    tables["dq_duplicates"] = duplicates
    report = _build_report(tables, book)
    return ModuleResult(
        "DATA_QUALITY",
        {**tables, "dq_report": report},
        _evaluate_checks(tables, book),
        report,
    )


def _find_pd_outliers(book: Book) -> DataFrame:
    quartiles = quantiles_from_runs(
        book.pd_runs().filter("obs_year IS NULL"), QUARTILES, book.by
    )
    quartile_arrays = quartiles.select(
        *book.by, array(array(*QUARTILES)).alias("quartiles")
    )
    pd_values = book.table.select(*book.by, book.roles.predicted_pd)
    return count_outliers_by_group(
        pd_values, quartile_arrays, [book.roles.predicted_pd], book.by, book.policy
    )


def _build_report(tables: Mapping[str, DataFrame], book: Book) -> DataFrame:
    def build_section(
        check_name: str,
        df: DataFrame,
        count_col: str,
        pct_affected: Column,
        detail: str,
    ) -> DataFrame:
        return df.select(
            *book.by,
            lit(check_name).alias("check_name"),
            "variable",
            "result",
            concat(col(count_col).cast("string"), lit(f" {detail}")).alias("detail"),
            col(count_col).alias("records_affected"),
            pct_affected.cast("double").alias("pct_affected"),
        )

    lower, upper = book.policy.pd_bounds
    sections = [
        build_section(
            "Missing Values",
            _get_completeness_failures(tables),
            "n_missing",
            col("pct_missing"),
            "rows have no value",
        ),
        build_section(
            "Duplicates",
            tables["dq_duplicates"],
            "n_duplicates",
            col("pct_duplicates"),
            "rows repeat a key",
        ),
        build_section(
            "PD Range",
            _get_range_violations(tables),
            "n_outside",
            lit(None),
            f"PDs are not from {lower:g} to {upper:g}",
        ),
    ]
    if "dq_outliers" in tables:
        outliers = tables["dq_outliers"].filter(col("result") == WARNING)
        outlier_detail = f"values lie more than {book.policy.outlier_iqr_multiple:g} interquartile ranges beyond the quartiles"
        sections.append(
            build_section(
                "Outliers", outliers, "n_outliers", col("pct_outliers"), outlier_detail
            )
        )
    return union_all(*sections)


def _evaluate_checks(tables: Mapping[str, DataFrame], book: Book) -> DataFrame:
    policy, by = book.policy, book.by
    small_sample = tables["dq_record_summary"].filter("sample_too_small")
    return union_all(
        _SAMPLE_SIZE_CHECK.outcomes(
            small_sample, "n_records", policy.min_records, rag_status=lit(RED), by=by
        ),
        _MISSING_VALUES_CHECK.outcomes(
            _get_completeness_failures(tables),
            "pct_missing",
            policy.missing_fail_pct,
            segment="variable",
            rag_status=when(
                col("pct_missing") > policy.missing_severe_pct, RED
            ).otherwise(AMBER),
            by=by,
        ),
        _DUPLICATES_CHECK.outcomes(
            tables["dq_duplicates"],
            "pct_duplicates",
            threshold=0,
            rag_status=when(col("result") == FAIL, AMBER).otherwise(GREEN),
            severity=when(
                col("pct_duplicates") > policy.duplicate_severe_pct, HIGH
            ).otherwise(LOW),
            by=by,
        ),
        _PD_RANGE_CHECK.outcomes(
            _get_range_violations(tables),
            "n_outside",
            threshold=0,
            rag_status=lit(RED),
            by=by,
        ),
    )


def _get_completeness_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["dq_missing_values"].filter(col("result") == FAIL)


def _get_range_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    failed = tables["dq_range_checks"].filter(col("result") == FAIL)
    return failed.withColumn("n_outside", col("n_below") + col("n_above"))
