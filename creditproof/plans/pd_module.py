"""The PD module: discrimination, calibration, stability and overrides."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from creditproof.analysis import calibration, overrides, stability
from creditproof.analysis.discrimination import graded_auc, select_overall_performance
from creditproof.analysis.totals import outcome_totals
from creditproof.config import Binning
from creditproof.functions.grading import HIGH, RED
from creditproof.operators.auc import aggregate_pd_counts, pd_performance
from creditproof.operators.ranking import rank_group_totals_from_runs
from creditproof.operators.rows import union_all
from creditproof.operators.scopes import with_overall_segment
from creditproof.plans.book import Book
from creditproof.plans.findings import Check, ModuleResult
from creditproof.session import run_in_parallel
from creditproof.sources.workspace import materialize, materialize_all

_ROLES = (
    "obs_date",
    "predicted_pd",
    "default_12m",
    "override_flag",
    "pd_post_override",
)

_OVERALL_AUC_CHECK = Check(
    "Overall AUC",
    "AUC",
    "The model ranks defaulters with an AUC of only %2$.4f",
    "Watch the ranking power closely and redevelop the model if it does not recover",
)
_SEGMENT_AUC_CHECK = Check(
    "Segment AUC",
    "AUC",
    "In segment '%s' the AUC is only %.4f",
    "Find out why the model fails to rank this segment",
)
_CALIBRATION_BIAS_CHECK = Check(
    "Calibration Bias",
    "Bias_Pct",
    "The default rate differs from the mean PD by %2$+.3f percentage points",
    "Rescale the PDs to the observed default rate",
)
_SCORE_STABILITY_CHECK = Check(
    "PSI Score Stability",
    "PSI",
    "In %s the PD distribution has moved from the base year, with an index of %.4f",
    "Identify the characteristics behind the shift and confirm that the model still applies",
)


def assess_pd(book: Book, details: bool = True) -> ModuleResult:
    """Run the PD tests. If ``details`` is set, also build the breakdowns that raise no findings.

    The overview lists every graded test with the severity of its finding, if any.
    """
    rows = book.rows(*_ROLES)
    tasks = [
        partial(_build_auc_tables, book, rows),
        *(
            partial(build, book, rows, details)
            for build in (_build_rate_tables, _build_decile_tables)
        ),
    ]
    tables = {
        name: table
        for result in run_in_parallel(book.spark, tasks)
        for name, table in result.items()
    }
    for group in (
        tables["pd_psi_summary"]
        .filter("psi IS NULL")
        .select(*book.by)
        .toLocalIterator()
    ):
        subject = " of ".join(
            [f"The base year {book.policy.base_year}", *map(str, group)]
        )
        stability.warn_small_base(subject, book.policy)
    outcomes = _evaluate_checks(tables, book)
    overview_cols = [
        "test_name",
        "segment",
        "metric_name",
        "metric_value",
        "threshold",
        "rag_status",
        "severity",
    ]
    return ModuleResult(
        "PD", tables, outcomes, outcomes.select(*book.by, *overview_cols)
    )


def _build_auc_tables(book: Book, rows: DataFrame) -> dict[str, DataFrame]:
    """Build the overall and per-segment AUC tables.

    The whole portfolio uses a null segment label to avoid colliding with a real segment named OVERALL.
    """
    segment_keys = [*book.by, "segment"]
    is_overall = col("segment").isNull()
    pd_counts = with_overall_segment(
        aggregate_pd_counts(rows, segment_keys), label=None
    )
    metrics = materialize(
        pd_performance(pd_counts, segment_keys).select(
            *segment_keys, "defaults", "survivors", "auc"
        )
    )
    return {
        "pd_auc_overall": graded_auc(
            select_overall_performance(metrics.filter(is_overall), book.by),
            book.policy,
            book.by,
        ),
        "pd_auc_by_segment": graded_auc(
            metrics.filter(~is_overall), book.policy, book.by
        ),
    }


def _build_rate_tables(
    book: Book, rows: DataFrame, details: bool
) -> dict[str, DataFrame]:
    """Build the calibration and override tables from a single aggregation."""
    by, segment_keys = book.by, [*book.by, "segment"]
    aggregated = (
        overrides.override_totals(rows, book.policy, segment_keys)
        if details
        else outcome_totals(rows, by)
    )
    totals = materialize(aggregated)
    overall = {
        "pd_calibration_overall": partial(
            calibration.graded_calibration, totals, book.policy, by
        )
    }
    breakdowns = {
        "pd_calibration_by_segment": partial(
            calibration.pooled_calibration, totals, segment_keys
        ),
        "pd_override_summary": partial(overrides.pooled_summary, totals, by),
        "pd_override_direction": partial(overrides.pooled_directions, totals, by),
    }
    return materialize_all(book.spark, **overall, **(breakdowns if details else {}))


def _build_decile_tables(
    book: Book, rows: DataFrame, details: bool
) -> dict[str, DataFrame]:
    """Build the PSI summary and the decile table from the book's sorted runs."""
    policy = book.policy
    by = book.by
    year_keys = [*book.by, "obs_year"]
    runs = book.pd_runs()
    rank_totals = rank_group_totals_from_runs(
        runs, policy.n_bins, year_keys, list(calibration.default_flag_sums())
    )
    counts = stability.rank_groups_to_bin_counts(rank_totals, policy, year_keys)
    if policy.psi_binning is Binning.BASE_EDGES:
        counts = counts.filter("obs_year IS NULL").union(
            stability.yearly_counts(rows, policy.psi_binning, policy, by)
        )
    psi = {"pd_psi_summary": partial(stability.graded_years, counts, policy, by)}
    deciles = {
        "pd_calibration_deciles": partial(
            calibration.decile_table, rank_totals.filter("obs_year IS NULL"), by
        )
    }
    return materialize_all(book.spark, **psi, **(deciles if details else {}))


def _evaluate_checks(tables: Mapping[str, DataFrame], book: Book) -> DataFrame:
    policy, by = book.policy, book.by
    high_if_red = when(col("rag_status") == RED, HIGH)
    yearly_psi = tables["pd_psi_summary"].dropna(subset="psi")
    return union_all(
        _OVERALL_AUC_CHECK.outcomes(
            tables["pd_auc_overall"], "auc", policy.auc.green, by=by
        ),
        _SEGMENT_AUC_CHECK.outcomes(
            tables["pd_auc_by_segment"],
            "auc",
            policy.auc.amber,
            "segment",
            severity=high_if_red,
            by=by,
        ),
        _CALIBRATION_BIAS_CHECK.outcomes(
            tables["pd_calibration_overall"],
            "bias_pct",
            100 * policy.pd_bias.green,
            by=by,
        ),
        _SCORE_STABILITY_CHECK.outcomes(
            yearly_psi, "psi", policy.psi.green, "period", by=by
        ),
    )
