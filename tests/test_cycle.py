"""Test that a validation cycle matches standalone runs of each model and maintains the finding history."""

from collections import Counter
from datetime import date

import pytest

from creditproof.analysis.stability import psi_summary
from creditproof.config import Binning, Policy
from creditproof.plans.book import Book
from creditproof.plans.cycle import UNASSIGNED, follow_up
from creditproof.plans.pd_module import assess_pd
from creditproof.plans.validation import assess
from creditproof.queries import runs
from creditproof.sources.report import SHEETS, Report
from creditproof.sources.tables import read_portfolio, read_table
from tests.compare import assert_same_rows
from tests.tables import awkward_tables, create_dataframe

AS_OF = date(2026, 6, 30)
NEXT_QUARTER = date(2026, 9, 30)


def test_every_sheet_matches_standalone_model_run(spark, awkward_dir, tmp_path, caplog):
    runs.run_validation_cycle(spark, awkward_dir, str(tmp_path))
    report = Report(spark, str(tmp_path))
    tables = awkward_tables()
    sheets = {
        sheet.table: report.read(sheet.group, sheet.name).collect() for sheet in SHEETS
    }
    model_by_facility = {
        terms["facility_id"]: terms["model_name"] for terms in tables["facility_terms"]
    }
    models = [
        model_by_facility.get(row["facility_id"]) or UNASSIGNED
        for row in tables["raw_portfolio"]
    ]
    assert Counter(row.model_name for row in sheets["ccf_accuracy"]) == Counter(
        set(models)
    )

    smallest_model = min(
        sheets["ccf_accuracy"], key=lambda row: row.n_defaults
    ).model_name
    assert (
        f"2021 of {smallest_model} has under 100 rows" in caplog.text
        and "of MODEL 1 has" not in caplog.text
    )
    for model in ("MODEL 1", UNASSIGNED, smallest_model):
        model_df = create_dataframe(
            spark,
            "raw_portfolio",
            [row for row, m in zip(tables["raw_portfolio"], models) if m == model],
        )
        expected = assess(
            Book(model_df.checkpoint(), key=["facility_id", "obs_date"]), AS_OF
        )
        for name, rows in sheets.items():
            assert_same_rows(
                [row[1:] for row in rows if row.model_name == model],
                expected[name].collect(),
            )


def test_base_edges_are_computed_per_group(spark, awkward_dir):
    df = read_portfolio(spark, awkward_dir)
    book = Book(df, policy=Policy(psi_binning=Binning.BASE_EDGES), by=["source_system"])
    psi_by_source_df = assess_pd(book, details=False).tables["pd_psi_summary"]
    core_psi_df = psi_by_source_df.filter("source_system = 'core'").drop(
        "source_system"
    )
    assert_same_rows(
        core_psi_df.collect(),
        psi_summary(df.filter("source_system = 'core'"), Binning.BASE_EDGES).collect(),
    )


def test_history_append_is_idempotent_and_findings_persist_to_next_cycle(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        first_run = (
            runs.run_validation_cycle(spark, awkward_dir, str(tmp_path))
            .dropna(subset="finding_id")
            .collect()
        )
    initial_df = read_table(spark, awkward_dir, "finding_history")
    stored_df = spark.read.parquet(f"{tmp_path}/finding_history.parquet").drop("cycle")
    assert initial_df.exceptAll(stored_df).isEmpty()
    appended_df = stored_df.exceptAll(initial_df).select(
        "model_name", "finding_id", "finding_date", "closed_date"
    )
    assert_same_rows(
        appended_df.collect(),
        [(row.model_name, row.finding_id, AS_OF, None) for row in first_run],
    )

    next_run_df = runs.run_validation_cycle(
        spark, awkward_dir, str(tmp_path), NEXT_QUARTER
    ).dropna(subset="finding_id")
    assert {row.follow_up for row in first_run} == {"NEW"}
    assert_same_rows(
        next_run_df.collect(),
        [(*row[:4], "PERSISTING", *row[5:9], AS_OF) for row in first_run],
    )


@pytest.mark.parametrize("segment", [None, "OVERALL"])
def test_follow_up_assigns_expected_status_to_each_issue(spark, segment):
    march = date(2026, 3, 1)
    april = date(2026, 4, 1)
    july = date(2026, 7, 1)
    # (model, test) -> (has a current finding, prior findings as (finding_date, closed_date), expected outcome)
    issues = {
        ("A", "never seen"): (True, [], ("NEW", None)),
        ("A", "logged today"): (True, [(AS_OF, None)], ("NEW", None)),
        ("A", "closed today"): (True, [(march, AS_OF)], ("REOPENED", None)),
        ("A", "closed later"): (
            True,
            [(march, march), (april, july), (april, july)],
            ("PERSISTING", april),
        ),
        ("A", "gone"): (False, [(march, None), (april, None)], ("CLEARED", march)),
        ("A", "long gone"): (False, [(march, april)], None),
        ("B", "gone"): (False, [(march, None)], ("NOT_RETESTED", march)),
    }
    history, current, expected = [], [], []
    for (model, test), (is_current, prior_findings, outcome) in issues.items():
        issue = {
            "model_name": model,
            "module_name": "PD",
            "test_name": test,
            "segment": segment,
            "finding_id": "F001",
        }
        history += [
            issue | {"finding_date": opened, "closed_date": closed}
            for opened, closed in prior_findings
        ]
        current += [issue] * is_current
        expected += (
            [(model, test, "F001" if is_current else None, *outcome)] if outcome else []
        )
    input_dfs = (
        create_dataframe(spark, "finding_history", rows) for rows in (current, history)
    )
    follow_up_df = follow_up(*input_dfs, spark.sql("SELECT 'A' AS model_name"), AS_OF)
    actual_df = follow_up_df.select(
        "model_name", "test_name", "finding_id", "follow_up", "open_since"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_cycle_returns_no_rows_for_empty_input(spark, empty_dir):
    assert runs.run_validation_cycle(spark, empty_dir).collect() == []
