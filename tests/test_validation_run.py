"""Tests for validation run outputs, rerun behaviour and configuration."""

import json
import logging
from datetime import date

import pytest

from creditproof import cli
from creditproof.config import Binning, ColumnRoles, Limits, Policy, load_settings
from creditproof.plans.findings import assign_finding_ids
from creditproof.plans.validation import run_validation
from creditproof.queries import catalog, runs
from creditproof.sources.report import Report
from tests.compare import assert_matches_sql
from tests.tables import build_snapshot_rows, write_tables

AS_OF = date(2026, 6, 30)
# Maps result table names to SQL statement names where the two differ.
STATEMENTS = {
    "findings": "run_full_validation",
    "pd_psi_summary": "pd_psi_summary_independent",
    "dq_report": "run_data_quality",
}


def list_stored_tables(folder):
    return {path.stem for path in folder.glob("*.parquet")}


def test_empty_sheets_are_skipped_with_a_warning(spark, empty_dir, tmp_path, caplog):
    manifest = runs.report_bundle(spark, empty_dir, str(tmp_path)).collect()
    assert (len(manifest), sum(entry.status == "EMPTY" for entry in manifest)) == (
        17,
        9,
    )
    for group, sheet, n_rows, status in manifest:
        assert (
            (status == "EXPORTED")
            == (n_rows > 0)
            == (tmp_path / group / f"{sheet}.parquet").exists()
        )
        assert (f"Skipping sheet {group}/{sheet}:" in caplog.text) == (
            status == "EMPTY"
        )


def test_rerun_invalidates_stale_sheets(spark, tmp_path):
    report = Report(spark, str(tmp_path))
    report.write({"findings": spark.range(3), "ead_accuracy": spark.range(1)})
    statuses = {
        entry.sheet: entry[2:]
        for entry in report.write({"findings": spark.range(0)}).collect()
    }
    assert (statuses["Findings_Log"], statuses["EAD_Accuracy"]) == (
        (0, "EMPTY"),
        (None, "MISSING"),
    )
    assert spark.read.parquet(
        f"{tmp_path}/04_Validation_Findings/Findings_Log.parquet"
    ).isEmpty()
    with pytest.raises(LookupError):
        report.read("06_EAD_CCF_Validation", "EAD_Accuracy")


def test_rerun_and_failed_write_invalidate_stale_tables(spark, tmp_path):
    report = Report(spark, str(tmp_path))
    report.write({"findings": spark.range(3), "executive_summary": spark.range(6)})
    assert report.read("", "executive_summary").count() == 6
    report.write({"findings": spark.range(2)})
    assert spark.read.parquet(f"{tmp_path}/executive_summary.parquet").isEmpty()
    with pytest.raises(LookupError):
        report.read("", "executive_summary")

    with pytest.raises(Exception, match="stopped by the test"):
        report.write(
            {
                "ead_accuracy": spark.sql(
                    "SELECT string(raise_error('stopped by the test'))"
                )
            }
        )
    with pytest.raises(LookupError):
        report.read("04_Validation_Findings", "Findings_Log")


def test_findings_are_logged_and_printed_without_truncation(
    spark, tmp_path, caplog, capsys
):
    segments = [f"S{number}" for number in range(60) for _ in range(2)]
    rows = build_snapshot_rows(
        segment=segments, predicted_pd=[0.1, 0.2] * 60, default_12m=[1, 0] * 60
    )
    cli.main(
        [
            "query",
            "run_full_validation",
            f"--data={write_tables(tmp_path, {'raw_portfolio': rows})}",
        ]
    )
    assert (
        caplog.text.count("the AUC is only")
        == capsys.readouterr().out.count("the AUC is only")
        == 60
    )
    assert "The base year 2021 has under 100 rows" in caplog.text


def test_cli_accepts_custom_key_for_duplicate_check(spark, tmp_path):
    write_tables(
        tmp_path,
        {"raw_portfolio": build_snapshot_rows(customer_id=1, facility_id=[1, 1, 2, 3])},
    )
    common_args = [
        f"--input={tmp_path}/raw_portfolio.parquet",
        f"--output={tmp_path}/out",
        "--module=DQ",
    ]
    for key_args, expected in (
        ([], ("customer_id obs_date", 3)),
        (["--key", "facility_id"], ("facility_id", 1)),
    ):
        cli.main(["validate", *common_args, *key_args])
        duplicates_df = (
            Report(spark, f"{tmp_path}/out")
            .read("", "dq_report")
            .filter("check_name = 'Duplicates'")
        )
        assert duplicates_df.select("variable", "records_affected").collect() == [
            expected
        ]


def test_cli_accepts_custom_score_and_target_columns(spark, tmp_path):
    write_tables(
        tmp_path,
        {
            "raw_portfolio": build_snapshot_rows(
                pd_score=[400, 500, 600, 700], override_flag=[1, 0, 1, 0]
            )
        },
    )
    column_args = ["--score=pd_score", "--higher-is-safer", "--target=override_flag"]
    cli.main(
        [
            "query",
            "pd_auc_overall",
            f"--data={tmp_path}",
            f"--output={tmp_path}",
            *column_args,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/pd_auc_overall.parquet").first().auc == 0.75


@pytest.mark.parametrize(
    ("module", "groups", "logged_as"),
    [
        ("PD", "01 02 04 05 07", "PD"),
        ("LGD", "03 04", "LGD"),
        ("EAD_CCF", "04 06", "EAD_CCF"),
        ("DQ", "04", "DATA_QUALITY"),
    ],
)
def test_single_module_exports_only_its_own_sheets(
    spark, sample_dir, tmp_path, module, groups, logged_as
):
    for entry in runs.run_module_standalone(
        spark, sample_dir, str(tmp_path), module
    ).collect():
        assert entry.status == (
            "EXPORTED" if entry.report_group[:2] in groups.split() else "MISSING"
        )
    findings_df = Report(spark, str(tmp_path)).read(
        "04_Validation_Findings", "Findings_Log"
    )
    assert {finding.module_name for finding in findings_df.collect()} == {logged_as}


@pytest.mark.parametrize(
    ("query", "n_tables", "findings"),
    [
        (runs.run_data_quality, 6, "data_quality_findings"),
        (runs.run_pd_validation, 8, "pd_findings"),
        (runs.run_lgd_validation, 5, "lgd_findings"),
        (runs.run_ead_ccf_validation, 3, "ead_ccf_findings"),
    ],
)
def test_module_stores_its_tables_and_logs_its_findings(
    spark, sample_dir, tmp_path, caplog, query, n_tables, findings
):
    with caplog.at_level(logging.INFO, "creditproof"):
        query(spark, sample_dir, str(tmp_path))
    assert len(list_stored_tables(tmp_path) - {findings}) == n_tables
    stored_findings = spark.read.parquet(f"{tmp_path}/{findings}.parquet").collect()
    assert stored_findings and all(
        finding.finding_text in caplog.text for finding in stored_findings
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"input_path": ""},
        {"out_dir": None},
        {"out_dir": " "},
        {"module": "XYZ"},
        {"sheet_format": "pdf"},
    ],
)
def test_invalid_arguments_raise_before_spark_is_used(mistake):
    with pytest.raises(ValueError):
        run_validation(
            **{"spark": None, "input_path": "in", "out_dir": "out", "as_of": AS_OF}
            | mistake
        )


def test_unknown_column_raises_error(spark, awkward_dir, tmp_path):
    roles = ColumnRoles(realized_lgd="realised_lgd")
    with pytest.raises(ValueError, match="realised_lgd"):
        run_validation(
            spark,
            f"{awkward_dir}/raw_portfolio.parquet",
            str(tmp_path),
            AS_OF,
            "LGD",
            roles,
        )


def test_finding_ids_follow_code_point_order_and_can_exceed_three_digits(spark):
    segments = ["", " sme", "SME", "sme", "Ä", *(f"Ö{i:04}" for i in range(1000))]
    rows = [("PD", "AUC", segment) for segment in reversed(segments)]
    findings_df = spark.createDataFrame(rows, ["module_name", "test_name", "segment"])
    ids = {
        finding.segment: finding.finding_id
        for finding in assign_finding_ids(findings_df, AS_OF).collect()
    }
    assert ids == {
        segment: f"F{number:03}" for number, segment in enumerate(segments, start=1)
    }


def test_cli_validates_portfolio_with_custom_column_names_and_thresholds(
    spark, awkward_dir, tmp_path, capsys
):
    column_map = {
        "predicted_pd": "pd",
        "default_12m": "bad",
        "segment": "book",
        "obs_date": "day",
    }
    renamed_df = spark.read.parquet(
        f"{awkward_dir}/raw_portfolio.parquet"
    ).withColumnsRenamed(column_map)
    renamed_df.drop("override_flag", "ead_at_default").write.parquet(f"{tmp_path}/own")
    settings = {
        "columns": column_map | {"override_flag": None, "ead_at_default": None},
        "policy": {"auc": [0.5, 0.4]},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))

    paths = {"--input": "own", "--output": "out", "--settings": "settings.json"}
    cli.main(
        [
            "validate",
            "--date=2025-01-31",
            *(f"{option}={tmp_path / name}" for option, name in paths.items()),
        ]
    )

    report = Report(spark, f"{tmp_path}/out")
    assert_matches_sql(
        report.read("02_PD_Calibration", "By_Segment"),
        "pd_calibration_by_segment",
        awkward_dir,
    )
    assert (
        report.read("01_PD_Discrimination", "Overall_AUC").first().rag_status == "GREEN"
    )
    assert report.read(
        "04_Validation_Findings", "Findings_Log"
    ).first().finding_date == date(2025, 1, 31)
    overrides_df = report.read("07_Override_Analysis", "Summary")
    assert [row.override_status for row in overrides_df.collect()] == ["Not Overridden"]
    assert "F001" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    cli.main(
        ["query", "portfolio_summary", f"--data={awkward_dir}", f"--output={tmp_path}"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/portfolio_summary.parquet"),
        "portfolio_summary",
        awkward_dir,
    )


def test_cli_passes_dates_and_thresholds_to_a_query(spark, awkward_dir, tmp_path):
    (tmp_path / "settings.json").write_text(
        json.dumps({"policy": {"min_records": 10**6}})
    )
    common_args = [
        f"--data={awkward_dir}",
        f"--output={tmp_path}",
        f"--settings={tmp_path}/settings.json",
    ]
    cli.main(["query", "dq_record_summary", *common_args])
    assert (
        spark.read.parquet(f"{tmp_path}/dq_record_summary.parquet")
        .first()
        .sample_too_small
    )
    cli.main(["query", "portfolio_since", "--start=2024-01-01", *common_args])
    assert {
        row.obs_date.year
        for row in spark.read.parquet(f"{tmp_path}/validation_base.parquet").collect()
    } == {2024}
    with pytest.raises(SystemExit):
        cli.main(["query", "portfolio_since", "--cutoff=2024-01-01", *common_args])


def test_cli_reports_missing_input_as_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["validate", f"--input={tmp_path}/absent", f"--output={tmp_path}"])
    assert "Path does not exist" in capsys.readouterr().err.splitlines()[-1]


def test_settings_file_overrides_only_specified_keys(tmp_path):
    policy = {
        "psi": [0.2, 0.3],
        "psi_binning": "base_edges",
        "recovery_haircuts": [["Half", 0.5]],
        "base_year": 2022,
    }
    (path := tmp_path / "settings.json").write_text(json.dumps({"policy": policy}))
    overrides = {
        "psi": Limits(0.2, 0.3),
        "psi_binning": Binning.BASE_EDGES,
        "recovery_haircuts": (("Half", 0.5),),
    }
    assert load_settings(path) == (ColumnRoles(), Policy(base_year=2022, **overrides))


@pytest.mark.parametrize(
    "settings",
    [{"polcy": {}}, {"policy": {"auk": [1, 1]}}, {"columns": {"sgment": "x"}}],
)
def test_unknown_setting_raises_error(tmp_path, settings):
    (path := tmp_path / "settings.json").write_text(json.dumps(settings))
    with pytest.raises(ValueError, match="Unknown settings"):
        load_settings(path)
