"""Preparation jobs account for every input row and are idempotent."""

from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from creditproof.plans.corrections import CorrectedPortfolio
from creditproof.plans.preparation import clean_portfolio
from creditproof.plans.validation import run_validation
from creditproof.queries import preparation
from creditproof.sources.extract import FIELD_PARSERS, parse_lines
from creditproof.sources.tables import read_portfolio
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    awkward_tables,
    create_dataframe,
    create_portfolio_df,
    build_snapshot_rows,
    write_tables,
)

# A synthetic extract line; the tests below deliberately corrupt it.
SAMPLE_EXTRACT_LINE = (
    "17|05mar2022|2022Q1| SME |TRADE|Nysköve|6|0.03%|0|.||12|1,250,000|-40.5|35%"
)


def test_clean_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    for _ in range(2):
        clean_df = preparation.portfolio_clean(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/portfolio_quarantine.parquet")
    output_counts = Counter(
        row.record_id for df in (clean_df, quarantine_df) for row in df.collect()
    )
    assert output_counts == Counter(
        row["record_id"] for row in awkward_tables()["raw_portfolio"]
    )

    run = run_validation(
        spark,
        f"{tmp_path}/clean_portfolio.parquet",
        f"{tmp_path}/report",
        date(2026, 1, 1),
        "DQ",
    )
    assert run.findings.filter("test_name = 'PD Range Check'").isEmpty()


def test_quarantine_records_rejection_reason_per_row(spark, tmp_path):
    early_load = datetime(2022, 1, 1)
    late_load = datetime(2022, 1, 2)
    obs_date = date(2021, 12, 31)
    df = create_portfolio_df(
        spark,
        record_id=[9, 9, 1, 2, 2, 2, 5, 5],
        facility_id=1,
        obs_date=[obs_date] * 6 + [None] * 2,
        loaded_at=[early_load, early_load, *[late_load] * 6],
    )
    assert [
        (row.record_id, row.n_versions)
        for row in clean_portfolio(df, str(tmp_path)).collect()
    ] == [(2, 3)]
    reasons_df = spark.read.parquet(f"{tmp_path}/portfolio_quarantine.parquet").select(
        "record_id", "reason"
    )
    expected = [
        (9, "SUPERSEDED"),
        (9, "REPEAT"),
        (1, "SUPERSEDED"),
        *[(2, "REPEAT"), (5, "NO_DATE")] * 2,
    ]
    assert_same_rows(reasons_df.collect(), expected)


def test_extract_line_is_parsed_into_typed_fields(spark):
    lines_df = create_dataframe(
        spark, "portfolio_extract", [{"line_no": 2, "line_text": SAMPLE_EXTRACT_LINE}]
    )
    string_fields = ("2022Q1", "SME", "TRADE", "Nysköve")
    expected = (
        "OK",
        17,
        date(2022, 3, 5),
        *string_fields,
        6,
        0.0003,
        0,
        None,
        None,
        12,
        1_250_000,
        -40.5,
        0.35,
    )
    assert parse_lines(lines_df).select("status", *FIELD_PARSERS).first() == expected


@pytest.mark.parametrize(
    ("status", "corruptions"),
    [
        ("FIELD_COUNT", [("|35%", ""), ("35%", "oops|remark")]),
        (
            "BAD_VALUE",
            [("05mar", "30feb"), ("0.03%", "0,03%"), ("35%", "35"), ("-40.5", "***")],
        ),
        ("BAD_VALUE", [("17|", "9" * 20 + "|")]),
        ("MISSING_KEY", [("17|", " . |"), ("05mar2022", "")]),
    ],
)
def test_malformed_line_gets_error_status(spark, status, corruptions):
    lines_df = create_dataframe(
        spark,
        "portfolio_extract",
        [
            {"line_no": 2, "line_text": SAMPLE_EXTRACT_LINE.replace(*c)}
            for c in corruptions
        ],
    )
    assert [line.status for line in parse_lines(lines_df).collect()] == [status] * len(
        corruptions
    )


def test_extract_load_is_idempotent_and_quarantines_rejected_lines_intact(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        loaded_df = preparation.portfolio_extract_load(
            spark, awkward_dir, str(tmp_path)
        )
    assert_matches_sql(loaded_df, "portfolio_extract_load", awkward_dir)
    rejected_statuses = {
        row.line_id: row.status for row in loaded_df.filter("status <> 'OK'").collect()
    }
    rejected_lines = [
        line
        for line in awkward_tables()["portfolio_extract"]
        if line["line_id"] in rejected_statuses
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/extract_quarantine.parquet")
    assert_same_rows(
        quarantine_df.collect(),
        [
            (*line.values(), rejected_statuses[line["line_id"]])
            for line in rejected_lines
        ],
    )


def test_corrections_merge_is_independent_of_batching_and_order(
    spark, awkward_dir, tmp_path
):
    corrections = awkward_tables()["portfolio_corrections"]
    portfolio = CorrectedPortfolio(spark, str(tmp_path))
    portfolio.store_initial(read_portfolio(spark, awkward_dir))
    for batch in (corrections[300:], corrections[:350], corrections[300:]):
        corrected_df = portfolio.merge(
            create_dataframe(spark, "portfolio_corrections", batch)
        )
    columns = "facility_id obs_date segment predicted_pd default_12m realized_lgd origin correction_id".split()
    assert_matches_sql(
        corrected_df.select(columns), "portfolio_corrections_merge", awkward_dir
    )

    invalid_ids = {
        c["correction_id"]
        for c in corrections
        if not c["obs_date"] or c["change_type"] not in ("U", "D")
    }
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/corrections_quarantine.parquet"
    ).collect()
    assert sorted(row.correction_id for row in quarantined_rows) == sorted(invalid_ids)


def test_merge_rebuilds_only_affected_partitions_even_after_failure(
    spark, tmp_path, monkeypatch
):
    def create_correction_df(index, change_type):
        values = {
            "correction_id": index,
            "facility_id": index,
            "obs_date": obs_dates[index],
            "segment": "NEW",
        }
        return create_dataframe(
            spark, "portfolio_corrections", [values | {"change_type": change_type}]
        )

    obs_dates = [date(2022, month, 1) for month in (1, 2, 3)]
    portfolio = CorrectedPortfolio(spark, str(tmp_path))
    portfolio.store_initial(
        create_portfolio_df(spark, obs_date=obs_dates, segment="OLD")
    )
    portfolio.merge(create_dataframe(spark, "portfolio_corrections", []))
    unaffected_files = set(tmp_path.glob("*/obs_month=202201/*"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CorrectedPortfolio, "_rebuild", Mock(side_effect=OSError))
        portfolio.merge(create_correction_df(1, "U"))
    assert sorted(
        portfolio.merge(create_correction_df(2, "D"))
        .select("facility_id", "segment")
        .collect()
    ) == [(0, "OLD"), (1, "NEW")]
    assert (
        unaffected_files
        and set(tmp_path.glob("*/obs_month=202201/*")) == unaffected_files
    )


def test_merge_handles_partitions_left_empty(spark, tmp_path):
    portfolio = CorrectedPortfolio(spark, str(tmp_path))
    obs_date = date(2022, 1, 1)
    portfolio.store_initial(create_portfolio_df(spark, obs_date=[obs_date]))
    assert (
        portfolio.merge(create_dataframe(spark, "portfolio_corrections", [])).count()
        == 1
    )
    deletion = {
        "correction_id": 1,
        "facility_id": 0,
        "obs_date": obs_date,
        "change_type": "D",
    }
    assert portfolio.merge(
        create_dataframe(spark, "portfolio_corrections", [deletion])
    ).isEmpty()
    # Simulate a merge that was interrupted right after marking its month as stale.
    spark.sql("SELECT 203001 AS obs_month").write.parquet(
        f"{tmp_path}/stale_months.parquet", mode="append"
    )
    assert portfolio.merge(
        create_dataframe(spark, "portfolio_corrections", [])
    ).isEmpty()


def test_handles_snapshots_with_many_duplicates_and_versions(spark, tmp_path):
    obs_date = date(2022, 1, 1)
    tables = awkward_tables()
    record_ids = [-1] * 900 + [-2] * 900 + list(range(-900, -2))
    hot_key_rows = build_snapshot_rows(
        record_id=record_ids, facility_id=7, obs_date=[None] * 900 + [obs_date] * 1798
    )
    data_dir = write_tables(
        tmp_path / "in",
        tables | {"raw_portfolio": tables["raw_portfolio"] + hot_key_rows},
    )
    for query in (preparation.portfolio_clean, preparation.portfolio_corrections_merge):
        assert_matches_sql(
            query(spark, data_dir, str(tmp_path)), query.__name__, data_dir
        )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/portfolio_quarantine.parquet"
    ).filter("record_id < 0")
    assert dict(quarantine_df.groupBy("reason").count().collect()) == {
        "NO_DATE": 900,
        "REPEAT": 899,
        "SUPERSEDED": 898,
    }


def test_validation_sample_can_be_rebuilt_and_validated(spark, awkward_dir, tmp_path):
    for _ in range(2):
        sample_df = preparation.validation_sample_build(
            spark, awkward_dir, str(tmp_path), as_of=date(2024, 1, 1)
        )
    run = run_validation(
        spark,
        f"{tmp_path}/validation_sample.parquet",
        f"{tmp_path}/report",
        date(2024, 1, 1),
    )
    n_rows, n_defaults = run.tables["pd_calibration_overall"].first()[:2]
    assert (n_rows, n_defaults) == (
        sample_df.count(),
        sample_df.dropna(subset="default_id").count(),
    )
    unmatched_rows = sample_df.filter("default_id IS NULL").collect()
    assert all(
        (row.default_12m is None) == (row.obs_date > date(2023, 1, 1))
        for row in unmatched_rows
    )
