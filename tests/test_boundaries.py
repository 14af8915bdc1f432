"""Test threshold boundaries against hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from creditproof.analysis import (
    backtests,
    exposure,
    grades,
    lgd,
    overrides,
    quality,
    stability,
)
from creditproof.config import DEFAULT_POLICY, Binning, Policy
from creditproof.functions.grading import rag_at_least, rag_at_most, rag_of_bias
from creditproof.plans.book import Book
from creditproof.plans.quality_module import assess_quality
from tests.compare import assert_same_rows
from tests.tables import create_dataframe, create_portfolio_df

BASE_DAY = date(2021, 12, 31)
LATER_DAY = date(2022, 1, 1)


@pytest.mark.parametrize(
    ("grade", "values"),
    [
        (
            lambda auc: rag_at_least(auc, *DEFAULT_POLICY.auc),
            [0.70, 0.6999, 0.60, 0.5999],
        ),
        (
            lambda psi: rag_at_most(psi, *DEFAULT_POLICY.psi),
            [0.10, 0.1001, 0.25, 0.2501],
        ),
        (
            lambda bias: rag_of_bias(bias, DEFAULT_POLICY.pd_bias),
            [-1.0, 1.001, 2.0, -2.001],
        ),
        (
            lambda bias: rag_of_bias(bias, DEFAULT_POLICY.lgd_bias),
            [5.0, -5.001, -10.0, 10.001],
        ),
    ],
)
def test_value_at_threshold_gets_better_rag_status(spark, grade, values):
    graded_df = create_portfolio_df(spark, predicted_pd=[*values, None]).select(
        grade(col("predicted_pd"))
    )
    assert [row[0] for row in graded_df.collect()] == [
        "GREEN",
        "AMBER",
        "AMBER",
        "RED",
        None,
    ]


def test_gini_at_minimum_threshold_is_acceptable(spark):
    df = create_portfolio_df(
        spark,
        segment="SME",
        predicted_pd=[*map(float, range(10)), 6.5],
        default_12m=[0] * 10 + [1],
    )
    (row,) = backtests.backtest_by_dimension(df).collect()
    assert (row.auc, row.auc_status, row.gini_acceptable) == (0.7, "GREEN", True)


def test_missing_rate_escalates_above_one_five_and_twenty_percent(spark):
    nullable_cols = {
        f"missing_{n}": when(col("id") >= n, 1.0) for n in (10, 11, 50, 51, 200, 201)
    }
    required_cols = {
        "customer_id": col("id"),
        "obs_date": lit(BASE_DAY),
        "predicted_pd": lit(0.0003),
    }
    result = assess_quality(
        Book(spark.range(1000).withColumns(required_cols | nullable_cols))
    )
    statuses = {
        row.variable: row.result for row in result.tables["dq_missing_values"].collect()
    }
    assert [statuses[name] for name in nullable_cols] == [
        "PASS",
        "WARNING",
        "WARNING",
        "FAIL",
        "FAIL",
        "FAIL",
    ]
    findings = result.findings.select("segment", "severity", "rag_status").collect()
    assert_same_rows(
        findings,
        [
            ("missing_51", 3, "AMBER"),
            ("missing_200", 3, "AMBER"),
            ("missing_201", 2, "RED"),
        ],
    )


@pytest.mark.parametrize(
    ("n_surplus", "expected"), [(1, (4, "GREEN")), (5, (4, "AMBER")), (6, (2, "AMBER"))]
)
def test_duplicate_rate_escalates_above_one_and_five_percent(
    spark, n_surplus, expected
):
    df = create_portfolio_df(
        spark, customer_id=[None] * (n_surplus + 1) + list(range(99 - n_surplus))
    )
    finding_rows = assess_quality(Book(df)).findings.collect()
    findings = {row.test_name: (row.severity, row.rag_status) for row in finding_rows}
    assert (findings["Duplicates"], findings["Sample Size"]) == (expected, (2, "RED"))


def test_range_bounds_are_inclusive(spark):
    df = create_portfolio_df(
        spark, predicted_pd=[0.0002, 0.0003, 1.0, 1.01, None, math.inf]
    )
    checks_df = quality.range_checks(df, {"predicted_pd": DEFAULT_POLICY.pd_bounds})
    assert checks_df.collect() == [("predicted_pd", 0.0003, 1.0, 4, 1, 1, "FAIL")]


def create_shifted_pd_portfolio(spark, n_base):
    pds = [i / 1000 for i in range(n_base)]
    obs_dates = [BASE_DAY] * n_base + [LATER_DAY] * n_base
    return create_portfolio_df(
        spark, obs_date=obs_dates, predicted_pd=pds + [p + 0.5 for p in pds]
    )


def test_only_base_edge_binning_detects_uniform_pd_shift(spark):
    empty_bin_psi = (0.0001 - 0.1) * math.log(0.0001 / 0.1)
    full_bin_psi = (1 - 0.1) * math.log(1 / 0.1)
    base_edges, independent = (
        stability.psi_summary(
            create_shifted_pd_portfolio(spark, 100), binning
        ).collect()
        for binning in Binning
    )
    assert_same_rows(
        base_edges,
        [
            (
                "2022",
                9 * empty_bin_psi + full_bin_psi,
                "RED",
                "Significant population shift",
            )
        ],
    )
    assert_same_rows(independent, [("2022", 0.0, "GREEN", "Stable")])


def test_stability_requires_100_base_rows_and_a_later_year(spark):
    small_base_df = create_shifted_pd_portfolio(spark, 99)
    base_only_df = create_shifted_pd_portfolio(spark, 100).filter(
        col("obs_date") == BASE_DAY
    )
    summary_df = stability.psi_summary(small_base_df, Binning.BASE_EDGES)
    assert summary_df.collect() == [("N/A", None, "N/A", "Insufficient base data")]
    assert stability.psi_detail(small_base_df, Binning.INDEPENDENT).isEmpty()
    assert stability.characteristic_stability(small_base_df).isEmpty()
    assert stability.psi_summary(base_only_df, Binning.INDEPENDENT).isEmpty()


def test_override_of_exactly_five_percent_is_not_material(spark):
    df = create_portfolio_df(
        spark,
        override_flag=1,
        predicted_pd=1.0,
        pd_post_override=[0.94, 0.95, None, 1.05, 1.06],
    )
    counts = {
        row.direction: row.n_overrides
        for row in overrides.override_direction(df).collect()
    }
    assert counts == {"Risk Downgraded": 1, "No Material Change": 3, "Risk Upgraded": 1}


@pytest.mark.parametrize(
    ("final_pds", "auc_final"),
    [([0.2, 0.3, 0.4, 0.5], 1.0), ([0.4, 0.3, 0.2, 0.1], 0.0)],
)
def test_uniform_override_effect_has_zero_standard_error(spark, final_pds, auc_final):
    columns = {
        "predicted_pd": [0.1, 0.2, 0.3, 0.4],
        "pd_post_override": final_pds,
        "default_12m": [0, 0, 1, 1],
    }
    result_df = overrides.override_auc_test(
        create_portfolio_df(spark, override_flag=1, **columns)
    )
    assert result_df.collect() == [("OVERALL", 1.0, auc_final, 0.0, None, None)]


def test_haircuts_reduce_recoveries_proportionally(spark):
    df = create_portfolio_df(
        spark, default_12m=1, predicted_lgd=0.1, realized_lgd=[0.2, 0.6, 0.4]
    ).repartition(3)
    accuracy_df = lgd.lgd_accuracy(df)
    assert accuracy_df.first().correlation is None
    assert [
        row.realized_lgd for row in lgd.lgd_stress_test(accuracy_df).collect()
    ] == pytest.approx([40, 46, 52, 58])


def test_ccf_is_floored_and_capped_and_requires_undrawn_limit(spark):
    columns = {
        "current_drawn": [60.0, 60.0, 60.0, 60.0, 100.0],
        "ead_at_default": [50.0, 80.0, 200.0, None, 120.0],
    }
    df = exposure.drawdowns(
        create_portfolio_df(spark, default_12m=1, credit_limit=100.0, **columns)
    )
    assert df.select("realized_ccf", "ead_realized").collect() == [
        (0, 60),
        (0.5, 80),
        (1.5, 120),
        (None, None),
    ]


def test_minimum_integer_values_are_reported_below_range(spark):
    df = create_portfolio_df(spark, rating_grade=[-(2**63)], default_12m=-(2**31))
    checks_df = quality.range_checks(df, quality.get_default_range_rules())
    assert {check.variable for check in checks_df.collect() if check.n_below} == {
        "rating_grade",
        "default_12m",
    }


def test_p_value_at_significance_level_is_not_significant(spark):
    scale_df = create_dataframe(
        spark,
        "master_scale",
        [{"rating_grade": 1, "pd_lower": 0.0, "pd_upper": 1.0, "grade_pd": 0.05}],
    )
    row = grades.grade_backtest(
        create_portfolio_df(spark, obs_date=[BASE_DAY], rating_grade=1, default_12m=1),
        scale_df,
    ).first()
    assert (row.p_value, row.underestimated) == (pytest.approx(0.05), False)


def test_psi_between_tables_matches_hand_computed_values(spark, caplog):
    base_df, other_df = (
        spark.createDataFrame(zip(points), "points int")
        for points in ([1, 2, 3, 4], [2, 5, 6, 7])
    )
    bins_df = stability.psi_between(
        base_df, other_df, ["points"], Policy(n_bins=2)
    ).drop("variable", "psi_component")
    shifted = [
        ("BASE_EDGES", bin_idx, 0.5, share, math.log(3) / 4, "RED")
        for bin_idx, share in enumerate([0.25, 0.75])
    ]
    assert_same_rows(
        bins_df.collect(),
        shifted
        + [("INDEPENDENT", bin_idx, 0.5, 0.5, 0.0, "GREEN") for bin_idx in (0, 1)],
    )
    assert "The base table has under 100 rows" in caplog.text
    assert stability.psi_between(base_df, other_df.limit(0), ["points"]).isEmpty()


@pytest.mark.parametrize("n_rows", [99, 100])
def test_small_base_year_logs_warning(spark, caplog, n_rows):
    stability.psi_summary(
        create_portfolio_df(spark, obs_date=[date(2021, 1, 1)] * n_rows),
        Binning.INDEPENDENT,
    )
    assert ("The base year 2021 has under 100 rows" in caplog.text) == (n_rows < 100)
