"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from creditproof.analysis import discrimination
from creditproof.analysis.portfolio import estimate_distinct_counts
from creditproof.queries import pd_tests, preparation, quality
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import create_portfolio_df

RANK_ERROR = 0.001
MEASURES = """predicted_pd, predicted_lgd, realized_lgd, credit_limit, current_drawn, predicted_ccf,
    ead_at_default, pd_post_override"""


def assert_within_rank_error(estimate, values, probability):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - RANK_ERROR) * len(values) - 1


def test_auc_bounds_are_narrow_and_contain_exact_auc(spark, data_dir):
    actual = {
        row.segment: row for row in pd_tests.approx_auc(spark, data_dir).collect()
    }
    scopes = brute_force.pds_by_scope(data_dir)
    assert actual.keys() == scopes.keys()
    for segment, (pds, outcomes) in scopes.items():
        row, exact_auc = actual[segment], brute_force.auc(pds, outcomes)
        assert (row.n_obs, row.n_defaults) == (len(pds), outcomes.sum())
        if exact_auc is None:
            assert (row.auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert (
                0
                <= row.auc_low
                <= row.auc
                <= row.auc_high
                <= min(1, row.auc_low + 0.004)
            )
            assert row.auc_low - 1e-9 <= exact_auc <= row.auc_high + 1e-9


def test_auc_bounds_stay_narrow_when_all_non_defaults_share_one_bin(spark):
    pds = [*np.linspace(0, 1, 3000).tolist(), *[0.50041] * 500]
    df = create_portfolio_df(
        spark, predicted_pd=pds, default_12m=[1] * 3000 + [0] * 500
    )
    row = discrimination.approximate_auc(df).first()
    assert (
        row.auc_low
        <= brute_force.auc(pds, [1] * 3000 + [0] * 500)
        <= row.auc_high
        <= row.auc_low + 0.004
    )


def test_decile_table_is_exact_given_its_cut_points(spark, data_dir):
    actual = sorted(pd_tests.approx_calibration_deciles(spark, data_dir).collect())
    _, rows = run_sql(
        data_dir,
        "SELECT predicted_pd, default_12m FROM raw_portfolio WHERE isfinite(predicted_pd)",
    )
    assert [row.decile for row in actual] == list(range(10 if rows else 0))
    pds, flags = np.array(rows, float).reshape(-1, 2).T
    cuts = [row.upper_cut for row in actual[:-1]]
    for decile, cut in enumerate(cuts, start=1):
        assert_within_rank_error(cut, pds, decile / 10)
    for row in actual:
        in_decile = np.searchsorted(cuts, pds) == row.decile
        expected = (
            (
                np.nansum(flags[in_decile]),
                100 * pds[in_decile].mean(),
                100 * np.nanmean(flags[in_decile]),
            )
            if (in_decile.any())
            else (None, None, None)
        )
        assert row[2:] == pytest.approx((in_decile.sum(), *expected))
        assert (row.upper_cut is None) == (row.decile == 9)


def test_outlier_counts_are_exact_given_their_fences(spark, data_dir):
    actual = {
        row[:2]: row for row in quality.approx_outlier_fences(spark, data_dir).collect()
    }
    sql = f"SELECT segment, name, list(value) FROM (UNPIVOT raw_portfolio ON {MEASURES}) WHERE isfinite(value)"
    groups = {
        tuple(key): np.array(values)
        for *key, values in run_sql(data_dir, f"{sql} GROUP BY ALL")[1]
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        row = actual[key]
        assert_within_rank_error(row.q1, values, 0.25)
        assert_within_rank_error(row.q3, values, 0.75)
        lower = row.q1 - 3 * (row.q3 - row.q1)
        upper = row.q3 + 3 * (row.q3 - row.q1)
        n_outliers = ((values < lower) | (values > upper)).sum()
        assert (row.n_valid, row.lower_fence, row.upper_fence, row.n_outliers) == (
            len(values),
            lower,
            upper,
            n_outliers,
        )
        assert row.result == ("WARNING" if 50 * n_outliers > len(values) else "PASS")


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(spark, data_dir):
    actual = {
        row[:3]: row[3:]
        for row in preparation.approx_distinct_counts(spark, data_dir).collect()
    }
    sql = """
        SELECT ['SEGMENT_COHORT', 'SEGMENT', 'COHORT', 'TOTAL'][1 + grouping(segment, cohort_quarter)],
            segment, cohort_quarter, count(*), count(DISTINCT customer_id), count(DISTINCT facility_id)
        FROM raw_portfolio GROUP BY CUBE (segment, cohort_quarter) HAVING count(*) > 0
    """
    expected = {row[:3]: row[3:] for row in run_sql(data_dir, sql)[1]}
    assert actual.keys() == expected.keys()
    for key, (n_records, *distinct_counts) in expected.items():
        assert actual[key] == (
            n_records,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )


def test_distinct_counts_merge_large_overlapping_cohorts(spark):
    df = spark.range(600_000).select(
        lit("SME").alias("segment"),
        (col("id") % 7).cast("string").alias("cohort_quarter"),
        (col("id") % 200_000).alias("customer_id"),
        col("id").alias("facility_id"),
    )
    total = estimate_distinct_counts(df).filter("rollup_level = 'TOTAL'").first()
    assert (total.n_customers, total.n_facilities) == pytest.approx(
        (200_000, 600_000), rel=0.03
    )


def compute_bootstrap_aucs(facilities, pds, outcomes, n_resamples=3000):
    """Compute reference cluster bootstrap AUCs by resampling facilities with replacement and ranking all their rows."""
    ids, facility_idx = np.unique(facilities, return_inverse=True)
    pd_ranks = np.unique(pds, return_inverse=True)[1]
    rng = np.random.default_rng(0)
    aucs = []
    for _ in range(n_resamples):
        weight = np.bincount(rng.integers(len(ids), size=len(ids)), minlength=len(ids))[
            facility_idx
        ]
        defaults = np.bincount(pd_ranks, weight * outcomes)
        non_defaults = np.bincount(pd_ranks, weight * (1 - outcomes))
        aucs.append(
            defaults
            @ (non_defaults.cumsum() - non_defaults / 2)
            / (defaults.sum() * non_defaults.sum())
        )
    return np.array(aucs)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_bootstrap_matches_reference_cluster_bootstrap(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = """SELECT facility_id, predicted_pd, default_12m FROM raw_portfolio
        WHERE isfinite(predicted_pd) AND default_12m IN (0, 1)"""
    facilities, pds, outcomes = np.array(run_sql(input_dir, sql)[1]).T
    aucs, (row,) = (
        compute_bootstrap_aucs(facilities, pds, outcomes),
        pd_tests.pd_auc_bootstrap(spark, input_dir).collect(),
    )
    assert (row.n_facilities, row.auc) == (
        len(set(facilities)),
        pytest.approx(brute_force.auc(pds, outcomes)),
    )
    assert row.std_error == pytest.approx(aucs.std(), rel=0.15)
    assert [row.ci_low, row.ci_high] == pytest.approx(
        np.percentile(aucs, [2.5, 97.5]), abs=aucs.std() / 2
    )


def well_separated(dice):
    pds = np.concatenate(
        [dice.uniform(0.01, 0.21, 8_000), dice.uniform(0.5, 0.9, 3_997), [0.0001] * 3]
    )
    return np.arange(12_000), pds, (np.arange(12_000) >= 8_000).astype(int)


def dominant_facility(dice):
    """Generate skewed data with many tied PDs: one facility has a third of the rows, all with PDs above the rest."""
    facilities = np.maximum(np.arange(12_000) - 4_000, 0)
    risk = dice.integers(5, size=12_000) / 10
    return (
        facilities,
        risk + 0.5 * (facilities == 0),
        (dice.random(12_000) < risk).astype(int),
    )


@pytest.mark.parametrize("case", [well_separated, dominant_facility])
def test_bootstrap_handles_edge_cases(spark, case):
    facilities, pds, outcomes = case(np.random.default_rng(1))
    df = create_portfolio_df(
        spark,
        facility_id=facilities.tolist(),
        predicted_pd=pds.tolist(),
        default_12m=outcomes.tolist(),
    )
    aucs, (row,) = (
        compute_bootstrap_aucs(facilities, pds, outcomes),
        discrimination.bootstrap_auc(df).collect(),
    )
    assert row.auc == pytest.approx(brute_force.auc(pds, outcomes), rel=1e-12)
    assert row.std_error == pytest.approx(aucs.std(), rel=0.15)
    assert [row.ci_low, row.ci_high] == pytest.approx(
        np.percentile(aucs, [2.5, 97.5]), abs=aucs.std()
    )


def test_bootstrap_does_not_depend_on_partitioning(spark, awkward_dir):
    df = spark.read.parquet(f"{awkward_dir}/raw_portfolio.parquet")
    assert (
        discrimination.bootstrap_auc(df).collect()
        == discrimination.bootstrap_auc(df.repartition(5)).collect()
    )


def test_bootstrap_requires_both_classes(spark, empty_dir):
    non_defaults_df = create_portfolio_df(spark, predicted_pd=[0.1, 0.2], default_12m=0)
    assert_same_rows(
        discrimination.bootstrap_auc(non_defaults_df).collect(),
        [(2, None, None, None, None)],
    )
    assert_same_rows(
        pd_tests.pd_auc_bootstrap(spark, empty_dir).collect(),
        [(0, None, None, None, None)],
    )
