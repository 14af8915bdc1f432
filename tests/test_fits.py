"""Test that the logistic, scaling and isotonic fits converge to the optimal solution."""

import numpy as np
import pytest

from creditproof.analysis import calibration, discrimination
from creditproof.operators import isotonic, logistic
from creditproof.queries import pd_tests
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import create_portfolio_df


def assert_maximum_likelihood(fit, pds, outcomes):
    """Assert that the next Newton step is negligible, which implies a maximum because the log-likelihood is concave."""
    log_odds = fit.intercept + fit.slope * pds
    design = np.column_stack([np.ones_like(pds), pds])
    fitted = np.exp(-np.logaddexp(0, -log_odds))
    step = np.linalg.solve(
        design.T * fitted * (1 - fitted) @ design, design.T @ (outcomes - fitted)
    )
    assert np.abs(step / (1 + np.abs([fit.intercept, fit.slope]))).max() < 1e-8
    assert fit.log_likelihood == pytest.approx(
        -np.logaddexp(0, (1 - 2 * outcomes) * log_odds).sum(), rel=1e-9
    )
    assert fit.c_statistic == pytest.approx(
        brute_force.auc(-pds if fit.slope < 0 else pds, outcomes)
    )


def test_logistic_fit(spark, data_dir):
    fits = {
        fit.segment: fit for fit in pd_tests.pd_logistic_fit(spark, data_dir).collect()
    }
    scopes = brute_force.pds_by_scope(data_dir)
    assert fits.keys() == scopes.keys()
    for segment, (pds, outcomes) in scopes.items():
        fit, pd_diffs = fits[segment], np.subtract.outer(
            pds[outcomes == 1], pds[outcomes == 0]
        )
        assert (fit.n_obs, fit.has_fit) == (
            len(pds),
            (pd_diffs > 0).any() and (pd_diffs < 0).any(),
        )
        if fit.has_fit:
            assert_maximum_likelihood(fit, pds, outcomes)
        else:
            assert fit[3:] == (None,) * 4


HARD_CASES = {
    "falling": ([0.1, 0.2, 0.3, 0.4, 0.5], [1, 1, 0, 1, 0]),
    "barely overlapping": ([0.1, 0.2, 0.30001, 0.3, 0.4, 0.5], [0, 0, 0, 1, 1, 1]),
    "far outlier against the trend": ([0.1, 0.2, 0.3, 0.4, 1e6], [0, 1, 0, 1, 0]),
    "far outlier with the trend": ([0.1, 0.2, 0.3, 0.4, 1e6], [0, 1, 0, 1, 1]),
    "within one histogram cell": (
        [0.5 + i * 1e-5 for i in range(1, 41)],
        [0] * 15 + [1, 0] * 5 + [1] * 15,
    ),
}
SEPARABLE_CASES = {
    "apart": ([0.1, 0.2, 0.3], [0, 0, 1]),
    "touching": ([0.1, 0.2, 0.2, 0.3], [0, 0, 1, 1]),
    "constant": ([0.2, 0.2], [0, 1]),
}


def test_logistic_fit_handles_edge_cases_and_separable_segments(spark):
    cases = HARD_CASES | SEPARABLE_CASES
    segments, pds, flags = map(
        list,
        zip(*((name, *point) for name, case in cases.items() for point in zip(*case))),
    )
    df = create_portfolio_df(
        spark, segment=segments, predicted_pd=pds, default_12m=flags
    )
    fits = {fit.segment: fit for fit in discrimination.logistic_fit(df).collect()}
    for name, case in HARD_CASES.items():
        assert_maximum_likelihood(fits[name], *np.array(case))
    assert not any(fits[name].has_fit for name in SEPARABLE_CASES)


def test_logistic_fit_is_finite_for_extreme_pds(spark):
    base_rows = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    outliers = {
        "none": [],
        "with": [(1e200, 1)],
        "against": [(1e200, 0)],
        "both ends": [(1e308, 1), (-1e308, 0)],
    }
    segments, pds, flags = map(
        list,
        zip(
            *(
                (name, *row)
                for name, extra in outliers.items()
                for row in base_rows + extra
            )
        ),
    )
    df = create_portfolio_df(
        spark, segment=segments, predicted_pd=pds, default_12m=flags
    )
    fits = {fit.segment: fit for fit in discrimination.logistic_fit(df).collect()}
    assert all(fit.has_fit and np.isfinite(fit[3:]).all() for fit in fits.values())
    assert (
        fits["with"][3:6] == pytest.approx(fits["none"][3:6]) == fits["both ends"][3:6]
    )
    assert fits["against"].slope < 0 and fits["against"][3:] == pytest.approx(
        (0, 0, 4 * np.log(0.5), 0.5), abs=1e-9
    )


def test_logistic_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(logistic, "_CELLS_PER_DOUBLING", 0.1)
    monkeypatch.setattr(logistic, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        pd_tests.pd_logistic_fit(spark, awkward_dir)


def test_logistic_fit_does_not_depend_on_initial_histogram(
    spark, awkward_dir, monkeypatch
):
    fine_histogram_fits = pd_tests.pd_logistic_fit(spark, awkward_dir).collect()
    monkeypatch.setattr(logistic, "_CELLS_PER_DOUBLING", 0.1)
    assert_same_rows(
        pd_tests.pd_logistic_fit(spark, awkward_dir).collect(), fine_histogram_fits
    )


def test_scaling_removes_bias(spark, data_dir):
    actual = {
        row.segment: row
        for row in pd_tests.pd_scaling_adjustment(spark, data_dir).collect()
    }
    scopes = brute_force.pds_by_scope(data_dir, "predicted_pd > 0 AND predicted_pd < 1")
    assert {segment: row.n_obs for segment, row in actual.items()} == {
        s: len(pds) for s, (pds, _) in scopes.items()
    }
    for segment, (pds, outcomes) in scopes.items():
        row = actual[segment]
        if len(pds):
            unscaled_metrics = (
                outcomes.mean(),
                pds.mean(),
                np.mean((outcomes - pds) ** 2),
            )
            assert (row.observed_dr, row.mean_pd, row.brier_before) == pytest.approx(
                unscaled_metrics
            )
        if len(set(outcomes)) < 2:
            assert (row.odds_factor, row.brier_after) == (None, None)
            continue
        scaled_pds = row.odds_factor * pds / (1 - pds + row.odds_factor * pds)
        assert scaled_pds.mean() == pytest.approx(outcomes.mean(), rel=1e-9)
        assert row.brier_after == pytest.approx(np.mean((outcomes - scaled_pds) ** 2))


def test_scaling_preserves_unbiased_model_and_handles_extreme_bias(spark):
    pds = [0.125, 0.125, 0.25, 0.5, 1e-30, 1e-200, 1e-12, 1e-12]
    df = create_portfolio_df(
        spark,
        segment=["FAIR"] * 4 + ["FAR OFF"] * 4,
        predicted_pd=pds,
        default_12m=[0, 1, 0, 0] * 2,
    )
    factors = {
        row.segment: row.odds_factor
        for row in calibration.scaling_adjustment(df).collect()
    }
    assert factors["FAIR"] == 1
    assert factors["FAR OFF"] == pytest.approx(1e12)


def fit_reference_isotonic(pds, outcomes):
    """Fit isotonic regression: each step is the longest prefix of the remaining PDs with the lowest default rate."""
    values, inverse, counts = np.unique(pds, return_inverse=True, return_counts=True)
    defaults = np.bincount(inverse, outcomes)
    start = 0
    steps = []
    while start < len(values):
        n = counts[start:].cumsum()
        events = defaults[start:].cumsum()
        last = np.flatnonzero(events / n == (events / n).min())[-1]
        step_stats = (
            float(values[start]),
            float(values[start + last]),
            int(n[last]),
            int(events[last]),
        )
        steps.append((len(steps) + 1, *step_stats, float(events[last] / n[last])))
        start += last + 1
    return steps


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_recalibration(spark, data_dir, fan_in, monkeypatch):
    monkeypatch.setattr(isotonic, "_FAN_IN", fan_in)
    expected = fit_reference_isotonic(*brute_force.pds_by_scope(data_dir)["OVERALL"])
    assert_same_rows(
        pd_tests.pd_isotonic_recalibration(spark, data_dir).collect(), expected
    )
