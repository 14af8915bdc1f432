"""Test risk-weighted assets (RWA) against a row-by-row implementation of the supervisory formula."""

import math
from collections import defaultdict
from statistics import NormalDist, fmean

import numpy as np
import pytest
from pyspark.sql import Row

from creditproof.operators.kernels import normal_cdf, normal_quantile
from creditproof.queries import losses
from creditproof.queries.statements import statement
from tests.compare import assert_no_cross_join, assert_same_rows, run_sql

STANDARD_NORMAL = NormalDist()
POSITIONS_SQL = f"""
    SELECT * REPLACE (
            nullif(upper(trim(segment, ' ')), '') AS segment, nullif(upper(trim(asset_class, ' ')), '') AS asset_class
        ),
        year(obs_date) || 'Q' || quarter(obs_date) AS obs_quarter,
        if(predicted_pd <= 1, greatest(predicted_pd, 0.0003), NULL) AS pd,
        (
            SELECT arg_max(e.predicted_lgd, (estimate_date, estimate_id)) FROM lgd_estimates e
            WHERE e.facility_id = p.facility_id AND estimate_date <= obs_date AND e.predicted_lgd BETWEEN 0 AND 1
        ) AS lgd
    FROM ({statement("_portfolio")}) p LEFT JOIN facility_terms USING (facility_id)
    WHERE obs_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY facility_id, obs_quarter ORDER BY obs_date DESC, loaded_at DESC, record_id DESC
    )
"""


def load_positions(data_dir):
    columns, rows = run_sql(data_dir, POSITIONS_SQL)
    return [Row(**dict(zip(dict(columns), row))) for row in rows]


def clamp(value, lower, upper):
    return min(max(value, lower), upper)


def compute_ead(row, ccf):
    if None in (row.credit_limit, row.current_drawn, ccf):
        return None
    return max(
        row.current_drawn + max(row.credit_limit - row.current_drawn, 0) * ccf, 0.0
    )


def compute_rwa(row, pd, lgd, ead):
    if None in (pd, lgd, ead):
        return None
    correlations = {
        "CORPORATE": 0.12 + 0.12 * math.exp(-50 * pd),
        "OTHER_RETAIL": 0.03 + 0.13 * math.exp(-35 * pd),
    }
    r = (correlations | {"MORTGAGE": 0.15, "REVOLVING": 0.04}).get(row.asset_class)
    if r is None or pd == 1:
        return r and 0.0
    maturity = (
        clamp((row.maturity_date - row.obs_date).days / 365, 1, 5)
        if row.maturity_date
        else 2.5
    )
    b = (0.11852 - 0.05478 * math.log(pd)) ** 2 if row.asset_class == "CORPORATE" else 0
    stressed_pd = STANDARD_NORMAL.cdf(
        (STANDARD_NORMAL.inv_cdf(pd) + math.sqrt(r) * STANDARD_NORMAL.inv_cdf(0.999))
        / math.sqrt(1 - r)
    )
    return (
        12.5
        * 1.06
        * ead
        * lgd
        * (1 + (maturity - 2.5) * b)
        / (1 - 1.5 * b)
        * (stressed_pd - pd)
    )


def compute_corrected_rwa(segment_rows):
    """Yield each row of a segment with its count, EAD and RWA (uncorrected, per correction and fully corrected)."""
    defaults = [r for r in segment_rows if r.default_12m == 1]
    expected_defaults = sum(r.pd for r in segment_rows if r.default_12m in (0, 1))
    lgd_errors = [
        r.realized_lgd - r.lgd for r in defaults if r.realized_lgd is not None
    ]
    ccf_errors = [
        clamp(
            (r.ead_at_default - r.current_drawn) / (r.credit_limit - r.current_drawn),
            0,
            1.5,
        )
        - r.predicted_ccf
        for r in defaults
        if r.credit_limit > r.current_drawn and r.ead_at_default is not None
    ]
    for r in segment_rows:
        pd = (
            clamp(r.pd * len(defaults) / expected_defaults, 0.0003, 1)
            if expected_defaults
            else r.pd
        )
        lgd = clamp(r.lgd + fmean(lgd_errors), 0, 1) if lgd_errors else r.lgd
        base_ead = compute_ead(r, r.predicted_ccf)
        ead = (
            compute_ead(r, clamp(r.predicted_ccf + fmean(ccf_errors), 0, 1.5))
            if ccf_errors
            else base_ead
        )
        variants = [
            (r.pd, r.lgd, base_ead),
            (pd, r.lgd, base_ead),
            (r.pd, lgd, base_ead),
            (r.pd, r.lgd, ead),
            (pd, lgd, ead),
        ]
        yield r, (1, base_ead, *(compute_rwa(r, *variant) for variant in variants))


def test_normal_cdf_and_quantile():
    probabilities = [
        1e-15,
        1e-6,
        0.0003,
        0.02,
        0.3,
        0.499999,
        0.5,
        0.7,
        0.999,
        1 - 1e-15,
    ]
    quantiles = normal_quantile(np.array(probabilities))
    assert quantiles == pytest.approx(
        list(map(STANDARD_NORMAL.inv_cdf, probabilities)), rel=1e-13, abs=1e-15
    )
    assert normal_cdf(quantiles) == pytest.approx(probabilities, rel=1e-13, abs=0)


def test_facility_rwa(spark, data_dir):
    expected = [
        (
            r.facility_id,
            r.obs_quarter,
            r.record_id,
            r.segment,
            r.asset_class,
            *inputs,
            compute_rwa(r, *inputs),
        )
        for r in load_positions(data_dir)
        for inputs in [(r.pd, r.lgd, compute_ead(r, r.predicted_ccf))]
    ]
    result_df = losses.facility_rwa(spark, data_dir)
    assert_no_cross_join(result_df)
    assert_same_rows(result_df.collect(), expected)


def test_capital_impact(spark, data_dir):
    segments = defaultdict(list)
    groups = defaultdict(list)
    for row in load_positions(data_dir):
        if (
            compute_rwa(row, row.pd, row.lgd, compute_ead(row, row.predicted_ccf))
            is not None
        ):
            segments[row.segment].append(row)
    for segment_rows in segments.values():
        for row, metrics in compute_corrected_rwa(segment_rows):
            groups[row.segment, row.asset_class, row.obs_quarter].append(metrics)
    totals = {key: list(map(sum, zip(*metrics))) for key, metrics in groups.items()}
    expected = [
        (*key, *sums, sums[-1] / sums[2] if sums[2] else None)
        for key, sums in totals.items()
    ]
    assert_same_rows(losses.capital_impact(spark, data_dir).collect(), expected)
