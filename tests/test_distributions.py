"""Test tail probabilities against exact arithmetic and closed-form expressions."""

import math
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from creditproof.functions.distributions import (
    SMALLEST_P_VALUE,
    binomial_tail,
    chi_square_tail,
)


def evaluate_column_function(spark, function, cases, schema):
    df = spark.createDataFrame(cases, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def approx_p_value(p_value):
    return pytest.approx(
        p_value if p_value >= SMALLEST_P_VALUE else 0, rel=1e-11, abs=0
    )


def test_binomial_tail_is_exact(spark):
    counts = [
        (0, 1),
        (1, 1),
        (3, 10),
        (10, 10),
        (0, 300),
        (2, 300),
        (40, 300),
        (150, 300),
        (300, 300),
    ]
    probabilities = [
        Fraction(1, 2**20),
        Fraction(1, 16),
        Fraction(1, 2),
        1 - Fraction(1, 2**30),
    ]
    cases = [(k, n, p) for (k, n), p in product(counts, probabilities)]
    expected = [
        sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))
        for k, n, p in cases
    ]
    actual = evaluate_column_function(
        spark,
        binomial_tail,
        [(k, n, float(p)) for k, n, p in cases],
        "k long, n long, p double",
    )
    assert actual == [approx_p_value(float(tail)) for tail in expected]


def test_binomial_tail_matches_normal_approximation_for_large_n(spark):
    n, p, k = 10**10, 0.01, 100_020_000
    z = (k - 0.5 - n * p) / math.sqrt(n * p * (1 - p))
    actual = evaluate_column_function(
        spark, binomial_tail, [(k, n, p)], "k long, n long, p double"
    )
    assert actual == [pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-3)]


def test_binomial_tail_is_null_for_degenerate_or_invalid_probability(spark):
    cases = [(1, 5, p) for p in (0.0, 1.0, -0.1, 2.0, math.nan, None)]
    assert evaluate_column_function(
        spark, binomial_tail, cases, "k long, n long, p double"
    ) == [None] * len(cases)


def test_chi_square_tail_matches_closed_form(spark):
    def compute_exact_tail(statistic, dof):
        x, is_odd = statistic / 2, dof % 2
        powers = [i + is_odd / 2 for i in range(dof // 2)]
        return is_odd * math.erfc(math.sqrt(x)) + sum(
            math.exp(-x) * x**k / math.gamma(k + 1) for k in powers
        )

    cases = list(
        product(
            [0.0, 1e-9, 0.7, 2.99, 3.0, 9.5, 15.507, 48.0, 130.0, 5000.0],
            [1, 2, 3, 7, 8, 98],
        )
    )
    actual = evaluate_column_function(
        spark,
        chi_square_tail,
        [*cases, (math.inf, 8), (1.0, 0), (1.0, -2)],
        "x double, degrees int",
    )
    assert actual == [
        *(approx_p_value(compute_exact_tail(*case)) for case in cases),
        0,
        None,
        None,
    ]
