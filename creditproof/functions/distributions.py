"""Tail probabilities for significance tests, intended for small aggregated DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

# P-values below this threshold are reported as 0.
SMALLEST_P_VALUE = 1e-12

_GAMMA_TERMS = 300


def binomial_tail(successes: Column, trials: Column, chance: Column) -> Column:
    """Return the exact binomial probability ``P(X >= successes)``, or null unless ``0 < chance < 1``.

    Terms are summed outward from the mode and scaled relative to it, which avoids factorials
    and keeps the cost proportional to the square root of ``trials``.
    """
    odds = chance / (1 - chance)
    mode = least(floor((trials + 1) * chance), trials)
    half_width = ceil(12 * sqrt(trials * chance * (1 - chance))) + 60

    def sum_terms(stop: Column, term_ratio: Callable[[Column], Column]) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            term = when(k == mode, 1.0).otherwise(acc["term"] * term_ratio(k))
            # Both sums start at the mode, so halve its term to avoid double counting.
            contribution = when(k == mode, 0.5).otherwise(term)
            tail_contribution = when(k >= successes, contribution).otherwise(0.0)
            return _literal_struct(
                term=term,
                total=acc["total"] + contribution,
                tail=acc["tail"] + tail_contribution,
            )

        return aggregate(
            sequence(mode, stop),
            _literal_struct(term=1.0, total=0.0, tail=0.0),
            add_term,
        )

    upper_sums = sum_terms(
        least(mode + half_width, trials), lambda k: odds * (trials - k + 1) / k
    )
    lower_sums = sum_terms(
        greatest(mode - half_width, lit(0)), lambda k: (k + 1) / (odds * (trials - k))
    )
    tail = (upper_sums["tail"] + lower_sums["tail"]) / (
        upper_sums["total"] + lower_sums["total"]
    )
    return when((chance > 0) & (chance < 1), _zero_small_p_value(tail))


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Return the chi-square upper-tail probability, or null for fewer than one degree of freedom.

    Evaluates the regularized incomplete gamma function with a power series up to about the mean and a
    continued fraction above that.
    """
    a, x = degrees / 2, statistic / 2
    descending_indices = sequence(lit(_GAMMA_TERMS), lit(1))
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, i: 1 + acc * x / (a + i)
    )
    continued_fraction = aggregate(
        descending_indices, x, lambda acc, i: x + (i - a) / (1 + i / acc)
    )
    prefactor = exp(a * log(x) - x - _log_gamma_of_half(degrees))
    tail = (
        when(x <= 0, 1.0)
        .when(x < a + 1, 1 - prefactor * series / a)
        .when(x == math.inf, 0.0)
        .otherwise(prefactor / continued_fraction)
    )
    return when(degrees >= 1, _zero_small_p_value(tail))


def _log_gamma_of_half(n: Column) -> Column:
    initial_value = when(n % 2 == 1, math.lgamma(0.5)).otherwise(0.0)
    steps = F.filter(sequence(n, lit(1), lit(-2)), lambda k: k > 2)
    return aggregate(steps, initial_value, lambda acc, k: acc + log(k / 2 - 1))


def _literal_struct(**fields: Column | float) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _zero_small_p_value(p_value: Column) -> Column:
    return when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value)
