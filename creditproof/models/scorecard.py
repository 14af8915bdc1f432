"""Scorecards: MLlib regressions on numeric features and target-encoded categorical features.

Categorical features can have any cardinality, as their encodings are kept in lookup tables joined to the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from creditproof.functions.numeric import clamp, logit
from creditproof.operators.joins import lookup_join
from creditproof.session import run_in_parallel
from creditproof.sources.workspace import materialize

# Numeric features are clipped to this many standard deviations from the mean.
_MAX_DEVIATIONS = 4.0
# Regularization strength, as the number of pseudo-observations in which a feature has no effect.
_PRIOR_ROWS = 100
_N_FOLDS = 10
_MOST_ITERATIONS = 300
# Summation order is nondeterministic, so fitted values are rounded to make runs reproducible.
_DECIMALS = 7


class Scale(NamedTuple):
    """The mean and standard deviation of a numeric column in the training data."""

    mean: float
    spread: float

    def standardize(self, column: str) -> Column:
        """Return the column's clipped z-score, or 0 if the value is missing."""
        z_score = clamp(
            (col(column) - self.mean) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        return coalesce(z_score, lit(0.0))


class TargetEncoding(NamedTuple):
    """The outcome's deviation from its overall mean at each level of ``columns``, and the variance ``explained``.

    ``table`` holds each level's encoding in ``points`` and its out-of-fold encodings in ``held_out``.
    """

    columns: Sequence[str]
    table: DataFrame
    explained: float

    def attach(self, df: DataFrame, name: str, fold: Column | None = None) -> DataFrame:
        """Add the encoding as ``name``, with 0 for unseen levels. Pass ``fold`` in training to avoid target leakage."""
        encoding_column = "points" if fold is None else "held_out"
        joined = lookup_join(
            df,
            self.table.select(*self.columns, col(encoding_column).alias(name)),
            self.columns,
            "left",
        )
        return joined.withColumn(
            name, coalesce(col(name) if fold is None else col(name)[fold], lit(0.0))
        )


@dataclass(frozen=True)
class Scorecard:
    """A linear model with coefficients (``slopes``) on standardized features and target encodings (``evidence``)."""

    intercept: float
    scales: Mapping[str, Scale] = field(default_factory=dict)
    evidence: Mapping[str, TargetEncoding] = field(default_factory=dict)
    slopes: Sequence[float] = ()

    def with_terms(
        self, df: DataFrame, fold: Column | None = None
    ) -> tuple[DataFrame, list[Column]]:
        """Return ``df`` with its target encodings joined on, and the feature expression for each coefficient."""
        for name, encoding in self.evidence.items():
            df = encoding.attach(df, name, fold)
        return df, [
            *(scale.standardize(name) for name, scale in self.scales.items()),
            *map(col, self.evidence),
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Missing values and unseen levels contribute 0, so it is never null."""
        joined, terms = self.with_terms(df)
        linear_predictor = sum(
            (slope * term for slope, term in zip(self.slopes, terms)),
            lit(self.intercept),
        )
        return joined.select(*df.columns, linear_predictor.alias("score"))


def train_scorecard(
    examples: DataFrame,
    numeric_features: Sequence[str],
    categorical_features: Sequence[Sequence[str]],
    *,
    logistic: bool = False,
) -> Scorecard:
    """Fit a ridge regression on the ``label`` column, or a logistic regression on a 0/1 label if ``logistic``.

    Each categorical feature is one or more columns, and folds are assigned by hashing ``record_id``. Empty input
    or a constant label gives an intercept-only model. Raises ``ArithmeticError`` if the fit does not converge.
    ``examples`` is scanned several times, so it should be persisted or materialized.
    """
    n_rows, scales = _compute_count_and_scales(examples, ["label", *numeric_features])
    outcome = scales.pop("label")
    n_events = outcome.mean * n_rows
    baseline = (
        math.log((n_events + 0.5) / (n_rows - n_events + 0.5))
        if logistic
        else outcome.mean
    )
    if not outcome.spread:
        return Scorecard(baseline)

    fold = pmod(xxhash64("record_id"), lit(_N_FOLDS)).cast("int")
    encoding_tasks = [
        partial(_fit_target_encoding, examples, columns, fold, outcome, logistic)
        for columns in categorical_features
    ]
    fitted_encodings = filter(
        None, run_in_parallel(examples.sparkSession, encoding_tasks)
    )
    encodings = {
        "_".join([*encoding.columns, "points"]): encoding
        for encoding in fitted_encodings
    }
    scales = {
        name: scale for name, scale in scales.items() if 0 < scale.spread < math.inf
    }
    if not (scales or encodings):
        return Scorecard(baseline)

    joined, terms = Scorecard(baseline, scales, encodings).with_terms(examples, fold)
    train_df = joined.select("label", array_to_vector(array(*terms)).alias("features"))
    penalty = (
        (1 - max((encoding.explained for encoding in encodings.values()), default=0))
        * _PRIOR_ROWS
        / n_rows
    )
    if logistic:
        estimator = LogisticRegression(
            regParam=penalty * outcome.spread**2, maxIter=_MOST_ITERATIONS
        )
        model = estimator.setStandardization(False).fit(materialize(train_df))
        if model.summary.totalIterations >= _MOST_ITERATIONS or not math.isfinite(
            model.intercept
        ):
            raise ArithmeticError(
                f"The scorecard did not converge in {_MOST_ITERATIONS} iterations"
            )
    else:
        # MLlib divides the penalty by the label's standard deviation.
        estimator = LinearRegression(
            solver="normal", standardization=False, regParam=penalty * outcome.spread
        )
        model = estimator.fit(materialize(train_df))
    intercept, *slopes = (
        round(float(weight), _DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return Scorecard(intercept, scales, encodings, slopes)


def _compute_count_and_scales(
    examples: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, Scale]]:
    moments = [array(avg(name), stddev_pop(name)).alias(name) for name in columns]
    stats = examples.agg(F.count("*").alias("n_rows"), *moments).first()
    return stats.n_rows, {
        name: Scale(*(round(moment or 0.0, _DECIMALS) for moment in stats[name]))
        for name in columns
    }


def _fit_target_encoding(
    examples: DataFrame,
    columns: Sequence[str],
    fold: Column,
    outcome: Scale,
    logistic: bool,
) -> TargetEncoding | None:
    """Fit a categorical feature's target encoding, or return None if its levels differ by no more than chance.

    Each level's mean is shrunk towards the overall mean by credibility weighting (Bühlmann and Straub, 1970): the
    lower the between-level variance relative to the within-level variance, the more rows a level needs to carry
    weight. Encodings are in units of the between-level standard deviation, on the log-odds scale if ``logistic``.
    """
    n, total = col("n"), col("total")
    deviation = col("label") - outcome.mean
    level_stats = materialize(
        examples.groupBy(*columns, fold.alias("fold"))
        .agg(F.count("*").alias("n"), F.sum(deviation).alias("total"))
        .groupBy(*columns)
        .agg(
            F.sum(n).cast("double").alias("n"),
            F.sum(total).alias("total"),
            map_from_entries(collect_list(struct("fold", struct(n, total)))).alias(
                "folds"
            ),
        )
    )
    moments = level_stats.agg(F.count(n), F.sum(n), F.sum(n * n), F.sum(total**2 / n))
    n_levels, n_rows, sum_squared_counts, between_sum_squares = moments.first()
    if not 1 < n_levels < n_rows:
        return None
    explained = min(between_sum_squares / (n_rows * outcome.spread**2), 1.0)
    within_variance = (1 - explained) * n_rows * outcome.spread**2 / (n_rows - n_levels)
    between_variance = (between_sum_squares - (n_levels - 1) * within_variance) / (
        n_rows - sum_squared_counts / n_rows
    )
    if between_variance <= 0:
        return None
    # Minimum smoothing keeps the log-odds finite for a level that contains only one class.
    prior_rows = max(within_variance / between_variance, 1.0 if logistic else 1e-9)

    def encode_level(count: Column, deviation_sum: Column) -> Column:
        effect = deviation_sum / (count + prior_rows)
        if logistic:
            effect = (
                logit(outcome.mean + effect) - logit(lit(outcome.mean))
            ) * outcome.spread**2
        return F.round(effect / math.sqrt(between_variance), _DECIMALS)

    def encode_out_of_fold(fold_id: Column) -> Column:
        fold_stats = try_element_at("folds", fold_id)
        return encode_level(
            n - zeroifnull(fold_stats["n"]), total - zeroifnull(fold_stats["total"])
        )

    held_out = transform(sequence(lit(0), lit(_N_FOLDS - 1)), encode_out_of_fold).alias(
        "held_out"
    )
    return TargetEncoding(
        columns,
        level_stats.select(*columns, encode_level(n, total).alias("points"), held_out),
        explained,
    )
