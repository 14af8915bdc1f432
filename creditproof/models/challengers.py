"""Challenger models, trained on earlier years and scored out of time to benchmark the production models.

Features use only information available on the observation date. Records are deduplicated, and no information
from the scored records leaks into training.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log, when

from creditproof.analysis.exposure import drawdowns
from creditproof.analysis.populations import has_outcome, is_default
from creditproof.config import DIMENSIONS, DEFAULT_POLICY, Bounds, Policy
from creditproof.functions.numeric import (
    clamp,
    finite_or_null,
    is_finite,
    logit,
    sigmoid,
)
from creditproof.models.features import normalize_category, utilization
from creditproof.models.scorecard import train_scorecard
from creditproof.sources.workspace import materialize

_PD_BOUNDS = Bounds(1e-6, 1 - 1e-6)
_LGD_BOUNDS = Bounds(0.0, 1.0)
_UTILIZATION_BOUNDS = Bounds(0.0, 1.5)


def challenge_pd(
    portfolio: DataFrame, cutoff: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``default_12m`` and ``challenger_pd`` for every record from ``cutoff`` onward."""
    predicted_pd = col("predicted_pd")
    pd_floor = policy.pd_bounds.lower
    numeric_features = {
        "pd_log_odds": when(
            predicted_pd.between(0, 1),
            logit(clamp(predicted_pd, pd_floor, 1 - pd_floor)),
        ),
        "scorecard_points": col("pd_score").cast("double"),
    }
    scored = _train_and_score(
        portfolio,
        cutoff,
        when(has_outcome(), col("default_12m")),
        numeric_features,
        logistic=True,
    )
    challenger_pd = clamp(sigmoid(col("score")), *_PD_BOUNDS)
    return scored.select(
        "record_id", "default_12m", challenger_pd.alias("challenger_pd")
    ).distinct()


def challenge_lgd(portfolio: DataFrame, cutoff: date) -> DataFrame:
    """Return ``realized_lgd`` and ``challenger_lgd`` for defaults with a predicted LGD from ``cutoff`` onward."""
    defaults = portfolio.filter(is_default()).withColumn(
        "realized_lgd", finite_or_null("realized_lgd")
    )
    return _apply_residual_model(defaults, "lgd", cutoff, _LGD_BOUNDS)


def challenge_ccf(
    portfolio: DataFrame, cutoff: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``realized_ccf`` and ``challenger_ccf`` for drawdowns with a predicted CCF from ``cutoff`` onward."""
    return _apply_residual_model(
        drawdowns(portfolio, policy), "ccf", cutoff, policy.ccf_bounds
    )


def _apply_residual_model(
    df: DataFrame, measure: str, cutoff: date, bounds: Bounds
) -> DataFrame:
    """Correct the production model by fitting its residuals, so the challenger stays close to it on sparse data."""
    predicted = col(f"predicted_{measure}")
    realized = col(f"realized_{measure}")
    scored = _train_and_score(
        df.filter(is_finite(predicted)),
        cutoff,
        realized - predicted,
        {"estimate": predicted},
    )
    corrected = clamp(predicted + col("score"), *bounds)
    return scored.select(
        "record_id", realized, corrected.alias(f"challenger_{measure}")
    ).distinct()


def _train_and_score(
    df: DataFrame,
    cutoff: date,
    label: Column,
    extra_features: Mapping[str, Column],
    *,
    logistic: bool = False,
) -> DataFrame:
    """Train on the labelled records before ``cutoff`` and add a ``score`` to the records from ``cutoff`` onward.

    The scored rows are not deduplicated here, as that is cheaper once the feature columns have been dropped.
    """
    numeric_features = {
        "utilization": clamp(utilization(), *_UTILIZATION_BOUNDS),
        "log_limit": log(finite_or_null("credit_limit")),
        **extra_features,
    }
    # Add missing-value indicators, since missingness can itself be predictive.
    numeric_features |= {
        f"lacks_{name}": value.isNull().cast("double")
        for name, value in numeric_features.items()
    }
    normalized_categories = {
        f"{name}_level": normalize_category(name) for name in DIMENSIONS
    }
    # Raw spellings can identify the source feed, and a grade's meaning can vary by segment.
    raw_columns = ["segment", "rating_grade"] if logistic else ["segment"]
    features_df = df.withColumns(
        {"label": label.cast("double"), **numeric_features, **normalized_categories}
    )
    is_before_cutoff = col("obs_date") < cutoff
    train_df = features_df.filter(is_before_cutoff & label.isNotNull()).select(
        "record_id", "label", *numeric_features, *normalized_categories, *raw_columns
    )
    categorical_features = [raw_columns, *([name] for name in normalized_categories)]
    scorecard = train_scorecard(
        materialize(train_df.distinct()),
        list(numeric_features),
        categorical_features,
        logistic=logistic,
    )
    return scorecard.score(features_df.filter(~is_before_cutoff))
