"""Backtesting of predicted against realized loss given default (LGD). Metrics are in percent unless noted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from creditproof.analysis.populations import (
    has_outcome,
    is_default,
    filter_resolved_defaults,
)
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.grading import rag_of_bias
from creditproof.functions.numeric import (
    correlation,
    finite_or_null,
    is_finite,
    percent,
)
from creditproof.operators.concordance import somers_d
from creditproof.operators.rows import to_long
from creditproof.operators.scopes import ensure_overall_row, with_overall_segment

# Recovery horizon labels, keyed by the maximum workout duration in months (inclusive).
_HORIZONS = {12: "0-12 months", 24: "13-24 months", 36: "25-36 months"}
_LONGER_HORIZON = "36+ months"
_UNKNOWN_HORIZON = "Unknown"


def apply_haircut(lgd: Column, haircut: Column) -> Column:
    """Return the LGD after reducing recoveries by the ``haircut`` fraction."""
    return 1 - (1 - lgd) * (1 - haircut)


def lgd_accuracy(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute LGD bias, its RAG status, MAE, RMSE and correlation per group."""
    predicted = finite_or_null("predicted_lgd")
    realized = col("realized_lgd")
    error = realized - predicted
    accuracy = (
        filter_resolved_defaults(portfolio)
        .groupBy(*by)
        .agg(
            *_lgd_aggregates(),
            (100 * avg(F.abs(error))).alias("mae"),
            (100 * sqrt(avg(error * error))).alias("rmse"),
            correlation(predicted, realized).alias("correlation"),
        )
    )
    return accuracy.withColumn("rag_status", rag_of_bias("bias", policy.lgd_bias))


def lgd_by_segment(portfolio: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and realized LGD by segment."""
    return (
        filter_resolved_defaults(portfolio)
        .groupBy(*by, "segment")
        .agg(*_lgd_aggregates())
    )


def lgd_by_year(portfolio: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and realized LGD by observation year to reveal downturns."""
    return (
        filter_resolved_defaults(portfolio)
        .groupBy(*by, year("obs_date").alias("obs_year"))
        .agg(*_lgd_aggregates())
    )


def lgd_by_horizon(portfolio: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and realized LGD by workout duration."""
    months = col("recovery_months")
    null_case = when(months.isNull(), _UNKNOWN_HORIZON)
    horizon = reduce(
        lambda acc, limit: acc.when(months <= limit, _HORIZONS[limit]),
        _HORIZONS,
        null_case,
    )
    horizon = horizon.otherwise(_LONGER_HORIZON).alias("recovery_horizon")
    return (
        filter_resolved_defaults(portfolio)
        .groupBy(*by, horizon)
        .agg(*_lgd_aggregates())
    )


def lgd_stress_test(
    accuracy: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Apply each recovery haircut scenario to the output of :func:`lgd_accuracy`.

    A haircut is linear in the LGD, so it can be applied to the mean without rescanning the portfolio.
    """
    haircuts = {name: lit(float(haircut)) for name, haircut in policy.recovery_haircuts}
    stressed_lgd = 100 * apply_haircut(col("realized_lgd") / 100, col("haircut"))
    return to_long(
        accuracy, haircuts, "scenario", "haircut", keep=accuracy.columns
    ).select(
        *by,
        "scenario",
        "n_defaults",
        "avg_months",
        "predicted_lgd",
        stressed_lgd.alias("realized_lgd"),
        (stressed_lgd - col("predicted_lgd")).alias("bias"),
    )


def _lgd_aggregates() -> list[Column]:
    predicted = 100 * avg(finite_or_null("predicted_lgd"))
    realized = 100 * avg("realized_lgd")
    return [
        count("*").alias("n_defaults"),
        avg("recovery_months").alias("avg_months"),
        predicted.alias("predicted_lgd"),
        realized.alias("realized_lgd"),
        (realized - predicted).alias("bias"),
    ]


def lgd_mape(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the mean absolute percentage error (MAPE) as a fraction, overall and by segment.

    MAPE is undefined for zero-loss defaults, which are counted separately.
    """
    realized = col("realized_lgd")
    error_metrics = (
        with_overall_segment(_filter_defaults_with_predicted_lgd(portfolio))
        .groupBy("segment")
        .agg(
            count_if(realized != 0).alias("n_used"),
            count_if(realized == 0).alias("n_zero_loss"),
            avg(F.abs(try_divide(realized - col("predicted_lgd"), realized))).alias(
                "mape"
            ),
        )
    )
    is_within_limit = col("mape") <= policy.lgd_mape
    return ensure_overall_row(error_metrics, ["n_used", "n_zero_loss"]).withColumn(
        "within_limit", is_within_limit
    )


def lgd_concordance(portfolio: DataFrame) -> DataFrame:
    """Compute Somers' D of predicted on realized LGD over all pairs of defaults, overall and by segment."""
    return somers_d(
        _filter_defaults_with_predicted_lgd(portfolio), "predicted_lgd", "realized_lgd"
    )


def _filter_defaults_with_predicted_lgd(portfolio: DataFrame) -> DataFrame:
    return filter_resolved_defaults(portfolio).filter(is_finite("predicted_lgd"))


def downturn_periods(portfolio: DataFrame, min_rows: int = 100) -> DataFrame:
    """Find each segment's year with the highest default rate and check whether predicted LGD covered realized LGD.

    Years with fewer than ``min_rows`` rows cannot be selected as the downturn, but count towards the long-run LGD.
    """
    realized = when(is_default(), finite_or_null("realized_lgd"))
    yearly_metrics = (
        portfolio.filter(has_outcome())
        .dropna(subset=["segment", "obs_date"])
        .groupBy("segment", year("obs_date").alias("downturn_year"))
        .agg(
            count("*").alias("n_obs"),
            count(realized).alias("n_losses"),
            F.sum(realized).alias("loss_sum"),
            (100 * avg("default_12m")).alias("default_rate_pct"),
            (100 * avg(realized)).alias("downturn_lgd"),
            (
                100 * avg(when(realized.isNotNull(), finite_or_null("predicted_lgd")))
            ).alias("model_lgd"),
        )
    )
    metrics_struct = struct(
        "downturn_year", "default_rate_pct", "downturn_lgd", "model_lgd"
    )
    sort_key = when(
        col("n_obs") >= min_rows, struct("default_rate_pct", -col("downturn_year"))
    )
    return (
        yearly_metrics.groupBy("segment")
        .agg(
            max_by(metrics_struct, sort_key).alias("worst"),
            percent(F.sum("loss_sum"), F.sum("n_losses")).alias("long_run_lgd"),
        )
        .filter(col("worst").isNotNull())
        .select("segment", "worst.*", "long_run_lgd")
        .withColumn("covered", col("model_lgd") >= col("downturn_lgd"))
    )
