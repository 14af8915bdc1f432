"""Backtesting of credit conversion factors (CCF) and exposure at default (EAD).

The CCF is the share of the undrawn limit that is drawn by the time of default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, try_divide

from creditproof.analysis.populations import is_default
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.grading import rag_of_bias
from creditproof.functions.numeric import clamp, correlation, finite_or_null, is_finite
from creditproof.operators.concordance import somers_d

CCF_COLUMNS = (
    "n_defaults",
    "predicted_ccf",
    "realized_ccf",
    "bias",
    "mae",
    "correlation",
    "rag_status",
)
EAD_COLUMNS = (
    "n_defaults",
    "avg_ead_predicted",
    "avg_ead_realized",
    "avg_ead_bias",
    "ead_ratio",
)

_UTILIZATION_BANDS = 10


def undrawn_amount() -> Column:
    """Return the unused credit limit on the observation date."""
    return finite_or_null("credit_limit") - finite_or_null("current_drawn")


def is_ccf_eligible() -> Column:
    """Return whether a snapshot is a default with a positive undrawn amount, as the CCF is otherwise undefined."""
    return is_default() & (undrawn_amount() > 0)


def raw_ccf() -> Column:
    """Return the realized CCF before the floor and cap are applied."""
    return try_divide(
        finite_or_null("ead_at_default") - col("current_drawn"), undrawn_amount()
    )


def drawdowns(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return CCF-eligible defaults with ``undrawn``, ``realized_ccf`` and predicted and realized EAD added."""
    eligible_defaults = portfolio.filter(is_ccf_eligible()).withColumns(
        {
            "undrawn": undrawn_amount(),
            "predicted_ccf": finite_or_null("predicted_ccf"),
            "realized_ccf": clamp(raw_ccf(), *policy.ccf_bounds),
        }
    )
    return eligible_defaults.withColumns(
        {
            "ead_predicted": col("current_drawn")
            + col("undrawn") * col("predicted_ccf"),
            "ead_realized": col("current_drawn") + col("undrawn") * col("realized_ccf"),
        }
    )


def drawdown_accuracy(
    portfolio: DataFrame, by: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute CCF accuracy (in percent), its RAG status and EAD accuracy (in currency units) per group."""
    predicted = col("predicted_ccf")
    realized = col("realized_ccf")
    bias = 100 * avg(realized) - 100 * avg(predicted)
    ead_predicted = avg("ead_predicted")
    ead_realized = avg("ead_realized")
    return (
        drawdowns(portfolio, policy)
        .groupBy(*by)
        .agg(
            count("*").alias("n_defaults"),
            (100 * avg(predicted)).alias("predicted_ccf"),
            (100 * avg(realized)).alias("realized_ccf"),
            bias.alias("bias"),
            (100 * avg(F.abs(realized - predicted))).alias("mae"),
            correlation(predicted, realized).alias("correlation"),
            rag_of_bias(bias, policy.ccf_bias).alias("rag_status"),
            ead_predicted.alias("avg_ead_predicted"),
            ead_realized.alias("avg_ead_realized"),
            (ead_realized - ead_predicted).alias("avg_ead_bias"),
            try_divide(ead_realized, ead_predicted).alias("ead_ratio"),
        )
    )


def ccf_by_utilization(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute CCF bias and counts of floored and capped values per 10% utilization band."""
    has_valid_inputs = (
        is_finite("ead_at_default")
        & is_finite("predicted_ccf")
        & (col("credit_limit") > 0)
    )
    utilization = col("current_drawn") / col("credit_limit")
    band = floor(
        clamp(_UTILIZATION_BANDS * utilization, 0, _UTILIZATION_BANDS - 1)
    ).cast("int")
    return (
        drawdowns(portfolio.filter(has_valid_inputs), policy)
        .groupBy(band.alias("utilization_band"))
        .agg(
            count("*").alias("n_defaults"),
            count_if(raw_ccf() < policy.ccf_bounds.lower).alias("n_floored"),
            count_if(raw_ccf() > policy.ccf_bounds.upper).alias("n_capped"),
            (100 * avg("predicted_ccf")).alias("predicted_ccf"),
            (100 * avg("realized_ccf")).alias("realized_ccf"),
        )
        .withColumn("bias", col("realized_ccf") - col("predicted_ccf"))
        .withColumn("rag_status", rag_of_bias("bias", policy.ccf_bias))
    )


def ccf_concordance(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute Somers' D of predicted on realized CCF over all pairs of defaults, overall and by segment."""
    columns = ["predicted_ccf", "realized_ccf"]
    return somers_d(drawdowns(portfolio, policy).dropna(subset=columns), *columns)
