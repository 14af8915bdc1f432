"""Backtesting and stress testing of expected loss (PD * LGD * EAD).

Only defaults have a predicted LGD, so every row uses its segment's mean prediction. The mean is
constant per segment and is applied after aggregation, so a single scan is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
    year,
)

from creditproof.analysis.exposure import undrawn_amount
from creditproof.analysis.lgd import apply_haircut
from creditproof.analysis.populations import is_default
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.numeric import clamp, finite_or_null, is_finite
from creditproof.operators.joins import lookup_join
from creditproof.operators.rows import latest_per_key


def expected_loss_backtest(portfolio: DataFrame) -> DataFrame:
    """Compare expected and realized loss per segment and year. Defaults with unknown loss are counted separately."""
    ead = _exposure_at_default(col("predicted_ccf"))
    loss = when(
        is_default(), finite_or_null("realized_lgd") * finite_or_null("ead_at_default")
    )
    yearly_totals = (
        _prepare_exposures(portfolio)
        .groupBy("segment", "obs_year")
        .agg(
            *_base_aggregates(),
            F.sum(ead).alias("total_ead"),
            coalesce(F.sum(loss), lit(0.0)).alias("realized_loss"),
            count_if(is_default() & loss.isNull()).alias("n_unresolved"),
        )
    )
    return yearly_totals.select(
        "segment",
        "obs_year",
        "n_obs",
        "total_ead",
        (_segment_lgd("segment") * col("defaulting_ead")).alias("expected_loss"),
        "realized_loss",
        "n_unresolved",
    ).withColumn("loss_ratio", try_divide("realized_loss", "expected_loss"))


def stressed_loss(
    portfolio: DataFrame, scenarios: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute expected loss per scenario, segment and year, before and after shocks to PD, recoveries and CCF.

    Missing shocks have no effect. Duplicate (scenario, segment) rows resolve to the highest ``scenario_row_id``.
    """
    shocks = latest_per_key(
        scenarios, ["scenario", "segment"], ["scenario_row_id"]
    ).select(
        "scenario_row_id",
        "scenario",
        "segment",
        coalesce(finite_or_null("pd_multiplier"), lit(1.0)).alias("multiplier"),
        coalesce(finite_or_null("recovery_haircut"), lit(0.0)).alias("haircut"),
        coalesce(finite_or_null("ccf_add_on"), lit(0.0)).alias("add_on"),
    )
    stressed_pd = least(col("predicted_pd") * col("multiplier"), lit(1.0))
    stressed_exposure = _exposure_at_default(
        clamp(col("predicted_ccf") + col("add_on"), *policy.ccf_bounds)
    )
    yearly_totals = (
        lookup_join(_prepare_exposures(portfolio), shocks, ["segment"])
        .groupBy("scenario_row_id", "obs_year")
        .agg(
            *_base_aggregates(),
            F.sum(stressed_pd * stressed_exposure).alias("stressed_ead"),
        )
        .join(shocks, "scenario_row_id")
    )
    lgd = _segment_lgd("scenario_row_id")
    return yearly_totals.select(
        "scenario",
        "segment",
        "obs_year",
        "n_obs",
        (lgd * col("defaulting_ead")).alias("base_loss"),
        (apply_haircut(lgd, col("haircut")) * col("stressed_ead")).alias(
            "stressed_loss"
        ),
    )


def _prepare_exposures(portfolio: DataFrame) -> DataFrame:
    has_exposure = (
        is_finite("credit_limit")
        & is_finite("current_drawn")
        & is_finite("predicted_ccf")
    )
    valid_snapshots = portfolio.filter(col("predicted_pd").between(0, 1) & has_exposure)
    return valid_snapshots.dropna(subset=["segment", "obs_date"]).withColumn(
        "obs_year", year("obs_date")
    )


def _exposure_at_default(ccf: Column) -> Column:
    return col("current_drawn") + greatest(undrawn_amount(), lit(0.0)) * ccf


def _base_aggregates() -> list[Column]:
    return [
        count("*").alias("n_obs"),
        F.sum(col("predicted_pd") * _exposure_at_default(col("predicted_ccf"))).alias(
            "defaulting_ead"
        ),
        F.sum(finite_or_null("predicted_lgd")).alias("lgd_sum"),
        count(finite_or_null("predicted_lgd")).alias("n_lgds"),
    ]


def _segment_lgd(partition_key: str) -> Column:
    segment_window = Window.partitionBy(partition_key)
    return try_divide(
        F.sum("lgd_sum").over(segment_window), F.sum("n_lgds").over(segment_window)
    )
