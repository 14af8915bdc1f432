"""Risk-weighted assets (RWA) under the Basel II IRB formula, and their sensitivity to model error."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    max_by,
    try_divide,
    when,
)

from creditproof.analysis.exposure import is_ccf_eligible, raw_ccf, undrawn_amount
from creditproof.analysis.populations import has_outcome, is_default
from creditproof.analysis.restatements import VERSION_ORDER, repartition_and_deduplicate
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.labels import quarter_label, quarter_number, normalize_label
from creditproof.functions.numeric import clamp, finite_or_null
from creditproof.operators.joins import as_of_join, lookup_join
from creditproof.operators.kernels import stressed_default_rate
from creditproof.sources.workspace import materialize

# Supervisory formula constants: RWA per unit of capital (including the scaling factor) and the confidence level.
_RWA_MULTIPLIER = 12.5 * 1.06
_CONFIDENCE_LEVEL = 0.999
_DEFAULT_MATURITY_YEARS = 2.5

_POSITION_ID_COLUMNS = (
    "facility_id",
    "obs_quarter",
    "record_id",
    "segment",
    "asset_class",
)


def facility_rwa(
    portfolio: DataFrame,
    terms: DataFrame,
    lgd_estimates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each facility's PD, LGD, EAD and RWA at its latest snapshot in each quarter.

    The LGD is the latest valid estimate as of that date. Rows with missing inputs are kept with a null ``rwa``.
    """
    return _build_risk_weighted_positions(
        portfolio, terms, lgd_estimates, policy
    ).select(*_POSITION_ID_COLUMNS, "pd", "lgd", "ead", "rwa")


def capital_impact(
    portfolio: DataFrame,
    terms: DataFrame,
    lgd_estimates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare modelled RWA with RWA adjusted to realized outcomes, per segment, asset class and quarter.

    Each segment's PDs are scaled to its default rate, and its LGDs and CCFs are shifted by their mean errors.
    Corrections are applied both individually and combined. A correction that cannot be estimated is skipped.
    """
    positions = materialize(
        _build_risk_weighted_positions(portfolio, terms, lgd_estimates, policy)
    ).dropna(subset="rwa")
    pd = col("pd")
    lgd = col("lgd")
    ccf = col("predicted_ccf")
    corrections = positions.groupBy("segment").agg(
        try_divide(count_if(is_default()), F.sum(when(has_outcome(), pd))).alias(
            "pd_factor"
        ),
        avg(when(is_default(), finite_or_null("realized_lgd") - lgd)).alias("lgd_gap"),
        avg(when(is_ccf_eligible(), clamp(raw_ccf(), *policy.ccf_bounds) - ccf)).alias(
            "ccf_gap"
        ),
    )
    corrected = lookup_join(
        positions, materialize(corrections), ["segment"]
    ).withColumns(
        {
            "true_pd": coalesce(clamp(pd * col("pd_factor"), *policy.pd_bounds), pd),
            "true_lgd": coalesce(clamp(lgd + col("lgd_gap"), 0.0, 1.0), lgd),
            "true_ead": coalesce(
                _exposure_at_default(clamp(ccf + col("ccf_gap"), *policy.ccf_bounds)),
                "ead",
            ),
        }
    )
    scenarios = {
        "rwa_pd": ("true_weight", "lgd", "ead"),
        "rwa_lgd": ("weight", "true_lgd", "ead"),
        "rwa_ccf": ("weight", "lgd", "true_ead"),
        "rwa_realized": ("true_weight", "true_lgd", "true_ead"),
    }
    return (
        corrected.withColumn("true_weight", _risk_weight(col("true_pd")))
        .groupBy("segment", "asset_class", "obs_quarter")
        .agg(
            count("*").alias("n_facilities"),
            F.sum("ead").alias("total_ead"),
            F.sum("rwa").alias("rwa_model"),
            *(
                F.sum(_risk_weighted_assets(*factors)).alias(name)
                for name, factors in scenarios.items()
            ),
        )
        .withColumn("rwa_ratio", try_divide("rwa_realized", "rwa_model"))
    )


def _build_risk_weighted_positions(
    portfolio: DataFrame, terms: DataFrame, lgd_estimates: DataFrame, policy: Policy
) -> DataFrame:
    """Build quarterly positions with RWA and outcomes. With one snapshot per quarter, no facility is a hot key."""
    dated = portfolio.dropna(subset="obs_date").withColumn(
        "quarter", quarter_number("obs_date")
    )
    snapshots = repartition_and_deduplicate(
        dated, ["facility_id"], ["facility_id", "quarter"], ["obs_date", *VERSION_ORDER]
    )
    estimates = (
        lgd_estimates.filter(
            col("predicted_lgd").between(0, 1) & col("estimate_date").isNotNull()
        )
        .groupBy("facility_id", "estimate_date")
        .agg(max_by("predicted_lgd", "estimate_id").alias("lgd"))
    )
    enriched = snapshots.join(
        terms.select("facility_id", "asset_class", "maturity_date"),
        "facility_id",
        "left",
    )
    pd_floor, pd_cap = policy.pd_bounds
    years_to_maturity = clamp(datediff("maturity_date", "obs_date") / 365, 1.0, 5.0)
    positions = as_of_join(
        enriched, estimates, "facility_id", "obs_date", "estimate_date", skewed=False
    ).withColumns(
        {
            "obs_quarter": quarter_label("obs_date"),
            "segment": normalize_label("segment"),
            "asset_class": normalize_label("asset_class"),
            "pd": when(
                finite_or_null("predicted_pd") <= pd_cap,
                greatest("predicted_pd", lit(pd_floor)),
            ),
            "ead": _exposure_at_default(finite_or_null("predicted_ccf")),
            "maturity": coalesce(years_to_maturity, lit(_DEFAULT_MATURITY_YEARS)),
        }
    )
    return positions.withColumn("weight", _risk_weight(col("pd"))).select(
        *_POSITION_ID_COLUMNS,
        *[
            "pd",
            "lgd",
            "ead",
            "maturity",
            "weight",
            _risk_weighted_assets("weight", "lgd", "ead").alias("rwa"),
        ],
        *[
            "default_12m",
            "realized_lgd",
            "credit_limit",
            "current_drawn",
            "predicted_ccf",
            "ead_at_default",
        ],
    )


def _exposure_at_default(ccf: Column) -> Column:
    def floor_at_zero(amount: Column) -> Column:
        return when(amount < 0, 0.0).otherwise(amount)

    return floor_at_zero(col("current_drawn") + floor_at_zero(undrawn_amount()) * ccf)


def _risk_weighted_assets(weight_col: str, lgd_col: str, ead_col: str) -> Column:
    return col(weight_col) * col(lgd_col) * col(ead_col)


def _risk_weight(pd: Column) -> Column:
    """Compute RWA per unit of EAD and LGD from the excess of the 99.9% stressed default rate over the PD."""

    # Spark has no normal distribution functions, and inlining them as column expressions exceeds JVM codegen limits.
    @arrow_udf("double")
    def stressed_pd_udf(pds: pa.Array, correlations: pa.Array) -> pa.Array:
        return stressed_default_rate(pds, correlations, _CONFIDENCE_LEVEL)

    asset_class = col("asset_class")
    correlation = (
        when(asset_class == "CORPORATE", 0.12 + 0.12 * exp(-50 * pd))
        .when(asset_class == "MORTGAGE", 0.15)
        .when(asset_class == "REVOLVING", 0.04)
        .when(asset_class == "OTHER_RETAIL", 0.03 + 0.13 * exp(-35 * pd))
    )
    slope = (0.11852 - 0.05478 * log(pd)) ** 2
    maturity_adjustment = (1 + (col("maturity") - _DEFAULT_MATURITY_YEARS) * slope) / (
        1 - 1.5 * slope
    )
    adjustment = when(asset_class == "CORPORATE", maturity_adjustment).otherwise(1.0)
    return _RWA_MULTIPLIER * adjustment * (stressed_pd_udf(pd, correlation) - pd)
