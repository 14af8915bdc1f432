"""Impact analysis of analyst overrides of the model PD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from creditproof.analysis.populations import filter_rankable, filter_valid_pd
from creditproof.analysis.totals import outcome_totals, pooled_percent, pooled_row_count
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.labels import normalize_label
from creditproof.functions.numeric import finite_or_null
from creditproof.operators.delong import compare_aucs
from creditproof.operators.joins import as_of_join
from creditproof.operators.rows import latest_per_key
from creditproof.operators.scopes import ensure_overall_row


def is_overridden() -> Column:
    """Return whether an analyst overrode the snapshot's PD."""
    return col("override_flag") == 1


def final_pd() -> Column:
    """Return the post-override PD if the snapshot is overridden and has one, otherwise the model PD."""
    return coalesce(
        when(is_overridden(), finite_or_null("pd_post_override")),
        finite_or_null("predicted_pd"),
    )


def override_summary(portfolio: DataFrame) -> DataFrame:
    """Compute the default rate and mean pre- and post-override PD, in percent, by override status."""
    return pooled_summary(
        outcome_totals(portfolio, [_override_status()], final_pd=final_pd())
    )


def override_direction(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize overrides and their default rates by direction: PD lowered, raised or not materially changed."""
    return pooled_directions(override_totals(portfolio, policy))


def override_totals(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate outcomes and ``final_pd`` by group, ``override_status`` and, for overrides, ``direction``."""
    model_pd = finite_or_null("predicted_pd")
    direction = (
        when(
            final_pd() < model_pd * policy.immaterial_override.lower, "Risk Downgraded"
        )
        .when(final_pd() > model_pd * policy.immaterial_override.upper, "Risk Upgraded")
        .otherwise("No Material Change")
    )
    group_columns = [
        *by,
        _override_status(),
        when(is_overridden(), direction).alias("direction"),
    ]
    return outcome_totals(portfolio, group_columns, final_pd=final_pd())


def _override_status() -> Column:
    return (
        when(is_overridden(), "Overridden")
        .otherwise("Not Overridden")
        .alias("override_status")
    )


def pooled_summary(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`override_summary` per group from the output of :func:`override_totals`."""
    return totals.groupBy(*by, "override_status").agg(
        pooled_row_count().alias("n_accounts"),
        F.sum("flag_sum").alias("n_defaults"),
        pooled_percent("flag").alias("default_rate_pct"),
        pooled_percent("pd").alias("avg_pd_pct"),
        pooled_percent("final_pd").alias("avg_post_pd_pct"),
    )


def pooled_directions(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`override_direction` per group from the output of :func:`override_totals`."""
    overridden = totals.dropna(subset="direction")
    return overridden.groupBy(*by, "direction").agg(
        pooled_row_count().alias("n_overrides"),
        pooled_percent("flag").alias("default_rate_pct"),
        pooled_percent("pd").alias("avg_original_pd"),
        pooled_percent("final_pd").alias("avg_final_pd"),
    )


def override_auc_test(portfolio: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Run DeLong's paired test of whether overrides changed the AUC, overall and by segment."""
    auc_comparison = compare_aucs(
        filter_rankable(portfolio), col("predicted_pd"), final_pd(), col("default_12m")
    )
    z_score = try_divide(col("auc_after") - col("auc_before"), col("std_error"))
    return ensure_overall_row(auc_comparison).select(
        "segment",
        col("auc_before").alias("auc_model"),
        col("auc_after").alias("auc_final"),
        "std_error",
        z_score.alias("z_score"),
        (F.abs(z_score) > critical_z).alias("significant"),
    )


def with_approval(
    portfolio: DataFrame, requests: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Join each dated snapshot to its approval, adding ``override_id``, ``extra_columns`` and an ``in_force`` flag.

    Only the facility's latest approval by ``valid_from`` applies. If it has expired, older ones are not reinstated.
    """
    approved = requests.filter(
        (normalize_label("decision") == "APPROVED") & col("valid_from").isNotNull()
    )
    approved = approved.select(
        "facility_id", "valid_from", "valid_until", "override_id", *extra_columns
    )
    approvals = latest_per_key(approved, ["facility_id", "valid_from"], ["override_id"])
    dated_snapshots = portfolio.filter(col("obs_date").isNotNull())
    joined = as_of_join(
        dated_snapshots, approvals, "facility_id", "obs_date", "valid_from"
    )
    has_expired = (col("valid_until") < col("obs_date")).eqNullSafe(True)
    return joined.withColumn("in_force", col("override_id").isNotNull() & ~has_expired)


def outcomes_by_reason(portfolio: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the Brier scores of the model PD and the final PD by override reason.

    Each overridden record is counted once, under its active approval's reason, or as UNAPPROVED if none is active.
    """
    reason = when(col("in_force"), coalesce("reason", lit("NOT_GIVEN"))).otherwise(
        "UNAPPROVED"
    )
    overridden = filter_valid_pd(portfolio).filter(
        is_overridden() & final_pd().between(0, 1)
    )
    records = with_approval(
        overridden, requests, normalize_label("reason_code").alias("reason")
    ).select(
        "record_id",
        reason.alias("reason"),
        "default_12m",
        "predicted_pd",
        final_pd().alias("final_pd"),
    )
    default_flag = col("default_12m")
    return (
        records.distinct()
        .groupBy("reason")
        .agg(
            count("*").alias("n_overrides"),
            (100 * avg(default_flag)).alias("default_rate_pct"),
            (100 * avg("predicted_pd")).alias("avg_original_pd"),
            (100 * avg("final_pd")).alias("avg_final_pd"),
            avg((default_flag - col("predicted_pd")) ** 2).alias("brier_model"),
            avg((default_flag - col("final_pd")) ** 2).alias("brier_final"),
        )
        .withColumn("improved", col("brier_final") < col("brier_model"))
    )
