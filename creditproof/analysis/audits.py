"""Record-level audits: gaps in facility history and reconciliation against the bank's other source tables.

Each record is counted once. Deduplication runs last, so it shuffles only the few records left after filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, when

from creditproof.analysis.outcomes import with_next_default
from creditproof.analysis.overrides import with_approval
from creditproof.analysis.populations import is_default
from creditproof.analysis.workout import case_recoveries
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.labels import quarter_number
from creditproof.functions.numeric import finite_or_null

_RECORD_COLUMNS = ("record_id", "facility_id", "obs_date")
_PD_MATCH_TOLERANCE = 0.000001


def snapshot_gaps(portfolio: DataFrame) -> DataFrame:
    """Find consecutive snapshot dates of a facility that are separated by at least one full calendar quarter."""
    # After deduplication, each facility has at most one row per date, which bounds the window partition size.
    snapshot_dates = (
        portfolio.select("facility_id", col("obs_date").alias("last_seen"))
        .dropna()
        .distinct()
    )
    facility_window = Window.partitionBy("facility_id").orderBy("last_seen")
    return (
        snapshot_dates.withColumn("next_seen", lead("last_seen").over(facility_window))
        .withColumn(
            "n_missing_quarters",
            quarter_number("next_seen") - quarter_number("last_seen") - 1,
        )
        .filter("n_missing_quarters > 0")
    )


def reconcile_default_flags(
    portfolio: DataFrame, register: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return records whose default flag disagrees with the default register.

    Each record is matched to its facility's first default after the observation date, if it falls within the
    horizon. A match without a flag is an UNFLAGGED_DEFAULT; a flag without a match is an UNSUPPORTED_FLAG.
    """
    records = portfolio.select(*_RECORD_COLUMNS, "default_12m")
    is_matched = col("in_horizon")
    return (
        with_next_default(
            records,
            register.select("facility_id", "default_date", "default_id"),
            policy,
        )
        .filter(is_matched != is_default().eqNullSafe(True))
        .select(
            *records.columns,
            when(is_matched, "UNFLAGGED_DEFAULT")
            .otherwise("UNSUPPORTED_FLAG")
            .alias("issue"),
            *(
                when(is_matched, col(name)).alias(name)
                for name in ("default_id", "days_to_default")
            ),
        )
        .distinct()
    )


def reconcile_realized_lgd(
    portfolio: DataFrame,
    register: DataFrame,
    cashflows: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return defaulted records whose realized LGD does not reconcile with the registered case and its cash flows.

    The issue is CASE_STILL_OPEN if an open workout has a reported LGD, LGD_MISSING if a closed workout has none,
    and LGD_DIFFERS if the reported LGD differs from the undiscounted cash flow LGD by more than the tolerance.
    """
    reported_lgd = col("realized_lgd")
    cashflow_lgd = col("cashflow_lgd")
    is_closed = col("is_closed")
    records = portfolio.filter(is_default()).select(
        *_RECORD_COLUMNS, finite_or_null("realized_lgd").alias("realized_lgd")
    )
    cases = case_recoveries(register, cashflows, policy).select(
        *["facility_id", "default_date", "default_id", "is_closed"],
        (1 - col("net_recovery") / col("exposure")).alias("cashflow_lgd"),
    )
    issue = (
        when(~is_closed & reported_lgd.isNotNull(), "CASE_STILL_OPEN")
        .when(is_closed & reported_lgd.isNull(), "LGD_MISSING")
        .when(
            F.abs(reported_lgd - cashflow_lgd) > policy.lgd_reconciliation_tolerance,
            "LGD_DIFFERS",
        )
    )
    return (
        with_next_default(records, cases, policy)
        .filter(col("in_horizon") & issue.isNotNull())
        .select(
            *_RECORD_COLUMNS,
            "default_id",
            reported_lgd,
            cashflow_lgd,
            issue.alias("issue"),
        )
        .distinct()
    )


def audit_override_approvals(portfolio: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the audit status of each record that is overridden or has an approved override in force."""
    is_overridden = col("override_flag").eqNullSafe(1)
    is_in_force = col("in_force")
    status = (
        when(~is_overridden, "NOT_APPLIED")
        .when(col("override_id").isNull(), "NO_APPROVAL")
        .when(~is_in_force, "EXPIRED")
        .when(
            F.abs(finite_or_null("pd_post_override") - col("approved_pd"))
            <= _PD_MATCH_TOLERANCE,
            "MATCHED",
        )
        .otherwise("PD_DIFFERS")
    )
    return (
        with_approval(
            portfolio, requests, finite_or_null("pd_post_override").alias("approved_pd")
        )
        .filter(is_overridden | is_in_force)
        .select(*_RECORD_COLUMNS, "override_id", status.alias("audit_status"))
        .distinct()
    )
