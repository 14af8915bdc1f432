"""Realized losses and recoveries from post-default cash flows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
    year,
    zeroifnull,
)

from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.labels import month_number, normalize_label
from creditproof.functions.numeric import finite_or_null, is_finite

RECOVERY_TYPES = ("PAYMENT", "COLLATERAL")
COST_TYPE = "COST"
OUTCOMES = ("CURED", "SETTLED", "WRITTEN_OFF")

_DAYS_PER_YEAR = 365


def filter_valid_cashflows(cashflows: DataFrame, *extra: Column) -> DataFrame:
    """Return recoveries and costs with a finite amount and a non-null ``default_id``, plus any ``extra`` columns.

    Write-offs are excluded because they are non-cash entries.
    """
    is_cash_movement = col("flow_type").isin(*RECOVERY_TYPES, COST_TYPE) & is_finite(
        "amount"
    )
    return cashflows.filter(is_cash_movement & col("default_id").isNotNull()).select(
        "cashflow_id",
        "default_id",
        "value_date",
        (col("flow_type") == COST_TYPE).alias("is_cost"),
        "amount",
        *extra,
    )


def valid_exposure() -> Column:
    """Return the exposure at default if it is finite and positive, otherwise null."""
    return when(finite_or_null("ead_at_default") > 0, col("ead_at_default"))


def economic_lgd(
    register: DataFrame, cashflows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each case's net recovery, its present value at the default date and the resulting uncapped LGD."""
    lgd = 1 - col("discounted_recovery") / col("exposure")
    return (
        case_recoveries(register, cashflows, policy)
        .withColumn("economic_lgd", lgd)
        .drop("default_date", "exposure")
    )


def case_recoveries(
    register: DataFrame, cashflows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each default case with its valid ``exposure``, ``net_recovery`` and ``discounted_recovery``."""
    cases = register.select(
        "default_id",
        "facility_id",
        col("closed_date").isNotNull().alias("is_closed"),
        "default_date",
        valid_exposure().alias("exposure"),
    )
    elapsed_years = (
        greatest(datediff("value_date", "default_date"), lit(0)) / _DAYS_PER_YEAR
    )
    present_value = coalesce(
        F.sum(col("net") / F.pow(lit(1 + policy.discount_rate), elapsed_years)),
        lit(0.0),
    )
    return (
        cases.distinct()
        .join(
            _aggregate_net_cashflows(cashflows, col("value_date")), "default_id", "left"
        )
        .groupBy(*cases.columns)
        .agg(
            zeroifnull(F.sum("n_flows")).alias("n_flows"),
            coalesce(F.sum("net"), lit(0.0)).alias("net_recovery"),
            when(col("default_date").isNotNull(), present_value).alias(
                "discounted_recovery"
            ),
        )
    )


def recovery_curves(register: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Compute the net recovery and cumulative recovery rate by vintage (default year) and months since default."""
    cases = (
        register.select(
            "default_id", "default_date", valid_exposure().alias("exposure")
        )
        .dropna()
        .distinct()
        .withColumn("vintage", year("default_date"))
    )
    age_months = greatest(col("month") - month_number("default_date"), lit(0))
    flows = cases.join(
        _aggregate_net_cashflows(cashflows, month_number("value_date").alias("month")),
        "default_id",
    )
    # Add a month-0 row for every case so that it counts toward its vintage even without cash flows.
    exposures_and_flows = cases.select(
        "vintage", lit(0).alias("age"), "exposure"
    ).unionByName(
        flows.select("vintage", age_months.alias("age"), "net"),
        allowMissingColumns=True,
    )
    monthly_totals = exposures_and_flows.groupBy("vintage", "age").agg(
        count("exposure").alias("opened"),
        F.sum("exposure").alias("exposure"),
        coalesce(F.sum("net"), lit(0.0)).alias("net"),
    )
    vintage_window = Window.partitionBy("vintage")
    age_window = vintage_window.orderBy("age")
    return (
        monthly_totals.withColumns(
            {
                "n_cases": F.sum("opened").over(vintage_window),
                "total_ead": F.sum("exposure").over(vintage_window),
                "recovered": F.sum("net").over(age_window),
                "quiet_until": coalesce(lead("age").over(age_window) - 1, col("age")),
            }
        )
        .withColumn("months_since_default", explode(sequence("age", "quiet_until")))
        .select(
            "vintage",
            "months_since_default",
            "n_cases",
            "total_ead",
            when(col("months_since_default") == col("age"), col("net"))
            .otherwise(0.0)
            .alias("net_recovery"),
            (col("recovered") / col("total_ead")).alias("cumulative_recovery_rate"),
        )
    )


def resolution_curve(register: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of defaults still open and each outcome's cumulative incidence, by months since default.

    Using only closed cases would bias the result toward quick, cheap workouts, so open cases are right-censored
    at ``as_of`` (the Aalen-Johansen estimator). Only months in which a case closes or is censored are returned.
    """
    cases = register.select(
        "default_id",
        "default_date",
        "closed_date",
        normalize_label("outcome").alias("outcome"),
    )
    is_closed = col("closed_date") <= as_of
    observation_end = least("closed_date", lit(as_of))
    age_months = greatest(
        month_number(observation_end) - month_number("default_date"), lit(0)
    )
    monthly_counts = (
        cases.filter(col("default_date") <= as_of)
        .distinct()
        .groupBy(age_months.alias("months_since_default"))
        .agg(
            count("*").alias("n_leaving"),
            count_if(is_closed).alias("n_closed"),
            *(
                count_if(is_closed & (col("outcome") == outcome)).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per month.
    age_window = Window.orderBy("months_since_default")
    n_at_risk = col("n_at_risk")
    prev_share_open = lag("share_open", default=1.0).over(age_window)
    outcome_shares = [
        F.sum(col("weight") * col(name)).over(age_window).alias(f"share_{name.lower()}")
        for name in OUTCOMES
    ]
    return (
        monthly_counts.withColumn(
            "n_at_risk",
            F.sum("n_leaving").over(Window.orderBy(desc("months_since_default"))),
        )
        .withColumn(
            "share_open", product(1 - col("n_closed") / n_at_risk).over(age_window)
        )
        .withColumn("weight", prev_share_open / n_at_risk)
        .select(
            "months_since_default",
            "n_at_risk",
            "n_closed",
            "share_open",
            *outcome_shares,
        )
    )


def _aggregate_net_cashflows(cashflows: DataFrame, period: Column) -> DataFrame:
    """Deduplicate dated cash flows and net them per case and period.

    The number of output rows per case is bounded by the number of calendar periods.
    """
    signed_amount = when(col("is_cost"), -col("amount")).otherwise(col("amount"))
    flows = (
        filter_valid_cashflows(cashflows)
        .filter(col("value_date").isNotNull())
        .distinct()
    )
    return flows.groupBy("default_id", period).agg(
        count("*").alias("n_flows"), F.sum(signed_amount).alias("net")
    )
