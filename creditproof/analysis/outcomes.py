"""Snapshot outcomes derived from the default register and workout cash flows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    first,
    greatest,
    lit,
    product,
    struct,
    transform,
    unix_date,
    when,
)

from creditproof.analysis.restatements import VERSION_ORDER, repartition_and_deduplicate
from creditproof.analysis.workout import economic_lgd
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.labels import month_number
from creditproof.functions.numeric import finite_or_null
from creditproof.operators.joins import as_of_join, lookup_join

_DAYS_PER_YEAR = 365


def with_next_default(
    records: DataFrame, defaults: DataFrame, policy: Policy, skewed: bool = True
) -> DataFrame:
    """Join each dated record to its facility's next default, adding ``days_to_default`` and ``in_horizon``.

    Ties on default date are broken by the lowest ``default_id``. ``skewed`` is passed to the as-of join.
    """
    keys = ["facility_id", "default_date"]
    details = struct("default_id", *defaults.drop(*keys, "default_id").columns)
    unique_defaults = (
        defaults.dropna(subset="default_date")
        .groupBy(*keys)
        .agg(F.min(details).alias("case"))
        .select(*keys, "case.*")
    )
    dated_records = records.filter(col("obs_date").isNotNull())
    joined = as_of_join(
        dated_records,
        unique_defaults,
        "facility_id",
        "obs_date",
        "default_date",
        forward=True,
        skewed=skewed,
    )
    days = datediff("default_date", "obs_date")
    return joined.withColumns(
        {
            "days_to_default": days,
            "in_horizon": (days <= policy.horizon_days).eqNullSafe(True),
        }
    )


def validation_sample(
    portfolio: DataFrame,
    register: DataFrame,
    cashflows: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the latest version of each snapshot with its ``default_id`` and outcomes from the systems of record.

    If there is no default within the horizon, the default flag is 0, or null if the horizon has not yet elapsed.
    Realized (discounted) LGD and workout duration are populated only for closed cases.
    """
    outcome_columns = [
        "default_id",
        "ead_at_default",
        "realized_lgd",
        "recovery_months",
    ]
    recovery_months = greatest(
        month_number("closed_date") - month_number("default_date"), lit(0)
    )
    losses = economic_lgd(register, cashflows, policy).select(
        "default_id", "is_closed", "economic_lgd"
    )
    registered_defaults = register.select(
        "facility_id", "default_date", "default_id", "ead_at_default", "closed_date"
    )
    default_outcomes = (
        registered_defaults.distinct()
        .join(losses, "default_id")
        .select(
            "facility_id",
            "default_date",
            "default_id",
            finite_or_null("ead_at_default").alias("ead_at_default"),
            when(col("is_closed"), finite_or_null("economic_lgd")).alias(
                "realized_lgd"
            ),
            when(col("is_closed"), recovery_months).alias("recovery_months"),
        )
    )
    snapshots = repartition_and_deduplicate(
        portfolio.dropna(subset="obs_date").drop(*outcome_columns), ["facility_id"]
    )
    has_defaulted = col("in_horizon")
    default_flag = when(has_defaulted, 1).when(
        datediff(lit(as_of), "obs_date") >= policy.horizon_days, 0
    )
    return (
        with_next_default(snapshots, default_outcomes, policy, skewed=False)
        .withColumns({name: when(has_defaulted, col(name)) for name in outcome_columns})
        .withColumns(
            {
                "default_12m": default_flag,
                "predicted_pd": finite_or_null("predicted_pd"),
            }
        )
        .select(*portfolio.columns, "default_id")
    )


def default_term_structure(
    portfolio: DataFrame, register: DataFrame, master_scale: DataFrame
) -> DataFrame:
    """Compare Kaplan-Meier and PD-implied cumulative default rates by initial grade and year since rating.

    A facility is observed from its first rated snapshot until default, or is censored a year after its last snapshot.
    """
    exit_counts = (
        _build_observation_periods(portfolio, register, master_scale)
        .groupBy("rating_grade", "grade_pd", "duration")
        .agg(count("*").alias("n_exits"), count("default_day").alias("n_defaults"))
    )
    grade_window = Window.partitionBy("rating_grade")
    at_risk = exit_counts.withColumn(
        "n_at_risk", F.sum("n_exits").over(grade_window.orderBy(desc("duration")))
    )
    survival = product(1 - col("n_defaults") / col("n_at_risk")).over(
        grade_window.orderBy("duration")
    )
    horizon_year = ceil(col("duration") / _DAYS_PER_YEAR).cast("int")
    return (
        at_risk.withColumns({"survival": survival, "horizon_year": horizon_year})
        .groupBy("rating_grade", "horizon_year")
        .agg(
            F.max("n_at_risk").alias("n_at_risk"),
            F.sum("n_defaults").alias("n_defaults"),
            (1 - F.min("survival")).alias("cumulative_dr"),
            (1 - F.pow(1 - first("grade_pd"), "horizon_year")).alias("implied_dr"),
        )
    )


def _build_observation_periods(
    portfolio: DataFrame, register: DataFrame, master_scale: DataFrame
) -> DataFrame:
    """Return each rated facility's initial grade, observation duration in days and ``default_day``, if any."""
    grades = master_scale.select("rating_grade", "grade_pd")
    snapshots = lookup_join(
        portfolio.dropna(subset="obs_date"), grades, ["rating_grade"], "left"
    )
    entry_struct = struct(
        -unix_date("obs_date"), *VERSION_ORDER, "obs_date", "rating_grade", "grade_pd"
    )
    facilities = snapshots.groupBy("facility_id").agg(
        F.max(when(col("grade_pd").isNotNull(), entry_struct)).alias("entry"),
        F.max("obs_date").alias("last_seen"),
    )
    default_dates = register.groupBy("facility_id").agg(
        collect_set("default_date").alias("dates")
    )
    censoring_day = datediff("last_seen", "entry.obs_date") + _DAYS_PER_YEAR
    days_to_default = transform(
        "dates", lambda default_date: datediff(default_date, "entry.obs_date")
    )
    default_day = array_min(
        F.filter(days_to_default, lambda day: day.between(1, censoring_day))
    )
    return (
        facilities.dropna(subset="entry")
        .join(default_dates, "facility_id", "left")
        .withColumn("default_day", default_day)
        .withColumn("duration", coalesce("default_day", censoring_day))
        .select("entry.rating_grade", "entry.grade_pd", "default_day", "duration")
    )
