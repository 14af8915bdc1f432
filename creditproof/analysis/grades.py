"""Rating scale validation: PD calibration by grade, rating concentration and rating migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    year,
)

from creditproof.analysis.populations import has_outcome, is_default
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.distributions import binomial_tail
from creditproof.functions.numeric import finite_or_null
from creditproof.operators.joins import lookup_join
from creditproof.operators.rows import latest_per_key


def grade_backtest(
    portfolio: DataFrame, master_scale: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run a one-sided binomial test of each grade's PD per year and flag default rate inversions."""
    better_grade_rate = lag("observed_dr").over(
        Window.partitionBy("obs_year").orderBy("rating_grade")
    )
    # Round so that floating-point error cannot push a p-value exactly at the threshold below it.
    is_significant = F.round("p_value", 12) < policy.significance
    return (
        _compute_yearly_default_rates(portfolio, master_scale)
        .withColumn(
            "p_value", binomial_tail(col("n_defaults"), col("n_obs"), col("grade_pd"))
        )
        .withColumn("underestimated", is_significant)
        .withColumn(
            "rank_inversion", (col("observed_dr") < better_grade_rate).eqNullSafe(True)
        )
    )


def long_run_calibration(portfolio: DataFrame, master_scale: DataFrame) -> DataFrame:
    """Compare each grade's PD with the mean and range of its yearly default rates.

    A through-the-cycle PD may be exceeded in a bad year, but should cover the long-run mean. Years are
    weighted equally so that portfolio growth does not bias the mean towards recent years.
    """
    default_rate = col("observed_dr")
    return (
        _compute_yearly_default_rates(portfolio, master_scale)
        .groupBy("rating_grade", "grade_pd")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            count("*").alias("n_years"),
            count_if(default_rate > col("grade_pd")).alias("n_years_above"),
            F.min(default_rate).alias("lowest_dr"),
            avg(default_rate).alias("long_run_dr"),
            F.max(default_rate).alias("highest_dr"),
        )
        .withColumn("covered", col("grade_pd") >= col("long_run_dr"))
    )


def _compute_yearly_default_rates(
    portfolio: DataFrame, master_scale: DataFrame
) -> DataFrame:
    snapshots = portfolio.filter(has_outcome() & col("obs_date").isNotNull()).select(
        year("obs_date").alias("obs_year"),
        "rating_grade",
        "predicted_pd",
        "default_12m",
    )
    is_outside_band = ~finite_or_null("predicted_pd").between(
        col("pd_lower"), col("pd_upper")
    )
    return (
        lookup_join(snapshots, master_scale, ["rating_grade"])
        .groupBy("obs_year", "rating_grade")
        .agg(
            count("*").alias("n_obs"),
            F.sum("default_12m").alias("n_defaults"),
            avg("default_12m").alias("observed_dr"),
            first("grade_pd").alias("grade_pd"),
            count_if(is_outside_band).alias("n_outside_band"),
        )
    )


def rating_concentration(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure concentration across rating grades per year. High concentration weakens risk differentiation.

    The Herfindahl index is the sum of squared grade shares, computed by snapshot count and by drawn balance.
    It ranges from ``1 / n_grades``, for a uniform distribution, to 1.
    """

    def herfindahl_index(size: Column) -> Column:
        return try_divide(F.sum(F.pow(size, 2)), F.pow(F.sum(size), 2))

    return (
        _filter_rated_snapshots(portfolio, policy)
        .groupBy(year("obs_date").alias("obs_year"), "rating_grade")
        .agg(
            count("*").alias("n"),
            F.sum(greatest(finite_or_null("current_drawn"), lit(0.0))).alias("drawn"),
        )
        .groupBy("obs_year")
        .agg(
            F.sum("n").alias("n_obs"),
            count("*").alias("n_grades"),
            herfindahl_index(col("n")).alias("herfindahl"),
            herfindahl_index(col("drawn")).alias("exposure_herfindahl"),
            max_by("rating_grade", struct("n", "rating_grade")).alias("largest_grade"),
            (F.max("n") / F.sum("n")).alias("largest_share"),
        )
    )


def rating_migration(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the migration matrix from each facility's last grade of a year to next year's grade, DEFAULT or EXIT."""
    snapshots = _filter_rated_snapshots(portfolio, policy).withColumns(
        {"from_year": year("obs_date"), "from_grade": col("rating_grade")}
    )
    facility_window = Window.partitionBy("facility_id").orderBy("from_year")
    is_rated_next_year = lead("from_year").over(facility_window) == col("from_year") + 1
    next_grade = lead("from_grade").over(facility_window).cast("string")
    matrix = (
        latest_per_key(
            snapshots,
            ["facility_id", "from_year"],
            ["obs_date", "loaded_at", "record_id"],
        )
        .withColumn(
            "to_state",
            when(is_default(), "DEFAULT")
            .when(is_rated_next_year, next_grade)
            .otherwise("EXIT"),
        )
        .groupBy("from_year", "from_grade", "to_state")
        .agg(count("*").alias("n_facilities"))
    )
    # These windows run on the aggregated matrix, which has only on the order of a hundred rows per year.
    last_year = F.max("from_year").over(Window.partitionBy())
    from_grade_total = F.sum("n_facilities").over(
        Window.partitionBy("from_year", "from_grade")
    )
    return (
        matrix.withColumn("last_year", last_year)
        .withColumn("share", col("n_facilities") / from_grade_total)
        .filter("from_year < last_year")
        .drop("last_year")
    )


def _filter_rated_snapshots(portfolio: DataFrame, policy: Policy) -> DataFrame:
    return portfolio.filter(
        col("obs_date").isNotNull() & col("rating_grade").between(*policy.grade_bounds)
    )
