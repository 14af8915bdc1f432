"""Summary statistics for portfolio size and composition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from creditproof.functions.numeric import finite_or_null
from creditproof.session import task_count

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def observed_since(portfolio: DataFrame, start_date: date) -> DataFrame:
    """Return the validation base: all rows observed on or after ``start_date``, unchanged."""
    return portfolio.filter(col("obs_date") >= lit(start_date))


def summarize(portfolio: DataFrame) -> DataFrame:
    """Return one row with the record count, default count, default rate, mean PD and date range."""
    return portfolio.agg(
        count("*").alias("n_records"),
        F.sum("default_12m").alias("n_defaults"),
        (100 * avg("default_12m")).alias("default_rate_pct"),
        (100 * avg(finite_or_null("predicted_pd"))).alias("avg_pd_pct"),
        F.min("obs_date").alias("min_date"),
        F.max("obs_date").alias("max_date"),
    )


def summarize_cohorts(portfolio: DataFrame) -> DataFrame:
    """Compute the observation count, mean PD and default rate per segment and cohort quarter. Rates are fractions."""
    return portfolio.groupBy("segment", "cohort_quarter").agg(
        count("*").alias("n_obs"),
        avg(finite_or_null("predicted_pd")).alias("avg_pd"),
        avg("default_12m").alias("observed_dr"),
    )


def estimate_distinct_counts(portfolio: DataFrame) -> DataFrame:
    """Estimate distinct customer and facility counts to within 5%: overall, by segment, by cohort and by both.

    Each row is added to one HyperLogLog sketch per measure; higher rollup levels merge those sketches.
    """
    id_columns = {"n_customers": "customer_id", "n_facilities": "facility_id"}
    sketches = (
        portfolio.coalesce(task_count(portfolio.sparkSession))
        .groupBy("segment", "cohort_quarter")
        .agg(
            count("*").alias("n"),
            *(
                hll_sketch_agg(c, _HLL_LG_CONFIG_K).alias(c)
                for c in id_columns.values()
            ),
        )
    )
    level_names = lit(["SEGMENT_COHORT", "SEGMENT", "COHORT", "TOTAL"])
    return (
        sketches.cube("segment", "cohort_quarter")
        .agg(
            level_names[grouping_id().cast("int")].alias("rollup_level"),
            F.sum("n").alias("n_records"),
            *(
                hll_sketch_estimate(hll_union_agg(c)).alias(name)
                for name, c in id_columns.items()
            ),
        )
        .select("rollup_level", "segment", "cohort_quarter", "n_records", *id_columns)
    )
