"""Streaming jobs that track the state of individual facilities and defaults.

Their tables are hash-partitioned by key into ``n_partitions``, which must not change once a table is created.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from creditproof.analysis.restatements import VERSION_ORDER, current_snapshots
from creditproof.analysis.workout import filter_valid_cashflows, valid_exposure
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.numeric import finite_or_null
from creditproof.streaming.upsert import BufferedTable, KeyedTable

# Maps each snapshot column to the column that stores its value from the facility's previous snapshot.
_PREVIOUS_COLUMNS = {
    "obs_date": "previous_date",
    "rating_grade": "previous_grade",
    "predicted_pd": "previous_pd",
    **{name: f"previous_{name}" for name in VERSION_ORDER},
}


def facility_ratings(
    n_partitions: int = 16, policy: Policy = DEFAULT_POLICY
) -> BufferedTable:
    """Return the current ratings table. It stores both snapshots' version columns to resolve late-arriving rows."""
    schema = """facility_id bigint, obs_date date, record_id bigint, rating_grade bigint, predicted_pd double,
        previous_date date, previous_grade bigint, downgraded boolean, previous_pd double,
        loaded_at timestamp_ntz, previous_loaded_at timestamp_ntz, previous_record_id bigint"""
    table = KeyedTable(
        "facility_ratings",
        schema,
        ["facility_id"],
        f"pmod(hash(facility_id), {n_partitions})",
    )
    return BufferedTable(table, partial(_latest_two_snapshots, policy=policy))


def track_ratings(
    stream: DataFrame,
    folder: str,
    interval: str | None = None,
    n_partitions: int = 16,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Stream updates to :func:`facility_ratings`. Duplicates have no effect, so the table is the job's only state."""
    rows = stream.select("facility_id", *_PREVIOUS_COLUMNS)
    return facility_ratings(n_partitions, policy).maintain(
        rows, folder, interval, lambda batch_df, _batch_id: batch_df
    )


def _latest_two_snapshots(rows: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per facility with the latest two of the current and previous snapshots in ``rows``."""
    snapshots = array(
        struct(*_PREVIOUS_COLUMNS),
        struct(
            *(col(previous).alias(name) for name, previous in _PREVIOUS_COLUMNS.items())
        ),
    )
    recency_window = Window.partitionBy("facility_id").orderBy(desc("obs_date"))
    grade = col("rating_grade")
    previous_grade = col("previous_grade")
    has_valid_grades = grade.between(*policy.grade_bounds) & previous_grade.between(
        *policy.grade_bounds
    )
    return (
        current_snapshots(rows.select("facility_id", inline(snapshots)))
        .withColumn("recency", row_number().over(recency_window))
        .filter("recency <= 2")
        .withColumns(
            {
                previous: lead(name).over(recency_window)
                for name, previous in _PREVIOUS_COLUMNS.items()
            }
        )
        .filter("recency = 1")
        .withColumn("predicted_pd", finite_or_null("predicted_pd"))
        .withColumn(
            "downgraded", (has_valid_grades & (grade > previous_grade)).eqNullSafe(True)
        )
        .drop("recency")
    )


def workout_cases(n_partitions: int = 16) -> BufferedTable:
    """Return the table of recoveries per default."""
    schema = "default_id bigint, n_flows bigint, recovered double, costs double, last_value_date date"
    table = KeyedTable(
        "workout_cases",
        schema,
        ["default_id"],
        f"pmod(hash(default_id), {n_partitions})",
    )
    return BufferedTable(table, _aggregate_cases)


def track_workouts(
    stream: DataFrame, folder: str, interval: str | None = None, n_partitions: int = 16
) -> StreamingQuery:
    """Update :func:`workout_cases` incrementally from a stream of cash flows."""
    cases = workout_cases(n_partitions)
    valid_cashflows = filter_valid_cashflows(
        stream, col("booked_at").cast("date").alias("booking_date")
    )
    dedup_store = cases.table.ledger(valid_cashflows, folder, "booking_date")

    def build_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        amount = col("amount")
        is_cost = col("is_cost")
        return dedup_store.admit(batch_df, batch_id, ["cashflow_id"]).select(
            "default_id",
            lit(1).alias("n_flows"),
            when(is_cost, 0.0).otherwise(amount).alias("recovered"),
            when(is_cost, amount).otherwise(0.0).alias("costs"),
            col("value_date").alias("last_value_date"),
        )

    return cases.maintain(valid_cashflows, folder, interval, build_updates)


def with_recovery_rates(cases: DataFrame, register: DataFrame) -> DataFrame:
    """Join :func:`workout_cases` rows to the register for recovery rates. Run on read, so batches skip the register."""
    exposures = register.select(
        "default_id", lit(True).alias("known"), valid_exposure().alias("exposure")
    )
    return cases.join(exposures.distinct(), "default_id", "left").select(
        "default_id",
        col("known").isNotNull().alias("registered"),
        *cases.drop("default_id").columns,
        ((col("recovered") - col("costs")) / col("exposure")).alias("recovery_rate"),
    )


def _aggregate_cases(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_flows", "recovered", "costs")]
    return rows.groupBy("default_id").agg(
        *sums, F.max("last_value_date").alias("last_value_date")
    )
