"""Streaming jobs that process all available data and then stop.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.sources.tables import read_portfolio, read_table, stream_table
from creditproof.sources.workspace import resolve_output_dir
from creditproof.streaming import matching, monitors, trackers


def stream_calibration_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update monthly calibration by segment from the snapshot stream."""
    out_path = resolve_output_dir(spark, out_dir)
    monitors.monitor_calibration(
        _stream_snapshots(spark, data_dir), out_path, policy=policy
    ).awaitTermination()
    return monitors.MONTHLY_CALIBRATION.read(spark, out_path).drop(
        "n_flags", "n_pds", "pd_sum"
    )


def stream_dq_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Grade each feed's daily loads on duplicates and missing or invalid PDs."""
    out_path = resolve_output_dir(spark, out_dir)
    monitors.monitor_quality(
        _stream_snapshots(spark, data_dir), out_path, policy=policy
    ).awaitTermination()
    return monitors.DAILY_QUALITY.read(spark, out_path)


def stream_psi_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Monitor the monthly score PSI against the fixed base-year distribution."""
    out_path = resolve_output_dir(spark, out_dir)
    history = read_portfolio(spark, data_dir)
    monitors.monitor_stability(
        _stream_snapshots(spark, data_dir), history, out_path, policy=policy
    ).awaitTermination()
    return monitors.MONTHLY_STABILITY.read(spark, out_path).drop("bin_counts")


def stream_facility_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Track each facility's current rating and its change since the previous snapshot."""
    out_path = resolve_output_dir(spark, out_dir)
    trackers.track_ratings(
        _stream_snapshots(spark, data_dir), out_path, policy=policy
    ).awaitTermination()
    ratings = trackers.facility_ratings(policy=policy).read(spark, out_path)
    return ratings.drop(
        "previous_pd", "loaded_at", "previous_loaded_at", "previous_record_id"
    )


def stream_default_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join each reported default to its facility's estimates from the year before the default."""
    out_path = resolve_output_dir(spark, out_dir)
    defaults = stream_table(spark, data_dir, "default_register")
    matching.match_defaults(
        _stream_snapshots(spark, data_dir), defaults, out_path, policy=policy
    ).awaitTermination()
    return matching.read_matches(spark, out_path)


def stream_workout_tracker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each default's recoveries, costs and recovery rate from the cash flow stream."""
    out_path = resolve_output_dir(spark, out_dir)
    cashflows = stream_table(spark, data_dir, "workout_cashflows")
    trackers.track_workouts(cashflows, out_path).awaitTermination()
    cases = trackers.workout_cases().read(spark, out_path)
    return trackers.with_recovery_rates(
        cases, read_table(spark, data_dir, "default_register")
    )


def _stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_portfolio")
