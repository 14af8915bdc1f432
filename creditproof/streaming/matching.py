"""Stream-stream join of defaults to the estimates that preceded them, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, explode, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.numeric import finite_or_null
from creditproof.operators.joins import lookup_join
from creditproof.operators.rows import union_all
from creditproof.session import run_in_parallel
from creditproof.sources.tables import table_path
from creditproof.sources.workspace import make_dirs
from creditproof.streaming.ledger import BatchStore
from creditproof.streaming.runtime import checkpoint_path, follow

_MATCHES_TABLE = "default_matches"
_MATCHES_SCHEMA = """default_id bigint, record_id bigint, facility_id bigint, obs_date date, default_date date,
    days_to_default int, rating_grade bigint, predicted_pd double"""

_ESTIMATE_COLUMNS = (
    "record_id",
    "facility_id",
    "obs_date",
    "rating_grade",
    "predicted_pd",
)
_CASE_COLUMNS = ("default_id", "facility_id", "default_date")


def match_defaults(
    snapshots: DataFrame,
    defaults: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Join each default to its facility's estimates within the preceding horizon, writing each match exactly once.

    Each micro-batch reads only the state partitions that could contain matches for its rows.
    """
    estimates = snapshots.dropna(subset="obs_date").withColumn(
        "predicted_pd", finite_or_null("predicted_pd")
    )
    default_events = defaults.dropna(subset="default_date")
    estimates = estimates.select(*_ESTIMATE_COLUMNS)
    default_events = default_events.select(*_CASE_COLUMNS)
    checkpoint_dir = checkpoint_path(folder, _MATCHES_TABLE)
    output_path = table_path(folder, _MATCHES_TABLE)
    horizon_days = policy.horizon_days
    estimate_store = BatchStore(
        f"{checkpoint_dir}/estimates", estimates.schema.toDDL(), "obs_date"
    )
    default_store = BatchStore(
        f"{checkpoint_dir}/cases", default_events.schema.toDDL(), "default_date"
    )
    match_store = BatchStore(f"{checkpoint_dir}/pairs", _MATCHES_SCHEMA, "default_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_default = col("default_id").isNotNull()
        new_estimates, new_defaults = run_in_parallel(
            spark,
            [
                lambda: estimate_store.record(
                    batch_df.filter(~is_default).select(*_ESTIMATE_COLUMNS).distinct(),
                    batch_id,
                ),
                lambda: default_store.admit(
                    batch_df.filter(is_default).select(*_CASE_COLUMNS),
                    batch_id,
                    ["default_id"],
                ),
            ],
        )
        matches = _join_within_horizon(new_estimates, new_defaults, horizon_days)
        if batch_id > 0:
            day_offsets = range(1, horizon_days + 1)
            lookback_days = {
                day - offset
                for day in default_store.days_of(new_defaults)
                for offset in day_offsets
            }
            lookahead_days = {
                day + offset
                for day in estimate_store.days_of(new_estimates)
                for offset in day_offsets
            }
            matches = union_all(
                matches,
                _join_within_horizon(
                    estimate_store.before(spark, batch_id, lookback_days),
                    new_defaults,
                    horizon_days,
                ),
                _join_within_horizon(
                    new_estimates,
                    default_store.before(spark, batch_id, lookahead_days),
                    horizon_days,
                ),
            )
        new_matches = match_store.admit(matches, batch_id, ["default_id", "record_id"])
        new_matches.write.parquet(f"{output_path}/batch={batch_id}", mode="overwrite")

    make_dirs(snapshots.sparkSession, output_path)
    return follow(
        estimates.unionByName(default_events, allowMissingColumns=True),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches that :func:`match_defaults` has written so far."""
    return (
        spark.read.schema(_MATCHES_SCHEMA)
        .parquet(table_path(folder, _MATCHES_TABLE))
        .drop("batch")
    )


def _join_within_horizon(
    estimates: DataFrame, default_events: DataFrame, horizon_days: int
) -> DataFrame:
    """Range-join estimates to the defaults that follow them within ``horizon_days``.

    Dates are binned into periods as long as the horizon. Each default is exploded into its own period and the
    previous one, so the join avoids comparing a facility's snapshots with its entire default history.
    """
    estimates = estimates.withColumn(
        "period", floor(unix_date("obs_date") / horizon_days)
    )
    period = floor(unix_date("default_date") / horizon_days)
    default_events = default_events.withColumn(
        "period", explode(array(period - 1, period))
    )
    return (
        lookup_join(estimates, default_events, ["facility_id", "period"])
        .withColumn("days_to_default", datediff("default_date", "obs_date"))
        .filter(col("days_to_default").between(1, horizon_days))
        .drop("period")
    )
