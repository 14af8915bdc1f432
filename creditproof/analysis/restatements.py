"""Apply corrections to delivered snapshots and measure their impact on validation results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
    year,
)

from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.grading import rag_of_bias
from creditproof.functions.numeric import finite_or_null
from creditproof.operators.auc import aggregate_pd_counts, pd_performance
from creditproof.operators.joins import salts_needed
from creditproof.operators.ranges import balanced_cuts
from creditproof.operators.rows import latest_per_key

SNAPSHOT_KEY = ("facility_id", "obs_date")
# The latest version of a snapshot is the one that sorts highest on these columns.
VERSION_ORDER = ("loaded_at", "record_id")
RESTATED_COLUMNS = ("segment", "predicted_pd", "default_12m", "realized_lgd")

_UPSERT, _DELETE = "U", "D"


def current_snapshots(portfolio: DataFrame) -> DataFrame:
    """Return the latest delivered version of each snapshot with a non-null ``obs_date``."""
    return latest_per_key(
        portfolio.filter(col("obs_date").isNotNull()), SNAPSHOT_KEY, VERSION_ORDER
    )


def repartition_and_deduplicate(
    df: DataFrame,
    partition_by: Sequence[str],
    key: Sequence[str] = SNAPSHOT_KEY,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest row per ``key``, partitioned by the coarser ``partition_by`` columns.

    Using the partitioning that the next join or write needs avoids a second shuffle of the full rows.
    Skewed facilities, with too many rows for one task, are deduplicated first.
    """
    n_salts = salts_needed(df, ["facility_id"])
    if n_salts is not None:
        df = df.filter(n_salts == 1).union(
            latest_per_key(df.filter(n_salts > 1), key, order)
        )
    return latest_per_key(
        df.repartition(*partition_by), list(dict.fromkeys([*partition_by, *key])), order
    )


def correction_rejection_reason() -> Column:
    """Return the reason a correction is rejected, or null if it is valid."""
    is_known_type = col("change_type").isin(_UPSERT, _DELETE).eqNullSafe(True)
    return when(col("obs_date").isNull(), "NO_DATE").when(
        ~is_known_type, "UNKNOWN_CHANGE_TYPE"
    )


def apply_corrections(
    snapshots: DataFrame, corrections: DataFrame, partition_by: Mapping[str, Column]
) -> DataFrame:
    """Merge the latest correction per key into deduplicated ``snapshots`` as an upsert or a delete.

    Adds ``origin`` (KEPT, UPDATED or INSERTED) and the applied ``correction_id``. Inserted snapshots are
    null in the columns that corrections do not provide. The merge takes a single shuffle, which leaves the
    result partitioned by ``partition_by``, a mapping of names to expressions derived from the snapshot key.
    """
    delivered = snapshots.withColumn("delivered", lit(True))
    combined = delivered.unionByName(
        _get_latest_corrections(corrections), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*partition_by, *SNAPSHOT_KEY).orderBy(
        desc("delivered")
    )
    with_corrections = (
        combined.withColumns(dict(partition_by))
        .repartition(*partition_by)
        .withColumns(
            {
                "fix": coalesce("fix", lead("fix").over(key_window)),
                "place": row_number().over(key_window),
            }
        )
    )
    is_unchanged = col("fix").isNull()
    restated_cols = {
        name: when(is_unchanged, col(name)).otherwise(col("fix")[name])
        for name in RESTATED_COLUMNS
    }
    origin = (
        when(is_unchanged, "KEPT")
        .when(col("delivered"), "UPDATED")
        .otherwise("INSERTED")
    )
    return (
        with_corrections.filter("place = 1")
        .filter(is_unchanged | (col("fix.change_type") == _UPSERT))
        .withColumns(restated_cols)
        .withColumns(
            {name: finite_or_null(name) for name in ["predicted_pd", "realized_lgd"]}
        )
        .select(
            *snapshots.columns,
            origin.alias("origin"),
            "fix.correction_id",
            *partition_by,
        )
    )


def restatement_impact(
    portfolio: DataFrame, corrections: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the AUC and graded bias per year, BEFORE and AFTER applying the corrections.

    Uncorrected snapshots, the vast majority, are shuffled once and reused for both states.
    """
    value_cols = ["predicted_pd", "default_12m"]

    def build_version(exists: Column, state: Column, prefix: str) -> Column:
        return when(
            exists,
            struct(
                state.alias("state"), *(col(prefix + c).alias(c) for c in value_cols)
            ),
        )

    versions = array(
        build_version(
            col("delivered"), when(col("fix").isNull(), "BOTH").otherwise("BEFORE"), ""
        ),
        build_version(col("fix.change_type") == _UPSERT, lit("AFTER"), "fix."),
    )
    snapshot_versions = (
        _join_corrections(current_snapshots(portfolio), corrections)
        .select(year("obs_date").alias("obs_year"), inline(versions))
        .filter(col("state").isNotNull())
    )
    all_pds = portfolio.select("predicted_pd").union(corrections.select("predicted_pd"))
    pd_counts = aggregate_pd_counts(
        snapshot_versions, ["state", "obs_year"], balanced_cuts(all_pds, "predicted_pd")
    )
    states = when(col("state") == "BOTH", lit(["BEFORE", "AFTER"])).otherwise(
        array("state")
    )
    return pd_performance(
        pd_counts.withColumn("state", explode(states)), ["state", "obs_year"]
    ).select(
        "state",
        "obs_year",
        col("n_rows").alias("n_obs"),
        "auc",
        "bias_pct",
        rag_of_bias("bias_pct", policy.pd_bias).alias("rag_status"),
    )


def _join_corrections(snapshots: DataFrame, corrections: DataFrame) -> DataFrame:
    """Full outer join snapshots, flagged as ``delivered``, to the latest correction per key (``fix``)."""
    return snapshots.withColumn("delivered", lit(True)).join(
        _get_latest_corrections(corrections), list(SNAPSHOT_KEY), "full"
    )


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    valid_corrections = corrections.filter(correction_rejection_reason().isNull())
    return latest_per_key(
        valid_corrections, SNAPSHOT_KEY, ["issued_at", "correction_id"]
    ).select(
        *SNAPSHOT_KEY,
        struct("correction_id", "change_type", *RESTATED_COLUMNS).alias("fix"),
    )
