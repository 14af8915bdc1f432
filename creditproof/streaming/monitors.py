"""Streaming monitors for calibration, data quality and score drift between validation runs.

Each table stores the counts and sums behind its metrics, so it can be updated incrementally per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from creditproof.analysis import stability
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.grading import FAIL, PASS, WARNING, rag_at_most, rag_of_bias
from creditproof.functions.numeric import double_array, finite_or_null, percent
from creditproof.sources.tables import table_path, write_table
from creditproof.sources.workspace import exists
from creditproof.streaming.runtime import checkpoint_path
from creditproof.streaming.upsert import KeyedTable

MONTHLY_CALIBRATION = KeyedTable(
    "monthly_calibration",
    """segment string, obs_month date, n_obs bigint, n_defaults bigint, predicted_pd_pct double,
    observed_dr_pct double, bias_pct double, rag_status string, n_flags bigint, n_pds bigint, pd_sum double""",
    key=("segment", "obs_month"),
    partition="year(obs_month)",
)
DAILY_QUALITY = KeyedTable(
    "daily_quality",
    """source_system string, load_date date, n_rows bigint, n_repeats bigint, n_missing_pd bigint,
    n_out_of_range bigint, n_late bigint, result string""",
    key=("source_system", "load_date"),
    partition="year(load_date)",
)
MONTHLY_STABILITY = KeyedTable(
    "monthly_stability",
    "obs_month date, n_obs bigint, psi double, rag_status string, bin_counts array<bigint>",
    key=("obs_month",),
    partition="year(obs_month)",
)

_BASELINE_TABLE = "stability_baseline"


def monitor_calibration(
    snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Stream updates to ``MONTHLY_CALIBRATION``. Records are deduplicated, and late arrivals update their month."""
    table = MONTHLY_CALIBRATION
    records = snapshots.dropna(subset="obs_date").select(
        "record_id",
        _load_date(),
        "segment",
        _obs_month(),
        finite_or_null("predicted_pd").alias("pd"),
        "default_12m",
    )
    dedup_store = table.ledger(records, folder, "load_date")
    aggregations = {
        "n_obs": count("*"),
        "n_defaults": F.sum("default_12m"),
        "n_flags": count("default_12m"),
        "n_pds": count("pd"),
        "pd_sum": F.sum("pd"),
    }

    def build_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_records = dedup_store.admit(batch_df, batch_id, ["record_id"])
        return new_records.groupBy(*table.key).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    def merge(df: DataFrame) -> DataFrame:
        return (
            _sum_by_key(df, table, aggregations)
            .withColumn("predicted_pd_pct", 100 * try_divide("pd_sum", "n_pds"))
            .withColumn("observed_dr_pct", 100 * try_divide("n_defaults", "n_flags"))
            .withColumn("bias_pct", col("observed_dr_pct") - col("predicted_pd_pct"))
            .withColumn("rag_status", rag_of_bias("bias_pct", policy.pd_bias))
        )

    return table.maintain(records, folder, interval, build_updates, merge)


def monitor_quality(
    snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Stream updates to ``DAILY_QUALITY``: duplicates, missing or out-of-range PDs and late rows per source and day."""
    table = DAILY_QUALITY
    pd = finite_or_null("predicted_pd")
    records = snapshots.select(
        "record_id", "source_system", _load_date(), "obs_date", "predicted_pd"
    )
    id_columns = ["record_id", *table.key]
    dedup_store = table.ledger(records.select(*id_columns), folder, "load_date")
    aggregations = {
        "n_rows": count("*"),
        "n_repeats": count("*"),
        "n_missing_pd": count_if(pd.isNull()),
        "n_out_of_range": count_if(~pd.between(*policy.pd_bounds)),
        "n_late": count_if(datediff("load_date", "obs_date") > policy.late_after_days),
    }

    def build_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Count every row as a duplicate, then subtract one for each record seen for the first time.
        counts = batch_df.groupBy(*table.key).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        new_records = dedup_store.admit(
            batch_df.select(*id_columns), batch_id, ["record_id"]
        )
        adjustments = new_records.groupBy(*table.key).agg(
            (-count("*")).alias("n_repeats")
        )
        return counts.unionByName(adjustments, allowMissingColumns=True)

    def merge(df: DataFrame) -> DataFrame:
        return _sum_by_key(df, table, aggregations).withColumn(
            "result", _quality_status(policy)
        )

    return table.maintain(records, folder, interval, build_updates, merge)


def _quality_status(policy: Policy) -> Column:
    duplicate_pct, missing_pct = (
        percent(col(name), col("n_rows")) for name in ("n_repeats", "n_missing_pd")
    )
    exceeds_fail_threshold = (duplicate_pct > policy.duplicate_fail_pct) | (
        missing_pct > policy.missing_fail_pct
    )
    return (
        when((col("n_out_of_range") > 0) | exceeds_fail_threshold, FAIL)
        .when((duplicate_pct > 0) | (missing_pct > policy.missing_warning_pct), WARNING)
        .otherwise(PASS)
    )


def monitor_stability(
    snapshots: DataFrame,
    history: DataFrame,
    folder: str,
    interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Stream updates to ``MONTHLY_STABILITY``: the PSI of each month's PDs against the base year of ``history``.

    The baseline is fixed on the job's first run. If it has too few records, the table stays empty.
    """
    baseline = _get_or_create_baseline(history, folder, policy)
    has_valid_baseline = lit(baseline.n_obs >= policy.min_base_records)
    binned = snapshots.filter(
        stability.is_in_or_after_year(policy.base_year + 1) & has_valid_baseline
    ).select(_obs_month(), stability.score_bin(double_array(baseline.edges), policy))

    def build_updates(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return batch_df.groupBy("obs_month").agg(
            stability.bin_counts(policy).alias("bin_counts")
        )

    def merge(df: DataFrame) -> DataFrame:
        counts = array(
            *(F.sum(col("bin_counts")[i]) for i in range(len(baseline.shares)))
        )
        psi = stability.stability_index(
            double_array(baseline.shares), stability.bin_shares("bin_counts", policy)
        )
        return (
            df.groupBy("obs_month")
            .agg(counts.alias("bin_counts"))
            .withColumns({"n_obs": stability.sum_bin_counts("bin_counts"), "psi": psi})
            .withColumn("rag_status", rag_at_most(col("psi"), *policy.psi))
        )

    return MONTHLY_STABILITY.maintain(binned, folder, interval, build_updates, merge)


def _get_or_create_baseline(history: DataFrame, folder: str, policy: Policy) -> Row:
    """Return the base year's row count, bin edges and bin shares. A restarted job reuses its stored baseline."""
    spark = history.sparkSession
    if exists(spark, checkpoint_path(folder, MONTHLY_STABILITY.name)):
        return spark.read.parquet(table_path(folder, _BASELINE_TABLE)).first()
    edges = double_array(stability.base_edges(history, policy))
    binned = history.filter(stability.in_base_year(policy)).select(
        stability.score_bin(edges, policy)
    )
    baseline = binned.agg(
        count("*").alias("n_obs"), stability.bin_counts(policy).alias("counts")
    ).select(
        "n_obs",
        edges.alias("edges"),
        stability.bin_shares("counts", policy).alias("shares"),
    )
    return write_table(baseline, folder, _BASELINE_TABLE).first()


def _sum_by_key(df: DataFrame, table: KeyedTable, columns: Iterable[str]) -> DataFrame:
    return df.groupBy(*table.key).agg(*(F.sum(name).alias(name) for name in columns))


def _obs_month() -> Column:
    return trunc("obs_date", "month").alias("obs_month")


def _load_date() -> Column:
    return col("loaded_at").cast("date").alias("load_date")
