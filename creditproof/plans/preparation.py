"""Ingest and clean source data for validation. Rejected rows are quarantined with a reason code."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from creditproof.analysis.portfolio import observed_since
from creditproof.analysis.restatements import SNAPSHOT_KEY, VERSION_ORDER
from creditproof.config import DEFAULT_POLICY, Policy
from creditproof.functions.labels import normalize_label
from creditproof.functions.numeric import finite_or_null
from creditproof.operators.joins import salts_needed
from creditproof.operators.rows import ensure_min_partitions, repeat_rows, union_all
from creditproof.sources.extract import FIELD_PARSERS, OK, parse_lines
from creditproof.sources.tables import write_table, write_tables
from creditproof.sources.workspace import cached, materialize

_LABEL_COLUMNS = ("segment", "industry", "region")


def store_validation_base(
    portfolio: DataFrame, start_date: date, out_dir: str
) -> DataFrame:
    """Write the rows observed on or after ``start_date`` to the ``validation_base`` table and return it."""
    return write_table(
        observed_since(portfolio, start_date), out_dir, "validation_base"
    )


def load_extract(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the extract, writing valid lines to ``extract_snapshots`` and the rest to ``extract_quarantine``.

    Returns each line's ``line_id`` and ``status``, plus its parsed fields if it was loaded.
    """
    is_ok = col("status") == OK
    parsed = parse_lines(ensure_min_partitions(lines)).withColumn(
        "line_text", when(~is_ok, col("line_text"))
    )
    with cached(parsed):
        tables = {
            "extract_snapshots": parsed.filter(is_ok).select("line_id", *FIELD_PARSERS),
            "extract_quarantine": parsed.filter(~is_ok).select(
                *lines.columns, "status"
            ),
        }
        loaded, rejected = write_tables(tables, out_dir).values()
    return loaded.select(
        "line_id", lit(OK).alias("status"), *FIELD_PARSERS
    ).unionByName(rejected.select("line_id", "status"), allowMissingColumns=True)


def clean_portfolio(
    portfolio: DataFrame, out_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write the normalized latest version of each snapshot to the ``clean_portfolio`` table and return it.

    All other rows go to ``portfolio_quarantine`` as NO_DATE, REPEAT or SUPERSEDED, so the row counts of the
    two tables sum to the input row count. A single shuffle on the snapshot key tags the rows for both tables.
    Hot keys, which have too many rows for one task, are handled separately to avoid skew.
    """
    n_salts = salts_needed(portfolio, SNAPSHOT_KEY)
    if n_salts is None:
        tagged = _tag_versions(portfolio)
    else:
        regular_df = portfolio.filter(n_salts == 1)
        hot_key_df = portfolio.filter(n_salts > 1)
        tagged = union_all(_tag_versions(regular_df), _tag_hot_key_versions(hot_key_df))
    tagged = materialize(tagged)
    tables = {
        "clean_portfolio": _normalize_snapshots(
            tagged.filter("reason IS NULL").drop("reason"), policy
        ),
        "portfolio_quarantine": tagged.filter("reason IS NOT NULL").drop("n_versions"),
    }
    return write_tables(tables, out_dir)["clean_portfolio"]


def _tag_versions(df: DataFrame) -> DataFrame:
    """Add the quarantine ``reason`` (null for retained rows) and ``n_versions`` (valid for retained rows only)."""
    version_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(*VERSION_ORDER)
    next_id = lead("record_id").over(version_window)
    reason = _quarantine_reason(
        is_repeat=next_id == col("record_id"), is_superseded=next_id.isNotNull()
    )
    return df.withColumns(
        {
            "reason": reason,
            "n_versions": dense_rank().over(version_window).cast("bigint"),
        }
    )


def _tag_hot_key_versions(df: DataFrame) -> DataFrame:
    """Tag rows like :func:`_tag_versions`, without a window over the skewed key.

    Exact duplicates are combined map-side before any shuffle, and versions are compared only in an aggregation.
    """
    deduped = materialize(
        df.groupBy(*df.columns).agg((count("*") - 1).alias("n_repeats"))
    )
    latest = deduped.groupBy(*SNAPSHOT_KEY).agg(
        max_by("record_id", struct(*VERSION_ORDER)).alias("record_id"),
        count("*").alias("n_versions"),
    )
    first_occurrences = deduped.join(latest.drop(*SNAPSHOT_KEY), "record_id", "left")
    all_rows = first_occurrences.unionByName(
        repeat_rows(deduped, "n_repeats"), allowMissingColumns=True
    )
    reason = _quarantine_reason(
        is_repeat=col("n_repeats").isNull(), is_superseded=col("n_versions").isNull()
    )
    return all_rows.select(*df.columns, reason.alias("reason"), "n_versions")


def _quarantine_reason(is_repeat: Column, is_superseded: Column) -> Column:
    return (
        when(col("obs_date").isNull(), "NO_DATE")
        .when(is_repeat, "REPEAT")
        .when(is_superseded, "SUPERSEDED")
    )


def _normalize_snapshots(df: DataFrame, policy: Policy) -> DataFrame:
    predicted_pd, (floor, cap) = finite_or_null("predicted_pd"), policy.pd_bounds
    return df.withColumns(
        {
            **{name: normalize_label(name) for name in _LABEL_COLUMNS},
            "predicted_pd": when(predicted_pd < floor, floor).when(
                predicted_pd <= cap, predicted_pd
            ),
            "pd_floored": (predicted_pd < floor).eqNullSafe(True),
        }
    )
