"""Population and characteristic stability indices (PSI and CSI), which measure drift from the base year.

A stability index sums ``(c - b) * ln(c / b)`` over bins, where ``b`` and ``c`` are a bin's shares of the
base and comparison rows. Empty bins are assigned a small fixed share. Missing values get a separate bin.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    sequence,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
    zip_with,
)

from creditproof.config import DIMENSIONS, DEFAULT_POLICY, Binning, Policy
from creditproof.functions.grading import AMBER, GREEN, RED, rag_at_most
from creditproof.functions.labels import quarter_label
from creditproof.functions.numeric import double_array, finite_or_null
from creditproof.operators import ranking
from creditproof.operators.joins import lookup_join
from creditproof.operators.ranges import count_edges_below
from creditproof.operators.rows import to_long, union_all
from creditproof.sources.workspace import materialize

log = logging.getLogger(__name__)

NOT_AVAILABLE = "N/A"

# Report text for each RAG status of a stability index.
_INTERPRETATIONS = {
    GREEN: "Stable",
    AMBER: "Some shift detected",
    RED: "Significant population shift",
    NOT_AVAILABLE: "Insufficient base data",
}


def in_base_year(policy: Policy) -> Column:
    """Check whether a snapshot is in the base year. Compares dates rather than years to allow file skipping."""
    return col("obs_date").between(
        date(policy.base_year, 1, 1), date(policy.base_year, 12, 31)
    )


def is_in_or_after_year(year: int) -> Column:
    """Check whether a snapshot was observed in ``year`` or later."""
    return col("obs_date") >= date(year, 1, 1)


def base_edges(portfolio: DataFrame, policy: Policy) -> list[float | None]:
    """Return the maximum PD of each rank group in the base year, with None for empty groups."""
    base = portfolio.filter(in_base_year(policy))
    return (
        ranking.rank_group_upper_bounds(base, "predicted_pd", policy.n_bins)
        .first()
        .ceilings
    )


def score_bin(edges: Column, policy: Policy) -> Column:
    """Assign each row to a bin using fixed edges. The top edge is ignored, so the last bin is open-ended."""
    return count_edges_below(
        finite_or_null("predicted_pd"), edges, policy.n_bins - 1
    ).alias("score_bin")


def bin_counts(policy: Policy, weight: Column | int = 1) -> Column:
    """Aggregate the row counts per ``score_bin`` into an array, with the null bin last."""
    bin_index = coalesce(col("score_bin"), lit(policy.n_bins))
    return array(
        *(
            F.sum(when(bin_index == i, weight).otherwise(0))
            for i in range(policy.n_bins + 1)
        )
    )


def sum_bin_counts(counts: Column | str) -> Column:
    """Return the total row count of a :func:`bin_counts` array."""
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def bin_shares(counts: Column | str, policy: Policy) -> Column:
    """Convert a :func:`bin_counts` array to fractions of its total."""
    return transform(
        counts, lambda count: bin_share(count, sum_bin_counts(counts), policy)
    )


def stability_index(base_shares: Column, comparison_shares: Column) -> Column:
    """Compute the stability index between two :func:`bin_shares` arrays."""
    return aggregate(
        zip_with(base_shares, comparison_shares, index_component),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def bin_share(count: Column, total: Column | int, policy: Policy) -> Column:
    """Return a bin's fraction of the rows, or ``policy.empty_bin_share`` if the bin is empty."""
    return when(count > 0, count / total).otherwise(policy.empty_bin_share)


def index_component(base: Column, compared: Column) -> Column:
    """Compute a bin's contribution to a stability index from its base and comparison shares."""
    return (compared - base) * F.log(compared / base)


def psi_detail(
    portfolio: DataFrame, binning: Binning, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return per-bin PSI contributions for each year after the base year, or no rows if the base is too small."""
    counts = _with_base_counts(
        yearly_counts(portfolio, binning, policy),
        col("obs_year") == policy.base_year,
        policy,
    )
    return _explode_bins(counts, ["obs_year"], policy)


def _explode_bins(
    compared: DataFrame, keep_cols: Sequence[str], policy: Policy
) -> DataFrame:
    """Return one row for each bin that is non-empty in ``base_counts`` or ``counts``."""
    bin_index = col("slot")
    base_share = bin_shares("base_counts", policy)[bin_index]
    comparison_share = bin_shares("counts", policy)[bin_index]
    return (
        compared.withColumn("slot", explode(sequence(lit(0), lit(policy.n_bins))))
        .filter(col("base_counts")[bin_index] + col("counts")[bin_index] > 0)
        .select(
            *keep_cols,
            nullif(bin_index, lit(policy.n_bins)).alias("score_bin"),
            base_share.alias("base_pct"),
            comparison_share.alias("comp_pct"),
            index_component(base_share, comparison_share).alias("psi_component"),
        )
    )


def psi_between(
    base: DataFrame,
    other: DataFrame,
    columns: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the graded PSI and per-bin contributions between two tables on numeric ``columns``.

    Both binning methods are reported, each with ``policy.n_bins`` bins. Logs a warning if the base is too
    small, and returns no rows if either table is empty.
    """
    if base.count() < policy.min_base_records:
        warn_small_base("The base table", policy)
    numeric_cols = {name: finite_or_null(col(name).cast("double")) for name in columns}
    base_values, other_values = (
        to_long(table, numeric_cols, "variable", "predicted_pd")
        for table in (base, other)
    )
    values = base_values.withColumn("is_base", lit(True)).union(
        other_values.withColumn("is_base", lit(False))
    )

    group_cols = ["variable", "is_base"]
    rank_groups = materialize(
        ranking.rank_group_totals(values, "predicted_pd", policy.n_bins, group_cols)
    )
    edges = materialize(
        ranking.upper_bounds_from_groups(
            rank_groups.filter("is_base"), policy.n_bins, ["variable"]
        )
    )
    edge_binned = lookup_join(values, edges, ["variable"]).select(
        *group_cols, score_bin(col("ceilings"), policy)
    )
    counts_by_binning = {
        Binning.INDEPENDENT: rank_groups.select(
            *group_cols, col("rank_group").alias("score_bin"), "n"
        ),
        Binning.BASE_EDGES: edge_binned.groupBy(*edge_binned.columns).agg(
            F.count("*").alias("n")
        ),
    }
    compared = (
        union_all(
            *(
                df.withColumn("binning", lit(binning.name))
                for binning, df in counts_by_binning.items()
            )
        )
        .groupBy("variable", "binning")
        .agg(
            bin_counts(policy, when(col("is_base"), col("n")).otherwise(0)).alias(
                "base_counts"
            ),
            bin_counts(policy, when(col("is_base"), 0).otherwise(col("n"))).alias(
                "counts"
            ),
        )
        .filter((sum_bin_counts("base_counts") > 0) & (sum_bin_counts("counts") > 0))
    )
    bins = _explode_bins(
        compared.withColumn("psi", _psi_against_base(policy)),
        ["variable", "binning", "psi"],
        policy,
    )
    return bins.select(
        *bins.drop("psi").columns,
        "psi",
        rag_at_most(col("psi"), *policy.psi).alias("rag_status"),
    )


def warn_small_base(base_label: str, policy: Policy) -> None:
    """Log a warning that the base has too few rows for a reliable stability index."""
    log.warning(
        "%s has under %d rows, too few for a stability index",
        base_label,
        policy.min_base_records,
    )


def psi_summary(
    portfolio: DataFrame, binning: Binning, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Grade the PSI of each year after the base year. If the base is too small, warn and return one N/A row."""
    if (
        len(
            portfolio.filter(in_base_year(policy))
            .select()
            .take(policy.min_base_records)
        )
        < policy.min_base_records
    ):
        warn_small_base(f"The base year {policy.base_year}", policy)
    return graded_years(yearly_counts(portfolio, binning, policy), policy)


def graded_years(
    counts: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`psi_summary` per group from its :func:`yearly_counts`, ignoring counts with a null year."""
    is_base = col("obs_year") == policy.base_year
    history = counts.groupBy(*by).agg(
        F.max(when(is_base, col("counts"))).alias("base_counts"),
        collect_list(when(~is_base, struct("obs_year", "counts"))).alias("later_years"),
    )
    has_sufficient_base = (
        sum_bin_counts("base_counts") >= policy.min_base_records
    ).eqNullSafe(True)
    years = history.select(
        *by, "base_counts", inline_outer(when(has_sufficient_base, col("later_years")))
    )
    status = coalesce(rag_at_most(col("psi"), *policy.psi), lit(NOT_AVAILABLE))
    interpretations = map_from_arrays(
        lit(list(_INTERPRETATIONS)), lit(list(_INTERPRETATIONS.values()))
    )
    return (
        years.filter(~has_sufficient_base | col("obs_year").isNotNull())
        .select(
            *by,
            coalesce(col("obs_year").cast("string"), lit(NOT_AVAILABLE)).alias(
                "period"
            ),
            _psi_against_base(policy).alias("psi"),
        )
        .withColumns({"rag_status": status, "interpretation": interpretations[status]})
    )


def psi_by_segment_quarter(
    portfolio: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Grade the PSI per segment and quarter after the base year, using each segment's base-year bin edges."""
    snapshots = portfolio.select("segment", "obs_date", "predicted_pd").filter(
        is_in_or_after_year(policy.base_year) & col("segment").isNotNull()
    )
    base = snapshots.filter(in_base_year(policy))
    edges = materialize(
        ranking.rank_group_upper_bounds(
            base, "predicted_pd", policy.n_bins, ["segment"]
        )
    )
    quarter = when(~in_base_year(policy), trunc("obs_date", "quarter"))
    quarterly_counts = (
        lookup_join(snapshots, edges, ["segment"])
        .select("segment", quarter.alias("quarter"), score_bin(col("ceilings"), policy))
        .groupBy("segment", "quarter")
        .agg(bin_counts(policy).alias("counts"))
    )
    return (
        _with_base_counts(
            quarterly_counts, col("quarter").isNull(), policy, by=["segment"]
        )
        .select(
            "segment",
            quarter_label("quarter").alias("obs_quarter"),
            sum_bin_counts("counts").alias("n_obs"),
            _psi_against_base(policy).alias("psi"),
        )
        .withColumn("rag_status", rag_at_most(col("psi"), *policy.psi))
    )


def yearly_counts(
    portfolio: DataFrame, binning: Binning, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of bin ``counts`` per group and ``obs_year``, from the base year onward."""
    df = portfolio.filter(is_in_or_after_year(policy.base_year)).withColumn(
        "obs_year", F.year("obs_date")
    )
    group_cols = [*by, "obs_year"]
    if binning is Binning.INDEPENDENT:
        return rank_groups_to_bin_counts(
            ranking.rank_group_totals(df, "predicted_pd", policy.n_bins, group_cols),
            policy,
            group_cols,
        )
    if by:
        edges = ranking.rank_group_upper_bounds(
            df.filter(in_base_year(policy)), "predicted_pd", policy.n_bins, by
        )
        df = lookup_join(df, materialize(edges), by)
    else:
        df = df.withColumn("ceilings", double_array(base_edges(portfolio, policy)))
    binned = df.select(*group_cols, score_bin(col("ceilings"), policy))
    return binned.groupBy(*group_cols).agg(bin_counts(policy).alias("counts"))


def rank_groups_to_bin_counts(
    rank_groups: DataFrame, policy: Policy, by: Sequence[str]
) -> DataFrame:
    """Compute the bin ``counts`` of each group, using its own rank groups as bins."""
    binned = rank_groups.withColumnRenamed("rank_group", "score_bin")
    return binned.groupBy(*by).agg(bin_counts(policy, col("n")).alias("counts"))


def _with_base_counts(
    period_counts: DataFrame, is_base: Column, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Return the comparison periods with their group's ``base_counts``, dropping groups whose base is too small."""
    base_counts = F.max(when(is_base, col("counts"))).over(Window.partitionBy(*by))
    has_sufficient_base = sum_bin_counts("base_counts") >= policy.min_base_records
    return period_counts.withColumn("base_counts", base_counts).filter(
        ~is_base & has_sufficient_base
    )


def _psi_against_base(policy: Policy) -> Column:
    return stability_index(
        bin_shares("base_counts", policy), bin_shares("counts", policy)
    )


def characteristic_stability(
    portfolio: DataFrame,
    characteristics: Sequence[str] = DIMENSIONS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Grade the CSI of each categorical characteristic for each year after the base year."""
    snapshots = portfolio.filter(is_in_or_after_year(policy.base_year)).withColumn(
        "obs_year", F.year("obs_date")
    )
    rows_per_year = dict(snapshots.groupBy("obs_year").count().collect())
    n_base = rows_per_year.pop(policy.base_year, 0)
    comparison_totals = rows_per_year if n_base >= policy.min_base_records else {}
    year_totals = map_from_arrays(
        lit(list(comparison_totals)).cast("array<int>"),
        lit(list(comparison_totals.values())).cast("array<bigint>"),
    )

    category_cols = {name: col(name).cast("string") for name in characteristics}
    combination_counts = snapshots.groupBy("obs_year", *characteristics).count()
    category_counts = (
        to_long(
            combination_counts,
            category_cols,
            "characteristic",
            "category",
            keep=["obs_year", "count"],
        )
        .groupBy("characteristic", "category", "obs_year")
        .agg(F.sum("count").alias("n"))
        .groupBy("characteristic", "category")
        .agg(map_from_entries(collect_list(struct("obs_year", "n"))).alias("per_year"))
    )
    base_count = try_element_at("per_year", lit(policy.base_year))
    year_count = try_element_at("per_year", col("obs_year"))
    component = index_component(
        bin_share(base_count, n_base, policy),
        bin_share(year_count, col("total"), policy),
    )
    return (
        category_counts.select(
            "characteristic",
            "per_year",
            explode(year_totals).alias("obs_year", "total"),
        )
        .filter(base_count.isNotNull() | year_count.isNotNull())
        .groupBy("characteristic", "obs_year")
        .agg(F.count("*").alias("n_categories"), F.sum(component).alias("csi"))
        .withColumn("rag_status", rag_at_most(col("csi"), *policy.csi))
    )
