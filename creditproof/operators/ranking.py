"""Exact rank groups and quantiles in two scans, without a global sort.

The first scan counts the rows in narrow value ranges, which gives each range's rank offset without
shuffling the input rows. The second scan expands only the few ranges that contain a target rank, and
sorts their distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    lit,
    when,
    zeroifnull,
)

from creditproof.functions.numeric import double_array, finite_or_null
from creditproof.operators.joins import lookup_join
from creditproof.operators.ranges import (
    RANGE_COLUMN,
    balanced_cuts,
    log_scale_range,
    sum_before,
    with_range,
)
from creditproof.sources.workspace import materialize

_RANGES_PER_DOUBLING = 256
# Ranges with more rows than this are split rather than sorted by a single task.
_MOST_ROWS_PER_SORT = 500_000
_SUBRANGE_COLUMN = "range_piece"


def build_sorted_runs(
    df: DataFrame,
    value: str,
    open_if: Column,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each group's rows into consecutive runs, ordered by ``value``.

    Each run has its ``lowest`` and ``highest`` value, ``value_sum``, row count ``n`` and the requested
    ``sums``. For ``n`` and each sum, ``<name>_below`` is the total of all lower runs and ``<name>_total``
    is the group total. A run covers a whole range, unless the range's aggregates satisfy ``open_if``; the
    range is then expanded into one run per distinct value. Rows without a finite value form one separate run.
    """
    sums = sums or {}
    values = df.select(
        *by,
        finite_or_null(value).alias("value"),
        *(c.alias(name) for name, c in sums.items()),
    )
    bucketed = values.withColumn(
        RANGE_COLUMN, log_scale_range(col("value"), _RANGES_PER_DOUBLING)
    )
    keys, sum_cols = [*by, RANGE_COLUMN], ["n", *sums]
    agg_exprs = [
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum("value").alias("value_sum"),
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in sums),
    ]

    group_window = Window.partitionBy(*by, col(RANGE_COLUMN).isNull())
    window_cols = {
        f"{name}_below": sum_before(name, group_window.orderBy(RANGE_COLUMN))
        for name in sum_cols
    }
    window_cols |= {
        f"{name}_total": F.sum(name).over(group_window) for name in sum_cols
    }
    ranges = bucketed.groupBy(*keys).agg(*agg_exprs).withColumns(window_cols)
    should_expand = ((col("lowest") < col("highest")) & open_if).eqNullSafe(True)
    ranges = materialize(ranges.withColumn("opened", should_expand))
    ranges_to_expand = ranges.filter("opened")
    range_runs = ranges.filter("NOT opened").drop("opened", RANGE_COLUMN)

    # All groups share a bounded set of range indices, so this filter is cheap regardless of the number of groups.
    range_indices, max_range_rows = ranges_to_expand.agg(
        collect_set(RANGE_COLUMN), zeroifnull(F.max("n"))
    ).first()
    matched = lookup_join(
        bucketed.filter(col(RANGE_COLUMN).isin(range_indices)),
        ranges_to_expand.select(*keys, *window_cols),
        keys,
    )
    value_runs = matched.groupBy(*keys, *window_cols, "value").agg(*agg_exprs)
    if max_range_rows > _MOST_ROWS_PER_SORT:
        value_runs = _split_into_subranges(materialize(value_runs), keys, sum_cols)
        keys = [*keys, _SUBRANGE_COLUMN]
    range_window = Window.partitionBy(*keys).orderBy("value")
    below_cols = {
        f"{name}_below": col(f"{name}_below") + sum_before(name, range_window)
        for name in sum_cols
    }
    return range_runs.unionByName(
        value_runs.withColumns(below_cols).select(*range_runs.columns)
    )


def _split_into_subranges(
    value_runs: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Split expanded ranges into equal-sized subranges and add the lower subranges' totals to each ``<name>_below``."""
    bucketed = with_range(
        value_runs, "value", balanced_cuts(value_runs, "value"), _SUBRANGE_COLUMN
    )
    range_window = Window.partitionBy(*keys).orderBy(_SUBRANGE_COLUMN)
    totals = bucketed.groupBy(*keys, _SUBRANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = totals.select(
        *keys,
        _SUBRANGE_COLUMN,
        *(sum_before(name, range_window).alias(f"{name}_offset") for name in sum_cols),
    )
    return lookup_join(
        bucketed, materialize(offsets), [*keys, _SUBRANGE_COLUMN]
    ).withColumns(
        {
            f"{name}_below": col(f"{name}_below") + col(f"{name}_offset")
            for name in sum_cols
        }
    )


def rank_group_of_run(n_groups: int) -> Column:
    """Return the group ``floor(n_groups * r / (n + 1))`` of a run with mean rank ``r``, or null if it has no value."""
    return when(col("lowest").isNotNull(), _rank_group_at((col("n") + 1) / 2, n_groups))


def spans_rank_groups(n_groups: int) -> Column:
    """Return whether the first and last rows of a run could fall into different rank groups."""
    return _rank_group_at(lit(1), n_groups) != _rank_group_at(col("n"), n_groups)


def _rank_group_at(position: Column, n_groups: int) -> Column:
    return floor(n_groups * (col("n_below") + position) / (col("n_total") + 1)).cast(
        "int"
    )


def rank_group_totals(
    df: DataFrame,
    value: str,
    n_groups: int,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per non-empty equal-frequency ``rank_group``, with the aggregates of :func:`build_sorted_runs`.

    Ties share their mean rank and therefore their group. Rows without a value form a null group.
    """
    runs = build_sorted_runs(df, value, spans_rank_groups(n_groups), by, sums)
    return rank_group_totals_from_runs(runs, n_groups, by, list(sums or {}))


def rank_group_totals_from_runs(
    runs: DataFrame, n_groups: int, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`rank_group_totals` from runs expanded at least where :func:`spans_rank_groups` is true."""
    return runs.groupBy(*by, rank_group_of_run(n_groups).alias("rank_group")).agg(
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        *(F.sum(name).alias(name) for name in ["value_sum", "n", *sums]),
    )


def rank_group_upper_bounds(
    df: DataFrame, value: str, n_groups: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with a ``ceilings`` array of each rank group's maximum value (null if empty)."""
    runs = build_sorted_runs(df, value, spans_rank_groups(n_groups), by)
    return upper_bounds_from_groups(
        runs.withColumn("rank_group", rank_group_of_run(n_groups)), n_groups, by
    )


def upper_bounds_from_groups(
    ranked: DataFrame, n_groups: int, by: Sequence[str]
) -> DataFrame:
    """Compute :func:`rank_group_upper_bounds` from runs or totals that have a ``rank_group`` column."""
    upper_bounds = [
        F.max(when(col("rank_group") == i, col("highest"))) for i in range(n_groups)
    ]
    return ranked.groupBy(*by).agg(array(*upper_bounds).alias("ceilings"))


def with_rank_groups(
    df: DataFrame, value: str, n_groups: int, rankings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a rank group column per entry of ``rankings``, which maps output column names to grouping columns.

    All rankings share the same two scans, and the input rows are not sorted.
    """
    keys = sorted({key for by in rankings.values() for key in by})
    ranking = col("ranking")
    exploded = df.select(value, *keys, explode(lit(list(rankings))).alias("ranking"))
    for key in keys:
        uses_key = ranking.isin([name for name, by in rankings.items() if key in by])
        exploded = exploded.withColumn(key, when(uses_key, col(key)))
    all_bounds = materialize(
        rank_group_upper_bounds(exploded, value, n_groups, ["ranking", *keys])
    )

    rank_group = coalesce(
        *(when(finite_or_null(value) <= get("ceilings", i), i) for i in range(n_groups))
    )
    for name, by in rankings.items():
        upper_bounds = all_bounds.filter(ranking == name).select(*by, "ceilings")
        if by:
            df = lookup_join(df, upper_bounds, by)
        else:
            df = df.withColumn(
                "ceilings",
                double_array(row.ceilings if (row := upper_bounds.first()) else []),
            )
        df = df.withColumn(name, rank_group).drop("ceilings")
    return df


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one exact quantile column per entry of ``probabilities``, for each group that has values.

    The quantile at ``p`` is the ``ceil(n * p)``-th smallest value, averaged with the next one if
    ``n * p`` is an integer.
    """
    return quantiles_from_runs(
        build_sorted_runs(df, value, contains_quantiles(probabilities), by),
        probabilities,
        by,
    )


def contains_quantiles(probabilities: Mapping[str, float]) -> Column:
    """Return whether a run contains a row needed to compute any of the given quantiles."""
    return reduce(
        or_,
        (
            has_lower | has_upper
            for has_lower, has_upper in map(
                _contains_quantile_ranks, probabilities.values()
            )
        ),
    )


def quantiles_from_runs(
    runs: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`exact_quantiles` from runs expanded at least where :func:`contains_quantiles` is true."""
    half_value = col("lowest") / 2
    rank_conditions = {
        name: _contains_quantile_ranks(p) for name, p in probabilities.items()
    }
    quantiles = [
        (F.max(when(has_lower, half_value)) + F.max(when(has_upper, half_value))).alias(
            name
        )
        for name, (has_lower, has_upper) in rank_conditions.items()
    ]
    return runs.filter(col("lowest").isNotNull()).groupBy(*by).agg(*quantiles)


def _contains_quantile_ranks(share: float) -> list[Column]:
    n_below = col("n_below")
    fractional_rank = col("n_total") * share
    return [
        rank.between(n_below + 1, n_below + col("n"))
        for rank in (ceil(fractional_rank), floor(fractional_rank) + 1)
    ]
