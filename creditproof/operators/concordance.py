"""Count the concordant and discordant pairs of two columns exactly, without materializing pairs.

Both axes are split into ranges, and the x ranges are grouped into blocks. Every pair of rows is then
counted in exactly one of four views, each partitioned into *strips* small enough for a single task:

1. pairs within one x range, by their exact x and y;
2. other pairs within one y range, by x range and exact y;
3. other pairs within one block, by x range and y range;
4. all remaining pairs, by block and y range.

In every other view the pair is either tied or split across strips, so it is never double-counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from creditproof.operators.kernels import count_ordered_pairs
from creditproof.operators.ranges import balanced_cuts, with_isolating_range, with_range
from creditproof.operators.scopes import ensure_overall_row, with_overall_segment
from creditproof.session import run_in_parallel, task_count

_RANGES_PER_BLOCK = 128
_MAX_STRIP_ROWS = 1_000_000


def somers_d(defaults: DataFrame, predicted_col: str, realized_col: str) -> DataFrame:
    """Compute pair counts, Somers' D and the generalized AUC of two finite columns, overall and per segment."""
    pair_counts = compute_concordance(
        with_overall_segment(defaults), predicted_col, realized_col, ["segment"]
    )
    d_statistic = try_divide(col("n_concordant") - col("n_discordant"), col("n_pairs"))
    return (
        ensure_overall_row(pair_counts, pair_counts.drop("segment").columns)
        .withColumnRenamed("n_rows", "n_defaults")
        .withColumns(
            {"somers_d": d_statistic, "generalized_auc": (1 + d_statistic) / 2}
        )
    )


def compute_concordance(
    df: DataFrame, x: str, y: str, by: Sequence[str], strip_rows: int | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_pairs`` (pairs not tied on ``y``), ``n_concordant`` and ``n_discordant`` per group.

    Both columns must be finite. ``strip_rows`` is the approximate minimum number of rows per strip.
    """
    cut_jobs = [
        partial(balanced_cuts, df, axis, strip_rows, _MAX_STRIP_ROWS) for axis in (x, y)
    ]
    x_cuts, y_cuts = run_in_parallel(df.sparkSession, cut_jobs)
    strip_keys = [*by, "view", "strip"]
    # Many small groups produce many tiny strips, so hash the strips into buckets of roughly one range's size.
    n_buckets = 2 * (len(x_cuts) + len(y_cuts)) + task_count(df.sparkSession)
    point_counts = _count_points_by_strip(df, x, y, by, x_cuts, y_cuts)
    schema = f"{point_counts.select(*strip_keys).schema.toDDL()}, n_concordant bigint, n_discordant bigint"
    concordance_counts = (
        point_counts.groupBy(pmod(xxhash64(*strip_keys), lit(n_buckets)))
        .applyInPandas(lambda bucket: count_ordered_pairs(bucket, strip_keys), schema)
        .groupBy(*by)
        .agg(
            F.sum("n_concordant").alias("n_concordant"),
            F.sum("n_discordant").alias("n_discordant"),
        )
    )
    n_tied = col("count").cast("decimal(18, 0)")
    pair_totals = (
        df.groupBy(*by, y)
        .count()
        .groupBy(*by)
        .agg(
            F.sum("count").alias("n_rows"),
            ((F.sum(n_tied) * F.sum(n_tied) - F.sum(n_tied * n_tied)) / 2)
            .cast("bigint")
            .alias("n_pairs"),
        )
    )
    return pair_totals.join(concordance_counts, list(by))


def _count_points_by_strip(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    x_cuts: Sequence[float],
    y_cuts: Sequence[float],
) -> DataFrame:
    """Return the row count ``n`` at each point ``(x, y)`` in every strip of the four views."""
    binned = with_range(
        with_isolating_range(df, x, x_cuts, "x_range"), y, y_cuts, "y_range"
    )
    x_range = col("x_range")
    y_range = col("y_range")
    block = floor(x_range / _RANGES_PER_BLOCK)
    views = array(
        # All pairs are tied in a range that holds one frequent x value, so collapse it to a single point.
        _view_struct(
            1, x_range, col(x), when(col("is_single_value"), 0.0).otherwise(col(y))
        ),
        _view_struct(2, y_range, x_range, col(y)),
        _view_struct(3, block, x_range, y_range),
        _view_struct(4, lit(0), block, y_range),
    )
    points = binned.select(*by, inline(views))
    return points.groupBy(*points.columns).agg(count("*").alias("n"))


def _view_struct(view_id: int, strip_id: Column, x: Column, y: Column) -> Column:
    return struct(
        lit(view_id).alias("view"),
        strip_id.cast("int").alias("strip"),
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
    )
