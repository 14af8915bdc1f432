"""Range bucketing of numeric values, used to distribute ordered computations across tasks.

Each task processes its own ranges, using the totals of the lower ranges as offsets. The cut points only
affect load balancing; they never change a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    get,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log2,
    percentile_approx,
    when,
)

from creditproof.functions.numeric import double_array, finite_or_null
from creditproof.session import task_count

RANGE_COLUMN = "value_range"

# Ranges with fewer rows are not worth the overhead.
MIN_RANGE_ROWS = 20_000

_RANGES_PER_TASK = 8
_FEWEST_RANGES, _MOST_RANGES = 1024, 8192
# Every positive double is larger than 2 to this power.
_MIN_EXPONENT = -1075


def log_scale_range(value: Column, ranges_per_doubling: float) -> Column:
    """Return the index of the log-scale range that contains a finite value. The index increases with the value.

    These ranges require no scan of the data, and their number is bounded by the limits of a double.
    """
    abs_index = ceil(ranges_per_doubling * (log2(F.abs(value)) - _MIN_EXPONENT))
    return when(value > 0, abs_index).when(value < 0, -abs_index).when(value == 0, 0)


def balanced_cuts(
    rows: DataFrame, value: str, min_rows: int | None = None, max_rows: float = math.inf
) -> list[float]:
    """Compute, in one scan, cut points that split a column's finite values into ranges with similar row counts.

    Produces several ranges per cluster task, unless they would have fewer than ``min_rows`` rows.
    If they would exceed ``max_rows``, a second scan computes as many cut points as the row count requires.
    """
    n_tasks = task_count(rows.sparkSession)
    n_ranges = min(max(_RANGES_PER_TASK * n_tasks, _FEWEST_RANGES), _MOST_RANGES)
    # Coalesce so that the number of sketches to merge is bounded by cluster size rather than data size.
    values = rows.select(finite_or_null(value).cast("double").alias("value")).coalesce(
        n_tasks
    )
    quantiles = kll_sketch_get_quantile_double(
        kll_sketch_agg_double("value", 2 * n_ranges), _quantile_probabilities(n_ranges)
    )
    n_rows, cuts = values.agg(
        F.count("value"), when(F.count("value") > 0, quantiles).alias("cuts")
    ).first()
    if not n_rows:
        return []
    if (n_needed := math.ceil(n_rows / max_rows)) > n_ranges:
        return sorted(
            set(
                values.agg(
                    percentile_approx(
                        "value", _quantile_probabilities(n_needed), 4 * n_needed
                    )
                ).first()[0]
            )
        )
    step = math.ceil(n_ranges * (min_rows or MIN_RANGE_ROWS) / n_rows)
    return sorted(set(cuts[step - 1 :: step]))


def _quantile_probabilities(n_ranges: int) -> Column:
    return double_array([i / n_ranges for i in range(1, n_ranges)])


def with_range(
    rows: DataFrame, value: str, cuts: Sequence[float], name: str = RANGE_COLUMN
) -> DataFrame:
    """Add a range index: the number of distinct ``cuts`` at or below the row's finite value, or null if it is null."""
    if not cuts:
        return rows.withColumn(name, when(col(value).isNotNull(), 0))
    # Bucketizer distinguishes -0.0 from 0.0; adding 0.0 normalizes negative zero.
    splits = sorted({-math.inf, *(cut + 0.0 for cut in cuts), math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket", handleInvalid="keep"
    )
    bucketed = bucketizer.transform(rows.withColumn("_value", col(value) + 0.0))
    return bucketed.withColumn(name, col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )


def with_isolating_range(
    rows: DataFrame, value: str, cuts: Sequence[float], name: str = RANGE_COLUMN
) -> DataFrame:
    """Like :func:`with_range`, but put each cut point in its own range, flagged by ``is_single_value``.

    :func:`balanced_cuts` always includes high-frequency values, so all other ranges stay small.
    """
    splits = sorted({*cuts, *(math.nextafter(cut, math.inf) for cut in cuts)})
    cut_set = set(cuts)
    single_value = get(
        double_array(
            [None, *(split if split in cut_set else None for split in splits)]
        ),
        name,
    )
    return with_range(rows, value, splits, name).withColumn(
        "is_single_value", single_value.isNotNull()
    )


def count_edges_below(value: Column, edges: Column, n_edges: int) -> Column:
    """Count how many of the first ``n_edges`` array elements are strictly below ``value``; null if it is null."""
    count = sum(
        (when(edges[i] < value, 1).otherwise(0) for i in range(n_edges)), lit(0)
    )
    return when(value.isNotNull(), count)


def with_sorted_position(
    rows: DataFrame, value: str, array_col: str, max_length: int, name: str
) -> DataFrame:
    """Add the number of elements strictly below ``value`` in a long sorted array column, using binary search."""
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        is_below = get(array_col, col(name) + (step - 1)) < col(value)
        rows = rows.withColumn(name, col(name) + when(is_below, step).otherwise(0))
    return rows


def sum_before(column: Column | str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window, returning 0 if there are none."""
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def sum_below(column: Column | str, window: WindowSpec, tie_weight: float) -> Column:
    """Sum a column over the window rows with a lower sort key, plus tied rows weighted by ``tie_weight``."""
    cumulative_sum = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tied_sum = F.sum(column).over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return cumulative_sum - (1 - tie_weight) * tied_sum
