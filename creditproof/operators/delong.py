"""DeLong's paired test for two AUCs on the same rows (DeLong, DeLong and Clarke-Pearson, 1988).

The test needs each row's *placement* under both scores: the number of opposite-class rows ranked below it.
Both scores are unpivoted into one range-partitioned column. A row with equal scores produces one record that
holds both placements. Any other row produces one record per score, and the two are recombined afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from creditproof.operators.joins import lookup_join
from creditproof.operators.ranges import (
    RANGE_COLUMN,
    balanced_cuts,
    sum_before,
    sum_below,
    with_isolating_range,
)
from creditproof.operators.scopes import with_overall_segment
from creditproof.session import task_count
from creditproof.sources.workspace import materialize

_SIDES = ("before", "after")
_LABELS = (0, 1)


def compare_aucs(
    df: DataFrame, score_before: Column, score_after: Column, label: Column
) -> DataFrame:
    """Compute ``auc_before``, ``auc_after`` and the ``std_error`` of their difference, overall and per segment.

    Both scores must be finite, and ``label`` must be 0 or 1.
    """
    df = df.select(
        "segment",
        label.alias("label"),
        score_before.alias("before"),
        score_after.alias("after"),
    )
    n = col("n")
    delta = (col("wins_after") - col("wins_before")) / n
    sum_of_squares = greatest(
        F.sum(n * delta * delta) - F.pow(F.sum(n * delta), 2) / F.sum(n), lit(0.0)
    )
    class_stats = (
        _aggregate_placements(_compute_placements(df))
        .groupBy("segment", "label")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "wins_before", "wins_after")),
            # Identical deltas have exactly zero variance, regardless of rounding error in the sums.
            when(F.min(delta) == F.max(delta), 0.0)
            .otherwise(sum_of_squares)
            .alias("squares"),
        )
    )

    def get_class_stat(class_label: int, value: Column) -> Column:
        return F.max(when(col("label") == class_label, value)).cast("double")

    n_pairs = get_class_stat(1, n) * get_class_stat(0, n)
    scaled_var = try_divide(n * col("squares"), n - 1)
    return class_stats.groupBy("segment").agg(
        *(
            (get_class_stat(1, col(f"wins_{side}")) / n_pairs).alias(f"auc_{side}")
            for side in _SIDES
        ),
        (
            sqrt(get_class_stat(1, scaled_var) + get_class_stat(0, scaled_var))
            / n_pairs
        ).alias("std_error"),
    )


def _compute_placements(df: DataFrame) -> DataFrame:
    """Compute the placements ``below_before`` and ``below_after`` for each exploded score of ``n`` identical rows."""
    cuts = balanced_cuts(_explode_scores(df), "score")
    weights = {
        f"{side}_{label}": when(
            col(f"is_{side}") & (col("label") == label), col("n")
        ).otherwise(0)
        for side in _SIDES
        for label in _LABELS
    }
    segment_window = Window.partitionBy("segment").orderBy(RANGE_COLUMN)
    range_counts = (
        with_overall_segment(
            with_isolating_range(
                _explode_scores(df.withColumn("n", lit(1))), "score", cuts
            )
        )
        .groupBy("segment", RANGE_COLUMN)
        .agg(
            *(F.sum(weight).alias(f"range_{name}") for name, weight in weights.items())
        )
        .withColumns(
            {
                f"offset_{name}": sum_before(f"range_{name}", segment_window)
                for name in weights
            }
        )
    )

    # A single-value range needs no sorting, so it can be salted across tasks regardless of its size.
    is_single_value = col("is_single_value")
    salt = when(
        is_single_value, pmod(xxhash64(*_SIDES), lit(task_count(df.sparkSession)))
    ).otherwise(0)
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("n"))
    scores = with_isolating_range(
        _explode_scores(row_counts), "score", cuts
    ).withColumn("salt", salt)
    range_window = Window.partitionBy(RANGE_COLUMN, "salt", "segment").orderBy("score")
    ranked = with_overall_segment(
        scores.repartition(RANGE_COLUMN, "salt").sortWithinPartitions("score")
    ).withColumns(
        {
            f"within_{name}": sum_below(weight, range_window, tie_weight=0.5)
            for name, weight in weights.items()
        }
    )

    def count_below(name: str) -> Column:
        below_in_range = when(is_single_value, col(f"range_{name}") / 2).otherwise(
            col(f"within_{name}")
        )
        return col(f"offset_{name}") + below_in_range

    is_default = col("label") == 1
    return lookup_join(
        ranked, materialize(range_counts), ["segment", RANGE_COLUMN]
    ).withColumns(
        {
            f"below_{side}": when(is_default, count_below(f"{side}_0")).otherwise(
                count_below(f"{side}_1")
            )
            for side in _SIDES
        }
    )


def _explode_scores(df: DataFrame) -> DataFrame:
    is_changed = col("before") != col("after")
    is_before = col("is_before")
    exploded = df.withColumn(
        "is_before",
        explode(when(is_changed, lit([True, False])).otherwise(lit([True]))),
    )
    score = when(is_before, col("before")).otherwise(col("after"))
    return exploded.withColumns({"is_after": ~(is_before & is_changed), "score": score})


def _aggregate_placements(placements: DataFrame) -> DataFrame:
    """Sum the placements under each score for groups of ``n`` rows with the same placement delta."""
    is_changed = col("before") != col("after")
    scores = [when(is_changed, col(side)).alias(side) for side in _SIDES]
    delta = when(~is_changed, col("below_after") - col("below_before")).alias("shift")
    n_by_side = {side: when(col(f"is_{side}"), col("n")) for side in _SIDES}
    return placements.groupBy("segment", "label", *scores, delta).agg(
        F.sum(n_by_side["before"]).alias("n"),
        *(
            F.sum(n * col(f"below_{side}")).alias(f"wins_{side}")
            for side, n in n_by_side.items()
        ),
    )
