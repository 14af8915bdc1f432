"""Identify the features that explain population shift since the base year.

For each feature and feature pair, a simple classifier estimates the odds that a snapshot with the given
levels comes from after the base year. It is trained on three quarters of the facilities and evaluated on the
holdout, so overfitting is not rewarded. Its *gain* is the information it provides about the period, from 0
to 1 bit. A single aggregation computes the counts for all classifiers at every observed level.
"""

from __future__ import annotations

import math
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from creditproof.analysis.stability import is_in_or_after_year, in_base_year
from creditproof.config import DIMENSIONS, DEFAULT_POLICY, Policy
from creditproof.functions.numeric import finite_or_null
from creditproof.models.features import MISSING_LEVEL, normalize_category, utilization
from creditproof.operators.ranges import sum_below, with_range
from creditproof.operators.ranking import rank_group_upper_bounds
from creditproof.operators.rows import ensure_min_partitions
from creditproof.sources.workspace import materialize

_CATEGORICAL_FEATURES = (*DIMENSIONS, "source_system", "override_flag")
_NUMERIC_FEATURES = (
    "predicted_pd",
    "pd_score",
    "credit_limit",
    "utilization",
    "predicted_ccf",
)
_FEATURES = (*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)

_HOLDOUT_MODULUS = 4
# Additive smoothing: each cell's odds are shrunk toward 1 as if it had this many extra rows with no shift.
_PRIOR_ROWS = 100
_COUNT_COLUMNS = ("learn_base", "learn_later", "test_base", "test_later")


def explain_shift(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank every CHARACTERISTIC and INTERACTION by its ``importance`` for the shift since the base year.

    A single feature's importance is its information gain. An interaction's importance is the pair's gain in
    excess of its two features' gains, so it is high when their combination shifted. ``largest_change`` identifies
    the levels whose share changed most, from ``base_share`` to ``later_share``. The result is empty unless
    both periods have rows.
    """
    discretized = _discretize_features(
        portfolio.filter(is_in_or_after_year(policy.base_year)), policy
    )
    classifier_metrics = _score_classifiers(
        materialize(_count_cells(discretized, policy))
    )

    first = col("first")
    second = col("second")
    gain = col("holdout_gain")
    is_pair = first != second
    global_window = Window.partitionBy()
    feature_gains = collect_list(
        when(~is_pair, struct(first, greatest(gain, lit(0.0))))
    ).over(global_window)
    main_effect_gain = when(
        is_pair, col("own_gains")[first] + col("own_gains")[second]
    ).otherwise(0.0)
    feature_names = lit(list(_FEATURES))

    def format_label(first_label: Column, second_label: Column) -> Column:
        return concat_ws(" x ", first_label, when(is_pair, second_label))

    importances = classifier_metrics.withColumn(
        "own_gains", map_from_entries(feature_gains)
    ).select(
        format_label(feature_names[first], feature_names[second]).alias(
            "characteristics"
        ),
        when(is_pair, "INTERACTION").otherwise("CHARACTERISTIC").alias("kind"),
        greatest(gain - main_effect_gain, lit(0.0)).alias("importance"),
        gain,
        "holdout_auc",
        format_label(col("first_level"), col("second_level")).alias("largest_change"),
        "base_share",
        "later_share",
    )
    rank = row_number().over(
        global_window.orderBy(desc("importance"), "kind", "characteristics")
    )
    return importances.select(rank.alias("rank"), "*")


def _discretize_features(df: DataFrame, policy: Policy) -> DataFrame:
    """Convert each feature to a categorical label, binning numeric features by the base year's rank groups."""
    df = df.withColumn("utilization", utilization()).withColumns(
        {name: normalize_category(name) for name in _CATEGORICAL_FEATURES}
        | {name: finite_or_null(name).cast("double") for name in _NUMERIC_FEATURES}
    )
    base_values = df.filter(in_base_year(policy)).unpivot(
        [], list(_NUMERIC_FEATURES), "name", "value"
    )
    upper_bounds = dict(
        rank_group_upper_bounds(base_values, "value", policy.n_bins, ["name"]).collect()
    )
    for name in _NUMERIC_FEATURES:
        edges = [edge for edge in upper_bounds.get(name, [])[:-1] if edge is not None]
        labels = lit(
            [
                f"({lower:.6g}, {upper:.6g}]"
                for lower, upper in pairwise([-math.inf, *edges, math.inf])
            ]
        )
        binned = with_range(
            df, name, [math.nextafter(edge, math.inf) for edge in edges], name
        )
        df = binned.withColumn(
            name, coalesce(get(labels, col(name)), lit(MISSING_LEVEL))
        )
    return df


def _count_cells(df: DataFrame, policy: Policy) -> DataFrame:
    """Compute ``_COUNT_COLUMNS`` per feature pair and level pair. A single feature is paired with itself."""
    is_holdout = pmod(xxhash64("facility_id"), lit(_HOLDOUT_MODULUS)) == 0
    count_index = 2 * is_holdout.cast("int") + (~in_base_year(policy)).cast("int")
    indices = range(len(_FEATURES))
    first_indices, second_indices = map(
        list, zip(*zip(indices, indices), *combinations(indices, 2))
    )
    feature_pairs = inline(
        arrays_zip(
            lit(first_indices).alias("first"), lit(second_indices).alias("second")
        )
    )
    projected = df.select(array(*_FEATURES).alias("levels"), count_index.alias("kind"))
    exploded = ensure_min_partitions(projected).select("*", feature_pairs)
    levels = [
        col("levels")[col(side)].alias(f"{side}_level") for side in ("first", "second")
    ]
    counts = [
        count_if(col("kind") == index).alias(name)
        for index, name in enumerate(_COUNT_COLUMNS)
    ]
    return exploded.groupBy("first", "second", *levels).agg(*counts)


def _score_classifiers(cell_counts: DataFrame) -> DataFrame:
    """Return each classifier's ``holdout_gain``, ``holdout_auc`` and the cell with the largest change in share."""
    totals = (
        cell_counts.filter("second = 0")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
        .first()
    )

    def share_of_total(*count_cols: str) -> Column:
        return try_divide(
            sum(map(col, count_cols)), lit(sum(totals[name] for name in count_cols))
        )

    prior = try_divide(lit(_PRIOR_ROWS), lit(totals.learn_base + totals.learn_later))
    shares = cell_counts.withColumns(
        {
            "odds": (share_of_total("learn_later") + prior)
            / (share_of_total("learn_base") + prior),
            "base_share": share_of_total("learn_base", "test_base"),
            "later_share": share_of_total("learn_later", "test_later"),
        }
    )
    share_change = F.abs(col("later_share") - col("base_share")).alias("change")
    # Rare cells have few distinct odds, so grouping by odds keeps each task's sort small even at high cardinality.
    weights_by_odds = (
        shares.filter(share_change.isNotNull())
        .groupBy("first", "second", "odds")
        .agg(
            F.sum(share_of_total("test_base")).alias("base_weight"),
            F.sum(share_of_total("test_later")).alias("later_weight"),
            F.max(
                struct(
                    share_change,
                    "first_level",
                    "second_level",
                    "base_share",
                    "later_share",
                )
            ).alias("mover"),
        )
    )
    odds = col("odds")
    base_weight = col("base_weight")
    later_weight = col("later_weight")
    log_loss = later_weight * log2(1 + 1 / odds) + base_weight * log2(1 + odds)
    base_below = sum_below(
        base_weight, Window.partitionBy("first", "second").orderBy(odds), tie_weight=0.5
    )
    return (
        weights_by_odds.withColumn("base_below", base_below)
        .groupBy("first", "second")
        .agg(
            (1 - F.sum(log_loss) / 2).alias("holdout_gain"),
            F.sum(later_weight * col("base_below")).alias("holdout_auc"),
            F.max("mover").alias("mover"),
        )
        .select("first", "second", "holdout_gain", "holdout_auc", "mover.*")
    )
