"""Ranks, quantiles and pair counts are exact regardless of the range boundaries."""

import math
import random
import sys
from collections import Counter
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from creditproof.operators import concordance, ranges, ranking
from creditproof.operators.auc import aggregate_pd_counts, pd_performance
from creditproof.operators.kernels import count_ordered_pairs
from tests import brute_force
from tests.tables import NON_FINITE_VALUES, create_portfolio_df

FLOAT_EDGE_CASES = [0.5, math.nextafter(0.5, 1), 0.0, -0.0]
float_strategy = st.sampled_from(FLOAT_EDGE_CASES) | st.floats(
    -2, 2, allow_subnormal=False
)
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@fast_settings
@given(
    values=st.lists(float_strategy, min_size=8, max_size=60),
    ranges_per_doubling=st.sampled_from([0.001, 0.5, 256]),
    k=st.integers(2, 12),
)
def test_rank_groups_are_independent_of_range_boundaries(
    spark, values, ranges_per_doubling, k
):
    df = create_portfolio_df(spark, predicted_pd=[*values, *NON_FINITE_VALUES])
    with patch.object(ranking, "_RANGES_PER_DOUBLING", ranges_per_doubling):
        ranked_df = ranking.with_rank_groups(
            df, "predicted_pd", k, {"group": []}
        ).orderBy("record_id")
    expected = [brute_force.rank_group(value, values, k) for value in values] + [
        None
    ] * len(NON_FINITE_VALUES)
    assert [row.group for row in ranked_df.collect()] == expected


def test_log_scale_range_is_monotonic_over_finite_doubles(spark):
    magnitudes = [
        5e-324,
        1e-300,
        0.5,
        math.nextafter(1, 0),
        1.0,
        math.nextafter(1, 2),
        1e300,
        sys.float_info.max,
    ]
    values = [
        *(-magnitude for magnitude in reversed(magnitudes)),
        -0.0,
        0.0,
        *magnitudes,
    ]
    ranges_df = create_portfolio_df(spark, predicted_pd=values).select(
        ranges.log_scale_range(col("predicted_pd"), 64)
    )
    range_ids = [range_id for (range_id,) in ranges_df.collect()]
    assert range_ids == sorted(range_ids) and range_ids.count(0) == 2


@pytest.mark.usefixtures("without_coalescing", "small_sorts")
def test_tightly_clustered_values_are_sorted_across_many_tasks(spark):
    df = spark.range(20_000).select((0.03 + col("id") * 1e-15).alias("pd"))
    runs_df = ranking.build_sorted_runs(df, "pd", open_if=lit(True)).select(
        "lowest", "n_below", spark_partition_id()
    )
    _, n_below, partition_ids = zip(*sorted(runs_df.collect()))
    assert n_below == tuple(range(20_000))
    assert max(Counter(partition_ids).values()) < 2_000


@fast_settings
@given(
    points=st.lists(
        st.tuples(float_strategy, st.integers(0, 1)), min_size=8, max_size=60
    ),
    cuts=st.lists(float_strategy),
)
def test_auc_is_independent_of_range_boundaries(spark, points, cuts):
    scores, outcomes = map(list, zip(*points))
    counts_df = aggregate_pd_counts(
        create_portfolio_df(spark, predicted_pd=scores, default_12m=outcomes), cuts=cuts
    )
    assert pd_performance(counts_df).first().auc == pytest.approx(
        brute_force.auc(scores, outcomes)
    )


def test_auc_does_not_overflow_when_pair_count_exceeds_bigint(spark):
    counts_df = aggregate_pd_counts(
        create_portfolio_df(
            spark, predicted_pd=[0.1, 0.2, 0.2, 0.3], default_12m=[0, 0, 1, 1]
        )
    )
    scaled_df = counts_df.withColumns(
        {name: col(name) * 10**12 for name in ["defaults", "survivors"]}
    )
    assert pd_performance(scaled_df).first().auc == pytest.approx(0.875)


@pytest.mark.parametrize("size", [1, 2, 4, 7, 5000])
def test_quantiles_average_two_values_only_at_integer_rank(spark, size):
    values = np.random.default_rng(size).normal(size=size).tolist()
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    actual = ranking.exact_quantiles(
        create_portfolio_df(spark, predicted_pd=[*values, None]),
        "predicted_pd",
        probabilities,
    ).first()
    assert list(actual) == [
        brute_force.quantile(values, probability)
        for probability in probabilities.values()
    ]


def test_ranges_isolate_hot_value_and_split_tightly_clustered_values(spark):
    pd_col = when(col("id") % 3 == 0, 0.045).otherwise(0.03 + col("id") * 1e-15)
    df = spark.range(90_000).select(pd_col.alias("pd"))
    ranges_df = ranges.with_isolating_range(df, "pd", ranges.balanced_cuts(df, "pd"))
    largest_ranges = (
        ranges_df.groupBy(ranges.RANGE_COLUMN, "is_single_value")
        .count()
        .orderBy(desc("count"))
        .take(2)
    )
    assert (largest_ranges[0].is_single_value, largest_ranges[0]["count"]) == (
        True,
        30_000,
    )
    assert largest_ranges[1]["count"] < 500


def test_binary_search_counts_strictly_smaller_entries(spark):
    entries = [1.0, 2.0, 2.0, 2.0, 5.0]
    df = create_portfolio_df(
        spark, predicted_pd=[0.0, 1.0, 2.0, 3.0, 5.0, 6.0]
    ).withColumn("entries", lit(entries))
    positions_df = ranges.with_sorted_position(
        df, "predicted_pd", "entries", len(entries), "position"
    )
    assert [row.position for row in positions_df.collect()] == [0, 0, 1, 4, 4, 5]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 6), st.integers(0, 20), st.integers(1, 5)
        ),
        min_size=1,
    )
)
def test_ordered_pairs_of_weighted_points_are_counted_within_each_strip(
    weighted_points,
):
    actual = count_ordered_pairs(
        pd.DataFrame(weighted_points, columns=["strip", "x", "y", "n"]), ["strip"]
    )
    assert set(actual["strip"]) == {strip for strip, *_ in weighted_points}
    for strip, *counts in actual.itertuples(index=False):
        points = [
            point for point_strip, *point in weighted_points if point_strip == strip
        ]
        weighted_signs = [
            (np.sign((x1 - x2) * (y1 - y2)), n1 * n2)
            for x1, y1, n1 in points
            for x2, y2, n2 in points
            if x1 > x2
        ]
        assert counts == [
            sum(weight for sign, weight in weighted_signs if sign == target_sign)
            for target_sign in (1, -1)
        ]


def test_concordance_counts_each_pair_once_across_many_strips(spark, monkeypatch):
    monkeypatch.setattr(concordance, "_RANGES_PER_BLOCK", 8)
    rng = random.Random(2)
    x, y = (
        np.array(
            [rng.choice([*FLOAT_EDGE_CASES, *[rng.random()] * 6]) for _ in range(1500)]
        )
        for _ in "xy"
    )
    df = spark.createDataFrame(pa.table({"group": ["all"] * len(x), "x": x, "y": y}))
    actual = concordance.compute_concordance(
        df, "x", "y", ["group"], strip_rows=40
    ).first()
    pair_signs = np.sign(np.subtract.outer(x, x))[np.subtract.outer(y, y) > 0]
    assert actual[1:] == (
        len(x),
        pair_signs.size,
        (pair_signs > 0).sum(),
        (pair_signs < 0).sum(),
    )


def test_range_count_scales_with_row_count_when_max_rows_is_set(spark):
    boundaries = ranges.balanced_cuts(spark.range(200_000), "id", max_rows=20)
    assert len(boundaries) > 9_000 and np.diff([0, *boundaries, 200_000]).max() <= 40
