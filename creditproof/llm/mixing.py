"""Mixing sources to target weights by entropy balancing.

Among the per-document sampling rates that meet each source's target word count, entropy balancing picks those
with the lowest KL divergence from a uniform rate of 1. They have the form ``min(max_copies, exp(tilt * size))``
with one tilt per source, so long documents are reweighted most. The tilts are the variables of the convex dual problem.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from creditproof.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from creditproof.operators.joins import lookup_join
from creditproof.sources.workspace import materialize

_TOLERANCE = 1e-6
_MOST_NEWTON_STEPS = 100
_ROWS_PER_TASK = 200_000
# Relative tolerance for each rounding correction pass. Sources within this fraction of their target skip the pass.
_GAP_TOLERANCES = (0.0, 0.002, 0.002, 0.002, 0.002)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources sorted by code point, nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    partitioned = materialize(sorted_sources.withColumn("range", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = materialize(
        partitioned.groupBy("range")
        .count()
        .select("range", partition_offset.alias("n_before"))
    )
    rank = (
        col("n_before")
        + row_number().over(
            Window.partitionBy("range").orderBy(asc_nulls_last("source"))
        )
        - 1
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (rank % len(weight_cycle)).cast("int")
    ]
    return lookup_join(partitioned, offsets, ["range"]).select(
        "source", weight.alias("weight")
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute a copy count for each ``(doc_id, text, source)`` so that word proportions match ``(source, weight)``.

    The total target is ``budget`` times the corpus word count. Each source's target is capped at ``max_copies``
    times its size, and the excess is redistributed by weight. Each source ends within half a document of its target.
    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target``, ``taken`` (words
    across all copies), ``copies``, ``rate``, ``source`` and ``row_key``. Deterministic for a given ``seed``.

    A null source is treated as a separate source. Sources without a positive weight and null or empty texts get
    zero copies; long texts are not truncated. Rows with null or duplicate ids are processed normally, and ties
    are broken by id. Empty input returns no rows, and other columns are ignored.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    rows = materialize(
        docs.select("doc_id", row_key(), "source", word_count.alias("size"))
    )
    histogram = _materialize_and_coalesce(
        rows.groupBy("source", "size").agg(
            count("*").alias("n_docs"), F.sum("size").alias("words")
        )
    )
    tilts = solve_tilts(
        histogram,
        compute_source_targets(histogram, weights, budget, max_copies),
        max_copies,
    )
    with_rates = lookup_join(rows, tilts, ["source"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    rounded = _reduce_rounding_error(_round_rates(with_rates, seed))
    return rounded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "rate",
        "source",
        "row_key",
    )


def compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise words per unit weight until no more sources saturate."""
    sizes = histogram.select("source", "n_docs", "words")
    sources = _materialize_and_coalesce(
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("n_docs").alias("source_docs"),
            F.sum("words").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .filter("source_docs > 0")
    )
    max_words = col("source_size") * max_copies
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped


def solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Return ``targets`` with the ``tilt`` at which each source's expected word count equals its target.

    The dual's gradient is the expected minus the target word count, and its Hessian is diagonal. Each Newton step
    computes both for all sources in one aggregation. Steps use the log word count, which is nearly linear in the
    tilt, and fall back to bisection if they leave the interval bracketing the root.
    """
    tilt = col("tilt")
    target = col("target")
    size = col("source_size")
    expected = col("expected")
    max_tilt = math.log(max_copies) + 1
    state = targets.withColumns(
        {
            "tilt": when(target >= size * max_copies, max_tilt).otherwise(0.0),
            "low": least(log(try_divide(target, size)) - 1, lit(0.0)),
            "high": lit(max_tilt),
        }
    )
    rate = _sampling_rate(max_copies)
    agg_exprs = (
        F.sum(col("words") * rate).alias("expected"),
        F.sum(when(rate < max_copies, col("words") * rate * col("size"))).alias(
            "curvature"
        ),
    )
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton = tilt + log(try_divide(target, expected)) * try_divide(
        expected, col("curvature")
    )
    next_tilt = (
        when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    n_partitions = _estimate_num_partitions(targets)
    for _ in range(_MOST_NEWTON_STEPS):
        source_totals = (
            lookup_join(histogram, state, ["source"])
            .groupBy(*state.columns)
            .agg(*agg_exprs)
        )
        source_totals = materialize(source_totals.coalesce(n_partitions))
        if source_totals.filter(~converged).isEmpty():
            return source_totals.select(*targets.columns, "tilt")
        state = source_totals.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*state.columns)
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MOST_NEWTON_STEPS} steps"
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _round_rates(with_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the floor of the rate, plus one for documents selected by Pareto sampling.

    Documents are selected in an order that favours large fractional rates, up to the source's remaining word budget.
    The ranking is split into about ``sqrt(source_docs)`` buckets and only the bucket containing the cutoff is
    sorted, so a large source is never shuffled into a single task.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    uniform_draw = (pmod(xxhash64("row_key", lit(seed)), lit(2**40)) + 0.5) / 2**40
    rank_numerator = uniform_draw * (1 - fraction)
    rows = with_rates.withColumn(
        "turn", rank_numerator / (rank_numerator + fraction * (1 - uniform_draw))
    )
    rows = rows.withColumn(
        "band", when(fraction > 0, floor(col("turn") * sqrt("source_docs")))
    )

    buckets = rows.groupBy("source", "target", "band").agg(
        F.sum(base_copies * col("size")).alias("certain"),
        F.sum("size").alias("offered"),
    )
    source_window = Window.partitionBy("source")
    preceding_words = F.sum("offered").over(
        source_window.orderBy(asc_nulls_last("band"))
    ) - col("offered")
    buckets = buckets.withColumn(
        "lacking",
        col("target") - F.sum("certain").over(source_window) - preceding_words,
    )
    eligible_buckets = buckets.filter("lacking > 0 AND band IS NOT NULL").groupBy(
        "source"
    )
    cutoffs = _materialize_and_coalesce(
        eligible_buckets.agg(
            F.max("band").alias("last_band"), F.min("lacking").alias("lacking")
        )
    )

    rows = lookup_join(rows, cutoffs, ["source"], "left")
    in_cutoff_bucket = coalesce(col("band") == col("last_band"), lit(False))
    cumulative_window = source_window.orderBy("turn", "row_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_budget = F.sum("size").over(cumulative_window) <= col("lacking")
    non_cutoff_rows = rows.filter(~in_cutoff_bucket).withColumn(
        "drawn", col("band") < col("last_band")
    )
    flagged_rows = non_cutoff_rows.unionByName(
        rows.filter(in_cutoff_bucket).withColumn("drawn", within_budget)
    )
    return flagged_rows.withColumn(
        "copies", (base_copies + when(col("drawn"), 1).otherwise(0)).cast("int")
    )


def _reduce_rounding_error(rounded: DataFrame) -> DataFrame:
    """Greedily reduce each source's gap to its target by flipping the rounding of one document per pass.

    Each pass picks the document that reduces the gap most. Rounding down drops text, so it must at least halve
    the gap. Sources with many documents need only the first pass.
    """
    rows = rounded.withColumn("row_no", monotonically_increasing_id())
    gap = col("gap")
    size = col("size")
    copies = col("copies")
    step = signum(gap).cast("int")
    residual = F.abs(size - F.abs(gap))
    reduces_gap = (step * (col("rate") - copies) > 0) & (
        residual < when(gap > 0, gap).otherwise(-gap / 2)
    )
    best_adjustment = min_by(
        struct("row_no", step.alias("step")), struct(residual, "turn", "row_no")
    )
    for tolerance in _GAP_TOLERANCES:
        rows = materialize(rows)
        gaps = rows.groupBy("source", "target").agg(
            (col("target") - F.sum(copies * size)).alias("gap")
        )
        gaps = _materialize_and_coalesce(
            gaps.filter(F.abs(gap) > tolerance * col("target")).drop("target")
        )
        adjustments = _materialize_and_coalesce(
            lookup_join(rows, gaps, ["source"])
            .filter(reduces_gap)
            .groupBy("source")
            .agg(best_adjustment.alias("move"))
        )
        if adjustments.isEmpty():
            break
        adjusted_copies = when(
            col("row_no") == col("move.row_no"), copies + col("move.step")
        ).otherwise(copies)
        rows = (
            lookup_join(rows, adjustments, ["source"], "left")
            .withColumn("copies", adjusted_copies)
            .drop("move")
        )
    return rows


def _materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize a frequently read aggregate and coalesce it to a partition count suited to its size."""
    df = materialize(df)
    return materialize(df.coalesce(_estimate_num_partitions(df)))


def _estimate_num_partitions(df: DataFrame) -> int:
    return df.count() // _ROWS_PER_TASK + 1
