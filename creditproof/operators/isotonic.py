"""Exact isotonic regression of a 0/1 outcome."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from creditproof.operators.kernels import pool_adjacent_violators
from creditproof.session import task_count

_FAN_IN = 64


def fit_isotonic(df: DataFrame, value: str, outcome: str) -> DataFrame:
    """Fit the non-decreasing step function from ``value`` to ``outcome`` that minimizes squared error.

    Returns one row per step: ``step_no``, its ``lowest`` and ``highest`` value, row count ``n`` and ``events``.
    Adjacent violators can be pooled in any order, so each task pools its own range partition, and the few
    remaining steps are merged by tree reduction. Rates are compared with integer arithmetic, so steps are exact.
    """
    blocks = (
        df.groupBy(col(value).alias("lowest"))
        .agg(count("*").alias("n"), F.sum(outcome).alias("events"))
        .select("lowest", col("lowest").alias("highest"), "n", "events")
    )
    n_partitions = task_count(df.sparkSession)
    while n_partitions > 1:
        blocks = _pool_violators_per_partition(
            blocks.repartitionByRange(n_partitions, "lowest")
        )
        n_partitions = math.ceil(n_partitions / _FAN_IN)
    steps = _pool_violators_per_partition(blocks.repartition(1))
    return steps.select(
        row_number().over(Window.orderBy("lowest")).alias("step_no"), "*"
    )


def _pool_violators_per_partition(blocks: DataFrame) -> DataFrame:
    return blocks.sortWithinPartitions("lowest").mapInPandas(
        pool_adjacent_violators, blocks.schema
    )
