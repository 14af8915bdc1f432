"""Helpers for deduplicating, replicating and reshaping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from creditproof.session import task_count

_COPIES_PER_CHUNK = 50_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the given DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values.

    Spark applies the rank limit both before and after the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def to_long(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``value_exprs``, with the entry's key in ``name_col``.

    Unlike ``unpivot``, this preserves the partitioning of ``df``, so the result needs no extra shuffle.
    """
    structs = [
        struct(lit(key).alias(name_col), column.alias(value_col))
        for key, column in value_exprs.items()
    ]
    return df.select(*keep, inline(array(*structs)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing very large counts across tasks."""

    def replicate(source: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
        return source.filter(n_copies > 0).withColumn(
            index_col, explode(sequence(lit(1), n_copies))
        )

    chunks = replicate(df, floor(col(count_col) / _COPIES_PER_CHUNK), "_chunk")
    chunks = chunks.repartition(task_count(df.sparkSession), *chunks.columns).drop(
        "_chunk"
    )
    exploded_chunks = replicate(chunks, lit(_COPIES_PER_CHUNK), "_copy")
    return (
        replicate(df, col(count_col) % _COPIES_PER_CHUNK, "_copy")
        .unionByName(exploded_chunks)
        .drop(count_col, "_copy")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use every core. Useful before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
