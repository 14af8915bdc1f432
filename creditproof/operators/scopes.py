"""Helpers for computing portfolio-level and per-segment results in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when, zeroifnull

OVERALL = "OVERALL"


def with_overall_segment(df: DataFrame, label: str | None = OVERALL) -> DataFrame:
    """Emit each row under segment ``label``, and again under its own segment if that is non-null and different."""
    segment = col("segment")
    overall = lit(label).cast("string")
    has_own_segment = segment.isNotNull() & ~segment.eqNullSafe(overall)
    scopes = when(has_own_segment, array(overall, segment)).otherwise(array(overall))
    return df.withColumn("segment", explode(scopes))


def ensure_overall_row(result: DataFrame, count_cols: Sequence[str] = ()) -> DataFrame:
    """Ensure a per-segment result has an OVERALL row. For empty input, ``count_cols`` are 0 and other metrics null."""
    placeholder = result.sparkSession.range(0, 1, 1, 1).select(
        lit(OVERALL).alias("segment")
    )
    agg_exprs = [
        F.max(name).alias(name) for name in result.columns if name != "segment"
    ]
    merged = (
        result.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("segment")
        .agg(*agg_exprs)
    )
    return merged.withColumns({name: zeroifnull(name) for name in count_cols})
