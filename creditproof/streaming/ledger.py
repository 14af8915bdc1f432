"""Parquet-backed streaming state that tracks previously processed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, unix_date

from creditproof.operators.rows import union_all

_PERIOD_COLUMN = "period"
_PERIOD_DAYS = 92


@dataclass(frozen=True)
class BatchStore:
    """Parquet store for micro-batches, partitioned by a period derived from the non-null date column ``day``.

    Compaction is tiered: every ``fan_in`` tables at one level are merged into one table at the next, and their
    slots are reused. The table count therefore grows logarithmically with the batch count. The active tables are
    determined by the batch ID alone, and a replayed batch overwrites only its own previous output.
    """

    path: str
    schema: str
    day: str
    fan_in: int = 16

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return the stored rows. Every batch must be recorded, even if it is empty."""
        spark, level, table_index = df.sparkSession, 0, batch_id
        self._write(df, level, table_index)
        while (table_index + 1) % self.fan_in == 0:
            compacted_df = union_all(
                *(self._read(spark, level, slot) for slot in range(self.fan_in))
            )
            level, table_index = level + 1, table_index // self.fan_in
            self._write(compacted_df, level, table_index)
        return self._read(spark, 0, batch_id).drop(_PERIOD_COLUMN)

    def admit(
        self, df: DataFrame, batch_id: int, key_columns: Sequence[str]
    ) -> DataFrame:
        """Write and return the distinct rows whose key did not appear in an earlier batch.

        Rows with the same ``key_columns`` must be exact duplicates. They therefore share a date, so only the
        dates in the current batch need to be looked up, regardless of how large the store grows.
        """
        deduplicated_df = df.distinct()
        if batch_id > 0:
            days = self.days_of(df)
            date_filter = col(self.day).isin(
                [date_from_unix_date(lit(day)) for day in days]
            )
            existing_df = self.before(df.sparkSession, batch_id, days).filter(
                date_filter
            )
            deduplicated_df = deduplicated_df.join(
                existing_df, list(key_columns), "left_anti"
            )
        return self.record(deduplicated_df, batch_id)

    def days_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct dates in ``df`` as Unix epoch days. The result size is bounded by the date range."""
        return [day for (day,) in df.select(unix_date(self.day)).distinct().collect()]

    def before(
        self, spark: SparkSession, batch_id: int, days: Collection[int]
    ) -> DataFrame:
        """Read earlier batches' rows from the partitions covering ``days``. Requires at least one earlier batch."""
        tables, level = [], 0
        while batch_id:
            batch_id, n_slots = divmod(batch_id, self.fan_in)
            tables += [self._read(spark, level, slot) for slot in range(n_slots)]
            level += 1
        return (
            union_all(*tables)
            .filter(col(_PERIOD_COLUMN).isin({day // _PERIOD_DAYS for day in days}))
            .drop(_PERIOD_COLUMN)
        )

    def _write(self, df: DataFrame, level: int, table_index: int) -> None:
        with_period_df = df.withColumn(
            _PERIOD_COLUMN, floor(unix_date(self.day) / _PERIOD_DAYS)
        )
        # Sort each partition by date so that lookups can skip Parquet pages for other dates.
        sorted_df = with_period_df.hint(
            "rebalance", _PERIOD_COLUMN
        ).sortWithinPartitions(_PERIOD_COLUMN, self.day)
        writer = sorted_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._slot(level, table_index), mode="overwrite", partitionBy=_PERIOD_COLUMN
        )

    def _read(self, spark: SparkSession, level: int, table_index: int) -> DataFrame:
        return spark.read.schema(f"{self.schema}, {_PERIOD_COLUMN} bigint").parquet(
            self._slot(level, table_index)
        )

    def _slot(self, level: int, table_index: int) -> str:
        return f"{self.path}/level-{level}-slot-{table_index % self.fan_in}"
