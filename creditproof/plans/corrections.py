"""Incremental merging of corrections into a stored portfolio, in any order and any number of batches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64, year

from creditproof.analysis.restatements import (
    apply_corrections,
    correction_rejection_reason,
    repartition_and_deduplicate,
)
from creditproof.session import run_in_parallel, task_count
from creditproof.sources.schemas import SCHEMAS
from creditproof.sources.tables import table_path, write_table
from creditproof.sources.workspace import exists, materialize

_MONTH_COLUMN = "obs_month"
_INITIAL = "initial_portfolio"
_CORRECTED = "corrected_portfolio"
_STALE = "stale_months"
_ACCEPTED = "accepted_corrections"
_QUARANTINE = "corrections_quarantine"
_SCHEMAS = {
    _INITIAL: f"{SCHEMAS['raw_portfolio']}, {_MONTH_COLUMN} int",
    _CORRECTED: f"{SCHEMAS['raw_portfolio']}, origin string, correction_id bigint, {_MONTH_COLUMN} int",
    # Month partitions pending a rebuild; null means a full rebuild.
    _STALE: f"{_MONTH_COLUMN} int",
    _ACCEPTED: SCHEMAS["portfolio_corrections"],
    _QUARANTINE: SCHEMAS["portfolio_corrections"],
}
# Each month partition gets one write task per this many cluster tasks, to avoid small files.
_TASKS_PER_SLICE = 16


@dataclass(frozen=True)
class CorrectedPortfolio:
    """Manages the tables in ``folder``: the source snapshots, the accepted and quarantined corrections,
    and ``corrected_portfolio``, which can be used as validation input.

    Both portfolios are partitioned by ``obs_month`` (e.g. 202403), and a merge rebuilds only the partitions affected
    by new corrections. These are marked stale before anything else is written, and are rebuilt from the other tables,
    never from their own contents. As a result, the next merge completes an interrupted one, and a late-arriving
    correction cannot overwrite one that was issued after it.
    """

    spark: SparkSession
    folder: str

    def store_initial(self, portfolio: DataFrame) -> None:
        """Write the latest delivered version of each snapshot, dropping rows with a null ``obs_date``."""
        self._append(
            self.spark.range(1, numPartitions=1).select(
                lit(None).cast("int").alias(_MONTH_COLUMN)
            ),
            _STALE,
        )
        snapshots = portfolio.dropna(subset="obs_date").withColumns(
            partition_exprs := self._layout()
        )
        self._write_months(
            repartition_and_deduplicate(snapshots, list(partition_exprs)),
            _INITIAL,
            "static",
        )

    def merge(self, corrections: DataFrame) -> DataFrame:
        """Record new corrections, rebuild stale partitions and return the corrected portfolio."""
        validated = corrections.withColumn("fault", correction_rejection_reason())
        write_jobs = [
            partial(self._accept, validated.filter("fault IS NULL").drop("fault")),
            lambda: self._append(
                self._unseen(validated.filter("fault IS NOT NULL"), _QUARANTINE),
                _QUARANTINE,
            ),
        ]
        run_in_parallel(self.spark, write_jobs)
        if stale_months := {month for (month,) in self._read(_STALE).collect()}:
            self._rebuild(stale_months)
            write_table(
                self.spark.range(0).select(lit(0).alias(_MONTH_COLUMN)),
                self.folder,
                _STALE,
            )
        return self._read(_CORRECTED).drop(_MONTH_COLUMN)

    def _accept(self, corrections: DataFrame) -> None:
        new_corrections = materialize(self._unseen(corrections, _ACCEPTED))
        self._append(
            new_corrections.select(_month_key().alias(_MONTH_COLUMN)).distinct(), _STALE
        )
        self._append(new_corrections, _ACCEPTED)

    def _rebuild(self, months: set[int | None]) -> None:
        is_full_rebuild = None in months
        is_stale = lit(True) if is_full_rebuild else col(_MONTH_COLUMN).isin(months)
        accepted = (
            self._read(_ACCEPTED)
            .withColumn(_MONTH_COLUMN, _month_key())
            .filter(is_stale)
        )
        corrected = apply_corrections(
            self._read(_INITIAL).filter(is_stale).drop(_MONTH_COLUMN),
            accepted,
            self._layout(),
        )
        if is_full_rebuild:
            self._write_months(corrected, _CORRECTED, "static")
            return
        write_metrics = Observation()
        self._write_months(
            corrected.observe(
                write_metrics, collect_set(_MONTH_COLUMN).alias("months")
            ),
            _CORRECTED,
            "dynamic",
        )
        # Dynamic overwrite leaves the old files of partitions that are now empty, so clear them explicitly.
        empty_df = (
            self.spark.createDataFrame([], _SCHEMAS[_CORRECTED])
            .drop(_MONTH_COLUMN)
            .limit(0)
        )
        for month in months.difference(write_metrics.get["months"]):
            empty_df.write.parquet(
                f"{table_path(self.folder, _CORRECTED)}/{_MONTH_COLUMN}={month}",
                mode="overwrite",
            )

    def _layout(self) -> dict[str, Column]:
        n_buckets = math.ceil(task_count(self.spark) / _TASKS_PER_SLICE)
        return {
            _MONTH_COLUMN: _month_key(),
            "slice": pmod(xxhash64("facility_id"), lit(n_buckets)),
        }

    def _unseen(self, corrections: DataFrame, table_name: str) -> DataFrame:
        if not exists(self.spark, table_path(self.folder, table_name)):
            return corrections.distinct()
        return corrections.distinct().join(
            self._read(table_name), "correction_id", "left_anti"
        )

    def _write_months(
        self, df: DataFrame, table_name: str, overwrite_mode: str
    ) -> None:
        writer = df.drop("slice").write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            table_path(self.folder, table_name),
            mode="overwrite",
            partitionBy=_MONTH_COLUMN,
        )

    def _append(self, df: DataFrame, table_name: str) -> None:
        df.write.parquet(table_path(self.folder, table_name), mode="append")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            table_path(self.folder, table_name)
        )


def _month_key() -> Column:
    return 100 * year("obs_date") + F.month("obs_date")
