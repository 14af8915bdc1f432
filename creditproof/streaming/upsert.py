"""Exactly-once upserts of streaming micro-batches into a plain, partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditproof.sources.tables import table_path
from creditproof.sources.workspace import cached, exists, make_dirs
from creditproof.streaming.ledger import BatchStore
from creditproof.streaming.runtime import checkpoint_path, follow

MergeFunction = Callable[[DataFrame], DataFrame]

_PART, _BATCH = "part", "batch"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, partitioned by ``partition``, a SQL expression over the key columns."""

    name: str
    schema: str
    key: Sequence[str]
    partition: str

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table's current rows."""
        return self._parts(spark, table_path(folder, self.name)).drop(_PART)

    def ledger(self, stream: DataFrame, folder: str, date_column: str) -> BatchStore:
        """Return a deduplication store for the rows of ``stream``, located under the job's checkpoint."""
        return BatchStore(
            f"{checkpoint_path(folder, self.name)}/ledger",
            stream.schema.toDDL(),
            date_column,
        )

    def maintain(
        self,
        stream: DataFrame,
        folder: str,
        interval: str | None,
        build_updates: Callable[[DataFrame, int], DataFrame],
        merge: MergeFunction,
    ) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch into the table.

        ``build_updates`` maps a batch and its ID to rows with a subset of the table's columns. ``merge``
        reduces any mix of these updates and existing rows to one complete row per key.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(build_updates(batch_df, batch_id), merge, batch_id, folder)

        make_dirs(stream.sparkSession, table_path(folder, self.name))
        return follow(
            stream, process_batch, checkpoint_path(folder, self.name), interval
        )

    def upsert(
        self, updates: DataFrame, merge: MergeFunction, batch_id: int, folder: str
    ) -> None:
        """Merge one batch into the table, rewriting only the affected partitions.

        Partition overwrites are not atomic, so the new partitions are first staged in full under the checkpoint.
        A batch replayed after a restart reuses the staged output and is not merged twice.
        """
        spark = updates.sparkSession
        path = table_path(folder, self.name)
        existing = self._parts(spark, path)
        updates = self.completed(updates)
        if batch_id == 0:
            _write_parts(self._with_part(merge(updates)), path, "static")
            return
        staging_dir = f"{checkpoint_path(folder, self.name)}/staged"
        staged_batch_path = f"{staging_dir}/batch={batch_id}"
        if not (
            exists(spark, staged_batch_path)
            and exists(spark, f"{staging_dir}/_SUCCESS")
        ):
            with cached(self._with_part(updates.select(*self.key).distinct())) as keys:
                affected_partitions = [
                    row[_PART] for row in keys.select(_PART).distinct().collect()
                ]
                if not affected_partitions:
                    return
                merged = self.merged(
                    existing.filter(col(_PART).isin(affected_partitions)).drop(_PART),
                    updates,
                    keys,
                    merge,
                )
                writer = (
                    self._with_part(merged).withColumn("batch", lit(batch_id)).write
                )
                writer = writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                )
                writer.option("partitionOverwriteMode", "static").parquet(
                    staging_dir, "overwrite", partitionBy="batch"
                )
        _write_parts(self._parts(spark, staged_batch_path), path, "dynamic")

    def completed(self, updates: DataFrame) -> DataFrame:
        """Cast ``updates`` to the table schema, filling missing columns with nulls."""
        fields = StructType.fromDDL(self.schema)
        filled = updates.withColumns(
            {name: lit(None) for name in fields.names if name not in updates.columns}
        )
        return filled.select(
            *(col(field.name).cast(field.dataType) for field in fields)
        )

    def merged(
        self,
        existing: DataFrame,
        updates: DataFrame,
        keys: DataFrame,
        merge: MergeFunction,
    ) -> DataFrame:
        """Merge ``updates`` into the existing rows. Rows without an update pass through unchanged."""
        # Comparing the key columns as a struct makes the join null-safe.
        changed_keys = keys.select(struct(*self.key).alias("changed_key"))
        join_condition = struct(*self.key) == col("changed_key")
        updated = merge(
            existing.join(changed_keys, join_condition, "left_semi").unionByName(
                updates
            )
        )
        return existing.join(changed_keys, join_condition, "left_anti").unionByName(
            updated
        )

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_PART, expr(self.partition).cast("int"))

    def _parts(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(f"{self.schema}, {_PART} int").parquet(path)


@dataclass(frozen=True)
class BufferedTable:
    """A merge-on-read wrapper for a large :class:`KeyedTable`, where even a small batch affects most partitions.

    A batch only appends one row per key, without reading the table. Readers ``merge`` these pending changes
    with the table, and they are compacted into it every ``fold_every`` batches.
    """

    table: KeyedTable
    merge: MergeFunction
    fold_every: int = 24

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the current rows, one per key. Only keys with pending changes are merged."""
        existing = self.table.read(spark, folder)
        changes = self._changes(spark, folder)
        if changes.isEmpty():
            return existing
        return self.table.merged(
            existing, changes, changes.select(*self.table.key), self.merge
        )

    def maintain(
        self,
        stream: DataFrame,
        folder: str,
        interval: str | None,
        build_updates: Callable[[DataFrame, int], DataFrame],
    ) -> StreamingQuery:
        """Start a streaming query that updates the table; see :meth:`KeyedTable.maintain`."""
        path = self._changes_path(folder)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates = self.table.completed(build_updates(batch_df, batch_id))
            if batch_id % self.fold_every:
                changes = self.table.completed(self.merge(updates))
                _write_parts(
                    changes.withColumn(_PART, lit(0)),
                    f"{path}/{_BATCH}={batch_id}",
                    "static",
                )
                return
            pending_changes = self._changes(batch_df.sparkSession, folder)
            self.table.upsert(
                pending_changes.unionByName(updates), self.merge, batch_id, folder
            )
            if batch_id > 0:
                _write_parts(updates.limit(0).withColumn(_PART, lit(0)), path, "static")

        for directory in (path, table_path(folder, self.table.name)):
            make_dirs(stream.sparkSession, directory)
        return follow(
            stream, process_batch, checkpoint_path(folder, self.table.name), interval
        )

    def _changes(self, spark: SparkSession, folder: str) -> DataFrame:
        schema = f"{self.table.schema}, {_BATCH} bigint, {_PART} int"
        return (
            spark.read.schema(schema)
            .parquet(self._changes_path(folder))
            .drop(_BATCH, _PART)
        )

    def _changes_path(self, folder: str) -> str:
        return table_path(folder, f"{self.table.name}_changes")


def _write_parts(rows: DataFrame, path: str, overwrite_mode: str) -> None:
    writer = rows.hint("rebalance", _PART).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, mode="overwrite", partitionBy=_PART)
