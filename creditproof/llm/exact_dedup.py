"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from creditproof.llm.corpus import row_key, text_or_empty
from creditproof.operators.joins import salted_join
from creditproof.session import task_count
from creditproof.sources.workspace import exists, make_dirs, materialize

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the text after collapsing each run of whitespace to a single space."""
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Persistent index from each text digest to its canonical document id, bucketed and sorted by digest.

    Each new batch is shuffled to match the index's buckets and sort-merge joined, so neither the index nor the text
    is shuffled. The index is stored at ``path`` and can be reopened by later sessions. ``n_buckets`` applies only
    on creation and defaults to the cluster's task count. Batches must be added one at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        layout_path = f"{path}/layout"
        digests_path = f"{path}/digests"
        if not exists(spark, f"{layout_path}/_SUCCESS"):
            spark.sql(
                "SELECT :n AS n_buckets", {"n": n_buckets or task_count(spark)}
            ).write.parquet(layout_path, "append")
        self.n_buckets = spark.read.parquet(layout_path).first().n_buckets
        make_dirs(spark, digests_path)
        escaped_path = digests_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )

    def entries(self) -> DataFrame:
        """Return one ``(digest, keep_id)`` row per indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch of ``(doc_id, text)`` internally and against the index, then append its new digests.

        Returns one row per input row: ``doc_id``, ``keep_id`` (the canonical id from an earlier batch, or else the
        text's smallest id in this one), ``group_size`` (the text's row count in this batch), ``kept``, ``digest``
        and ``row_key``. The operation is idempotent, so a failed run is safe to retry.

        Null text is treated as empty, and texts are hashed in full regardless of length. Null ids have the lowest
        priority. Exactly one of a set of duplicate rows is kept. An empty batch returns no rows, and extra columns
        are ignored.
        """
        row_id = monotonically_increasing_id().alias("row_no")
        hashed = materialize(
            docs.select("doc_id", row_key(), text_digest().alias("digest"), row_id)
        )
        digest_groups = materialize(
            hashed.groupBy("digest").agg(
                F.min("doc_id").alias("first_id"),
                min_by("row_no", struct("row_key", "row_no")).alias("first_row_no"),
                count("*").alias("group_size"),
            )
        )
        self._append(self.unseen(digest_groups).select("digest", "first_id"))

        canonical_docs = digest_groups.join(self.entries().hint("merge"), "digest")
        is_canonical = (col("row_no") == col("first_row_no")) & col(
            "doc_id"
        ).eqNullSafe(col("keep_id"))
        joined = salted_join(hashed, canonical_docs, ["digest"])
        return joined.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            "digest",
            "row_key",
        )

    def compact_into(self, path: str, n_buckets: int | None = None) -> DigestIndex:
        """Compact the index into a new one at ``path`` with one file per bucket, as each batch adds a file per bucket."""
        compacted = DigestIndex(self._spark, path, n_buckets or self.n_buckets)
        compacted._append(compacted.unseen(self.entries()))
        return compacted

    def _append(self, entries: DataFrame) -> None:
        entries.repartition(self.n_buckets, "digest").write.insertInto(self._table)
