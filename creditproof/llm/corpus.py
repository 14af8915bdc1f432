"""Corpus table schemas and the text, tokenization, URL and row key helpers shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import AtomicType, DataType

from creditproof.operators.joins import fits_broadcast
from creditproof.operators.rows import latest_per_key
from creditproof.session import task_count
from creditproof.sources.tables import table_path
from creditproof.sources.workspace import write_temp_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Words are separated by ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The seed used by Spark's ``xxhash64``, for Python code that must produce the same hashes.
XXHASH_SEED = 42

MAX_ID = 2**63 - 1

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or duplicated. Sorts by id, nulls last."""
    sort_id = coalesce(col("doc_id"), lit(MAX_ID))
    return struct(
        sort_id.alias("id"), xxhash64("doc_id", text_or_empty()).alias("content")
    ).alias("row_key")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``), or an empty string."""
    host = regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or an empty string."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def map_text(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each document's full text using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return map_batch.asNondeterministic()(text_or_empty().cast("binary"))


def group_by_shard(df: DataFrame, hash_col: Column, n_shards: int) -> GroupedData:
    """Group rows into shards by hash. Shards are assigned to tasks round-robin, as hash partitioning would be skewed."""
    sharded = df.withColumn("shard", pmod(hash_col, lit(n_shards)).cast("int"))
    return sharded.repartitionById(
        min(n_shards, task_count(df.sparkSession)), "shard"
    ).groupBy("shard")


def hash_sample(docs: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of about ``size`` distinct rows, or all distinct rows if there are fewer."""
    n_rows = max(docs.count(), 1)
    return docs.where(pmod(xxhash64(*docs.columns), lit(n_rows)) < size).distinct()


def apply_verdicts(docs: DataFrame, verdicts: DataFrame, n_copies: Column) -> DataFrame:
    """Apply an operator's ``verdicts`` by emitting each row of ``docs`` ``n_copies`` times (true counts as 1).

    Only verdicts that change the output are joined. If they are small enough to broadcast and there are no duplicate
    rows to merge, the documents are not shuffled. Otherwise they are shuffled once.

    Rows with the same ``doc_id`` and text are treated as one document and their verdicts are summed, with null as
    zero. Rows without a verdict are unchanged. All columns of ``docs`` are preserved, regardless of their names.
    """
    copy_counts = verdicts.groupBy("row_key").agg(
        zeroifnull(F.sum(n_copies.cast("int"))).alias("copies"),
        (count("*") > 1).alias("repeated"),
    )
    changes = write_temp_table(copy_counts.where("copies != 1 OR repeated"))
    # A join key type mismatch, even in nullability alone, would reshuffle the deduplicated rows.
    join_key = row_key().cast(changes.schema["row_key"].dataType)
    keyed = docs.select(join_key.alias("row_key"), struct("*").alias("row"))
    if not changes.where("repeated").isEmpty():
        atomic_cols = [
            col("row")[field.name]
            for field in docs.schema
            if isinstance(field.dataType, AtomicType)
        ]
        keyed = latest_per_key(
            keyed.withColumn("tie_break", xxhash64(*atomic_cols)),
            ["row_key"],
            ["tie_break"],
        )
    changes = changes.drop("repeated")
    joined = keyed.join(
        changes.hint("broadcast" if fits_broadcast(changes) else "merge"),
        "row_key",
        "left",
    )
    retained = joined.fillna({"copies": 1}).where("copies > 0")
    return retained.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
