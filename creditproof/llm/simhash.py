"""Near-duplicate detection using SimHash fingerprints.

When the 64 bits are split into ``n`` bands, fingerprints within Hamming distance ``r`` match in at least ``n - r``.
Each combination of that many bands defines a hash table, and every near-duplicate pair shares a bucket in some table.
Oversized buckets are split again in the same way, on the bits that vary among their members. Bit-sliced comparison
finds the edges within each bucket, which are then merged into connected components. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from creditproof.llm.bit_slices import BITS, find_spanning_edges
from creditproof.llm.components import find_connected_components
from creditproof.llm.corpus import XXHASH_SEED, group_by_shard, map_text, row_key
from creditproof.operators.joins import lookup_join, salted_join, with_group_minimum
from creditproof.operators.rows import union_all
from creditproof.sources.workspace import materialize, write_temp_table

_TARGET_BUCKET_SIZE = 2_048
_MAX_MATCHING_BANDS = 4
_ROWS_PER_SHARD = 200_000
# Small enough to avoid overflowing the 16-bit counters.
_SHINGLES_PER_COUNT = 50_000


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased. Text shorter than a shingle forms a single shingle; text with no words returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(XXHASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the cluster),
    ``kept`` (true for one row per cluster, which has that id) and ``row_key``.

    Null and empty texts have fingerprint zero and are clustered normally; long texts are not truncated. Null
    ids sort last, and at most one copy of a duplicate row is kept. Empty input returns no rows, and extra
    columns are ignored.
    """
    fingerprint_col = map_text(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    ).alias("fingerprint")
    hashed_docs = materialize(
        docs.select("doc_id", row_key(), fingerprint_col).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    first_row = F.min(struct("row_key", "row_no", "doc_id")).alias("first_row")
    fingerprints = materialize(hashed_docs.groupBy("fingerprint").agg(first_row))

    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    components = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = with_group_minimum(
        components, "root", "fingerprint", leader=col("first_row")
    )
    return salted_join(
        hashed_docs, representatives.select("fingerprint", "leader"), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row_no") == col("leader.row_no")).alias("kept"),
        "row_key",
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 8_192
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connectivity as linking all pairs within ``max_distance``.

    Expects distinct ``fingerprint`` values, and compares them only within buckets from :func:`iter_bounded_buckets`.
    Tasks return spanning edges rather than all matching pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        high, low = find_spanning_edges(
            shard["fingerprint"].to_numpy(), shard["bucket"].to_numpy(), max_distance
        )
        return pa.table({"high": high, "low": low})

    def find_bucket_edges(members: DataFrame) -> DataFrame:
        n_cores = members.sparkSession.sparkContext.defaultParallelism
        n_shards = max(math.ceil(members.count() / _ROWS_PER_SHARD), n_cores)
        return group_by_shard(members, col("bucket"), n_shards).applyInArrow(
            find_shard_edges, "high bigint, low bigint"
        )

    return union_all(
        *map(
            find_bucket_edges,
            iter_bounded_buckets(fingerprints, max_distance, bucket_size),
        )
    )


def iter_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield ``(fingerprint, bucket)`` tables so every pair within ``max_distance`` shares a bucket in at least one.

    Given distinct fingerprints, each bucket has at most ``max(bucket_size, 2 ** max_distance)`` members. The varying
    bits of an oversized bucket are assigned round-robin to ``max_distance + 1`` bands. A near-duplicate pair matches
    in at least one band, so each band splits the bucket into smaller ones for the next table. Every split fixes more
    of the 64 bits, which bounds the number of tables.
    """
    masks = lit(build_table_masks(fingerprints.count(), max_distance)).cast(
        "array<bigint>"
    )
    masked = fingerprints.withColumn("mask", explode(masks))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    while True:
        members = masked.select("fingerprint", bucket)
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("n"), varying_bits
        )
        oversized = bucket_stats.filter(
            (col("n") > bucket_size) & (bit_count("varying") > max_distance)
        )
        oversized = write_temp_table(
            oversized.select(
                "bucket", _refine_masks(col("varying"), max_distance + 1).alias("masks")
            )
        )
        if oversized.isEmpty():
            yield members
            return
        members_with_masks = lookup_join(members, oversized, ["bucket"], "left")
        yield members_with_masks.filter(col("masks").isNull()).drop("masks")
        masked = write_temp_table(
            members_with_masks.select(
                "fingerprint", explode("masks").alias("mask")
            ).distinct()
        )


def _refine_masks(varying_bits: Column, n_bands: int) -> Column:
    """Assign the varying bits to bands round-robin and return one mask per band, each including all constant bits."""
    single_bits = lit((1 << np.arange(BITS, dtype=np.uint64)).view(np.int64).tolist())
    bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % n_bands == band)
        return aggregate(
            band_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_bands - 1)), build_mask)


def build_table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return a signed bitmask per table, using the fewest tables that keep buckets small. Recall is unaffected."""
    for n_bands in range(
        max_distance + 1, min(max_distance + _MAX_MATCHING_BANDS, BITS) + 1
    ):
        if n_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (
            BITS // n_bands * (n_bands - max_distance)
        ):
            break
    bands = [
        sum(1 << bit for bit in range(band, BITS, n_bands)) for band in range(n_bands)
    ]
    masks = [
        sum(matching_bands)
        for matching_bands in combinations(bands, n_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()
