"""Exact substring deduplication using a sparse suffix array that is sorted per bucket.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the position with the lowest
hash in its first two thirds, so identical windows have the same anchor offset, called the *lead*. Consecutive
windows that share an anchor form a *passage*. Only the suffixes at anchors and the reversed prefixes before them
are sorted; two windows match if they share a long enough common prefix in both sort orders. The *core* of a
passage is a byte range common to all of its windows, and is the key used to partition suffixes across tasks.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    encode,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from creditproof.llm.corpus import group_by_shard, map_text, row_key, text_or_empty
from creditproof.llm.suffix_sort import SuffixArray
from creditproof.operators.joins import lookup_join, salted_join
from creditproof.sources.workspace import materialize, write_temp_table

_PASSAGE_FIELDS = ("core", "first", "n_windows", "lead", "copies")
_WINDOWS_PER_BLOCK = 2**20
_POSITION_MASK = np.uint64(2**32 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPLIT_FACTOR = 12
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_size: int = 25_000
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once across the ``(doc_id, text)`` rows.

    Matches are exact, never cross document boundaries and may overlap. All occurrences are removed. Each task
    sorts about ``bucket_size`` suffixes at a time; larger buckets are split without affecting the result. Returns
    one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, as ``start`` and
    exclusive ``end``) and ``remainder`` (the remaining UTF-8 bytes). A span may end inside a multi-byte character.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are not truncated.
    Rows with null or duplicate ids are processed normally, so a duplicate row counts as duplicate text. Empty
    input returns no rows, and extra columns are ignored.
    """
    texts = docs.select(
        "doc_id", row_key(), text_or_empty().cast("binary").alias("content")
    )
    candidates = texts.join(_find_candidate_passages(docs, length), "row_key").select(
        "row_key", "content", inline("cuts")
    )
    passages = candidates.select(
        col("row_key").alias("owner"),
        "first",
        "lead",
        "copies",
        ((col("copies") - 1) * col("n_windows")).alias("stretch"),
        _byte_substring("content", col("first"), col("n_windows") + length - 1).alias(
            "passage"
        ),
    )
    spans = write_temp_table(
        _merge_runs(
            _find_duplicate_runs(
                passages, length, _anchor_search_width(length), bucket_size
            ),
            length,
        )
    )

    n_bytes = F.length("content").cast("bigint")
    retained_segments = zip_with(
        array_prepend("end", 0),
        array_append("start", n_bytes),
        lambda start, end: decode(
            _byte_substring("content", start, end - start), _SINGLE_BYTE_CHARSET
        ),
    )
    return texts.join(spans, "row_key", "left").select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        coalesce(arrays_zip("start", "end"), array()).alias("spans"),
        coalesce(
            encode(array_join(retained_segments, ""), _SINGLE_BYTE_CHARSET), "content"
        ).alias("remainder"),
    )


def _anchor_search_width(length: int) -> int:
    """Return the number of leading positions in a window that are searched for its anchor."""
    return max(2 * length // 3, 1)


def _byte_substring(column: str, start: Column, n_bytes: Column) -> Column:
    return substring(column, (start + 1).cast("int"), n_bytes.cast("int"))


def _find_candidate_passages(docs: DataFrame, length: int) -> DataFrame:
    """Locate each document's passages whose core hash is not unique. Only these can contain duplicates."""
    schema = ", ".join(f"{name} array<bigint>" for name in _PASSAGE_FIELDS)
    extracted = docs.select(
        row_key(),
        map_text(partial(_extract_passages, length=length), schema).alias("cuts"),
    )
    passages = write_temp_table(
        extracted.select("row_key", "cuts.*").select(
            "row_key", inline(arrays_zip(*_PASSAGE_FIELDS))
        )
    )
    duplicate_cores = write_temp_table(
        passages.groupBy("core")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("core")
    )
    candidates = salted_join(passages, duplicate_cores, ["core"], "left_semi").groupBy(
        "row_key"
    )
    return write_temp_table(
        candidates.agg(
            sort_array(collect_set(struct(*_PASSAGE_FIELDS[1:]))).alias("cuts")
        )
    )


def _extract_passages(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Return the ``_PASSAGE_FIELDS`` arrays for a text, run-length encoding repeated passages (as in periodic text)."""
    records = []
    previous_passage = None
    core_bytes = length - _anchor_search_width(length) + 1
    for block_start in range(0, len(text) - length + 1, _WINDOWS_PER_BLOCK):
        anchors = _compute_anchors(
            text[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1], length
        )
        change_points = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        boundaries = (block_start + change_points).tolist()
        for start, end, anchor in zip(
            boundaries,
            boundaries[1:],
            (block_start + anchors[change_points[:-1]]).tolist(),
        ):
            passage = text[start : end + length - 1]
            if passage == previous_passage:
                records[-1][-1] += 1
            else:
                core_hash = xxh3_64_intdigest(text[anchor : anchor + core_bytes]) >> 1
                records.append([core_hash, start, end - start, anchor - start, 1])
            previous_passage = passage
    return tuple(np.array(records, np.int64).reshape(-1, len(_PASSAGE_FIELDS)).T)


def _compute_anchors(text: bytes, length: int) -> np.ndarray:
    """Return each window's anchor, using a sliding minimum (computed by doubling) over position-tagged hashes."""
    search_width = _anchor_search_width(length)
    n_positions = len(text) - length + search_width
    hashed_bytes = min(length - search_width + 1, 8)
    ngrams = np.ndarray(n_positions, "<u8", text + bytes(8), strides=(1,)) << 8 * (
        8 - hashed_bytes
    )
    min_hashes = ngrams * _GOLDEN_RATIO & ~_POSITION_MASK | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    while step := min(width, search_width - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return (min_hashes & _POSITION_MASK).view(np.int64)


def _find_duplicate_runs(
    passages: DataFrame, length: int, band_width: int, bucket_size: int
) -> DataFrame:
    """Return the runs of duplicate windows in ``passages`` as ``(owner, first, n_windows)``.

    The leads of a passage's windows fall in a single band of size ``band_width``. Identical passages are
    deduplicated before the shuffle. A bucket can still be oversized when frequently quoted text appears in many
    different contexts; it is then split recursively into narrower bands, whose cores are longer and therefore more
    selective. At a band width of one, the core is the whole window.
    """
    passages = write_temp_table(passages).withColumn("digest", _passage_digest())
    core = _byte_substring(
        "passage", col("lead") % band_width, lit(length - band_width + 1)
    )
    deduplicated = passages.groupBy("passage", "lead").agg(
        F.sum("copies").alias("copies")
    )
    deduplicated = write_temp_table(
        deduplicated.withColumn(
            "bucket", xxhash64(core, floor(col("lead") / band_width))
        )
    )
    oversized_buckets = materialize(
        deduplicated.groupBy("bucket")
        .count()
        .filter(col("count") > bucket_size)
        .select("bucket")
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_duplicate_runs_in_shard(shard, length)

    n_shards = max(
        math.ceil(deduplicated.count() / bucket_size),
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    sortable_passages = lookup_join(
        deduplicated, oversized_buckets, ["bucket"], "left_anti"
    )
    shards = group_by_shard(sortable_passages, col("bucket"), n_shards)
    runs = shards.applyInArrow(
        search_shard, "digest binary, skipped bigint, n_windows bigint"
    )
    if not oversized_buckets.isEmpty():
        next_band_width = math.ceil(band_width / _SPLIT_FACTOR)
        subpassages = _split_passages(
            lookup_join(deduplicated, oversized_buckets, ["bucket"], "left_semi"),
            length,
            next_band_width,
        )
        runs = runs.union(
            _find_duplicate_runs(subpassages, length, next_band_width, bucket_size)
        )
    return salted_join(passages, runs, ["digest"]).select(
        "owner",
        (col("first") + col("skipped")).alias("first"),
        (col("n_windows") + col("stretch")).alias("n_windows"),
    )


def _passage_digest() -> Column:
    return unhex(sha2("passage", 256))


def _split_passages(passages: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split passages where the lead crosses a multiple of ``band_width``, setting ``owner`` to the parent's digest."""
    lead = col("lead")
    band_start = col("band") * band_width
    last_lead = lead - F.length("passage") + length
    part_lead = least(lead, band_start + band_width - 1)
    part_last_lead = greatest(last_lead, band_start)
    return passages.withColumn(
        "band",
        explode(sequence(floor(last_lead / band_width), floor(lead / band_width))),
    ).select(
        _passage_digest().alias("owner"),
        (lead - part_lead).alias("first"),
        part_lead.alias("lead"),
        "copies",
        lit(0).alias("stretch"),
        _byte_substring(
            "passage", lead - part_lead, part_lead - part_last_lead + length
        ).alias("passage"),
    )


def _find_duplicate_runs_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find the runs of duplicate windows in a shard of distinct passages. The shard must hold complete buckets."""
    passages = shard["passage"].to_pylist()
    leads = shard["lead"].to_numpy()
    counts = shard["copies"].to_numpy()
    suffixes = SuffixArray([passage[lead:] for passage, lead in zip(passages, leads)])
    reversed_prefixes = SuffixArray(
        [passage[:lead][::-1] for passage, lead in zip(passages, leads)]
    )
    last_leads = leads - np.fromiter(map(len, passages), np.int64) + length
    is_duplicate = np.zeros((len(passages), leads.max() + 1), bool)
    for lead in range(last_leads.min(), leads.max() + 1):
        rows = np.flatnonzero((last_leads <= lead) & (lead <= leads))
        window_keys = (
            suffixes.classes(length - lead)[rows] << 32
            | reversed_prefixes.classes(lead)[rows]
        )
        window_ids = np.unique(window_keys, return_inverse=True)[1]
        rows = rows[np.bincount(window_ids, counts[rows])[window_ids] > 1]
        is_duplicate[rows, leads[rows] - lead] = True
    rows, boundaries = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    digests = pa.array(
        [hashlib.sha256(passages[row]).digest() for row in rows[::2]], pa.binary()
    )
    return pa.table({"digest": digests, "skipped": starts, "n_windows": ends - starts})


def _merge_runs(runs: DataFrame, length: int) -> DataFrame:
    """Merge each document's window runs into maximal byte spans, returned as ``start`` and ``end`` arrays."""
    spans = runs.select(
        "owner", "first", col("first") + col("n_windows") + length - 1
    ).distinct()
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.toDF("row_key", "start", "end").withColumn(
        "reached", F.max("end").over(preceding_rows)
    )
    is_new_span = col("reached").isNull() | (col("start") > col("reached"))
    return spans.groupBy("row_key").agg(
        sort_array(collect_list(when(is_new_span, col("start")))).alias("start"),
        array_append(
            sort_array(collect_list(when(is_new_span, col("reached")))), F.max("end")
        ).alias("end"),
    )
