"""Packing tokenized documents into training sequences by first-fit decreasing."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditproof.llm.corpus import group_by_shard, text_or_empty
from creditproof.llm.tokenizing import Encoder, default_tokenizer_path
from creditproof.operators.joins import salts_needed
from creditproof.sources.workspace import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "row_id": pa.int64(),
    }
)
_IDS_PER_GROUP = 2**32
_ROW_OVERHEAD_BYTES = 128
_PIECES_PER_BATCH = 1_000


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity and return the bin index and the item's offset."""
        free_capacity, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_capacity[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_capacity[node]
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's bin index and offset in O(n log n). Items of equal size are placed in input order."""
    bins = CapacityTree(len(sizes), capacity)
    placements = {
        item: bins.place(sizes[item])
        for item in sorted(range(len(sizes)), key=lambda item: -sizes[item])
    }
    return [placements[item] for item in range(len(sizes))]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    separator_id: int = 0,
    group_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)``, append ``separator_id`` and pack the tokens into sequences of bounded length.

    Documents are split only at multiples of ``sequence_length``. They are hash-partitioned into groups of about
    ``group_bytes`` of text, and each group is tokenized and packed independently, so the only shuffle moves text,
    which is smaller than its token ids. Returns one row per piece: ``doc_id``, ``start`` (in the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` (unique, not
    consecutive), ``offset`` (in the sequence) and ``row_id``, which is shared by the pieces of one input row.

    Null or empty text yields only the separator, and long text spans as many sequences as needed. Rows with null
    or duplicate ids are all packed. Ties are broken by a hash seeded with ``seed``. Empty input returns no rows,
    and other columns are ignored.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    # Workers reuse their copy of a broadcast value across tasks, so it also serves as a per-worker encoder cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    rows = rows.withColumn("luck", xxhash64("doc_id", "text", lit(seed)))
    sizes = materialize(
        rows.select(
            "luck", (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("n_bytes")
        )
    )
    n_groups = math.ceil((sizes.agg(F.sum("n_bytes")).first()[0] or 1) / group_bytes)
    n_salts = salts_needed(sizes, ["luck"])
    salt = lit(0) if n_salts is None else spark_partition_id() % n_salts

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(worker_state.value)
        next_row_id = next_sequence_id = key[0].as_py() * _IDS_PER_GROUP
        for group in _iter_bounded_tables(batches, 2 * group_bytes):
            pieces = _tokenize_and_split(
                group, encoder, sequence_length, separator_id, next_row_id
            )
            placements = first_fit_decreasing(
                [piece["length"] for piece in pieces], sequence_length
            )
            for piece, (bin_index, offset) in zip(pieces, placements):
                piece.update(sequence_id=next_sequence_id + bin_index, offset=offset)
            for start in range(0, len(pieces), _PIECES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    pieces[start : start + _PIECES_PER_BATCH], _PIECE_SCHEMA
                )
            next_row_id += group.num_rows
            next_sequence_id += max(placements)[0] + 1

    return group_by_shard(rows, xxhash64("luck", salt), n_groups).applyInArrow(
        pack_group, from_arrow_schema(_PIECE_SCHEMA)
    )


def to_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into ``(sequence_id, n_tokens, offsets, ids)``.

    ``offsets`` holds each piece's start position. The ids are padded to ``sequence_length`` unless the token count
    is a power of two, since those sequences can be batched with others of the same length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad(
        token_ids,
        (length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(padding_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _get_encoder(state: dict) -> Encoder:
    if "encoder" not in state:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        state["encoder"] = Encoder(state["definition"])
    return state["encoder"]


def _iter_bounded_tables(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Buffer a group's batches into tables, flushing at ``max_bytes`` in case duplicate rows have skewed the group."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(batch.nbytes for batch in buffer) >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokenize_and_split(
    group: pa.Table,
    encoder: Encoder,
    sequence_length: int,
    separator_id: int,
    first_row_id: int,
) -> list[dict]:
    """Tokenize a group's documents and split them into pieces, sorted by hash to be independent of input order."""
    encoded = encoder.encode(group["text"].cast(pa.large_string()).combine_chunks())
    doc_ids, pieces = group["doc_id"].to_pylist(), []
    for row_id, row_index in enumerate(
        np.argsort(group["luck"].to_numpy()), first_row_id
    ):
        ids = np.append(encoded[row_index], separator_id).astype(_TOKEN_ID_DTYPE)
        doc_metadata = {
            "doc_id": doc_ids[row_index],
            "row_id": row_id,
            "doc_tokens": len(ids),
        }
        for start in range(0, len(ids), sequence_length):
            piece_ids = ids[start : start + sequence_length]
            pieces.append(
                doc_metadata
                | {"start": start, "length": len(piece_ids), "ids": piece_ids.tobytes()}
            )
    return pieces
