"""Tests that every token is packed exactly once and that the optimized algorithms match reference implementations."""

import json
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditproof.llm import queries, tokenizing
from creditproof.llm.packing import first_fit_decreasing, pack_documents, to_sequences
from creditproof.llm.tokenizing import Encoder, default_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_document_rows,
    random_text,
    sample_rows,
)

TOKENIZER_JSON = Path(default_tokenizer_path()).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\u00a0\u3000aé1.,!'\U0001f600",
    "'s",
    "the",
    "<|endoftext|>",
]


def token_bytes(text):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def group_contiguous_pieces(pieces, key_col, order_col):
    """Group pieces by `key_col`, sorted by `order_col`, and assert that each group is contiguous from zero."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[order_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def assert_round_trip(pieces, rows, capacity):
    assert all(
        group[-1].offset + group[-1].length <= capacity
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    )
    reassembled = [
        (group[0].doc_id, b"".join(p.ids for p in group))
        for group in group_contiguous_pieces(pieces, "row_id", "start").values()
    ]
    assert_same_rows(
        reassembled, [(doc_id, token_bytes(text)) for doc_id, text, *_ in rows]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_by_distinct_words_matches_tokenizer(texts):
    encoded = ENCODER.encode(pa.array(["sliced off", *texts], pa.large_string())[1:])
    assert [ids.tolist() for ids in encoded] == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        ["", random_text(1, 3), random_text(2, 50), "", random_text(3, 4), "a", ""],
    ],
    ids=len,
)
def test_encoding_in_small_batches_matches_tokenizer(texts, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_PER_PORTION", 16)
    encoded = ENCODER.encode(pa.array(["left out", *texts], pa.large_string())[1:])
    assert [ids.tolist() for ids in encoded] == [
        TOKENIZER.encode(text).ids for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    strip_normalizer = {"type": "Strip", "strip_left": True, "strip_right": True}
    tokenizer_json = json.dumps(
        json.loads(TOKENIZER_JSON) | {"normalizer": strip_normalizer}
    )
    (ids,) = Encoder(tokenizer_json).encode(
        pa.array([" two words "], pa.large_string())
    )
    assert ids.tolist() == TOKENIZER.encode("two words").ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_naive_first_fit_decreasing(sizes):
    bin_loads = [0] * len(sizes)
    expected = [None] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert first_fit_decreasing(sizes, 20) == expected


def test_sample_corpus_is_packed_with_high_utilization(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    tokens = {doc_id: token_bytes(text) for doc_id, text, *_ in sample_rows(sample_dir)}
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids in tokens.items():
        assert (
            sum(piece.length for piece in by_document[doc_id])
            == by_document[doc_id][0].doc_tokens
            == len(ids) // 4
        )
        assert all(
            p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)])
            for p in by_document[doc_id]
        )
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * len(
        group_contiguous_pieces(pieces, "sequence_id", "offset")
    )


@pytest.mark.parametrize("group_bytes", [500, 10**7])
def test_edge_case_rows(odd_docs, group_bytes):
    assert_round_trip(
        pack_documents(odd_docs, group_bytes=group_bytes).collect(),
        EDGE_CASE_ROWS,
        1024,
    )


def test_empty_input(no_docs):
    assert to_sequences(pack_documents(no_docs)).collect() == []


def test_preserves_heavily_duplicated_rows(spark):
    rows = (
        make_document_rows([random_text(1, 5), random_text(2, 5), random_text(3, 5)])
        * 400
    )
    assert_round_trip(
        pack_documents(
            make_documents(spark, rows), sequence_length=64, group_bytes=2_000
        ).collect(),
        rows,
        64,
    )


def test_output_is_independent_of_partitioning(odd_docs):
    assert_same_rows(
        pack_documents(odd_docs).collect(),
        pack_documents(odd_docs.repartition(5)).collect(),
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    token_id = TOKENIZER.token_to_id("Ġa")
    for n_words, padding in ((3, []), (4, [9, 9, 9])):
        pieces_df = pack_documents(
            make_documents(spark, make_document_rows([" a" * n_words])),
            sequence_length=8,
        )
        (sequence,) = to_sequences(pieces_df, sequence_length=8, padding_id=9).collect()
        assert (
            np.frombuffer(sequence.ids, "<u4").tolist()
            == [token_id] * n_words + [0] + padding
        )
