"""Tests that substring deduplication removes exactly the duplicated bytes, regardless of suffix partitioning."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditproof.llm import queries, suffix_dedup
from creditproof.llm.suffix_dedup import remove_duplicate_substrings
from creditproof.llm.suffix_sort import SuffixArray
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_document_rows,
    random_text,
    sample_rows,
)

FRAGMENTS = [b"\1", b"\xff", b"a" * 7, b"a" * 100]


def brute_force_dedup(rows, length):
    encoded_texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, *_), text in zip(rows, encoded_texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(text, keep_mask))


def assert_matches_brute_force(spark, rows, length=200, **options):
    deduped_rows = remove_duplicate_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.remainder))
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(b"".join), min_size=1)
)
def test_deep_shallow_sort_orders_strings_and_computes_lcp_lengths(strings):
    suffix_array = SuffixArray(strings)
    assert [strings[i] for i in suffix_array.order] == sorted(strings)
    for lcp_length, (previous, current) in zip(
        suffix_array.shared[1:], pairwise(sorted(strings))
    ):
        assert min(lcp_length, len(current)) == len(
            os.path.commonprefix([previous, current])
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, n_bytes, spans, remainder in brute_force_dedup(
            sample_rows(sample_dir), 200
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)


def test_edge_case_rows_and_duplicates_near_length_threshold(spark):
    at_threshold, too_short, split_passage, other_passage = (
        random_text(seed, 99)[:200] for seed in range(10, 14)
    )
    texts = [
        *(f"A{at_threshold}B", f"C{at_threshold}{other_passage}", f"D{other_passage}E"),
        *(f"A{too_short[1:]}B", f"C{too_short[1:]}D"),
        *(split_passage, split_passage[:100], split_passage[100:]),
        *(
            "x" * 200,
            "y" * 201,
            "\0" * 5_000,
            f"{random_text(14)} {'Was ' * 300}{random_text(15)}",
        ),
        *(
            f"{random_text(16)}é",
            f"{random_text(16)}è",
            f"{random_text(17)}|{random_text(18)}|{random_text(17)}",
        ),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + make_document_rows(texts))


@pytest.mark.parametrize("length", [1, 14])
def test_dense_random_duplicates_across_blocks(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_PER_BLOCK", 50)
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(30)]
    assert_matches_brute_force(spark, make_document_rows([*texts, "aXa"]), length)


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_skewed_buckets_misses_no_duplicates(spark):
    rng = random.Random(1)
    long_passage = random_text(1, 50)
    short_passage = random_text(2, 40)[:194]

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randrange(150)))

    texts = [
        make_noise() + rng.choice([long_passage, short_passage]) + make_noise()
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts + texts[:3]), bucket_size=10
    )


def test_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []
