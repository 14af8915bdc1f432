"""Tests that SimHash fingerprints, near-duplicate edges and connected components match brute-force results."""

import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from creditproof.llm import queries
from creditproof.llm.bit_slices import find_pairs_within_radius
from creditproof.llm.components import find_connected_components
from creditproof.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    find_near_duplicates,
    iter_bounded_buckets,
    build_table_masks,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, sample_rows, split_words


def brute_force_fingerprint(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return set(
        zip(
            *np.nonzero(
                np.tril(np.bitwise_count(values[:, None] ^ values) <= radius, -1)
            )
        )
    )


def brute_force_components(labels, edges):
    labels = list(labels)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def random_walk(n_steps):
    """Generate distinct fingerprints by repeatedly flipping a few bits of a randomly chosen earlier one."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    for _ in range(n_steps):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize(
    "text", ["", "One", "ÄB  c\td", "a b c d e", "la " * 70_000], ids=len
)
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode()) % 2**64 == brute_force_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 12])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = [0, *random_walk(2_000)]
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints)), radius
    )
    assert {
        pair for batch in batches for pair in zip(*batch)
    } == brute_force_close_pairs(fingerprints, radius)


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**11, 10**15])
def test_any_four_flipped_bits_leave_at_least_one_table_key_unchanged(n_fingerprints):
    masks = build_table_masks(n_fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.usefixtures("without_broadcasts")
def test_oversized_buckets_preserve_connected_components(spark):
    fingerprints = random_walk(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(signed), "fingerprint bigint").checkpoint(),
        4,
        bucket_size=5,
    )
    roots = dict(find_connected_components(edges_df).collect())
    assert [roots.get(value, value) for value in signed] == brute_force_components(
        signed, brute_force_close_pairs(fingerprints, 4)
    )


def test_dense_cluster_splits_into_bounded_buckets_covering_all_close_pairs(spark):
    rng = random.Random(5)
    fingerprints = list(
        {
            sum(1 << bit for bit in range(3, 64, 3) if rng.random() < 0.3)
            for _ in range(2_000)
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    tables = list(
        iter_bounded_buckets(
            spark.createDataFrame(zip(signed), "fingerprint bigint").checkpoint(),
            4,
            100,
        )
    )
    buckets_by_fingerprint = defaultdict(set)
    for table_index, table in enumerate(tables):
        rows = table.collect()
        assert all(
            size <= 100 for size in Counter(bucket for _, bucket in rows).values()
        )
        for value, bucket in rows:
            buckets_by_fingerprint[value].add((table_index, bucket))
    assert len(tables) > 2
    assert all(
        buckets_by_fingerprint[signed[a]] & buckets_by_fingerprint[signed[b]]
        for a, b in brute_force_close_pairs(fingerprints, 4)
    )


def test_long_chain_is_one_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "high long, low long",
    )
    assert dict(find_connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 300), 0
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    doc_ids, fingerprints = zip(
        *(
            (doc_id, brute_force_fingerprint(text))
            for doc_id, text, *_ in sample_rows(sample_dir)
        )
    )
    components = brute_force_components(
        doc_ids, brute_force_close_pairs(fingerprints, 4)
    )
    assert len(set(components)) < len(set(fingerprints))
    expected = zip(doc_ids, map("{:016x}".format, fingerprints), components)
    assert_same_rows(queries.simhash_components(spark, sample_dir).collect(), expected)


def test_edge_case_rows(odd_docs):
    actual = [
        (row.doc_id, row.fingerprint % 2**64, *row[2:4])
        for row in find_near_duplicates(odd_docs).collect()
    ]
    components = [1, 1, 1, 4, 5, 5, 5, 4, 1, 7, 8]
    keep_flags = [True, False, False, True, True, False, True, False, False, True, True]
    expected = [
        (row[0], brute_force_fingerprint(row[1]), *rest)
        for row, *rest in zip(EDGE_CASE_ROWS, components, keep_flags)
    ]
    assert_same_rows(actual, expected)


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
