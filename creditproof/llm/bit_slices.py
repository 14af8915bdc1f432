"""Bit-sliced Hamming distance search over the fingerprints in one task, with 64 comparisons per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_PASS = 16_384


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 k + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = [
        np.packbits((padded >> bit & 1).astype(bool), bitorder="little")
        for bit in range(BITS)
    ]
    return np.stack(planes).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(later, earlier)`` index pairs for same-bucket fingerprints within Hamming ``radius``.

    ``fingerprints`` must be unsigned and ``buckets`` must be sorted. A block of 64 may overlap the previous bucket.
    Pairs found there are still within the radius, so they are returned too.
    """
    planes = to_bit_planes(fingerprints)
    positions = np.arange(len(fingerprints))
    n_blocks = positions // _LANES - buckets.searchsorted(buckets) // _LANES + 1
    end_offsets = n_blocks.cumsum()
    for start in range(0, n_blocks.sum(), _BLOCKS_PER_PASS):
        comparisons = np.arange(start, min(start + _BLOCKS_PER_PASS, end_offsets[-1]))
        query_idx = end_offsets.searchsorted(comparisons, "right")
        block_offsets = end_offsets[query_idx] - 1 - comparisons
        block_idx = query_idx // _LANES - block_offsets
        earlier_masks = np.where(
            block_offsets, _ALL_LANES, (1 << (query_idx % _LANES).astype(np.uint64)) - 1
        )
        match_idx, match_masks = _compare_blocks(
            planes, fingerprints[query_idx], block_idx, earlier_masks, radius
        )
        hits, lanes = np.nonzero(
            np.unpackbits(match_masks.view(np.uint8), bitorder="little").reshape(
                -1, _LANES
            )
        )
        yield query_idx[match_idx[hits]], block_idx[match_idx[hits]] * _LANES + lanes


def find_spanning_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the matching pairs as ``(high, low)`` edges, at most one per signed fingerprint."""
    order = np.argsort(buckets)
    unique_fingerprints, node_ids = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for left, right in find_pairs_within_radius(
        fingerprints[order].view(np.uint64), buckets[order], radius
    ):
        left, right = node_ids[left], node_ids[right]
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_root_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    return (
        unique_fingerprints[non_root_nodes],
        unique_fingerprints[roots[non_root_nodes]],
    )


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the active lanes of its block and return the matching indices and lane masks.

    ``counter_bits[d]`` holds bit ``d`` of 64 Hamming distances. A carry-save adder consumes two planes at a time.
    A block is pruned as soon as all its lanes exceed the radius, usually after a third of the planes.
    """
    active_idx = np.arange(len(queries))
    counter_bits = np.zeros((max(radius.bit_length(), 1), len(queries)), np.uint64)
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][block_idx] ^ (queries >> plane & 1) * _ALL_LANES
            for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counter_bits[0] & partial_sum
        counter_bits[0] ^= partial_sum
        for counter_bit in counter_bits[1:]:
            counter_bit[:], carry = counter_bit ^ carry, counter_bit & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            lane_masks &= ~_lanes_exceeding_radius(counter_bits, radius)
            keep = np.flatnonzero(lane_masks)
            active_idx, queries, block_idx, lane_masks = (
                active_idx[keep],
                queries[keep],
                block_idx[keep],
                lane_masks[keep],
            )
            counter_bits = counter_bits.take(keep, axis=1)
    return active_idx, lane_masks


def _lanes_exceeding_radius(counter_bits: np.ndarray, radius: int) -> np.ndarray:
    """Return a bitmask of the lanes whose distance counters exceed ``radius``."""
    exceeds = np.zeros_like(counter_bits[0])
    for position, counter_bit in enumerate(counter_bits):
        exceeds = (
            exceeds & counter_bit if radius >> position & 1 else exceeds | counter_bit
        )
    return exceeds
