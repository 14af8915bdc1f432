"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The quicksort treats eight bytes as one character. Ties that remain at the character limit go to a blind trie.
_CHARACTER_BYTES = 8
_MAX_QUICKSORT_CHARACTERS = 12


class SuffixArray:
    """The sort order of byte strings, with the longest common prefix (LCP) length of each adjacent pair.

    Strings are zero-padded to a common width, so their lengths should be similar and bounded.
    """

    def __init__(self, strings: Sequence[bytes]) -> None:
        width = (max(map(len, strings)) // _CHARACTER_BYTES + 1) * _CHARACTER_BYTES
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        self.order, groups = _multikey_quicksort(
            padded.view(">u8")[:, :_MAX_QUICKSORT_CHARACTERS].astype(np.uint64)
        )
        group_sizes = np.bincount(groups)
        for start in np.flatnonzero(group_sizes > 1):
            tied_indices = self.order[start : start + group_sizes[start]]
            tied_indices[:] = tied_indices[
                _blind_trie_order([row.tobytes() for row in padded[tied_indices]])
            ]

        sorted_strings = padded[self.order]
        mismatches = sorted_strings[1:] != sorted_strings[:-1]
        mismatches[:, -1] = True
        self.shared = np.append(0, mismatches.argmax(axis=1))
        self._rank = np.empty_like(self.order)
        self._rank[self.order] = np.arange(len(strings))

    def classes(self, depth: int) -> np.ndarray:
        """Return an equivalence class id per string. Strings with the same first ``depth`` bytes share an id."""
        return np.cumsum(self.shared < depth)[self._rank]


def _multikey_quicksort(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows and, for each sorted position, the start of its group of equal rows.

    Each pass does a three-way partition of every unsorted group. Rows equal to the pivot advance one character.
    """
    order = np.arange(len(characters))
    active_positions = np.arange(len(characters))
    groups = np.zeros_like(order)
    depths = np.zeros_like(order)
    rng = np.random.default_rng(0)
    while active_positions.size:
        group = groups[active_positions]
        depth = depths[active_positions]
        pivot = characters[
            order[group + rng.integers(2**31) % np.bincount(group)[group]], depth
        ]
        character = characters[order[active_positions], depth]
        side = (character >= pivot).astype(np.int64) + (character > pivot)
        partition = 3 * group + side
        sizes = np.bincount(partition)
        partition_start = (sizes.cumsum() - sizes)[partition]
        target_indices = partition_start.copy()
        for members in (np.flatnonzero(side == side_id) for side_id in range(3)):
            target_indices[members] += np.arange(len(members)) - partition[
                members
            ].searchsorted(partition[members])
        new_positions = active_positions[target_indices]
        depth = depth + (side == 1)
        order[new_positions], groups[new_positions], depths[new_positions] = (
            order[active_positions],
            active_positions[partition_start],
            depth,
        )
        is_active = np.empty(len(active_positions), bool)
        is_active[target_indices] = (sizes[partition] > 1) & (
            depth < characters.shape[1]
        )
        active_positions = active_positions[is_active]
    return order, groups


class _TrieNode(NamedTuple):
    """A blind trie node. Stores the byte offset at which its children differ, but not the skipped bytes."""

    depth: int
    children: dict[int, _TrieNode | list[int]]


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    """Return the sort order of equal-length strings, with one full comparison each regardless of shared prefixes."""
    sentinel = {0: [0]}
    for index, string in enumerate(strings[1:], 1):
        node = sentinel[0]
        while isinstance(node, _TrieNode):
            node = node.children.get(string[node.depth]) or next(
                iter(node.children.values())
            )
        closest = strings[node[0]]
        if string == closest:
            node.append(index)
            continue
        depth = (
            len(string)
            - ((int.from_bytes(string) ^ int.from_bytes(closest)).bit_length() + 7) // 8
        )
        parent, edge = sentinel, 0
        while isinstance(node := parent[edge], _TrieNode) and node.depth < depth:
            parent, edge = node.children, string[node.depth]
        if not isinstance(node, _TrieNode) or node.depth > depth:
            parent[edge] = node = _TrieNode(depth, {closest[depth]: node})
        node.children[string[depth]] = [index]
    return list(_iter_leaves(sentinel[0]))


def _iter_leaves(root: _TrieNode | list[int]) -> Iterator[int]:
    stack = [root]
    while stack:
        if isinstance(node := stack.pop(), _TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            yield from node
