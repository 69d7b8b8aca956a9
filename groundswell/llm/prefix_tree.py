"""A trie of ordered sets for batched set similarity search."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from groundswell.llm.ragged import lengths_to_offsets


class OrderedSets:
    """Sets whose tokens are sorted in a shared global order. ``sizes`` also counts tokens unique to a set."""

    def __init__(
        self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
    ) -> None:
        vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        self.sizes = sizes
        self._offsets = lengths_to_offsets(lengths)
        n_words = len(vocabulary) // 64 + 1
        self._row_bits = 64 * n_words
        self._entries = (
            np.repeat(np.arange(len(sizes)) * self._row_bits, lengths) + self._codes
        )
        self._bits = np.zeros((len(sizes), n_words), np.uint64)
        self._bits.put(*_to_sparse_bitset(self._entries))

    def tokens(self, set_id: int) -> np.ndarray:
        """Return the encoded tokens of one set."""
        return self._codes[self._offsets[set_id] : self._offsets[set_id + 1]]

    def count_held(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the size of each given set's intersection with ``tokens``."""
        word_indices, masks = _to_sparse_bitset(tokens)
        return np.bitwise_count(self._bits[set_ids[:, None], word_indices] & masks).sum(
            axis=1, dtype=np.int64
        )

    def count_after(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens that sort after ``token`` in each given set."""
        return self._offsets[set_ids + 1] - self._entries.searchsorted(
            set_ids * self._row_bits + token, side="right"
        )


@dataclass
class Node:
    """A trie node, labelled with a token sequence shared by all sets in its subtree."""

    label: np.ndarray
    first_set: int
    longest_rest: int
    ending: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: OrderedSets, set_ids: np.ndarray) -> Node:
    """Build a path-compressed trie of the sets with the given ids."""
    sorted_ids = sorted(
        set_ids.tolist(), key=lambda set_id: sets.tokens(set_id).astype(">u4").tobytes()
    )
    paths = [sets.tokens(set_id) for set_id in sorted_ids]
    prefix_lengths = [
        _common_prefix_length(*pair) for pair in itertools.pairwise(paths)
    ]
    roots: list[Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, start, stop, offset = stack.pop()
        depth = min(prefix_lengths[start : stop - 1], default=len(paths[start]))
        node = Node(
            paths[start][offset:depth],
            min(sorted_ids[start:stop]),
            max(map(len, paths[start:stop])) - depth,
        )
        siblings.append(node)
        split_points = [
            i + 1 for i in range(start, stop - 1) if prefix_lengths[i] == depth
        ]
        for child_start, child_stop in itertools.pairwise([start, *split_points, stop]):
            if len(paths[child_start]) == depth:
                node.ending.append(sorted_ids[child_start])
            else:
                stack.append((node.children, child_start, child_stop, depth))
    return roots[0]


def find_similar_sets(
    root: Node, sets: OrderedSets, probes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield indexed set ids with the higher-id probes that meet the Jaccard threshold, and their overlaps.

    Set ids must be assigned in ascending order of size. All probes traverse the trie together, and the
    overlap on a path is reused for every set below it. A probe is pruned from a subtree once that overlap
    plus the shorter of the two remaining lengths cannot meet the threshold even for the subtree's smallest set.
    """

    def meets_threshold(
        probes: np.ndarray, overlaps: np.ndarray, set_id: int
    ) -> np.ndarray:
        union_sizes = sets.sizes[probes] + sets.sizes[set_id] - overlaps
        return (probes > set_id) & (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )

    stack = [(root, probes, np.zeros(len(probes), np.int64))]
    while stack:
        node, probes, overlaps = stack.pop()
        if len(node.label):
            overlaps = overlaps + sets.count_held(probes, node.label)
        for set_id in node.ending:
            is_match = meets_threshold(probes, overlaps, set_id)
            yield set_id, probes[is_match], overlaps[is_match]
        if len(node.label) and node.children:
            max_overlaps = overlaps + np.minimum(
                sets.count_after(probes, node.label[-1]), node.longest_rest
            )
            is_candidate = meets_threshold(probes, max_overlaps, node.first_set)
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
        if len(probes):
            stack += ((child, probes, overlaps) for child in node.children)


def _to_sparse_bitset(sorted_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted bit positions to the indices of the nonzero 64-bit words and a bitmask for each."""
    word_indices = sorted_positions >> 6
    starts = np.flatnonzero(
        np.concatenate([[True], word_indices[1:] != word_indices[:-1]])
    )
    return word_indices[starts], np.bitwise_or.reduceat(
        1 << (sorted_positions & 63), starts
    ).view(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
