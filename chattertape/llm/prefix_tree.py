"""Exact Jaccard similarity self-join of one bounded group of sets, using a prefix tree.

Each set, sorted in global token order, is a path in a compressed trie. All sets traverse the trie
together as probes. A probe's overlap with an edge is computed once and shared by all sets below
that edge, and the probe is pruned from a subtree as soon as the remaining tokens on either side
cannot reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from chattertape.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    offsets_to_segment_ids,
)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


class PrefixTree:
    """A trie stored as sorted paths: a node is a range of paths and their common prefix length.

    A token that occurs in only one set cannot contribute to an overlap, so it counts toward that
    set's size but is omitted from its path. Sets with too few shared tokens are excluded.
    """

    def __init__(self, sets: RaggedArray, threshold: Fraction):
        self._threshold = threshold
        sizes = np.diff(sets.offsets)
        _, token_ids, token_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = token_counts[token_ids] > 1
        ranks = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]
        paths = np.split(ranks, lengths_to_offsets(is_shared)[sets.offsets[1:-1]])
        lengths = np.array([len(path) for path in paths])
        candidate_ids = np.flatnonzero(
            lengths * threshold.denominator >= sizes * threshold.numerator
        )
        sorted_ids = sorted(
            candidate_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )

        self._members = np.array(sorted_ids, np.int64)
        self._paths = [paths[set_id] for set_id in sorted_ids]
        self._sizes, self._lengths = sizes[self._members], lengths[self._members]
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )
        offsets = lengths_to_offsets(self._lengths)
        path_ids = offsets_to_segment_ids(offsets)
        tokens = np.concatenate([ranks[:0], *self._paths])
        self._ends = offsets[1:]
        self._entries = path_ids << 32 | tokens
        self._holders = np.zeros(
            (np.count_nonzero(token_counts > 1), len(sorted_ids) // 8 + 1), np.uint8
        )
        np.bitwise_or.at(
            self._holders,
            (tokens, path_ids >> 3),
            (128 >> (path_ids & 7)).astype(np.uint8),
        )

    def _overlaps(self, edge: np.ndarray, probes: np.ndarray) -> np.ndarray:
        membership_bits = self._holders[edge].take(probes >> 3, axis=1)
        membership_bits &= (128 >> (probes & 7)).astype(np.uint8)
        return np.count_nonzero(membership_bits, axis=0)

    def _remaining(self, probes: np.ndarray, token: int) -> np.ndarray:
        """Return the number of tokens after ``token`` in each probe."""
        return self._ends[probes] - np.searchsorted(
            self._entries, (probes << 32) + token, "right"
        )

    def _suffices(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        unions = total_sizes - overlaps
        return (
            overlaps * self._threshold.denominator >= unions * self._threshold.numerator
        )

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield set indices with the indices of their similar sets. Each pair appears once."""
        num_paths = len(self._paths)
        stack = [(0, num_paths, 0, np.arange(num_paths), np.zeros(num_paths, np.int64))]
        while stack:
            low, high, parent_depth, probes, overlaps = stack.pop()
            cutoff = np.searchsorted(probes, high - 1)
            if not cutoff:
                continue
            probes, path, branch_depths = (
                probes[:cutoff],
                self._paths[low],
                self._forks[low : high - 1],
            )
            depth = branch_depths.min(initial=len(path))
            overlaps = overlaps[:cutoff] + self._overlaps(
                path[parent_depth:depth], probes
            )
            remaining = self._remaining(probes, path[depth - 1] if depth else -1)
            max_overlaps = overlaps + np.minimum(
                remaining, self._lengths[low:high].max() - depth
            )
            is_candidate = self._suffices(
                max_overlaps, self._sizes[probes] + self._sizes[low:high].min()
            )
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if len(probes) and len(branch_depths):
                bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(branch_depths == depth)),
                    high,
                ]
                stack += [
                    (*child, depth, probes, overlaps) for child in pairwise(bounds)
                ]
            elif len(probes):
                yield self._members[low], self._members[probes]
