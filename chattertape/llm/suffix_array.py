"""Suffix-array deduplication: keep only the first occurrence of each long byte string.

The longest previous factor at a position is the longest substring starting there that also starts
earlier. Of all earlier positions, the two nearest in suffix order give the longest match, so only
those are compared (Crochemore and Ilie, 2008). The suffix array is built per partition:
:mod:`chattertape.llm.repeats` co-locates suffixes that could share a long prefix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from chattertape.llm.arrays import RaggedArray, concat_ranges
from chattertape.llm.repeats import Matcher, remove_repeats
from chattertape.llm.texts import Texts


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or -1. Values must be distinct and >= 0."""
    sparse_table = [np.concatenate([[-1], values]).astype(np.int32)]
    while (width := 1 << len(sparse_table) - 1) < len(values):
        level = sparse_table[-1].copy()
        np.minimum(level[width:], sparse_table[-1][:-width], out=level[width:])
        sparse_table.append(level)
    targets = sparse_table[0][1:]
    positions = np.arange(len(values))
    for power in reversed(range(len(sparse_table))):
        positions -= (sparse_table[power].take(positions) > targets) * (1 << power)
    return positions - 1


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix earlier in ``starts``.

    Lengths are in bytes and capped at ``max_length``.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}")[:, 0], kind="stable")
    prefixes = prefixes.take(suffix_array, axis=0)
    last = len(starts) - 1
    prev_smaller = previous_smaller(suffix_array)
    next_smaller = last - previous_smaller(suffix_array[::-1])[::-1]
    max_lcp = np.zeros(len(starts), np.int64)
    for neighbor in (prev_smaller, next_smaller):
        mismatches = prefixes != prefixes.take(neighbor, axis=0, mode="clip")
        lcp = mismatches.argmax(axis=1)
        lcp[(lcp == 0) & ~mismatches[:, 0]] = max_length
        np.maximum(
            max_lcp, lcp, out=max_lcp, where=(neighbor >= 0) & (neighbor <= last)
        )
    factors = np.empty_like(max_lcp)
    factors[suffix_array] = max_lcp
    return factors


def _mark_duplicate_windows(
    pieces: RaggedArray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    starts = concat_ranges(pieces.offsets[:-1], np.diff(pieces.offsets) - length + 1)
    is_duplicate = np.zeros(len(pieces.values), bool)
    is_duplicate[starts] = (
        longest_previous_factors(pieces.values, starts, length) == length
    )
    return is_duplicate


def _as_byte_symbols(texts: Texts) -> Texts:
    return texts


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also start at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches may
    overlap, never cross documents, and are computed on the original input. Each output row has
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes,
    which are binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty, and short texts are unchanged. Other columns are ignored, and
    missing or duplicate ids are resolved by :func:`~chattertape.llm.corpus.ensure_unique_doc_ids`.
    """
    matcher = Matcher(
        min_length, _as_byte_symbols, _mark_duplicate_windows, within_documents=True
    )
    return remove_repeats(docs, matcher).withColumnRenamed("n_symbols", "n_bytes")
