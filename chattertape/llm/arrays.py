"""Small numpy routines that the operators use inside their tasks."""

from typing import NamedTuple

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Sequences laid end to end: number ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair."""
    hashes = first * _MIX_MULTIPLIER_1
    hashes ^= hashes >> 32
    hashes *= _MIX_MULTIPLIER_2
    hashes += second
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, in about log2(width) passes."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    if values.dtype == np.uint8 and width >= 8:
        hashes = sliding_uint64_view(values).copy()
        covered = 8
    else:
        hashes = values.astype(np.uint64, copy=False)
        covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return mix64(hashes)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each place on, as one little-endian integer."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the sequence that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Copies of several ranges of ``values``, which may overlap."""
    return RaggedArray(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, in order, with those that overlap or touch made one."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among the distinct ``keys``, or -1."""
    return pd.Index(keys).get_indexer(wanted)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values from 0. Returns each value's number and a place of each number."""
    numbers, distinct = pd.factorize(values)
    places = np.empty(len(distinct), np.int64)
    places[numbers] = np.arange(len(values))
    return numbers, places
