"""Batches of texts as flat arrays of bytes, words and shingles, for work inside tasks.

A null text is an empty one throughout. Words and shingles stand for their 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chattertape.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    window_hashes,
)

# A word, as a pattern and as a table of the bytes in one: anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

# How much text a task works on at once, which bounds its memory.
_SLICE_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Texts as their UTF-8 bytes, laid end to end."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def translate(self, table: bytes) -> "Texts":
        return self._replace(
            values=np.frombuffer(self.values.tobytes().translate(table), np.uint8)
        )

    def lower(self) -> "Texts":
        """With A to Z in lower case, and every other letter as it is."""
        return self.translate(bytes(range(256)).lower())

    def to_bytes(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return first, stop

    def from_bytes(self, places: np.ndarray) -> np.ndarray:
        return places


class Words(NamedTuple):
    """The words of :class:`Texts`: their hashes by text, and the bytes that each one spans."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def to_bytes(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The byte ranges of these ranges of words."""
        return self.starts[first], self.ends[stop - 1]

    def from_bytes(self, places: np.ndarray) -> np.ndarray:
        """How many words start before each of these bytes."""
        return np.searchsorted(self.starts, places)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all bytes of each span, eight at a time."""
    loads = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = mix64(loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) >> 3
        span = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        parts = (
            loads[starts[span] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
        )
        parts = mix64(mix64(parts) + skipped.astype(np.uint64))
        hashes[long] += np.add.reduceat(parts, lengths_to_offsets(further)[:-1])
    return hashes


def split_words(texts: Texts, in_word: bytes = NOT_SPACE) -> Words:
    """The maximal runs, within each text, of the bytes that the table ``in_word`` marks."""
    inside = texts.translate(in_word).values.view(bool)
    continued = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[:-1], inside[1:], out=continued[1:-1])
    continued[texts.offsets] = False
    starts = np.flatnonzero(inside > continued[:-1])
    ends = np.flatnonzero(inside > continued[1:]) + 1
    hashes = _hash_spans(texts.values, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, texts.offsets), starts, ends)


def word_shingles(texts: Texts, width: int) -> RaggedArray:
    """Every ``width`` consecutive words of each text, ignoring the case of A to Z.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words = split_words(texts.lower())
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        np.arange(len(words.values))
        + (width - 1) * offsets_to_segment_ids(words.offsets)
    ] = words.values
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = window_hashes(padded, width)
    return RaggedArray(
        hashes[concat_ranges(padded_offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def iter_text_slices(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Cut a column into runs of whole texts of a few megabytes, each with the rows it covers."""
    values, offsets = Texts.of(column)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        stop = max(stop, first + 1)
        own = offsets[first : stop + 1]
        yield slice(first, stop), Texts(values[own[0] : own[-1]], own - own[0])
        first = stop


def iter_document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Texts]]:
    """The ``doc_id`` and ``text`` columns of a task's input, a few megabytes at a time."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for rows, texts in iter_text_slices(batch["text"]):
            yield doc_ids[rows], texts


def map_texts(
    text: Column | str, compute: Callable[[Texts], pa.Array], returns: str
) -> Column:
    """A column of type ``returns``, for which ``compute`` gives one value per text."""

    @F.arrow_udf(returns)
    def over_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts) for _, texts in iter_text_slices(column)]
        )

    return over_texts(text)
