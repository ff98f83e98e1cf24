"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence, which is
the same for all texts (optimal densification; Shrivastava, 2017). Only the low bits of each bin are
stored, and similarity estimates are corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chattertape.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_segment_ids
from chattertape.llm.texts import Texts, map_texts, word_shingles

_EMPTY = np.uint64(2**64 - 1)
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Compute and compare fingerprints of ``bins * bits`` bits over ``width``-word shingles."""

    width: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if min(self.width, self.bins) < 1 or self.bits not in (1, 2, 4, 8):
            raise ValueError(
                "width and bins must be positive, and bits one of 1, 2, 4 and 8"
            )
        if self.bins * self.bits % 32:
            raise ValueError("a fingerprint must be a multiple of 32 bits")

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)

    def _densify(self, min_hashes: np.ndarray) -> None:
        filled = min_hashes != _EMPTY
        text_idx, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        n_attempts = 0
        while len(text_idx):
            # Batch more probes per bin as the number of empty bins shrinks.
            n_probes = min(_PROBE_BATCH_SIZE // len(text_idx) + 1, self.bins)
            seeds = np.arange(
                n_attempts * self.bins,
                (n_attempts + n_probes) * self.bins,
                dtype=np.uint64,
            )
            probes = (
                self._bin(mix64(seeds + GOLDEN_GAMMA))
                .reshape(n_probes, self.bins)
                .T[empty_bins]
            )
            hits = filled[text_idx[:, None], probes]
            resolved = hits.any(axis=1)
            source_bins = probes[resolved, hits[resolved].argmax(axis=1)]
            min_hashes[text_idx[resolved], empty_bins[resolved]] = min_hashes[
                text_idx[resolved], source_bins
            ]
            text_idx = text_idx[~resolved]
            empty_bins = empty_bins[~resolved]
            n_attempts = n_attempts + n_probes

    def _sketch(self, texts: Texts) -> pa.Array:
        hashes, offsets = word_shingles(texts, self.width)
        min_hashes = np.full((len(offsets) - 1, self.bins), _EMPTY)
        np.minimum.at(
            min_hashes.ravel(),
            offsets_to_segment_ids(offsets) * self.bins + self._bin(hashes),
            hashes,
        )
        self._densify(min_hashes)
        # Salt with the bin index so bins copied from the same source collide independently.
        low_bytes = mix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint8)
        fields = (low_bytes & (1 << self.bits) - 1).reshape(-1, 8 // self.bits)
        packed = fields @ (1 << np.arange(0, 8, self.bits)).astype(np.uint8)
        return Texts(
            packed, np.arange(len(offsets)) * (self.bins * self.bits // 8)
        ).to_arrow()

    def fingerprint(self, text: Column | str) -> Column:
        """Return the hex fingerprint of a text, ignoring differences in whitespace and ASCII case.

        A text with fewer than ``width`` words is treated as one shingle. Nulls and texts without
        words all share a single fingerprint, which is similar only to itself.
        """
        return F.lower(F.hex(map_texts(text, self._sketch, "binary")))

    def similarity(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity, between 0 and 1, from two fingerprint columns."""
        low_bit_mask = (2**32 - 1) // (2**self.bits - 1)

        def add_mismatches(acc: Column, difference: Column) -> Column:
            any_bit = difference
            for shift in range(1, self.bits):
                any_bit = any_bit.bitwiseOR(F.shiftright(difference, shift))
            return acc + F.bit_count(any_bit.bitwiseAND(low_bit_mask))

        def parse_fingerprint(col_name: str) -> Column:
            hex_chunks = F.regexp_extract_all(col_name, F.lit(".{8}"), 0)
            return F.transform(
                hex_chunks, lambda chunk: F.conv(chunk, 16, 10).cast("long")
            )

        differences = F.zip_with(
            parse_fingerprint(left_col),
            parse_fingerprint(right_col),
            lambda a, b: a.bitwiseXOR(b),
        )
        mismatch_rate = F.aggregate(differences, F.lit(0), add_mismatches) / self.bins
        return F.greatest(1 - mismatch_rate / (1 - 0.5**self.bits), F.lit(0.0))
