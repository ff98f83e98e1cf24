"""Seed-and-extend substring deduplication: remove passages that occur in an earlier document.

Documents are joined on winnowed anchors by :mod:`chattertape.llm.repeats`. Each occurrence of an
anchor is then extended in both directions against the earliest one, and the maximal match is kept
if it is long enough. Occurrences that diverge from the earliest at the same word still match each
other, so they are regrouped under a longer seed. This finds every repeat without enumerating pairs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattertape.llm.arrays import (
    RaggedArray,
    combine_hashes,
    concat_ranges,
    run_starts,
)
from chattertape.llm.repeats import Matcher, Stretches, remove_repeats, winnow
from chattertape.llm.texts import split_words


def _extend_matches(
    words: RaggedArray, seeds: Stretches, references: Stretches, steps: np.ndarray
) -> np.ndarray:
    """Count the consecutive ``steps`` from the anchors at which each seed matches its reference."""
    matches = np.ones((len(seeds.key), len(steps)), bool)
    word_hashes = []
    for side in (seeds, references):
        positions = side.anchor[:, None] + steps
        matches &= positions >= words.offsets[side.text, None]
        matches &= positions < words.offsets[side.text + 1, None]
        word_hashes.append(words.values.take(positions, mode="clip"))
    matches &= word_hashes[0] == word_hashes[1]
    return np.where(matches.all(axis=1), len(steps), matches.argmin(axis=1))


def _reseed(
    words: RaggedArray,
    seeds: Stretches,
    mismatch_pos: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> Stretches:
    """Rekey the windows from ``start`` to ``stop`` by the mismatching word and its offset."""
    key = combine_hashes(seeds.key, (mismatch_pos - seeds.anchor).view(np.uint64))
    key = combine_hashes(key, words.values.take(mismatch_pos, mode="clip"))
    return seeds._replace(key=key, first=start, count=stop - start).take(stop > start)


def _mark_duplicate_windows(
    words: RaggedArray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    is_duplicate = np.zeros(len(words.values), bool)
    seeds = winnow(words, length)
    # Each iteration extends every seed by at least one word, so the window length bounds the loop.
    while len(seeds.key):
        seeds = seeds.take(np.lexsort((doc_ids[seeds.text], seeds.key)))
        group_starts = run_starts(seeds.key)
        earliest = np.repeat(group_starts, np.diff(group_starts, append=len(seeds.key)))
        is_candidate = earliest != np.arange(len(earliest))
        seeds, references = seeds.take(is_candidate), seeds.take(earliest[is_candidate])

        match_start = seeds.anchor - _extend_matches(
            words, seeds, references, -np.arange(1, length)
        )
        match_end = seeds.anchor + _extend_matches(
            words, seeds, references, np.arange(length)
        )
        stop = seeds.first + seeds.count
        covered_stop = np.clip(match_end - length + 1, seeds.first, stop)
        covered_start = np.clip(match_start, seeds.first, covered_stop)
        is_later = doc_ids[seeds.text] > doc_ids[references.text]
        is_duplicate[
            concat_ranges(
                covered_start[is_later], (covered_stop - covered_start)[is_later]
            )
        ] = True

        left = _reseed(words, seeds, match_start - 1, seeds.first, covered_start)
        right = _reseed(words, seeds, match_end, covered_stop, stop)
        seeds = Stretches(*map(np.concatenate, zip(left, right)))
    return is_duplicate


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, carried: Sequence[str] = ()
) -> DataFrame:
    """Remove passages of at least ``min_words`` that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Passages are matched against the
    original input, and those repeated only within their own document are kept. Each output row has
    ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as UTF-8 byte offsets, the
    remaining ``text``, and the ``carried`` pass-through columns. Whitespace around each removed
    span is preserved.

    Null text is treated as empty, and short texts are unchanged. Other columns are ignored, and
    missing or duplicate ids are resolved by :func:`~chattertape.llm.corpus.ensure_unique_doc_ids`.
    """
    matcher = Matcher(
        min_words, split_words, _mark_duplicate_windows, within_documents=False
    )
    return remove_repeats(docs, matcher, carried).select(
        "doc_id",
        F.col("n_symbols").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
        *carried,
    )
