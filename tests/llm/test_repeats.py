"""Tests for byte- and word-level substring deduplication against a brute-force window search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattertape.llm import repeats, substrings
from chattertape.llm.arrays import RaggedArray, lengths_to_offsets
from chattertape.llm.substrings import remove_repeated_passages
from chattertape.llm.suffix_array import (
    longest_previous_factors,
    previous_smaller,
    remove_repeated_bytes,
)
from chattertape.llm.texts import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    apply_random_edits,
    make_docs_df,
    assign_random_ids,
    generate_text,
    words_of,
)


def compute_expected_removals(
    sequences: dict, length: int, within_documents: bool
) -> dict:
    seen, removed = {}, {}
    for doc_id in sorted(sequences):
        symbols = sequences[doc_id]
        removed[doc_id] = [False] * len(symbols)
        for start in range(len(symbols) - length + 1):
            first_seen = seen.setdefault(
                tuple(symbols[start : start + length]), (doc_id, start)
            )
            if first_seen[0] < doc_id or within_documents and first_seen[1] < start:
                removed[doc_id][start : start + length] = [True] * length
    return removed


def generate_overlapping_texts(seed: int) -> dict:
    """Generate duplicates, near-duplicates, overlapping excerpts and a line in many contexts."""
    rng = random.Random(seed)
    sources = [generate_text(rng, 200) for _ in range(4)]
    texts = [
        apply_random_edits(rng, rng.choice(sources), rng.randrange(4))
        for _ in range(40)
    ]
    for _ in range(40):
        start = rng.randrange(140)
        excerpt = rng.choice(sources).split(" ")[start : start + rng.randint(45, 60)]
        texts.append(
            f"{generate_text(rng, 20)} {rng.choice(' \n').join(excerpt)}\t{generate_text(rng, 9)}"
        )
    boilerplate = generate_text(rng, 49)
    texts += [
        f"{generate_text(rng, 6)} {boilerplate} {generate_text(rng, 6)}"
        for _ in range(700)
    ]
    return assign_random_ids([*texts, *EDGE_CASE_TEXTS, sources[0] * 3], seed)


@given(st.permutations(range(37)))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < values[i]), default=-1)
        for i in range(len(values))
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=50).map(bytes))
def test_longest_previous_factors(data):
    starts = np.arange(len(data) - 5)
    expected = [
        max((n for n in range(1, 7) if data.find(data[i : i + n]) < i), default=0)
        for i in starts
    ]
    assert (
        longest_previous_factors(np.frombuffer(data, np.uint8), starts, 6).tolist()
        == expected
    )


@given(
    st.lists(st.lists(st.integers(1, 2), max_size=30), min_size=1), st.integers(2, 9)
)
def test_seed_extension_marks_all_windows_seen_in_earlier_documents(sequences, length):
    values = np.array(
        [symbol for symbols in sequences for symbol in symbols], np.uint64
    )
    words = RaggedArray(
        values, lengths_to_offsets([len(symbols) for symbols in sequences])
    )
    expected, seen = [], set()
    for symbols in sequences:
        windows = [
            tuple(symbols[start : start + length]) for start in range(len(symbols))
        ]
        expected += [window in seen for window in windows]
        seen |= {window for window in windows if len(window) == length}
    assert (
        substrings._mark_duplicate_windows(
            words, np.arange(len(sequences)), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(("length", "partitions"), [(100, 7), (100, 1), (9, 4)])
def test_repeated_bytes_are_removed(spark, length, partitions):
    texts = generate_overlapping_texts(length + partitions)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    actual = index_by_doc_id(
        remove_repeated_bytes(make_docs_df(spark, texts, partitions), length)
    )
    assert actual.keys() == texts.keys()
    for doc_id, mask in compute_expected_removals(
        encoded, length, within_documents=True
    ).items():
        row = actual[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(mask), sum(mask))
        assert row.kept == bytes(
            byte for byte, removed in zip(encoded[doc_id], mask) if not removed
        )
        boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
        assert [offset for span in row.spans for offset in span] == boundaries


@pytest.mark.parametrize(("length", "partitions"), [(50, 7), (50, 1), (3, 4)])
def test_repeated_passages_are_removed(spark, length, partitions):
    texts = generate_overlapping_texts(length + partitions)
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}
    actual = index_by_doc_id(
        remove_repeated_passages(make_docs_df(spark, texts, partitions), length)
    )
    assert actual.keys() == texts.keys()
    for doc_id, mask in compute_expected_removals(
        words, length, within_documents=False
    ).items():
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (len(mask), sum(mask))
        assert words_of(row.text) == [
            word for word, removed in zip(words[doc_id], mask) if not removed
        ]
        assert any(mask) or row.text == (texts[doc_id] or "")


def test_frequent_line_does_not_cause_key_skew(spark):
    docs_df = make_docs_df(spark, generate_overlapping_texts(1), 1).filter(
        "length(text) BETWEEN 200 AND 500"
    )
    matcher = repeats.Matcher(
        50, split_words, substrings._mark_duplicate_windows, within_documents=False
    )
    hot_anchors = repeats._find_hot_anchors(docs_df, matcher)
    assert len(hot_anchors)
    segment_batches = repeats._locate_segments(
        matcher, hot_anchors, docs_df.toArrow().to_batches()
    )
    keys = np.concatenate([batch["key"].to_numpy() for batch in segment_batches])
    assert np.unique(keys, return_counts=True)[1].max() < 50


def test_match_length_below_two_raises_value_error(spark):
    with pytest.raises(ValueError, match="at least 2"):
        remove_repeated_bytes(make_docs_df(spark, {1: "aa"}), 1)
