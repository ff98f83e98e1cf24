"""Test MinHash similarity estimates against exact Jaccard similarities."""

import random

import numpy as np
import pytest

from chattertape.llm.fingerprints import MinHash
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.llm.test_jaccard import shingle_set


def estimates(spark, minhash, pairs):
    df = spark.createDataFrame(pairs, "first string, second string")
    fingerprints = df.select(
        [minhash.fingerprint(name).alias(name) for name in df.columns]
    )
    return np.array(
        [
            row[0]
            for row in fingerprints.select(minhash.similarity(*df.columns)).collect()
        ]
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=1024, bits=1), MinHash(bits=8)]
)
@pytest.mark.parametrize("words", [20, 2000])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, minhash, words):
    rng = random.Random(words)
    texts = [generate_text(rng, words) for _ in range(200)]
    pairs = [(text, apply_random_edits(rng, text, words // 20)) for text in texts]
    shingle_sets = [[shingle_set(text, 5) for text in pair] for pair in pairs]
    errors = estimates(spark, minhash, pairs) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert abs(errors.mean()) < 0.012
    assert errors.std() < 0.05


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [(f"one{i}", f"other{i}") for i in range(200)] + [("", "word")]
    assert estimates(spark, MinHash(), pairs).max() < 0.1


def test_equal_words_give_equal_fingerprints(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("A  b\nC", "a b c"),
    ]
    assert set(estimates(spark, MinHash(), pairs)) == {1.0}


def test_fingerprint_size_must_be_multiple_of_32_bits():
    with pytest.raises(ValueError, match="32 bits"):
        MinHash(bins=3)
