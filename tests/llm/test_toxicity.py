"""Tests for the subsequence kernel against its definition and the classifier on held-out texts."""

import random
import string
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattertape.llm import jobs, toxicity
from chattertape.llm.subsequences import DECAY, MAX_SKIPPED, Landmarks, split_sentences
from chattertape.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_docs_df,
    generate_text,
    write_corpus,
)

# Insults injected into the synthetic test texts.
INSULTS = ["dimwit", "numbskull", "buffoon", "cretin"]


def as_texts(texts):
    return Texts.of(pa.array(texts, pa.string()))


def corpus(count):
    """Generate texts where about 20% contain insults and a few clean ones are mislabeled toxic."""
    rng = random.Random(0)
    texts = []
    insult_flags = [rng.random() < 0.2 for _ in range(count)]
    for has_insult in insult_flags:
        sentences = [
            generate_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(2, 12))
        ]
        for idx in rng.sample(range(len(sentences)), 2 * has_insult):
            sentences[idx] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    return texts, insult_flags, [flag or rng.random() < 0.04 for flag in insult_flags]


def features(word):
    weights, padded = Counter(), f"#{word}#"
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
            weights[tuple(padded[idx] for idx in indices)] += DECAY**skipped
    norm = sum(weight**2 for weight in weights.values()) ** 0.5
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=5))
def test_kernel_matches_dot_product_of_subsequence_features(words):
    vectors = [features(word) for word in words]
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    actual = Landmarks(as_texts(words)).kernel(as_texts(words))
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_split_sentences_normalizes_and_deduplicates_words():
    result = split_sentences(
        as_texts(["So s.O! A c r 3 t 1 n\nhe is", None, "x", "y z"])
    )
    words = Texts(*result.words).to_arrow().to_pylist()
    actual = [
        (sentence, words[word]) for sentence, word in zip(result.sentence, result.word)
    ]
    expected = [
        (0, "so"),
        (1, "acretin"),
        (2, "he"),
        (2, "is"),
        (3, "x"),
        (4, "y"),
        (4, "z"),
    ]
    assert actual == [(sentence, word.encode()) for sentence, word in expected]
    assert result.text.tolist() == [0, 0, 0, 2, 3]


def test_long_words_are_chunked_without_truncation():
    result = split_sentences(
        as_texts(["a" * 64 + "b" * 64 + "cc dd", None, "e" * 64, "f" * 65])
    )
    words = Texts(*result.words).to_arrow().to_pylist()
    actual = [
        (result.text[idx], words[word])
        for idx, word in zip(result.sentence, result.word)
    ]
    expected = [
        (0, "a", 64),
        (0, "b", 64),
        (0, "c", 2),
        (0, "d", 2),
        (2, "e", 64),
        (3, "f", 64),
    ]
    assert actual == [
        (text, letter.encode() * n) for text, letter, n in [*expected, (3, "f", 1)]
    ]


def test_peak_memory_is_bounded_for_long_text_without_spaces():
    # Simulate an encoded attachment embedded in a page with a run of random letters.
    texts = as_texts(
        ["".join(random.Random(0).choices(string.ascii_lowercase, k=10**6))]
    )
    tracemalloc.start()
    try:
        Landmarks(as_texts(INSULTS)).kernel(split_sentences(texts).words)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 60 * 10**6


def test_detects_obfuscated_insults_at_any_position():
    texts, _, labels = corpus(400)
    model = toxicity.fit(
        as_texts(texts), np.array(labels), np.ones(400), landmarks=32, seed=0
    )
    rng = random.Random(1)
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "c r e t i n",
        "buff00n",
        "numbxskull",
        "dimmwit",
    ]
    obfuscated += [
        "creetin",
        "bufqfoon",
        "numbskul",
        f"{generate_text(rng, 50_000)} cretin",
    ]
    scores = model.score(
        as_texts([f"{generate_text(rng, 9)} {word} ba" for word in obfuscated])
    )
    assert scores.to_numpy().min() > 0.5
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "dim light",
        "a number of skulls",
        "buffer",
        "creating",
    ]
    assert model.score(as_texts(clean_texts)).to_numpy().max() < 0.5


def test_detects_split_and_concatenated_insults():
    texts, _, labels = corpus(400)
    model = toxicity.fit(
        as_texts(texts), np.array(labels), np.ones(400), landmarks=32, seed=0
    )
    # Synthetic obfuscated insults, followed by clean phrases that spell an insult by chance.
    obfuscated = [
        f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    obfuscated += [f"you{word}man" for word in INSULTS]
    obfuscated += ["cr et in", "nu mb sk u ll", "BUF f00n", "dim xwit"]
    assert (
        model.score(as_texts([f"mo ke {word} ba" for word in obfuscated]))
        .to_numpy()
        .min()
        > 0.5
    )
    clean_texts = ["a secret in here", "ba di. Mw it", "ba cr", "et", "in ba"]
    assert model.score(as_texts(clean_texts)).to_numpy().max() < 0.5


def test_apparent_obfuscation_seen_in_clean_training_text_is_not_flagged():
    texts, _, labels = corpus(400)
    texts = as_texts([*texts, "ba secretin ke"])
    labels = np.array([*labels, False])
    model = toxicity.fit(texts, labels, np.ones(401), landmarks=32, seed=0)
    concat_score, split_score = model.score(
        as_texts(["mo secreting ba", "mo cr et in ba"])
    ).to_pylist()
    assert concat_score < 0.5 < split_score


def test_max_clean_sentences_limits_training_data(spark):
    texts, _, labels = corpus(200)
    docs_df = make_docs_df(spark, dict(enumerate(texts)))
    labels = spark.createDataFrame(
        list(enumerate(map(int, labels))), "doc_id long, toxic long"
    )
    low_limit_bias, high_limit_bias, no_limit_bias = (
        toxicity.train_toxicity_model(
            docs_df, labels, landmarks=32, max_clean_sentences=limit
        ).bias
        for limit in (5, 10**6, None)
    )
    assert low_limit_bias != high_limit_bias == no_limit_bias
    with pytest.raises(ValueError, match="max_clean_sentences"):
        toxicity.train_toxicity_model(docs_df, labels, max_clean_sentences=0)


def test_toxicity_scores_job_classifies_held_out_documents(spark, tmp_path):
    texts, insult_flags, labels = corpus(400)
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, None, int(label)) for doc_id, label in enumerate(labels)],
    )
    actual = index_by_doc_id(jobs.toxicity_scores(spark, data_dir))
    held_out = [row for row in actual.values() if row.held_out]
    assert len(actual) == 400 and len(held_out) > 50
    assert all(row.predicted == insult_flags[row.doc_id] for row in held_out)
    assert all(0 <= row.score <= 1 for row in actual.values())
