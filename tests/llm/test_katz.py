"""Tests for Katz backoff against a dictionary-based reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattertape.llm import jobs
from chattertape.llm.katz import HEAD_SIZE, good_turing, score_texts, train_katz
from chattertape.llm.shards import FAN_OUT, hop_spans, pack, send, unpack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_docs_df,
    lower_ascii,
    assign_random_ids,
    words_of,
    write_corpus,
)


def tokenize(text):
    return [*words_of(lower_ascii(text)), " end"]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.ngrams(text):
                for start in range(order):
                    self.after[context[start:]][token] += 1
        count_of_counts = np.zeros((order, 8), np.int64)
        for context, counts in self.after.items():
            for count in counts.values():
                count_of_counts[len(context), min(count, 7)] += 1
        self.factors = [good_turing(row) for row in count_of_counts]
        self.seen = cache(self._seen)
        self.backoff = cache(self._backoff)

    def ngrams(self, text):
        padded = [" start"] * (self.order - 1) + tokenize(text)
        ends = range(self.order - 1, len(padded))
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end]) for end in ends
        ]

    def _seen(self, context):
        counts = self.after[context]
        factors = self.factors[len(context)]
        discounted = {
            token: count * factors[min(count, 6)] for token, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {token: count / total for token, count in discounted.items()}

    def _backoff(self, context):
        seen = self.seen(context)
        lower_mass = (
            sum(self.probability(context[1:], token) for token in seen)
            if context
            else 0
        )
        return (1 - sum(seen.values())) / (1 - lower_mass)

    def probability(self, context, token):
        if token in self.seen(context):
            return self.seen(context)[token]
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.ngrams(text))


def generate_zipf_texts(count):
    """Generate synthetic texts with a few very frequent words and many rare ones."""
    rng = random.Random(0)
    lengths = [rng.randint(0, 80) for _ in range(count)]
    return [
        " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(n)) for n in lengths
    ]


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300))))
def test_pack_unpack_round_trip(records):
    table = np.array(records, np.uint64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(table)), table)


@given(st.integers(1, 10**9), st.integers(2, FAN_OUT))
def test_hop_spans_respect_fan_out_limit(shards, fan_out):
    spans = hop_spans(shards, fan_out)
    assert spans[-1] == 1 and (len(spans) == 1 or fan_out ** (len(spans) - 1) < shards)
    assert all(
        prev_span <= span * fan_out for prev_span, span in zip([shards, *spans], spans)
    )


@pytest.mark.parametrize("fan_out", [4, 8, 50])
def test_send_routes_each_record_to_its_shard_exactly_once(spark, fan_out):
    def assign_shards(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().astype(np.uint64)
            yield ids * 7 % 50, ids[None]

    rows = send(
        spark.range(3000, numPartitions=5), assign_shards, 50, fan_out
    ).collect()
    actual = [
        (record, row.shard)
        for row in rows
        for record in unpack(row.records)[0].tolist()
    ]
    assert sorted(actual) == [(record, record * 7 % 50) for record in range(3000)]


def test_good_turing_total_discount_equals_singleton_mass():
    count_of_counts = np.array([0, 1000, 300, 130, 70, 45, 30, 99])
    factors = good_turing(count_of_counts)
    assert factors[1] == pytest.approx((0.6 - 0.18) / 0.82)
    assert np.sum((1 - factors) * count_of_counts[:7] * np.arange(7)) == pytest.approx(
        1000
    )
    assert good_turing(np.zeros(8))[1:3].tolist() == [0.5, 0.75]


@pytest.mark.parametrize(
    ("order", "head_size", "fan_out"),
    [
        (1, 5, FAN_OUT),
        (2, HEAD_SIZE, FAN_OUT),
        (2, 20, FAN_OUT),
        (3, 40, FAN_OUT),
        (3, 40, 4),
    ],
)
def test_scores_match_reference_model(spark, root, order, head_size, fan_out):
    texts = assign_random_ids(generate_zipf_texts(300) + EDGE_CASE_TEXTS[:-1])
    train_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 3}
    docs_df = make_docs_df(spark, texts)
    model = train_katz(
        make_docs_df(spark, train_texts), root, order, docs_df, head_size, fan_out
    )
    actual = index_by_doc_id(score_texts(docs_df, model, root))
    reference = ReferenceKatzModel(train_texts.values(), order)
    for doc_id, text in texts.items():
        assert actual[doc_id].score == pytest.approx(reference.score(text), abs=1e-6)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKatzModel(generate_zipf_texts(100), 3)
    for context in [
        ("w1", "w1"),
        (" start", " start"),
        ("w9", "w2"),
        ("new", "w1"),
        ("w1", "new"),
    ]:
        total = sum(
            model.probability(context, token) for token in [*model.after[()], "unknown"]
        )
        assert total == pytest.approx(1)


def test_katz_scores_job_trains_only_on_training_split(spark, tmp_path):
    texts = dict(enumerate(generate_zipf_texts(100) + EDGE_CASE_TEXTS))
    documents = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    actual = index_by_doc_id(
        jobs.katz_scores(spark, write_corpus(spark, tmp_path, documents=documents))
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        t for doc_id in texts.keys() - held_out for t in tokenize(texts[doc_id])
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in texts.items():
        row, tokens = actual[doc_id], tokenize(text)
        assert (row.held_out, row.train_tokens) == (doc_id in held_out, counts.total())
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, root):
    model = train_katz(make_docs_df(spark, {}), root)
    (row,) = score_texts(make_docs_df(spark, {1: "some words"}), model, root).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)
