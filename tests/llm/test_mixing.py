"""Tests for source mixing: per-source targets, block packing and even interleaving."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattertape.llm import jobs
from chattertape.llm.mixing import (
    cyclic_weights,
    golden_ratio_stride,
    compute_document_sizes,
    mix_sources,
    with_texts,
)
from tests.llm.corpora import index_by_doc_id, generate_text, words_of, write_corpus

WEIGHTS = {"": 3, "Z": 1, "a": 2, "hot": 3, "ｚ": 1, "😀": 2, None: 3}


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [1, 6, 4, 12, 5, 4, 2], k=400)
    texts = [generate_text(rng, rng.randint(0, 60)) for _ in sources[2:]] + [
        None,
        generate_text(rng, 900),
    ]
    return [
        (doc_id, text, None, sources[doc_id], None) for doc_id, text in enumerate(texts)
    ]


def compute_expected_targets(documents):
    sizes = Counter()
    for _, text, _, source, _ in documents:
        sizes[source] += len(words_of(text))
    targets = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(targets.values())
        weights = {source: WEIGHTS[source] for source in sizes if source not in targets}
        shares = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not capped:
            return sizes, targets | shares
        targets |= capped


def make_docs_df(spark, documents):
    schema_with_name_collisions = (
        "doc_id long, text string, size int, source string, slot int"
    )
    return spark.createDataFrame(documents, schema_with_name_collisions)


@given(st.integers(1, 10**12))
def test_golden_ratio_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1


def test_source_mix_job_meets_per_source_targets(spark, tmp_path, documents):
    actual = index_by_doc_id(
        jobs.source_mix(spark, write_corpus(spark, tmp_path, documents=documents))
    )
    sizes, targets = compute_expected_targets(documents)
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    sampled_counts = Counter()
    for doc_id, text, _, source, _ in documents:
        row = actual[doc_id]
        assert (row.size, row.source_size) == (len(words_of(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_evenly_interleaved_and_match_source_text(spark, documents):
    docs_df = make_docs_df(spark, documents)
    sizes_df = compute_document_sizes(docs_df)
    mix = mix_sources(sizes_df, cyclic_weights(sizes_df, (3, 1, 2)), block_words=16)
    blocks = defaultdict(list)
    for piece in with_texts(mix.pieces, docs_df).orderBy("slot", "offset").collect():
        assert piece.offset == sum(
            prev_piece.n_words for prev_piece in blocks[piece.slot]
        )
        words = words_of(documents[piece.doc_id][1])
        assert words_of(piece.text) == words[piece.first_word :][: piece.n_words]
        blocks[piece.slot].append(piece)
    assert list(blocks) == list(range(len(blocks)))
    source_order = [pieces[0].source for pieces in blocks.values()]
    totals = Counter(source_order)
    running_counts = Counter()
    for slot, source in enumerate(source_order):
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source] - totals[source] * (slot + 1) / len(source_order)
            )
            < 4
        )
        is_last = running_counts[source] == totals[source]
        assert is_last or sum(piece.n_words for piece in blocks[slot]) == 16


def test_mix_depends_on_seed_but_not_partitioning(spark, documents):
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("a", None)], "source string, weight double"
    )

    def collect_pieces(partitions, seed):
        sizes_df = compute_document_sizes(
            make_docs_df(spark, documents).repartition(partitions)
        )
        return sorted(
            mix_sources(
                sizes_df, weights_df, 0.1, block_words=64, seed=seed
            ).pieces.collect()
        )

    baseline = collect_pieces(1, seed=1)
    assert {piece.source for piece in baseline} == {"hot"}
    assert baseline == collect_pieces(5, seed=1) != collect_pieces(1, seed=2)
