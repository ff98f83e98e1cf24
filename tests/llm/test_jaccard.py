"""Test the n-gram Jaccard join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattertape.llm.arrays import RaggedArray, lengths_to_offsets
from chattertape.llm.jaccard import (
    CHUNK_SHINGLES,
    near_duplicate_groups,
    similar_pairs,
    with_link_counts,
)
from chattertape.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    apply_random_edits,
    make_docs_df,
    lower_ascii,
    assign_random_ids,
    generate_text,
    words_of,
)


def shingle_set(text, width):
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets: dict, threshold: Fraction) -> set:
    return {
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicates(seed: int) -> dict:
    """Generate near-threshold clusters, a chain of small edits, duplicates and unrelated texts."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(40)]
    for length in (30, 80, 150):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(50)
        ]
        texts += [
            original.upper(),
            original.replace(" ", "\n"),
            original[: len(original) * 6 // 7],
        ]
    texts.append(generate_text(rng, 120))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return assign_random_ids(
        [*texts, *EDGE_CASE_TEXTS, "Two words", "two  WORDS"], seed
    )


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.fractions("0.1", 1, max_denominator=20),
)
def test_prefix_tree_finds_each_similar_pair_once(sets, threshold):
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    tree = PrefixTree(
        RaggedArray(tokens, lengths_to_offsets([len(token_set) for token_set in sets])),
        threshold,
    )
    actual = [tuple(sorted((a, b))) for a, neighbors in tree.links() for b in neighbors]
    assert sorted(actual) == sorted(
        find_similar_pairs(dict(enumerate(sets)), threshold)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "chunk"), [(4, "0.85", CHUNK_SHINGLES), (5, "0.8", 3000)]
)
def test_groups_match_connected_components(spark, width, threshold, chunk):
    texts = generate_near_duplicates(width)
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    actual = index_by_doc_id(
        near_duplicate_groups(
            make_docs_df(spark, texts), width, float(threshold), chunk
        )
    )
    expected = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, Fraction(threshold))
    )
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert all(
        row.n_shingles == len(shingle_sets[doc_id]) for doc_id, row in actual.items()
    )
    assert 50 < len(set(expected.values())) < 200


def test_pairs_membership_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(0)
    shingle_sets = {doc_id: shingle_set(text, 5) for doc_id, text in texts.items()}
    representative_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs, membership = similar_pairs(make_docs_df(spark, texts), chunk_shingles=5000)
    distinct_sets = {
        doc_id: shingles for shingles, doc_id in representative_ids.items()
    }
    assert sorted(map(tuple, pairs.collect())) == sorted(
        find_similar_pairs(distinct_sets, Fraction("0.8"))
    )
    for doc_id, row in index_by_doc_id(membership).items():
        assert row.representative_id == representative_ids.get(
            shingle_sets[doc_id], doc_id
        )
    degrees = Counter(
        node
        for edge in find_similar_pairs(shingle_sets, Fraction("0.8"))
        for node in edge
    )
    actual = index_by_doc_id(with_link_counts(pairs, membership))
    assert [actual[doc_id].n_links for doc_id in shingle_sets] == [
        degrees[doc_id] for doc_id in shingle_sets
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = {1: " ".join(words), 2: " ".join(words[:20]), 3: " ".join(words[4:])}
    actual = index_by_doc_id(near_duplicate_groups(make_docs_df(spark, texts), 4, 0.85))
    assert [actual[doc_id].component_id for doc_id in texts] == [1, 1, 3]
