"""Test the generic operators against brute-force results on small inputs with a skewed key."""

import random
from collections import Counter
from itertools import combinations, groupby

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chattertape.operators import clustering, graphs, itemsets, quality, sequences
from chattertape.operators.listings import (
    limit_per_source,
    union_sources,
    with_ingest_partition,
)
from chattertape.operators.phrases import match_phrases
from tests.by_hand import assert_local_optimum, assert_page_rank
from tests.helpers import assert_same_rows, listing_row, collect_sorted_rows, table


def make_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "a", "b"]
    return [
        (rng.choice(keys), step, rng.choice([1, 1, 1, 2, None])) for step in range(400)
    ]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_sliced_sequence_operators_match_unsliced_windows(spark, events, width):
    df = make_df(spark, "key step value", events)
    window_args = (["key"], ["step"], F.floor(F.col("step") / width))
    window = Window.partitionBy("key").orderBy("step")
    assert_same_rows(
        sequences.with_row_number(df, *window_args),
        df.select("*", F.row_number().over(window)),
    )
    assert_same_rows(
        sequences.with_previous(df, *window_args, ["step", "value"]),
        df.select("*", F.lag(F.struct("step", "value")).over(window)),
    )

    expected = []
    for key in {key for key, _, _ in events}:
        key_events = [event for event in events if event[0] == key]
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end) in enumerate(zip(runs, ends), 1):
            expected.append((key, run_number, run[0][2], run[0][1], end, len(run)))
    assert_same_rows(sequences.collapse_runs(df, *window_args, ["value"]), expected)


@pytest.mark.parametrize("cap", [2, 1001])
def test_source_limit_applies_below_and_above_map_side_threshold(spark, cap):
    high_volume_rows = [
        listing_row(n << 14, "2024-03-09 10:00", str(n)) for n in range(1100)
    ]
    low_volume_rows = [listing_row(-1, "2024-03-09 10:00", "q", forum="Other")]
    listings_df = with_ingest_partition(
        union_sources(
            table(spark, "listings", high_volume_rows * 2),
            table(spark, "listings", low_volume_rows),
        )
    )
    retained_ids = [
        post_id
        for (post_id,) in collect_sorted_rows(limit_per_source(listings_df, cap), "id")
    ]
    assert sorted(retained_ids) == sorted(["q", *map(str, range(cap))])


@pytest.mark.parametrize(
    ("rule", "arguments", "passing", "failing"),
    [
        (quality.not_null, [], ["", " "], [None, None]),
        (quality.between, [0], [0, None], [-1]),
        (quality.between, [0, 5], [0, 5, None], [-1, 6]),
        (quality.has_type, ["string"], [None], [7]),
        (
            quality.matches,
            ["[A-Z]{1,5}"],
            ["GME", None],
            ["gme", "GOOGLE", "A1", "", "AB\n"],
        ),
        (quality.accepted, [["POSITIVE"]], ["POSITIVE", None], ["positive", "MIXED"]),
    ],
)
def test_each_rule_flags_exactly_its_violations(
    spark, rule, arguments, passing, failing
):
    df = make_df(spark, "x", zip(passing + failing))
    check = rule("x", *arguments)
    assert_same_rows(quality.find_violations(df, check).select("x"), zip(failing))
    assert collect_sorted_rows(quality.validate(df, [check]), "failures", "passed") == [
        (len(failing), False)
    ]


def test_unique_check_counts_duplicate_values_and_ignores_nulls(spark):
    df = make_df(spark, "id", zip(["a", "a", "a", "b", None, None]))
    checks = [quality.not_null("id"), quality.unique("id")]
    assert tuple(quality.summarize_checks(df, checks).first()) == (6, 2, 1, False)
    assert tuple(quality.summarize_checks(df.limit(0), checks).first()) == (
        0,
        0,
        0,
        True,
    )
    assert collect_sorted_rows(quality.find_duplicate_values(df, "id")) == [("a", 3)]
    with pytest.raises(ValueError, match="at most one"):
        quality.summarize_checks(df, [quality.unique("id")] * 2)


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_phrases_match_with_and_without_broadcast(spark, max_broadcast):
    texts = [
        (None, "the a.b co, the end"),
        ("1", "axb co & 日本x"),
        ("2", "a.b cow (&) 🚀 x🌙"),
    ]
    phrases = ["a.b co", "a.b", "the end", "&", "日本", "🚀", "🌙", " ", None]
    matches_df = match_phrases(
        make_df(spark, "key text", texts),
        "key",
        make_df(spark, "phrase", zip(phrases)),
        max_broadcast,
    )
    expected_by_key = {
        None: ["a.b co", "a.b", "the end"],
        "1": ["&"],
        "2": ["a.b", "&", "🚀"],
    }
    expected = [
        (key, phrase) for key, matches in expected_by_key.items() for phrase in matches
    ]
    assert_same_rows(matches_df.select("key", "phrase"), expected)


def test_frequent_itemsets_match_brute_force_counts(spark, root):
    rng = random.Random(2)
    baskets = Counter(
        tuple(sorted(rng.sample("abcdefghij", rng.randint(1, 6)))) for _ in range(80)
    )
    baskets[tuple("ABCDEFGHIJKLMN")] = 4
    counts = Counter()
    for items, weight in baskets.items():
        counts.update(
            {
                subset: weight
                for size in range(1, 5)
                for subset in combinations(items, size)
            }
        )

    baskets_df = make_df(spark, "items weight", baskets.items())
    expected_itemsets = [
        (list(subset), weight) for subset, weight in counts.items() if weight >= 4
    ]
    assert_same_rows(
        itemsets.frequent_itemsets(baskets_df, 4, 4, root), expected_itemsets
    )
    expected_pairs = [
        (*subset, weight) for subset, weight in counts.items() if len(subset) == 2
    ]
    assert_same_rows(itemsets.count_pairs(baskets_df), expected_pairs)


def test_connected_components_handles_long_chains_and_hubs(spark, root):
    shuffled_nodes = random.Random(3).sample(range(100, 140), 40)
    chains = [list(range(40)), shuffled_nodes, [200, 201, 202, 200]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(399, spoke) for spoke in range(300, 330)] + [(5, 5), (1, 0)]
    components = [*map(set, chains), {399, *range(300, 330)}]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        graphs.connected_components(make_df(spark, "a b", edges), root), expected
    )


def test_page_rank_converges_on_stars_and_chains(spark, root):
    star = [(0, spoke, spoke) for spoke in range(1, 30)]
    chain = [(node, node + 1, 1 + 50 * (node % 2)) for node in range(100, 125)]
    edges = [*star, *chain, (200, 201, 1)]
    assert_page_rank(graphs.page_rank(make_df(spark, "a b weight", edges), root), edges)


@pytest.mark.parametrize("k", [3, 6])
def test_lloyd_iterations_reseed_empty_clusters_up_to_distinct_point_count(spark, k):
    points = [[0.0, 0.0]] * 9 + [[0.0, 1.0], [5.0, 5.0], [9.0, 0.0]]
    clustered_df = clustering.run_lloyd_iterations(
        make_df(spark, "features", zip(points)), [[1.0, 1.0], [99.0, 99.0]], k
    )
    assert_local_optimum(*zip(*collect_sorted_rows(clustered_df)), k)
