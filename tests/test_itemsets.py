"""Test pruning of infrequent items from baskets before pair counting."""

from chattertape.operators.itemsets import drop_rare_items


def test_drops_rare_items_and_preserves_weights(spark):
    weights = {"ABX": 1, "AB": 3, "AY": 1, "C": 2, "VWZ": 1}
    rows = [(list(items), weight) for items, weight in weights.items()]
    pruned_df = drop_rare_items(
        spark.createDataFrame(rows, "items array<string>, weight long"), 2
    )
    assert sorted(map(tuple, pruned_df.collect())) == [
        (["A"], 1),
        (["A", "B"], 4),
        (["C"], 2),
    ]
