"""Item co-occurrence counts and frequent itemset mining.

The input is a table of baskets with ``items``, a sorted array of distinct items, and ``weight``,
the number of occurrences of that exact basket. Each distinct basket is therefore exploded only
once, regardless of how often it occurs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.sources.folders import stash


def _total_weight() -> Column:
    return F.sum("weight").alias("weight")


def _later_items() -> Column:
    return F.slice("items", F.col("index") + 2, F.size("items"))


def _extended_prefix() -> Column:
    return F.array_append("prefix", F.col("item"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the total ``weight`` of the baskets that contain it."""
    return (
        baskets.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(_total_weight())
    )


def drop_rare_items(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Remove items whose total weight is below ``min_weight`` from all baskets.

    Baskets that become identical are merged. Remaining items and their pairs keep their weights.
    """
    frequent_items = count_items(baskets).filter(F.col("weight") >= min_weight)
    pruned = (
        baskets.withColumn("item", F.explode("items"))
        .join(frequent_items, "item", "left_semi")
        .groupBy(F.col("items").alias("basket"), "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return pruned.groupBy("items").agg(_total_weight())


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Return each co-occurring pair ``item_a < item_b`` with the total ``weight`` of its baskets.

    Avoids a self-join by exploding pairs directly into a map-side aggregation. No task shuffles
    a pair more than once, and every generated pair is part of the result.
    """
    exploded = baskets.select("*", F.posexplode("items").alias("index", "item_a"))
    pairs = exploded.select(
        "item_a", F.explode(_later_items()).alias("item_b"), "weight"
    )
    return pairs.groupBy("item_a", "item_b").agg(_total_weight())


def frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int, checkpoint_dir: str
) -> DataFrame:
    """Return every sorted ``itemset`` of up to ``max_size`` items with at least ``min_weight``.

    Itemsets grow by one item per iteration, using only items that were frequent after the same
    prefix. MLlib's FP-growth has no size limit, so a few copies of one long watch list would make
    it enumerate every subset. Intermediate results are written to ``checkpoint_dir``.
    """
    itemsets_by_size = []
    projected = baskets.withColumn("prefix", F.slice("items", 1, 0))
    for size in range(1, max_size + 1):
        candidates = projected.withColumn("item", F.explode("items"))
        support = candidates.groupBy("prefix", "item").agg(_total_weight())
        frequent = stash(support.filter(F.col("weight") >= min_weight), checkpoint_dir)
        itemsets_by_size.append(
            frequent.select(_extended_prefix().alias("itemset"), "weight")
        )
        if size < max_size:
            projected = stash(_extend_prefixes(candidates, frequent), checkpoint_dir)
    return reduce(DataFrame.union, itemsets_by_size)


def _extend_prefixes(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Append each frequent item to the prefix, keeping the later frequent items in ``items``."""
    pruned = (
        candidates.filter(F.size("items") > 1)
        .join(frequent, ["prefix", "item"], "left_semi")
        .groupBy("prefix", F.col("items").alias("branch"), "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    exploded = pruned.select("*", F.posexplode("items").alias("index", "item"))
    extended = exploded.filter(F.col("index") < F.size("items") - 1).select(
        _extended_prefix().alias("prefix"), _later_items().alias("items"), "weight"
    )
    return extended.groupBy("prefix", "items").agg(_total_weight())
