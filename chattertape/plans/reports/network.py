"""Co-mention reports for listed stocks: pairs, frequent itemsets, peer groups and PageRank."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.graphs import connected_components, page_rank
from chattertape.operators.itemsets import (
    count_items,
    count_pairs,
    drop_rare_items,
    frequent_itemsets,
)
from chattertape.operators.mentions import match_listed_symbols
from chattertape.plans.inputs import scan_posts_and_symbols
from chattertape.sources.folders import stash, new_work_dir


def build_symbol_baskets(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each distinct symbol set, weighted by the number of posts mentioning exactly that set.

    Symbols are unique within a basket, so the symbol directory bounds its size for any post length.
    """
    by_post = match_listed_symbols(posts, symbols).groupBy("post_id")
    baskets = by_post.agg(F.sort_array(F.collect_list("symbol")).alias("items"))
    return baskets.groupBy("items").agg(F.count("*").alias("weight"))


def count_comentions(baskets: DataFrame) -> DataFrame:
    """Count co-mentions per symbol pair and compute ``lift`` (observed / expected frequency)."""
    symbol_counts = count_items(baskets)
    pairs = (
        count_pairs(baskets)
        .toDF("symbol_a", "symbol_b", "posts")
        .join(symbol_counts.toDF("symbol_a", "posts_a"), "symbol_a")
        .join(symbol_counts.toDF("symbol_b", "posts_b"), "symbol_b")
    )
    total_posts = baskets.agg(F.sum("weight").cast("double")).scalar()
    lift = (
        F.col("posts")
        * total_posts
        / (F.col("posts_a").cast("double") * F.col("posts_b"))
    )
    return pairs.select(
        "symbol_a", "symbol_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def find_frequent_symbol_sets(
    baskets: DataFrame,
    work_dir: str,
    min_posts: int = 3,
    support_divisor: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Find co-mentioned sets with posts >= ``min_posts`` and support >= ``1 / support_divisor``."""
    total_posts = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_posts, math.ceil(total_posts / support_divisor))
    itemsets = frequent_itemsets(
        baskets.filter(F.size("items") > 1), min_count, max_size, work_dir
    )
    return itemsets.filter(F.size("itemset") > 1).select(
        F.array_join("itemset", ",").alias("basket"),
        F.size("itemset").alias("size"),
        F.col("weight").alias("posts"),
        F.try_divide("weight", F.lit(total_posts)).alias("support"),
    )


def find_peer_groups(
    baskets: DataFrame, work_dir: str, min_posts: int = 2, jaccard_divisor: int = 20
) -> DataFrame:
    """Group symbols into connected components, each labeled by its alphabetically first symbol.

    An edge requires at least ``min_posts`` co-mentions and a Jaccard similarity of at least
    ``1 / jaccard_divisor``. Symbols below ``min_posts`` are pruned before pairs are generated.
    """
    pruned_baskets = stash(drop_rare_items(baskets, min_posts), work_dir)
    overlap = F.col("posts")
    union_size = F.col("posts_a") + F.col("posts_b") - overlap
    edges = count_comentions(pruned_baskets).filter(
        (overlap >= min_posts) & (overlap * jaccard_divisor >= union_size)
    )
    components = connected_components(
        edges.select("symbol_a", "symbol_b").toDF("a", "b"), work_dir
    )
    members = count_items(baskets).join(
        components, F.col("item") == F.col("node"), "left"
    )
    members = members.select(
        F.col("item").alias("symbol"), F.coalesce("root", "item").alias("group_symbol")
    )
    group_sizes = components.groupBy(F.col("root").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups = members.join(group_sizes, "group_symbol", "left").fillna({"group_size": 1})
    return groups.select("symbol", "group_symbol", "group_size")


def compute_symbol_pagerank(baskets: DataFrame, work_dir: str) -> DataFrame:
    """Compute each symbol's PageRank, with edges weighted by co-mention count."""
    ranks = page_rank(count_pairs(baskets).toDF("a", "b", "weight"), work_dir)
    return ranks.toDF("symbol", "neighbors", "influence")


def _materialize_baskets(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[DataFrame, str]:
    """Materialize the baskets to avoid reparsing text, and return them with the work directory."""
    work_dir = new_work_dir(spark, job_name)
    return (
        stash(build_symbol_baskets(*scan_posts_and_symbols(spark, data_dir)), work_dir),
        work_dir,
    )


def symbol_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-mentioned stock pairs with their post counts and lift."""
    baskets, _ = _materialize_baskets(spark, data_dir, "symbol_comentions")
    return count_comentions(baskets)


def symbol_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-mentioned sets of two to four stocks."""
    return find_frequent_symbol_sets(
        *_materialize_baskets(spark, data_dir, "symbol_baskets")
    )


def symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into peer groups based on co-mentions."""
    return find_peer_groups(*_materialize_baskets(spark, data_dir, "symbol_groups"))


def symbol_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's PageRank centrality in the co-mention graph."""
    return compute_symbol_pagerank(
        *_materialize_baskets(spark, data_dir, "symbol_influence")
    )
