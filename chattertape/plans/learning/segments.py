"""Segment forums by the market sectors they discuss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.records import zero_if_null
from chattertape.operators.clustering import k_means
from chattertape.operators.mentions import match_listed_symbols
from chattertape.plans.inputs import scan_posts_and_symbols
from chattertape.sources.folders import stash, new_work_dir


def build_sector_profiles(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each forum's count of post-symbol ``pairs`` and its sector shares as ``features``."""
    symbols_with_sector = symbols.filter(F.col("sector").isNotNull())
    mentions = match_listed_symbols(
        posts.filter(F.col("forum").isNotNull()), symbols_with_sector
    )
    sector_counts = mentions.groupBy(F.lower("forum").alias("forum"), "sector").count()
    forums = sector_counts.groupBy("forum").agg(
        F.sum("count").alias("pairs"),
        F.map_from_entries(F.collect_list(F.struct("sector", "count"))).alias("counts"),
    )
    sectors = symbols_with_sector.agg(F.sort_array(F.collect_set("sector"))).scalar()

    def sector_share(sector: Column) -> Column:
        return zero_if_null(F.try_element_at("counts", sector)) / F.col("pairs")

    shares = F.transform("sectors", sector_share)
    return forums.withColumn("sectors", sectors).select(
        "forum", "pairs", shares.alias("features")
    )


def cluster_forums(
    posts: DataFrame, symbols: DataFrame, work_dir: str, num_segments: int = 12
) -> DataFrame:
    """Cluster forums by sector profile and report each forum's distance to its centroid."""
    clustered = k_means(
        stash(build_sector_profiles(posts, symbols), work_dir), num_segments
    )
    return clustered.select(
        "forum", "pairs", F.col("cluster").alias("segment"), "distance"
    )


def forum_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forums with similar interests into twelve segments to help balance the source list."""
    posts, symbols = scan_posts_and_symbols(spark, data_dir)
    return cluster_forums(posts, symbols, new_work_dir(spark, "forum_segments"))
