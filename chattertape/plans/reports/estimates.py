"""Approximate reports built on mergeable sketches, whose size is bounded regardless of row count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chattertape import schemas
from chattertape.functions.times import utc_date, week_start
from chattertape.operators.mentions import explode_tickers
from chattertape.operators.posts import latest_versions
from chattertape.session import session_defaults
from chattertape.sources.datasets import Dataset
from chattertape.sources.folders import new_work_dir
from chattertape.sources.tables import scan_table

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8 percent.
_REACH_PRECISION = 14
_REACH_SKETCH_SCHEMA = schemas.fields(
    ticker=schemas.STRING, ingest_date=schemas.DATE, sketch=BinaryType()
)

# By default a task falls back to sort-based aggregation at 128 sketches. This higher threshold is
# safe: the sketches take 128 MB even if all of them are dense.
_SKETCH_DEFAULTS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"}

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the count error is below 0.04 percent of the day's mentions.
_MAX_TRACKED_TICKERS = 10_000
_MERGE_BUCKETS = 512


def store_reach_sketches(raw_posts: DataFrame, base_dir: str) -> Dataset:
    """Write a HyperLogLog sketch of post ids for each ticker and ingest date.

    Only the partitions being written are overwritten, so new days can be added incrementally.
    """
    hashed_posts = raw_posts.filter(F.col("id").isNotNull()).withColumn(
        "post", F.xxhash64("id")
    )
    by_ticker_date = explode_tickers(hashed_posts).groupBy("ticker", "ingest_date")
    sketches = Dataset(
        f"{base_dir}/reach_sketches", _REACH_SKETCH_SCHEMA, ["ingest_date"]
    )
    with session_defaults(raw_posts.sparkSession, _SKETCH_DEFAULTS):
        sketches.replace_partitions(
            by_ticker_date.agg(
                F.hll_sketch_agg("post", _REACH_PRECISION).alias("sketch")
            )
        )
    return sketches


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts per ticker and week, plus an all-time total with a null week."""
    with_week = sketches.withColumn("week", week_start("ingest_date"))
    by_period = with_week.groupingSets(
        [["ticker", "week"], ["ticker"]], "ticker", "week"
    )
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_posts")
    )


def engagement_quantiles(posts: DataFrame) -> DataFrame:
    """Count posts with non-null engagement per forum and estimate p50, p90 and p99 engagement."""
    quantiles = F.percentile_approx(
        "engagement", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_forum = posts.filter(F.col("engagement").isNotNull()).groupBy(
        F.lower("forum").alias("forum")
    )
    return by_forum.agg(
        F.count("*").alias("posts"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitters(listing: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return tickers whose estimated share of a fetch date's mentions is at least ``min_share``.

    The default finds every ticker with at least 0.5 percent and none with under 0.4 percent.
    """
    mentions = explode_tickers(listing.withColumn("date", utc_date("fetched_at")))
    # Each task builds one sketch per day. Merge in two stages to avoid a single-task bottleneck.
    mentions = mentions.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
    partial_sketches = mentions.groupBy("date", "lane").agg(
        F.expr(f"approx_top_k_accumulate(ticker, {_MAX_TRACKED_TICKERS})").alias(
            "sketch"
        ),
        F.count("*").alias("mentions"),
    )
    daily_sketches = partial_sketches.groupBy("date").agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TICKERS})").alias("sketch"),
        F.sum("mentions").alias("day_mentions"),
    )
    top_k = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    )
    counts = daily_sketches.select(
        "date", top_k.alias("ticker", "approx_mentions"), "day_mentions"
    )
    return counts.filter(F.col("approx_mentions") >= min_share * F.col("day_mentions"))


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posts mentioning each ticker from stored daily sketches."""
    raw_posts = scan_table(spark, data_dir, "raw_posts")
    sketches = store_reach_sketches(
        raw_posts, new_work_dir(spark, "approx_ticker_reach")
    )
    return estimate_reach(sketches.read(spark))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement quantiles per forum, to help set the minimum engagement for ingestion."""
    raw_posts = scan_table(spark, data_dir, "raw_posts")
    return engagement_quantiles(latest_versions(raw_posts, through="forum"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tickers in each day's fetched listings, using bounded memory."""
    return find_heavy_hitters(scan_table(spark, data_dir, "listings"))
