"""Reports that join posts to the symbol directory of listed stocks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattertape.functions.text import contains_phrase, extract_cashtags, post_text
from chattertape.functions.times import week_start
from chattertape.operators.mentions import (
    avg_sentiment,
    match_listed_symbols,
    symbol_mart,
    with_sentiment,
)
from chattertape.operators.phrases import match_phrases
from chattertape.operators.posts import engagement_order, filter_dated_posts
from chattertape.operators.ranking import share_of_total, top_k_per_group
from chattertape.plans.inputs import scan_posts_and_symbols


def get_top_posts_per_symbol(
    posts: DataFrame, symbols: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` posts by engagement that mention each listed symbol."""
    ranked = top_k_per_group(
        match_listed_symbols(posts, symbols), ["symbol"], engagement_order(), k
    )
    return ranked.select("symbol", "rank", "post_id", "title", "engagement")


def get_daily_top_symbols(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the symbol mart's daily top ``k`` symbols by post count, with their previous-day rank.

    Each date has at most one row per listed symbol, so the symbol directory bounds the size of
    each ranking partition.
    """
    rank_window = Window.partitionBy("date").orderBy(F.desc("posts"), "symbol")
    ranked = mart.dropna(subset="date").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    prev_day_window = (
        Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    )
    ranked = ranked.withColumn("previous_rank", F.min("rank").over(prev_day_window))
    return ranked.filter(F.col("rank") <= k).select(
        "date", "symbol", "rank", "posts", "previous_rank"
    )


def match_company_names(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Match posts to symbols by company name, ignoring case."""
    texts = posts.select("post_id", "title", F.lower(post_text()).alias("text"))
    company_names = symbols.select(
        "symbol", "company", F.lower("company").alias("phrase")
    )
    in_title = contains_phrase(F.lower("title"), F.col("phrase"))
    return match_phrases(texts, "post_id", company_names).select(
        "post_id", "symbol", "company", in_title.alias("in_title")
    )


def find_unknown_cashtags(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return usage statistics for cashtags missing from the symbol directory."""
    cashtags = posts.select(
        F.explode(F.array_distinct(extract_cashtags(post_text()))).alias("ticker"),
        F.lower("forum").alias("forum"),
        "created_date",
    )
    unmatched = cashtags.join(symbols, F.col("ticker") == F.col("symbol"), "left_anti")
    return unmatched.groupBy("ticker").agg(
        F.count("*").alias("posts"),
        F.count_distinct("forum").alias("forums"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def aggregate_sectors_by_week(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute each sector's weekly post count, average sentiment and share of posts."""
    mentions = match_listed_symbols(with_sentiment(filter_dated_posts(posts)), symbols)
    sector_posts = mentions.select(
        "post_id", "created_date", "sector", "sentiment_score"
    ).distinct()
    weekly_stats = sector_posts.groupBy(
        week_start("created_date").alias("week"), "sector"
    ).agg(F.count("*").alias("posts"), avg_sentiment())
    return weekly_stats.withColumn("share", share_of_total("posts", "week"))


def top_posts_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three posts by engagement per listed stock, for the drill-down digest."""
    return get_top_posts_per_symbol(*scan_posts_and_symbols(spark, data_dir))


def daily_symbol_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most mentioned listed stocks, with their previous-day rank."""
    return get_daily_top_symbols(symbol_mart(*scan_posts_and_symbols(spark, data_dir)))


def company_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of stocks by company name, which ticker matching misses."""
    return match_company_names(*scan_posts_and_symbols(spark, data_dir))


def unlisted_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted cashtags as candidates to add to the symbol directory."""
    return find_unknown_cashtags(*scan_posts_and_symbols(spark, data_dir))


def sector_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market sector's weekly share of posts and average sentiment."""
    return aggregate_sectors_by_week(*scan_posts_and_symbols(spark, data_dir))
