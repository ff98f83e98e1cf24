"""Queries for the three dashboard charts and the top-posts digest.

The chart functions accept the stored mart or any finer-grained DataFrame with the required columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.text import extract_tickers, post_text
from chattertape.operators.mentions import explode_tickers, score_sum, with_sentiment
from chattertape.operators.posts import engagement_order, fill_text, latest_versions
from chattertape.operators.ranking import share_of_total, top_k
from chattertape.plans.inputs import scan_posts
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse


def mentions_per_day(mart: DataFrame) -> DataFrame:
    """Sum mentions across all tickers per date, omitting dates with no mentions."""
    daily_totals = mart.groupBy("date").agg(F.sum("mentions").alias("mentions"))
    return daily_totals.filter(F.col("mentions") > 0)


def get_top_tickers(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most mentioned tickers, each with its share of their combined mentions."""
    totals = mart.groupBy("ticker").agg(F.sum("mentions").alias("mentions"))
    ranked = top_k(totals, [F.desc("mentions"), "ticker"], k)
    return ranked.select(
        "ticker", "rank", "mentions", share_of_total("mentions").alias("share")
    )


def join_sentiment_with_prices(mart: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each date's mention-weighted average sentiment to its highest closing price, if any."""
    daily_sentiment = mart.groupBy("date").agg(
        F.try_divide(F.sum(score_sum()), F.sum("mentions")).alias("avg_sentiment")
    )
    daily_closes = prices.groupBy(F.col("price_date").alias("date")).agg(
        F.max("close_price").alias("close")
    )
    return daily_sentiment.dropna(subset="avg_sentiment").join(
        daily_closes, "date", "left"
    )


def get_top_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` posts by engagement."""
    ranked = top_k(posts, engagement_order(), k)
    return ranked.select("rank", "post_id", "forum", "title", "engagement")


def build_dashboard_tables(
    warehouse: Warehouse, prices: DataFrame
) -> dict[str, DataFrame]:
    """Build all four reports from stored warehouse tables without reparsing post text."""
    mart = warehouse.table("mart").require(prices.sparkSession)
    return {
        "daily_mentions": mentions_per_day(mart),
        "top_tickers": get_top_tickers(mart),
        "sentiment_vs_price": join_sentiment_with_prices(mart, prices),
        "top_posts": get_top_posts(
            warehouse.table("posts").require(prices.sparkSession)
        ),
    }


def _measures_per_post(posts: DataFrame) -> DataFrame:
    """Compute the mart's measures per post rather than per ticker, avoiding an explode."""
    return with_sentiment(posts).select(
        F.col("created_date").alias("date"),
        F.size(extract_tickers(post_text())).alias("mentions"),
        F.col("sentiment_score").alias("avg_sentiment"),
    )


def daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker mentions per day."""
    return mentions_per_day(_measures_per_post(scan_posts(spark, data_dir)))


def top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned tickers and their shares, for a pie chart."""
    mentions = explode_tickers(scan_posts(spark, data_dir))
    return get_top_tickers(mentions.withColumn("mentions", F.lit(1)))


def sentiment_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average sentiment with the coin's closing price."""
    measures = _measures_per_post(scan_posts(spark, data_dir))
    return join_sentiment_with_prices(
        measures, scan_table(spark, data_dir, "coin_prices")
    )


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest of the top ten posts by engagement."""
    raw = scan_table(spark, data_dir, "raw_posts")
    return get_top_posts(fill_text(latest_versions(raw, through="title")))
