"""Build each model table independently from the raw table."""

from pyspark.sql import DataFrame, SparkSession

from chattertape.operators.mentions import mention_mart, symbol_mart, ticker_mentions
from chattertape.plans.inputs import create_temp_warehouse, scan_posts
from chattertape.sources.tables import scan_table


def stage_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staged posts: typed, cleaned and deduplicated across the full history."""
    warehouse = create_temp_warehouse(spark, data_dir, "stage_posts")
    return warehouse.materialize("posts", scan_posts(spark, data_dir))


def stage_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mentions: every ticker-like token in each post, with the post's sentiment."""
    # Rebalance by date before the explode, while there are far fewer rows to shuffle.
    posts = scan_posts(spark, data_dir).hint("rebalance", "created_date")
    warehouse = create_temp_warehouse(spark, data_dir, "stage_tickers")
    return warehouse.materialize("mentions", ticker_mentions(posts), arranged=True)


def stock_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart: mentions, average sentiment and total engagement per ticker and day."""
    mart = mention_mart(ticker_mentions(scan_posts(spark, data_dir)))
    return create_temp_warehouse(spark, data_dir, "stock_mentions").materialize(
        "mart", mart
    )


def listed_symbol_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of listed symbols, which excludes ordinary words that look like tickers."""
    mart = symbol_mart(
        scan_posts(spark, data_dir), scan_table(spark, data_dir, "symbols")
    )
    warehouse = create_temp_warehouse(spark, data_dir, "listed_symbol_mentions")
    return warehouse.materialize("symbol_mart", mart)
