"""Reports comparing each stock's mentions and sentiment with its closing prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattertape.operators.joins import join_as_of
from chattertape.operators.mentions import symbol_mart
from chattertape.plans.inputs import scan_posts_and_symbols
from chattertape.sources.tables import scan_table


def daily_closes(prices: DataFrame) -> DataFrame:
    """Deduplicate to one ``close`` per symbol and date, keeping the highest positive price."""
    valid_prices = prices.filter((F.col("close_price") > 0) & ~F.isnan("close_price"))
    return valid_prices.groupBy("symbol", "price_date").agg(
        F.max("close_price").alias("close")
    )


def with_last_close(mart: DataFrame, prices: DataFrame) -> DataFrame:
    """Join the symbol mart's daily post counts to the latest close as of each non-null date."""
    post_counts = mart.dropna(subset="date").select("symbol", "date", "posts")
    return join_as_of(
        post_counts, daily_closes(prices), ["symbol"], "date", "price_date"
    )


def correlate_with_price_changes(
    mart: DataFrame, prices: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute each symbol's Pearson correlation between daily sentiment and next-close return."""
    next_close = F.lead("close").over(
        Window.partitionBy("symbol").orderBy("price_date")
    )
    forward_returns = daily_closes(prices).select(
        "symbol",
        F.col("price_date").alias("date"),
        (next_close / F.col("close") - 1).alias("move"),
    )
    pairs = mart.join(
        forward_returns.filter(F.col("move").isNotNull()), ["symbol", "date"]
    )

    # Spark's built-in corr fails on a constant series in ANSI mode.
    x, y = "avg_sentiment", "move"
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlations = pairs.groupBy("symbol").agg(
        F.count("*").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
    )
    return correlations.filter(F.col("pairs") >= min_pairs)


def mentions_with_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily post count with its close forward-filled over weekends and gaps."""
    mart = symbol_mart(*scan_posts_and_symbols(spark, data_dir))
    return with_last_close(mart, scan_table(spark, data_dir, "symbol_prices"))


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stock's daily sentiment with its return to the next close."""
    mart = symbol_mart(*scan_posts_and_symbols(spark, data_dir))
    return correlate_with_price_changes(
        mart, scan_table(spark, data_dir, "symbol_prices")
    )
