"""Extract ticker mentions from staged posts and aggregate them into daily metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions.sentiment import sentiment_label, sentiment_score
from chattertape.functions.text import extract_tickers, post_text


def with_sentiment(posts: DataFrame) -> DataFrame:
    """Add each post's ``sentiment_label`` and ``sentiment_score``.

    Call this before exploding so the text is scanned once per post, not once per mention.
    """
    labelled = posts.withColumn("sentiment_label", sentiment_label(post_text()))
    return labelled.withColumn(
        "sentiment_score", sentiment_score(F.col("sentiment_label"))
    )


def explode_tickers(posts: DataFrame) -> DataFrame:
    """Return one row per ticker-like word, keeping duplicates and dropping posts with none."""
    return posts.withColumn("ticker", F.explode(extract_tickers(post_text())))


def ticker_mentions(posts: DataFrame) -> DataFrame:
    """Build the mentions table: one row per ticker occurrence, with its post's sentiment."""
    return explode_tickers(with_sentiment(posts)).select(*schemas.MENTIONS.names)


def match_listed_symbols(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Join each post's distinct uppercase tickers to the symbol directory, one row per match."""
    uppercase_tickers = F.array_distinct(extract_tickers(post_text(), fold=False))
    return posts.withColumn("symbol", F.explode(uppercase_tickers)).join(
        symbols, "symbol"
    )


def mention_count() -> Column:
    """Count occurrences rather than posts: a ticker mentioned twice in a post counts twice."""
    return F.count("*").alias("mentions")


def avg_sentiment() -> Column:
    """Return the mean sentiment score, from -1 to 1. Neutral rows count as 0."""
    return F.avg("sentiment_score").alias("avg_sentiment")


def total_engagement() -> Column:
    """Sum engagement, counting a post once per row. Returns null if all values are null."""
    return F.sum("engagement").alias("total_engagement")


def mention_mart(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions, average sentiment and total engagement by ticker and creation date."""
    by_day = mentions.groupBy("ticker", F.col("created_date").alias("date"))
    return by_day.agg(mention_count(), avg_sentiment(), total_engagement())


def symbol_mart(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate daily metrics for listed symbols only, counting each post once per symbol."""
    matched = match_listed_symbols(with_sentiment(posts), symbols)
    by_day = matched.groupBy("symbol", F.col("created_date").alias("date"))
    return by_day.agg(F.count("*").alias("posts"), avg_sentiment(), total_engagement())


def score_sum() -> Column:
    """Recover a mart row's total sentiment score. Scores are integers, so this is exact."""
    return F.rint(F.col("avg_sentiment") * F.col("mentions"))
