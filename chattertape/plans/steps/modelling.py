"""Intermediate results of each transformation step from the raw table to the mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions import sentiment, text, times
from chattertape.operators import mentions, posts
from chattertape.schemas import MENTIONS
from chattertape.sources.tables import scan_table


def cast_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw post columns and rename ``id`` to ``post_id``, keeping all versions."""
    return posts.cast_posts(scan_table(spark, data_dir, "raw_posts"))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, keeping the latest version of each with its values unchanged."""
    return posts.latest_versions(scan_table(spark, data_dir, "raw_posts"))


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null text with empty strings in the deduplicated posts."""
    return posts.fill_text(dedup_latest(spark, data_dir))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``created_ts``, the post's creation time in whole seconds."""
    created_ts = times.epoch_to_timestamp(F.col("created_utc"))
    return fill_text(spark, data_dir).withColumn("created_ts", created_ts)


def epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``created_date``, the UTC date that the post is aggregated under."""
    created_date = times.epoch_to_date(F.col("created_utc"))
    return epoch_to_timestamp(spark, data_dir).withColumn("created_date", created_date)


def post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each post's id, date, engagement and searchable text."""
    text_col = text.post_text().alias("text")
    return epoch_to_date(spark, data_dir).select(
        "post_id", "created_date", "engagement", text_col
    )


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add uppercase text for ticker matching and lowercase text for sentiment matching."""
    case_cols = {
        f"{case}_text": text.convert_case("text", case) for case in ("upper", "lower")
    }
    return post_text(spark, data_dir).withColumns(case_cols)


def contains_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sentiment words that each post contains, with one column per word."""
    words = sentiment.POSITIVE_WORDS + sentiment.NEGATIVE_WORDS
    word_flags = [
        text.contains_word(F.col("lower_text"), [word]).alias(word) for word in words
    ]
    return fold_case(spark, data_dir).select("post_id", *word_flags)


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sentiment label based on each post's text."""
    label = sentiment.sentiment_label(F.col("text"))
    return post_text(spark, data_dir).withColumn("sentiment_label", label)


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the numeric score for each post's sentiment label."""
    score = sentiment.sentiment_score(F.col("sentiment_label"))
    return sentiment_label(spark, data_dir).withColumn("sentiment_score", score)


def extract_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each scored post's tickers as an ordered, space-separated string."""
    tickers = F.array_join(text.extract_tickers(F.col("text")), " ")
    return sentiment_score(spark, data_dir).withColumn("tickers", tickers)


def explode_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker mention, with all post columns except the text."""
    labelled_df = mentions.with_sentiment(epoch_to_date(spark, data_dir))
    return mentions.explode_tickers(labelled_df).drop("title", "selftext")


def project_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the mentions onto the ``MENTIONS`` schema."""
    return posts.project_model(explode_tickers(spark, data_dir), MENTIONS)


def _aggregate_by_ticker_and_day(
    spark: SparkSession, data_dir: str, measure: Column
) -> DataFrame:
    day = F.col("created_date").alias("date")
    return project_model(spark, data_dir).groupBy("ticker", day).agg(measure)


def mention_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per ticker and day."""
    return _aggregate_by_ticker_and_day(spark, data_dir, mentions.mention_count())


def avg_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sentiment per ticker and day."""
    return _aggregate_by_ticker_and_day(spark, data_dir, mentions.avg_sentiment())


def total_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total engagement per ticker and day."""
    return _aggregate_by_ticker_and_day(spark, data_dir, mentions.total_engagement())
