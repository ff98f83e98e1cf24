"""Lexicon-based sentiment reports per post and per forum."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.sentiment import (
    LABELS,
    has_negative_word,
    has_positive_word,
    label_from_matches,
    sentiment_score,
)
from chattertape.functions.text import post_text
from chattertape.functions.times import week_start
from chattertape.operators.mentions import total_engagement, with_sentiment
from chattertape.plans.inputs import scan_posts

# Aggregation levels of the forum rollup, indexed by grouping id.
_ROLLUP_LEVELS = ["forum_week", "forum", "week", "all"]


def explain_sentiment(posts: DataFrame) -> DataFrame:
    """Return each post's sentiment label and score, with positive and negative match flags."""
    lowercase_text = F.lower(post_text())
    matches = posts.select(
        "post_id",
        has_positive_word(lowercase_text).alias("has_positive"),
        has_negative_word(lowercase_text).alias("has_negative"),
    )
    label = label_from_matches(F.col("has_positive"), F.col("has_negative"))
    return matches.withColumns(
        {"sentiment_label": label, "sentiment_score": sentiment_score(label)}
    )


def roll_up_forums(posts: DataFrame) -> DataFrame:
    """Aggregate label counts and engagement by forum and week, with subtotals and a grand total."""
    forum_weekly = with_sentiment(posts).groupBy(
        F.lower("forum").alias("forum"), week_start("created_date").alias("week")
    )
    label_counts = [
        F.count_if(F.col("sentiment_label") == label).alias(label.lower())
        for label in LABELS
    ]
    forum_weekly = forum_weekly.agg(*label_counts, total_engagement())
    # cube replicates rows for each grouping set, so run it on weekly aggregates instead of posts.
    measures = forum_weekly.columns[2:]
    totals = forum_weekly.cube("forum", "week").agg(
        F.lit(_ROLLUP_LEVELS)[F.grouping_id().cast("int")].alias("level"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )
    return totals.select("level", "forum", "week", *measures)


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every post, with or without tickers, with match flags that expose mixed sentiment."""
    return explain_sentiment(scan_posts(spark, data_dir))


def forum_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sentiment per forum, with subtotals and a grand total."""
    return roll_up_forums(scan_posts(spark, data_dir))
