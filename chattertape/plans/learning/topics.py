"""Unsupervised topic modeling of posts with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.text import extract_words, post_text
from chattertape.functions.times import week_start
from chattertape.operators.lda import TopicModel, fit_lda, dominant_topic
from chattertape.operators.mentions import match_listed_symbols
from chattertape.operators.posts import filter_dated_posts
from chattertape.operators.ranking import share_of_total
from chattertape.plans.inputs import scan_posts_and_symbols
from chattertape.schemas import INT, fields
from chattertape.session import create_small_df
from chattertape.sources.folders import stash, new_work_dir

# Number of hash buckets for word features.
_NUM_FEATURES = 1 << 16
_NUM_ITERATIONS = 8
_KEYWORDS_PER_TOPIC = 8


def with_content_words(posts: DataFrame) -> DataFrame:
    """Add ``words``: each post's distinct words, without English stop words."""
    tokenized = posts.withColumn(
        "all_words", F.array_distinct(extract_words(post_text()))
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True, locale="en_US"
    )
    return remover.transform(tokenized).drop("all_words")


def with_features(tokenized: DataFrame) -> DataFrame:
    """Add ``features``: the hashed term frequencies of ``words``."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(tokenized)


def fit_topic_model(
    tokenized: DataFrame, num_topics: int, seed: int = 0
) -> TopicModel | None:
    """Fit LDA with full-batch variational inference, or return ``None`` if no post has words."""
    tokenized = tokenized.filter(F.size("words") > 0)
    if tokenized.isEmpty():
        return None
    lda = LDA(
        k=num_topics,
        maxIter=_NUM_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=0.01,
        seed=seed,
    )
    return fit_lda(with_features(tokenized), lda)


def get_topic_keywords(tokenized: DataFrame, model: TopicModel) -> list[str]:
    """Return each topic's keywords: the most frequent word in each top-weighted hash bucket."""
    top_indices = np.argsort(-model.weights.T, kind="stable")[:, :_KEYWORDS_PER_TOPIC]
    feature_rows = [
        (*index, int(feature)) for index, feature in np.ndenumerate(top_indices)
    ]
    schema = fields(topic=INT, place=INT, feature=INT)
    top_features = create_small_df(tokenized.sparkSession, feature_rows, schema)
    word_counts = (
        tokenized.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    hashed = with_features(word_counts.withColumn("words", F.array("word")))
    hashed = hashed.withColumn("feature", F.unwrap_udt("features")["indices"][0])
    by_topic_rank = hashed.join(top_features, "feature").groupBy("topic", "place")
    rows = sorted(by_topic_rank.agg(F.max(F.struct("count", "word"))["word"]).collect())
    topics = range(len(top_indices))
    return [
        " ".join(word for row_topic, _, word in rows if row_topic == topic)
        for topic in topics
    ]


def assign_topics(tokenized: DataFrame, model: TopicModel | None) -> DataFrame:
    """Add each post's dominant ``topic`` and its ``keywords``; null for posts with no words."""
    if model is None:
        return tokenized.withColumns(
            {"topic": F.lit(None).cast("int"), "keywords": F.lit(None).cast("string")}
        )
    keywords = get_topic_keywords(tokenized, model)
    topic = dominant_topic(tokenized.sparkSession, model, "features")
    assigned = with_features(tokenized).select(*tokenized.columns, topic.alias("topic"))
    return assigned.withColumn("keywords", F.get(F.lit(keywords), "topic"))


def compute_weekly_topics(
    posts: DataFrame, symbols: DataFrame, work_dir: str, num_topics: int = 12
) -> DataFrame:
    """Compute post counts and shares by dominant topic for each listed symbol and week."""
    tokenized = stash(
        with_content_words(posts.select("created_date", "title", "selftext")), work_dir
    )
    model = fit_topic_model(tokenized, num_topics)
    if model is not None:
        model.save(posts.sparkSession, f"{work_dir}/model")
    mentions = match_listed_symbols(
        assign_topics(filter_dated_posts(tokenized), model), symbols
    )
    grouped = mentions.groupBy(
        "symbol", week_start("created_date").alias("week"), "topic", "keywords"
    )
    weekly_counts = grouped.agg(F.count("*").alias("posts"))
    return weekly_counts.withColumn("share", share_of_total("posts", "symbol", "week"))


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly discussion topics for each listed stock."""
    posts, symbols = scan_posts_and_symbols(spark, data_dir)
    return compute_weekly_topics(
        posts, symbols, new_work_dir(spark, "discussion_topics")
    )
