"""Use reader labels to evaluate the sentiment lexicon, extend it and train a replacement model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.sentiment import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    sentiment_label,
    sentiment_score,
)
from chattertape.functions.text import extract_words, post_text
from chattertape.operators.mentions import explode_tickers, mention_mart
from chattertape.operators.posts import build_staged_posts, select_post_versions
from chattertape.operators.ranking import share_of_total
from chattertape.plans.inputs import create_temp_warehouse, scan_posts
from chattertape.plans.learning.experiment import (
    POSTS_HOLDOUT_START,
    ExperimentResult,
    choose_num_features,
    in_split,
    smoothing_example,
    record_metrics,
    save_and_reload,
    split_posts,
)
from chattertape.sources.folders import stash, new_work_dir
from chattertape.sources.tables import scan_table

# Sentinel token prepended to each text.
_START_TOKEN = "^"

# Estimated number of new unigrams and bigrams that each post adds to the vocabulary.
_NEW_TERMS_PER_POST = 64


def _index_to_label(index: Column) -> Column:
    return F.get(F.lit(list(LABELS)), index.cast("int"))


def count_votes(labels: DataFrame, classes: Sequence[str] = LABELS) -> DataFrame:
    """Count each post's reader ``votes`` per label in ``classes``, filtering out other labels."""
    sentiment = F.col("sentiment")
    votes = F.array(*(F.count_if(sentiment == label) for label in classes))
    return (
        labels.filter(sentiment.isin(*classes))
        .groupBy("post_id")
        .agg(votes.alias("votes"))
    )


def confusion_matrix(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the full 3x3 matrix of majority reader label vs. lexicon label, excluding ties."""
    max_votes = F.array_max("votes")
    untied_votes = count_votes(labels).filter(
        F.size(F.array_remove("votes", max_votes)) == len(LABELS) - 1
    )
    reader_label = _index_to_label(F.array_position("votes", max_votes) - 1).alias(
        "reader"
    )
    label_pairs = posts.join(untied_votes, "post_id").select(
        reader_label, sentiment_label(post_text()).alias("rule")
    )
    cells = [
        F.struct(
            F.lit(reader_label).alias("reader_label"),
            F.lit(rule_label).alias("rule_label"),
            F.count_if(
                (F.col("reader") == reader_label) & (F.col("rule") == rule_label)
            ).alias("posts"),
        )
        for reader_label in LABELS
        for rule_label in LABELS
    ]
    matrix = label_pairs.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return matrix.withColumn("share", share_of_total("posts", "reader_label"))


def compute_word_log_ratios(
    posts: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Compute the smoothed log ratio of each word's rate in positive vs. negative examples."""
    votes = count_votes(labels, [POSITIVE, NEGATIVE])
    positive, negative = (F.sum(F.col("votes")[index]) for index in (0, 1))
    examples = posts.join(votes, "post_id")
    class_ratio = examples.agg((negative + 2) / (positive + 2)).scalar()

    words = examples.withColumn(
        "word", F.explode(F.array_distinct(extract_words(post_text())))
    )
    counts = words.groupBy("word").agg(
        positive.alias("positive"), negative.alias("negative")
    )
    frequent_words = counts.filter(
        F.col("positive") + F.col("negative") >= min_examples
    )
    odds = (F.col("positive") + 1) / (F.col("negative") + 1)
    return frequent_words.withColumn("weight", F.ln(odds * class_ratio))


def _with_ngrams(texts: DataFrame) -> DataFrame:
    """Add unigrams and bigrams as ``terms``; bigrams distinguish "a buy" from "not buy"."""
    tokenized = texts.withColumn(
        "words", F.array_prepend(extract_words(F.col("text")), _START_TOKEN)
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat_ws(" ", left, right)
    )
    return tokenized.withColumn("terms", F.concat("words", bigrams)).drop("words")


def fit_sentiment_model(labeled_posts: DataFrame) -> PipelineModel:
    """Fit a sparse multinomial logistic regression to posts with ``text`` and ``votes``."""
    # One vote per class on an empty text keeps the fit defined when labeled data is scarce.
    prior = smoothing_example(labeled_posts, "", [1] * len(LABELS))
    examples = _with_ngrams(labeled_posts.select("text", "votes").union(prior))
    examples = examples.select("terms", F.posexplode("votes").alias("label", "weight"))
    num_features = choose_num_features(_NEW_TERMS_PER_POST * labeled_posts.count())
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.02, elasticNetParam=0.5, maxIter=25
        ),
    ]
    return Pipeline(stages=stages).fit(examples.filter(F.col("weight") > 0))


def predict_sentiment(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` label of each ``text``, and its probability as ``confidence``."""
    return model.transform(_with_ngrams(texts)).select(
        *texts.columns,
        _index_to_label(F.col("prediction")).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _accuracy(prediction: Column) -> Column:
    matching_votes = F.when(prediction == F.col("verdict"), F.col("readers")).otherwise(
        0
    )
    return F.try_divide(F.sum(matching_votes), F.sum("readers"))


def run_sentiment_experiment(
    raw: DataFrame,
    labels: DataFrame,
    work_dir: str,
    holdout_start: datetime = POSTS_HOLDOUT_START,
) -> ExperimentResult:
    """Train on older posts, evaluate against the lexicon on newer ones, and score all posts."""
    posts = split_posts(raw, holdout_start)
    labeled_posts = split_posts(select_post_versions(raw, labels), holdout_start)
    labeled_posts = stash(labeled_posts.join(count_votes(labels), "post_id"), work_dir)
    model_path = f"{work_dir}/model"
    model = save_and_reload(
        fit_sentiment_model(labeled_posts.filter(in_split("train"))), model_path
    )

    test_predictions = predict_sentiment(labeled_posts.filter(in_split("test")), model)
    votes = F.explode(F.map_from_arrays(F.lit(list(LABELS)), "votes")).alias(
        "verdict", "readers"
    )
    metrics_df = test_predictions.select("predicted", "text", votes).agg(
        F.sum("readers").alias("verdicts"),
        _accuracy(F.col("predicted")).alias("model_accuracy"),
        _accuracy(sentiment_label(F.col("text"))).alias("word_list_accuracy"),
    )
    metrics = record_metrics(metrics_df, work_dir)
    return ExperimentResult(
        predict_sentiment(posts, model).drop("text"), metrics, model_path
    )


def build_mart_from_model(posts: DataFrame, model_path: str) -> DataFrame:
    """Build the mart, scoring sentiment with a saved model instead of the lexicon."""
    predictions = predict_sentiment(
        posts.withColumn("text", post_text()), PipelineModel.load(model_path)
    )
    scored = predictions.withColumn(
        "sentiment_score", sentiment_score(F.col("predicted"))
    )
    return mention_mart(explode_tickers(scored))


def _run_experiment_from_dir(
    spark: SparkSession, data_dir: str, job_name: str
) -> ExperimentResult:
    raw, labels = (
        scan_table(spark, data_dir, name) for name in ("raw_posts", "post_labels")
    )
    return run_sentiment_experiment(raw, labels, new_work_dir(spark, job_name))


def _load_labeled_posts_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw, labels = (
        scan_table(spark, data_dir, name) for name in ("raw_posts", "post_labels")
    )
    return build_staged_posts(select_post_versions(raw, labels)), labels


def lexicon_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon against each post's majority reader label."""
    return confusion_matrix(*_load_labeled_posts_and_labels(spark, data_dir))


def learn_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word weights from reader labels for extending the lexicon."""
    return compute_word_log_ratios(*_load_labeled_posts_and_labels(spark, data_dir))


def learn_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on reader labels and predict the sentiment of every post."""
    return _run_experiment_from_dir(spark, data_dir, "learn_post_sentiment").predictions


def learned_sentiment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ticker mart with the trained sentiment model, which can handle negation."""
    job_name = "learned_sentiment_mart"
    experiment = _run_experiment_from_dir(spark, data_dir, job_name)
    mart = build_mart_from_model(scan_posts(spark, data_dir), experiment.model_path)
    return create_temp_warehouse(spark, data_dir, job_name).materialize("mart", mart)
