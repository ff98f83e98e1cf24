"""Classify ticker candidates as stock symbols or ordinary words, without a symbol lookup table."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.text import extract_cashtags, extract_tickers
from chattertape.operators.posts import select_post_versions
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

# Hash buckets per known spelling: enough that unseen words rarely collide with a stock symbol.
_FEATURES_PER_SPELLING = 16


def extract_ticker_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per ``text`` and distinct ``ticker``, with its highest-priority ``style``."""
    text, position = F.col("text"), F.col("place")
    # Tickers are ordered by priority (cashtag, capitals, plain), so position determines style.
    uppercase_tickers = F.array_intersect(extract_tickers(text, fold=False), "all")
    candidates = (
        texts.withColumns(
            {
                "all": extract_tickers(text),
                "tags": F.array_distinct(extract_cashtags(text)),
            }
        )
        .withColumn("bold", F.array_union("tags", uppercase_tickers))
        .withColumns({"n_tags": F.size("tags"), "n_bold": F.size("bold")})
        .select(
            "*", F.posexplode(F.array_union("bold", "all")).alias("place", "ticker")
        )
    )
    style = (
        F.when(position < F.col("n_tags"), "cashtag")
        .when(position < F.col("n_bold"), "capitals")
        .otherwise("plain")
    )
    return candidates.select(*texts.columns, "ticker", style.alias("style")).drop(
        "text"
    )


def _feature_terms() -> Column:
    """Build feature terms: the token for known words, style and vowel pattern for unseen ones."""
    vowel_pattern = F.translate(
        "ticker", "AEIOUBCDFGHJKLMNPQRSTVWXYZ", "v" * 5 + "c" * 21
    )
    return F.array(
        "ticker",
        "style",
        vowel_pattern,
        F.concat_ws(" ", "style", "ticker"),
        F.concat_ws(" ", "style", vowel_pattern),
    )


def fit_ticker_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``real`` on ``ticker`` and ``style``, weighted by ``count``."""
    # One example per class keeps the fit defined when labeled data is scarce.
    prior = smoothing_example(examples, [""], 0, 1).union(
        smoothing_example(examples, [""], 1, 1)
    )
    train_df = examples.select(
        _feature_terms().alias("clues"),
        F.col("real").cast("long").alias("label"),
        "count",
    )
    num_features = choose_num_features(_FEATURES_PER_SPELLING * examples.count())
    stages = [
        HashingTF(inputCol="clues", outputCol="features", numFeatures=num_features),
        LogisticRegression(
            weightCol="count", regParam=1e-4, standardization=False, maxIter=30
        ),
    ]
    return Pipeline(stages=stages).fit(train_df.union(prior))


def _classify_spellings(spellings: DataFrame, model: PipelineModel) -> DataFrame:
    scored = model.transform(spellings.withColumn("clues", _feature_terms()))
    return scored.select(
        *spellings.columns, (F.col("prediction") == 1).alias("is_stock")
    )


def classify_tickers(
    candidates: DataFrame, model: PipelineModel, work_dir: str
) -> DataFrame:
    """Add ``is_stock`` to rows with ``ticker`` and ``style`` columns.

    These are the model's only inputs, so inference runs once per distinct pair, not per row.
    """
    join_keys = ["ticker", "style"]
    predictions = _classify_spellings(candidates.select(join_keys).distinct(), model)
    stocks = stash(predictions, work_dir).filter("is_stock")
    return candidates.join(stocks, join_keys, "left").fillna({"is_stock": False})


def _build_labeled_examples(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate labeled posts' candidates into counts so the output grows only with vocabulary."""
    ticker_labels = labels.filter(F.col("tickers").isNotNull())
    positives = ticker_labels.select(
        "post_id", F.explode("tickers").alias("ticker"), F.lit(True).alias("real")
    )
    candidates = extract_ticker_candidates(
        posts.join(ticker_labels.select("post_id").distinct(), "post_id")
    )
    examples = candidates.join(
        positives.distinct(), ["post_id", "ticker"], "left"
    ).fillna({"real": False})
    return examples.groupBy("split", "ticker", "style", "real").count()


def run_ticker_experiment(
    raw: DataFrame,
    labels: DataFrame,
    work_dir: str,
    holdout_start: datetime = POSTS_HOLDOUT_START,
) -> ExperimentResult:
    """Train on older labeled posts, evaluate on newer ones, and classify all ticker candidates."""
    posts = split_posts(raw, holdout_start)
    labeled_posts = split_posts(select_post_versions(raw, labels), holdout_start)
    examples = stash(_build_labeled_examples(labeled_posts, labels), work_dir)
    model_path = f"{work_dir}/model"
    model = save_and_reload(
        fit_ticker_classifier(examples.filter(in_split("train"))), model_path
    )

    true_positives, predicted_positives, actual_positives = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (
            F.col("is_stock") & F.col("real"),
            F.col("is_stock"),
            F.col("real"),
        )
    )
    metrics_df = _classify_spellings(examples.filter(in_split("test")), model).agg(
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, actual_positives).alias("recall"),
        F.try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )
    classified = classify_tickers(extract_ticker_candidates(posts), model, work_dir)
    predictions = classified.select("post_id", "ticker", "split", "is_stock")
    return ExperimentResult(
        predictions, record_metrics(metrics_df, work_dir), model_path
    )


def learn_ticker_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post's distinct ticker candidates as stock symbols or ordinary words."""
    raw, labels = (
        scan_table(spark, data_dir, name) for name in ("raw_posts", "post_labels")
    )
    work_dir = new_work_dir(spark, "learn_ticker_recognition")
    return run_ticker_experiment(raw, labels, work_dir).predictions
