"""Shared helpers for supervised jobs: time-based splits, model persistence and metric logging."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.functions.text import post_text
from chattertape.operators.posts import latest_versions
from chattertape.sources.folders import record_run

log = logging.getLogger(__name__)

# Posts created at or after this time go into the test set.
POSTS_HOLDOUT_START = datetime(2024, 2, 20, tzinfo=UTC)


class ExperimentResult(NamedTuple):
    """Predictions for all rows, test set metrics and the path of the saved model."""

    predictions: DataFrame
    scores: dict[str, float | None]
    model_path: str


def time_based_split(epoch: Column, holdout_start: datetime) -> Column:
    """Assign ``train`` before ``holdout_start``, else ``test``, to evaluate on future data."""
    return (
        F.when(epoch < holdout_start.timestamp(), "train")
        .otherwise("test")
        .alias("split")
    )


def in_split(name: str) -> Column:
    return F.col("split") == name


def split_posts(raw: DataFrame, holdout_start: datetime) -> DataFrame:
    """Return ``post_id``, ``split`` and ``text`` for the latest version of each post."""
    split = time_based_split(F.col("created_utc"), holdout_start)
    return latest_versions(raw).select("post_id", split, post_text().alias("text"))


def smoothing_example(examples: DataFrame, *values) -> DataFrame:
    """Return a single pseudo-count row to add to ``examples``, as in Laplace smoothing."""
    return examples.sparkSession.range(1, numPartitions=1).select(*map(F.lit, values))


def choose_num_features(num_terms: int) -> int:
    """Choose the hashing dimension for an estimated number of distinct terms.

    Hashing never drops a term. Training time is proportional to the dimension, so it is kept no
    larger than the vocabulary needs.
    """
    return 1 << min(max(num_terms.bit_length(), 12), 18)


def save_and_reload(model: Model, path: str) -> Model:
    """Save and reload the model so that evaluation uses the artifact downstream jobs will load."""
    model.write().save(path)
    return type(model).load(path)


def record_metrics(metrics_df: DataFrame, work_dir: str) -> dict[str, float | None]:
    """Write a single row of test set metrics under ``scores``, log it and return it as a dict."""
    metrics = record_run(metrics_df, f"{work_dir}/scores").first().asDict()
    log.info("held-out scores in %s: %s", work_dir, metrics)
    return metrics
