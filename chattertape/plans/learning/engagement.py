"""Predict a post's peak engagement from its first observation.

Engagement is log-transformed as ln(1 + engagement) so that a few viral posts do not dominate
the fit. The ``*_level`` columns use this scale.
"""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.records import engagement, finite_or_null
from chattertape.functions.times import SECONDS_PER_HOUR, epoch_seconds
from chattertape.plans.learning.experiment import (
    ExperimentResult,
    in_split,
    smoothing_example,
    record_metrics,
    save_and_reload,
    time_based_split,
)
from chattertape.sources.folders import stash, new_work_dir
from chattertape.sources.tables import scan_table

# Posts first observed at or after this time go into the test set.
OBSERVATIONS_HOLDOUT_START = datetime(2024, 3, 10, 18, tzinfo=UTC)

# A post's remaining growth decays with age; the model combines these decay time constants.
_DECAY_HOURS = (0.25, 1, 4, 16)


def get_first_observations(listing: DataFrame) -> DataFrame:
    """Return each post's earliest fetch with its ``first_level`` and overall ``peak_level``."""
    log_engagement = F.log1p(F.greatest(engagement(), F.lit(0)))
    value_cols = [
        "created_utc",
        "stickied",
        "score",
        "num_comments",
        log_engagement.alias("first_level"),
    ]
    first_fetch = F.min(F.struct("fetched_at", "fetch_seq", *value_cols)).alias("first")
    by_post = listing.filter(F.col("id").isNotNull()).groupBy("id")
    return by_post.agg(first_fetch, F.max(log_engagement).alias("peak_level")).select(
        "id", "first.*", "peak_level"
    )


def _feature_columns() -> list[Column]:
    age = (
        epoch_seconds("fetched_at") - finite_or_null(F.col("created_utc"))
    ) / SECONDS_PER_HOUR
    decay_factors = [
        F.when(age.isNotNull(), F.exp(-F.greatest(age, F.lit(0)) / hours))
        for hours in _DECAY_HOURS
    ]
    level = F.col("first_level")
    null_flags = [age.isNull(), F.isnull("score"), F.isnull("num_comments")]
    flags = [F.col("stickied"), level == 0, *null_flags]
    features = [
        level,
        *decay_factors,
        *(level * decay for decay in decay_factors),
        *flags,
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]


def fit_growth_model(observations: DataFrame) -> LinearRegressionModel:
    """Fit a single-pass ridge regression on the growth from ``first_level`` to ``peak_level``."""
    features = _feature_columns()
    examples = observations.select(
        F.array(*features), F.col("peak_level") - F.col("first_level")
    )
    # One example with zero features and zero growth keeps the fit defined on empty input.
    prior = smoothing_example(observations, [0.0] * len(features), 0.0)
    train_df = examples.union(prior).toDF("features", "label")
    train_df = train_df.withColumn("features", array_to_vector("features"))
    return LinearRegression(solver="normal", regParam=1e-3).fit(train_df)


def predict_peaks(observations: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_level``, floored at ``first_level`` because the peak cannot be lower."""
    features = array_to_vector(F.array(*_feature_columns()))
    scored = model.transform(observations.withColumn("features", features))
    peak = F.col("first_level") + F.greatest("prediction", F.lit(0.0))
    return scored.select(*observations.columns, peak.alias("predicted_level"))


def run_growth_experiment(
    listing: DataFrame,
    work_dir: str,
    holdout_start: datetime = OBSERVATIONS_HOLDOUT_START,
) -> ExperimentResult:
    """Train on earlier observations and evaluate on later ones against a no-growth baseline."""
    split = time_based_split(epoch_seconds("fetched_at"), holdout_start)
    observations = stash(get_first_observations(listing).select("*", split), work_dir)
    model_path = f"{work_dir}/model"
    model = save_and_reload(
        fit_growth_model(observations.filter(in_split("train"))), model_path
    )

    predictions = predict_peaks(observations, model).select(
        "id", "split", "first_level", "peak_level", "predicted_level"
    )
    rmse_exprs = [
        F.sqrt(F.avg((F.col(pred_col) - F.col("peak_level")) ** 2)).alias(name)
        for name, pred_col in (
            ("model_rmse", "predicted_level"),
            ("baseline_rmse", "first_level"),
        )
    ]
    metrics = record_metrics(
        predictions.filter(in_split("test")).agg(*rmse_exprs), work_dir
    )
    return ExperimentResult(predictions, metrics, model_path)


def predict_peak_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's peak engagement from its first fetch to identify top posts early."""
    listing = scan_table(spark, data_dir, "listings")
    return run_growth_experiment(
        listing, new_work_dir(spark, "predict_peak_engagement")
    ).predictions
