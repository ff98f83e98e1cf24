"""Latent Dirichlet allocation using online variational Bayes, vectorized over document blocks.

The ``pyspark.ml`` estimator runs inference one document at a time, so small-vector overhead
dominates on short texts. Here each task processes thousands of documents at once. The updates and
random draws match the estimator's, so the same settings and seed produce the same topics.
"""

import sys
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions import dirichlet
from chattertape.functions.dirichlet import exp_digamma, expected_log, newton_step

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(dirichlet)

# A document has converged when the mean absolute change in its topic weights is at most this.
_TOLERANCE = 1e-3
# Arrow batches are processed in groups. Within a group, documents of similar length are packed
# into blocks of roughly ``_BLOCK_TERMS`` terms.
_BATCHES_PER_GROUP = 8
_BLOCK_TERMS = 1 << 15
# A fitted ``pyspark.ml`` model initializes every document with this seed, not the training seed.
_SCORING_SEED = 1421925485


class TopicModel(NamedTuple):
    """A fitted LDA model: a features-by-topics ``weights`` matrix and the topic ``prior``."""

    weights: np.ndarray
    prior: np.ndarray

    def likelihoods(self) -> np.ndarray:
        """Return the geometric mean of each feature's probability, with one row per topic."""
        return np.exp(expected_log(np.ascontiguousarray(self.weights.T)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a Parquet table with one row per topic."""
        topics = {"topic": range(len(self.prior)), "weights": list(self.weights.T)}
        spark.createDataFrame(pa.table(topics | {"prior": self.prior})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        _, weights, prior = zip(*sorted(spark.read.parquet(path).collect()))
        return cls(np.column_stack(weights), np.array(prior))


def _initial_topic_weights(
    spark: SparkSession, num_topics: int, seed: int
) -> np.ndarray:
    """Return the near-uniform initial topic weights that ``pyspark.ml`` draws for this seed."""
    jvm = spark._jvm
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")()
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_parts[0], seed_parts[1] = (
        np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
    )
    rng.setSeed(seed_parts)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(100.0, 0.01, basis)
    return np.array([gamma.draw() for _ in range(num_topics)])


def _iter_padded_blocks(
    vectors: pa.StructArray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of ``rows`` with their features and zero-padded counts, a column per document."""
    indices = vectors.field("indices")
    lengths = indices.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    features = indices.flatten().to_numpy()
    counts = vectors.field("values").flatten().to_numpy()
    rows = rows[np.argsort(lengths[rows], kind="stable")]
    sorted_lengths, end = lengths[rows], len(rows)
    while end and (max_length := sorted_lengths[end - 1]):
        max_docs = _BLOCK_TERMS // max_length + 1
        num_similar = end - np.searchsorted(
            sorted_lengths, max_length - max_length // 8
        )
        block = rows[max(end - np.clip(num_similar, max_docs // 8, max_docs), 0) : end]
        positions = np.arange(max_length)[:, None]
        mask = positions < lengths[block]
        flat_indices = offsets[block] + positions * mask
        yield block, features[flat_indices], counts[flat_indices] * mask
        end -= len(block)


def _count_likelihood_ratios(
    term_probs: np.ndarray, counts: np.ndarray, topic_probs: np.ndarray
) -> np.ndarray:
    """Divide each term's count by its likelihood under its document's ``topic_probs``."""
    normalizer = np.einsum("ktd,kd->td", term_probs, topic_probs)
    normalizer += 1e-100
    return np.divide(counts, normalizer, out=normalizer)


def _infer_topic_weights(
    vectors: pa.StructArray,
    likelihoods: np.ndarray,
    prior: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Infer one column of topic weights per document. Empty documents get zeros."""
    unconverged = vectors.field("indices").value_lengths().to_numpy() > 0
    weights = np.outer(initial_weights, unconverged)
    while unconverged.any():
        for rows, features, counts in _iter_padded_blocks(
            vectors, np.flatnonzero(unconverged)
        ):
            term_probs = likelihoods.take(features, axis=1)
            block_weights = weights.take(rows, axis=1)
            active = np.ones(len(rows), bool)
            # Slow-converging documents from all blocks are regrouped into new blocks next pass.
            while np.count_nonzero(active) > 0.65 * len(rows):
                topic_probs = exp_digamma(block_weights)
                delta = block_weights
                block_weights = np.einsum(
                    "ktd,td->kd",
                    term_probs,
                    _count_likelihood_ratios(term_probs, counts, topic_probs),
                )
                block_weights *= topic_probs
                block_weights += prior[:, None]
                delta -= block_weights
                above_tolerance = np.abs(delta, out=delta).sum(
                    axis=0
                ) > _TOLERANCE * len(prior)
                converged = np.flatnonzero(active & ~above_tolerance)
                weights[:, rows[converged]], active[converged] = (
                    block_weights[:, converged],
                    False,
                )
            weights[:, rows[active]], unconverged[rows] = (
                block_weights[:, active],
                active,
            )
    return weights


def _compute_sufficient_stats(
    sample: DataFrame, model: TopicModel, initial_weights: list[np.ndarray]
) -> np.ndarray:
    """Return per-topic sums: a count row per feature, then log proportions, then document count."""
    likelihoods = model.likelihoods()
    prior = model.prior
    shape = (len(model.weights) + 2, len(prior))
    topic_cols = [f"topic_{topic}" for topic in range(len(prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape, order="F")
        partition_init = initial_weights[TaskContext.get().partitionId()]
        for group in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_GROUP)):
            _, unique_indices, sample_counts = np.unique(
                group["number"], return_index=True, return_counts=True
            )
            vectors = group["vector"].take(unique_indices).combine_chunks()
            log_topic_probs = expected_log(
                _infer_topic_weights(vectors, likelihoods, prior, partition_init).T
            ).T
            for rows, features, counts in _iter_padded_blocks(
                vectors, np.arange(len(vectors))
            ):
                topic_probs = np.exp(log_topic_probs.take(rows, axis=1))
                ratios = _count_likelihood_ratios(
                    likelihoods.take(features, axis=1),
                    counts * sample_counts[rows],
                    topic_probs,
                )
                for column, topic_prob in zip(stats.T, topic_probs):
                    np.add.at(column, features.ravel(), (ratios * topic_prob).ravel())
            stats[-2] += log_topic_probs @ sample_counts
            stats[-1] += sample_counts.sum()
        stats[:-2] *= likelihoods.T
        nonzero_rows = np.flatnonzero(stats.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *stats[nonzero_rows].T], ["place", *topic_cols]
        )

    schema = ", ".join(["place long", *(f"{name} double" for name in topic_cols)])
    aggregated = (
        sample.mapInArrow(aggregate_partition, schema).groupBy("place").sum(*topic_cols)
    )
    row_indices, *columns = aggregated.toArrow().columns
    totals = np.zeros(shape)
    totals[row_indices.to_numpy()] = np.column_stack(columns)
    return totals


def fit_lda(documents: DataFrame, settings: LDA) -> TopicModel:
    """Fit the same model as ``settings.fit(documents)``.

    Assumes non-empty sparse vectors and default priors.
    """
    spark = documents.sparkSession
    num_topics = settings.getK()
    seed = settings.getSeed()
    sample_rate = settings.getSubsamplingRate()
    features_col = settings.getFeaturesCol()
    # With maxIter=0, the estimator needs only the vector size and returns its random initial state.
    initial_model = settings.fit(
        documents.select(features_col).limit(1), {settings.maxIter: 0}
    )
    model = TopicModel(
        initial_model.topicsMatrix().toArray(), np.full(num_topics, 1 / num_topics)
    )
    seed_rng = getattr(spark._jvm, "java.util.Random")(seed)
    # Skip the first seed, which was used to initialize the model.
    seed_rng.nextLong()

    indexed_docs = documents.select(
        F.monotonically_increasing_id().alias("number"),
        F.unwrap_udt(features_col).alias("vector"),
    ).persist()
    try:
        partitions, num_updates = range(indexed_docs.rdd.getNumPartitions()), 0
        for _ in range(settings.getMaxIter()):
            # Match the estimator by sampling with replacement, even at a rate of 1.
            sample = indexed_docs.sample(True, sample_rate, seed_rng.nextLong())
            if sample.isEmpty():
                continue
            base_seed = seed_rng.nextLong()
            initial_weights = [
                _initial_topic_weights(spark, num_topics, base_seed + partition)
                for partition in partitions
            ]
            stats = _compute_sufficient_stats(sample, model, initial_weights)
            num_updates += 1
            step_size = (
                settings.getLearningOffset() + num_updates
            ) ** -settings.getLearningDecay()
            weights = (1 - step_size) * model.weights + step_size * (
                stats[:-2] / sample_rate + 1 / num_topics
            )
            prior = model.prior + step_size * newton_step(
                model.prior, stats[-2] / stats[-1]
            )
            model = TopicModel(weights, prior if (prior > 0).all() else model.prior)
    finally:
        indexed_docs.unpersist()
    return model


def dominant_topic(spark: SparkSession, model: TopicModel, features_col: str) -> Column:
    """Return the highest-weight topic of each sparse vector in ``features_col``; null if empty."""
    likelihoods = model.likelihoods()
    prior = model.prior
    initial_weights = _initial_topic_weights(spark, len(prior), _SCORING_SEED)

    @F.arrow_udf("int")
    def predict_topic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in map(pa.concat_arrays, batched(batches, _BATCHES_PER_GROUP)):
            weights = _infer_topic_weights(vectors, likelihoods, prior, initial_weights)
            yield pa.array(
                weights.argmax(axis=0), pa.int32(), mask=~weights.any(axis=0)
            )

    return predict_topic(F.unwrap_udt(features_col))
