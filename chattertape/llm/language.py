"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Filters of several widths are convolved with a window of one-hot encoded bytes, followed by max
pooling and a softmax layer. Each text is split into fixed-length windows, every window is
classified, and the probabilities are averaged, weighted by byte count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from chattertape.llm.corpus import stratified_sample
from chattertape.llm.texts import Texts, map_texts

UNDETERMINED = "und"

# The width in bytes of each filter.
_FILTER_WIDTHS = np.repeat([2, 3, 4], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())

# Bytes between window starts. Windows overlap just enough for the widest filter to span boundaries.
_STRIDE = 128
_WINDOW = _STRIDE + _MAX_FILTER_WIDTH - 1

_BATCH_SIZE = 32
_EXCERPT_CHARS = 1024
_LEARNING_RATE = 0.02


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one column per window of right-padded ``data``, space-filled past ``lengths`` bytes."""
    windows = sliding_window_view(data, _WINDOW)[starts]
    windows[np.arange(_WINDOW) >= lengths[:, None]] = ord(" ")
    return windows.T


def _lowercase_and_pad(texts: Texts) -> np.ndarray:
    return np.concatenate([texts.lower().values, np.zeros(_WINDOW, np.uint8)])


class LanguageModel(NamedTuple):
    """Byte-level CNN language classifier.

    ``filters`` is indexed by offset, byte and filter, and is zero beyond a filter's width.
    """

    languages: Sequence[str]
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return feature maps indexed by position, window and filter.

        The input is one-hot, so the matrix product reduces to a lookup.
        """
        windows = windows.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(windows[:_STRIDE], axis=0)
        for offset in range(1, _MAX_FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                windows[offset : offset + _STRIDE], axis=0
            )
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each parameter array."""
        feature_maps = self._convolve(windows)
        pooled = feature_maps.max(axis=0)
        hidden, grad_logits = self._classify(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights.T * (hidden > 0)
        max_positions = (feature_maps == pooled).argmax(axis=0)
        window_idx = np.arange(len(labels))[:, None]
        grad_filters = np.zeros_like(self.filters)
        for offset in range(_MAX_FILTER_WIDTH):
            indices = windows[max_positions + offset, window_idx], np.arange(
                len(_FILTER_WIDTHS)
            )
            np.add.at(
                grad_filters[offset], indices, grad_pooled * (offset < _FILTER_WIDTHS)
            )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return probabilities of shape (texts, languages). An empty text gets a row of zeros."""
        sizes = np.diff(texts.offsets)
        window_counts = -(-sizes // _STRIDE)
        text_idx = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        starts = _STRIDE * concat_ranges(np.zeros_like(window_counts), window_counts)
        windows = _extract_windows(
            _lowercase_and_pad(texts),
            texts.offsets[text_idx] + starts,
            sizes[text_idx] - starts,
        )
        pooled = np.empty((len(text_idx), len(_FILTER_WIDTHS)), self.filters.dtype)
        for batch_start in range(0, len(text_idx), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            self._convolve(windows[:, batch]).max(axis=0, out=pooled[batch])
        window_weights = np.minimum(sizes[text_idx] - starts, _STRIDE) / sizes[text_idx]
        weighted_probs = self._classify(pooled)[1].T * window_weights
        return np.stack(
            [np.bincount(text_idx, probs, len(sizes)) for probs in weighted_probs],
            axis=1,
        )

    def predict(self, texts: Texts) -> pa.Array:
        probabilities = self.probabilities(texts)
        predictions = pa.array(self.languages, pa.string()).take(
            probabilities.argmax(axis=1)
        )
        scores = np.minimum(probabilities.max(axis=1), 1.0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit(texts: Texts, labels: Sequence[str], steps: int, seed: int) -> LanguageModel:
    """Train with Adam on random windows, truncating some to mimic the last window of a text."""
    languages, classes = np.unique(list(labels) or [UNDETERMINED], return_inverse=True)
    rng = np.random.default_rng(seed)
    width_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < _FILTER_WIDTHS
    parameters = [
        (
            rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, len(_FILTER_WIDTHS)))
            * width_mask
        ).astype(np.float32),
        np.zeros(len(_FILTER_WIDTHS), np.float32),
        rng.normal(0, 0.1, (len(_FILTER_WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    model = LanguageModel(languages.tolist(), *parameters)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    data = _lowercase_and_pad(texts)
    sizes = np.diff(texts.offsets)
    for step in range(steps if len(languages) > 1 else 0):
        text_idx = rng.integers(len(sizes), size=2 * _BATCH_SIZE)
        lengths = np.minimum(rng.integers(4, 2 * _WINDOW, len(text_idx)), _WINDOW).clip(
            max=sizes[text_idx]
        )
        starts = texts.offsets[text_idx] + rng.integers(sizes[text_idx] - lengths + 1)
        gradients = model.gradients(
            _extract_windows(data, starts, lengths), classes[text_idx]
        )
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        learning_rate *= (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(
    docs: DataFrame, max_documents: int = 4000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``max_documents`` rows, balanced by language.

    An excerpt of up to 1,024 characters per document is collected to the driver, where the network
    is fitted in NumPy. Rows with no id, no language or no letters are skipped. If no rows remain,
    the model's only language is ``und``.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    text = F.col("text")
    start = 1 + F.pmod(
        F.hash(text), F.greatest(F.length(text) - _EXCERPT_CHARS + 1, F.lit(1))
    )
    excerpts = docs.select(
        "doc_id", F.substring(text, start, _EXCERPT_CHARS).alias("text")
    )
    sample = (
        stratified_sample(excerpts, labels, max_documents)
        .filter(has_letter(text))
        .collect()
    )
    texts = Texts.of(pa.array([row.text for row in sample], pa.string()))
    return fit(texts, [row.label for row in sample], steps, seed)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language, ``lang_pred``, and its probability, ``score``.

    Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model had no training data.
    """
    unknown = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if list(model.languages) == [UNDETERMINED]:
        return unknown
    predicted = map_texts(
        text, model.predict, "struct<lang_pred: string, score: double>"
    )
    return F.when(has_letter(text), predicted).otherwise(unknown)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose detected language scores at least ``min_score``.

    If the model had no training data, only texts without letters are filtered out.
    """
    if list(model.languages) == [UNDETERMINED]:
        return docs.filter(has_letter(F.col("text")))
    score = detect_language(F.col("text"), model)["score"]
    return docs.filter((score > 0) & (score >= min_score))
