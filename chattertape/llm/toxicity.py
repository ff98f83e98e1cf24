"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The sentence kernel sums the cube of the word kernel in :mod:`chattertape.llm.subsequences` over all
word pairs. The Nystroem method (Williams and Seeger, 2001) approximates it with one feature per
landmark word, and a linear SVM is trained on those features. A sentence's margin is then a sum over
its words, so a task compares each distinct word with the landmarks only once. A text's score is
calibrated from its highest sentence margin and its density of toxic sentences.

A cue that is split by spaces or embedded in a longer word counts as an extra word in its sentence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.llm.arrays import (
    RaggedArray,
    combine_hashes,
    find,
    gather_ranges,
    mix64,
    lengths_to_offsets,
    run_starts,
)
from chattertape.llm.corpus import stratified_sample
from chattertape.llm.subsequences import (
    ObfuscatedWords,
    Landmarks,
    Sentences,
    split_sentences,
)
from chattertape.llm.texts import Texts, map_texts

# A cue is a word at least this many times as frequent in toxic texts as in clean ones. Counts may
# be pooled across all words that share a stem (a short prefix).
_CUE_RATIO = 5
_STEM_LENGTHS = range(4, 9)

# Data augmentation: the number of cues with a random inserted letter added to the training set.
_NUM_MISSPELLINGS = 500

# Training holds one feature row per sentence in memory, so the number of clean ones is capped.
MAX_CLEAN_SENTENCES = 15_000

_MAX_CACHED_WORDS = 1 << 19
_PENALTY = 10.0
_NEWTON_STEPS = 50


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class ToxicityModel:
    """A linear SVM over landmark features, with ``scaling`` to calibrate margins into scores."""

    def __init__(self, landmarks: Landmarks, coefficients: np.ndarray, bias: float):
        self.landmarks = landmarks
        self.coefficients = coefficients
        self.bias = bias
        self.scaling = np.zeros(3)
        self.hidden: ObfuscatedWords | None = None
        self._hashes = np.zeros(0, np.uint64)
        self._pulls = np.zeros(0, np.float32)

    def _word_pulls(self, sentences: Sentences) -> np.ndarray:
        """Return each word's margin contribution, caching new words until the cache is full."""
        indices = find(self._hashes, sentences.hashes)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._hashes) + np.arange(len(misses))
        contributions = np.concatenate([self._pulls, np.zeros(len(misses), np.float32)])
        for rows, similarities in self.landmarks.compare(
            _take_words(sentences.words, misses)
        ):
            contributions[indices[misses[rows]]] = np.einsum(
                "ij,j->i", _sharpen(similarities), self.coefficients
            )
        self._hashes = np.append(self._hashes, sentences.hashes[misses])[
            :_MAX_CACHED_WORDS
        ]
        self._pulls = contributions[:_MAX_CACHED_WORDS]
        return contributions[indices]

    def evidence(self, sentences: Sentences, n_texts: int) -> np.ndarray:
        """Return calibration features per text: max sentence score, toxic density and intercept."""
        contributions = self._word_pulls(sentences)[sentences.word]
        scores = (
            np.clip(
                (np.bincount(sentences.sentence, contributions) + self.bias + 1) / 2,
                0,
                1,
            )
            ** 2
        )
        max_scores = np.zeros(n_texts)
        np.maximum.at(max_scores, sentences.text, scores)
        word_counts = np.bincount(sentences.text[sentences.sentence], minlength=n_texts)
        density = (
            100 * np.bincount(sentences.text, scores, n_texts) / (word_counts + 100)
        )
        return np.column_stack([max_scores, np.tanh(density), np.ones(n_texts)])

    def score(self, texts: Texts) -> pa.Array:
        features = self.evidence(
            split_sentences(texts, self.hidden), len(texts.offsets) - 1
        )
        return pa.array(_sigmoid((features * self.scaling).sum(axis=1)))


def _sharpen(similarities: np.ndarray) -> np.ndarray:
    """Cube similarities so that many weak matches in a sentence do not add up to a strong one."""
    return similarities * similarities * similarities


def _take_words(words: RaggedArray, indices: np.ndarray) -> RaggedArray:
    return gather_ranges(
        words.values, words.offsets[indices], np.diff(words.offsets)[indices]
    )


def _g_statistic(
    terms: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each term's G statistic, or 0 if its toxic-to-clean ratio is below ``_CUE_RATIO``."""
    pairs = np.sort(text_ids << 32 | terms)
    pairs = pairs[run_starts(pairs)]
    terms = pairs & 0xFFFFFFFF
    prior = is_toxic[text_ids].mean()
    n_total = np.bincount(terms, minlength=n_terms)
    n_toxic = np.bincount(terms, is_toxic[pairs >> 32], n_terms)
    statistic = 2 * sum(
        observed
        * np.log(np.maximum(observed, 1) / (np.maximum(n_total, 1) * expected_rate))
        for observed, expected_rate in (
            (n_toxic, prior),
            (n_total - n_toxic, 1 - prior),
        )
    )
    return statistic * (
        n_toxic / prior >= _CUE_RATIO * (n_total - n_toxic) / (1 - prior)
    )


def _find_cues(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return words significantly associated with toxicity, directly or by stem, strongest first.

    Sentences are deduplicated, or every word of a heavily duplicated toxic text would be a cue.
    """
    digests = np.add.reduceat(
        mix64(sentences.word.view(np.uint64)), run_starts(sentences.sentence)
    )
    is_first = np.isin(sentences.sentence, np.unique(digests, return_index=True)[1])
    word_ids = sentences.word[is_first]
    text_ids = sentences.text[sentences.sentence[is_first]]
    if is_toxic[text_ids].all() or not is_toxic[text_ids].any():
        return word_ids[:0]
    letters, offsets = sentences.words
    word_g = best_g = _g_statistic(word_ids, text_ids, is_toxic, len(sentences.hashes))
    stem_hashes = np.zeros(len(word_g), np.uint64)
    for pos in range(max(_STEM_LENGTHS)):
        stem_hashes = combine_hashes(
            stem_hashes, letters[np.minimum(offsets[:-1] + pos, offsets[1:] - 1)]
        )
        if pos + 1 in _STEM_LENGTHS:
            stem_ids = np.unique(stem_hashes, return_inverse=True)[1]
            best_g = np.maximum(
                best_g,
                _g_statistic(stem_ids[word_ids], text_ids, is_toxic, len(word_g))[
                    stem_ids
                ],
            )
    # With few labels, no word passes the multiple-testing threshold, so fall back to the strongest.
    cues = np.flatnonzero(
        (word_g > 0) & (best_g > min(2 * np.log(len(word_g)), 0.7 * best_g.max()))
    )
    return cues[np.argsort(-word_g[cues], kind="stable")]


def _choose_landmarks(
    sentences: Sentences, cues: np.ndarray, n_landmarks: int
) -> RaggedArray:
    """Select the strongest cues and the non-cue words most often confused with them."""
    top_cues = cues[: n_landmarks - n_landmarks // 3]
    confusion = np.bincount(sentences.word) ** 0.25
    for rows, similarities in Landmarks(_take_words(sentences.words, top_cues)).compare(
        sentences.words
    ):
        confusion[rows] *= _sharpen(similarities.max(axis=1))
    confusion[cues], confusion[top_cues] = 0, np.inf
    return _take_words(
        sentences.words, np.argsort(-confusion, kind="stable")[:n_landmarks]
    )


def _find_obfuscated_cues(
    texts: Texts, sentences: Sentences, cues: np.ndarray, is_toxic: np.ndarray
) -> ObfuscatedWords:
    """Build a matcher for obfuscated cues, excluding variants seen in clean texts with no cues."""
    texts_with_cues = sentences.text[sentences.sentence[np.isin(sentences.word, cues)]]
    matcher = ObfuscatedWords(_take_words(sentences.words, cues), min(_STEM_LENGTHS))
    matcher.excuse(
        Texts(
            *_take_words(
                RaggedArray(*texts),
                np.setdiff1d(np.flatnonzero(~is_toxic), texts_with_cues),
            )
        )
    )
    return matcher


def _insert_random_letters(words: RaggedArray, rng: np.random.Generator) -> RaggedArray:
    """Insert one random letter into each word, at a random position after its first letter."""
    lengths = np.diff(words.offsets)
    positions = words.offsets[:-1] + 1 + rng.integers(lengths)
    letters = rng.integers(ord("a"), ord("z") + 1, len(lengths))
    return RaggedArray(
        np.insert(words.values, positions, letters), lengths_to_offsets(lengths + 1)
    )


def _sentence_kernel(
    sentences: Sentences, sentence_ids: np.ndarray, word_kernel: np.ndarray
) -> np.ndarray:
    """Sum ``word_kernel`` rows over each sentence in ``sentence_ids``, which must be sorted."""
    mask = np.isin(sentences.sentence, sentence_ids)
    rows = np.searchsorted(sentence_ids, sentences.sentence[mask])
    word_ids = sentences.word[mask]
    return np.stack(
        [
            np.bincount(rows, column[word_ids], len(sentence_ids))
            for column in word_kernel.T
        ],
        axis=1,
    )


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the squared hinge loss by Newton's method. Return the weights with the bias last."""
    rows = np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    weights = np.zeros(rows.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return candidate @ candidate + _PENALTY * np.sum(
            np.maximum(1 - rows @ candidate, 0) ** 2
        )

    for _ in range(_NEWTON_STEPS):
        support_vectors = rows[rows @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / _PENALTY
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
    return weights


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling: a weighted logistic regression with light L2 regularization."""
    params = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ params)
        hessian = (
            features.T * weights * scores * (1 - scores)
        ) @ features + 0.1 * np.eye(len(params))
        params -= np.linalg.solve(
            hessian, features.T @ (weights * (scores - is_toxic)) + 0.1 * params
        )
    return params


def fit(
    texts: Texts,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    landmarks: int,
    seed: int,
    max_clean_sentences: int | None = MAX_CLEAN_SENTENCES,
) -> ToxicityModel:
    """Train on the sentences of labelled texts, then calibrate per text with sample ``weights``.

    All sentences of a clean text are labelled clean, and the ``max_clean_sentences`` most similar
    to the landmarks are used as hard negatives. Sentences of a toxic text are labelled toxic if
    they contain a cue, and are otherwise excluded, since most of them are harmless.
    """
    rng = np.random.default_rng(seed)
    sentences = split_sentences(texts)
    cues = _find_cues(sentences, is_toxic)
    if not len(cues):
        model = ToxicityModel(
            Landmarks(_take_words(sentences.words, cues)), np.zeros(0), -1.0
        )
        model.scaling[-1] = np.log(
            (weights[is_toxic].sum() + 0.5) / (weights[~is_toxic].sum() + 1)
        )
        return model

    landmark_words = _choose_landmarks(sentences, cues, landmarks)
    index = Landmarks(landmark_words)
    eigvals, eigvecs = np.linalg.eigh(
        _sharpen(index.kernel(landmark_words)).astype(np.float64)
    )
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])

    word_kernel = _sharpen(index.kernel(sentences.words))
    is_toxic_cue = (
        np.isin(sentences.word, cues) & is_toxic[sentences.text[sentences.sentence]]
    )
    clean_ids = np.flatnonzero(~is_toxic[sentences.text])
    similarities = np.bincount(
        sentences.sentence, word_kernel.max(axis=1)[sentences.word]
    )
    hard_negatives = clean_ids[
        np.argsort(-similarities[clean_ids], kind="stable")[:max_clean_sentences]
    ]
    train_ids = np.union1d(sentences.sentence[is_toxic_cue], hard_negatives)
    augmented = _take_words(
        sentences.words, rng.choice(sentences.word[is_toxic_cue], _NUM_MISSPELLINGS)
    )
    augmented = _sharpen(index.kernel(_insert_random_letters(augmented, rng)))
    kernel = np.concatenate(
        [_sentence_kernel(sentences, train_ids, word_kernel), augmented]
    )
    labels = np.append(
        np.where(is_toxic[sentences.text[train_ids]], 1, -1), [1] * _NUM_MISSPELLINGS
    )

    params = _fit_svm(kernel @ whitening, labels)
    model = ToxicityModel(
        index, (whitening @ params[:-1]).astype(np.float32), params[-1]
    )
    model.hidden = _find_obfuscated_cues(texts, sentences, cues, is_toxic)
    features = model.evidence(split_sentences(texts, model.hidden), len(is_toxic))
    model.scaling = _calibrate(features, is_toxic, weights)
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_document_bytes: int = 16_000,
    landmarks: int = 192,
    seed: int = 0,
    max_clean_sentences: int | None = MAX_CLEAN_SENTENCES,
) -> ToxicityModel:
    """Train on texts or single sentences whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Up to ``max_documents`` of at most ``max_document_bytes`` each are collected to the driver, half
    of them toxic if there are enough, and the SVM is fitted in NumPy. Scores are calibrated to the
    overall toxic base rate. Other label values are ignored, and an id with conflicting labels is
    treated as toxic. If no cues are found, every text scores about the base rate, or 1/3 if there
    are no labels.

    To bound memory usage, training uses only the ``max_clean_sentences`` clean sentences in the
    sample that are hardest to distinguish from toxic ones. Pass ``None`` to use them all.
    """
    if max_clean_sentences is not None and max_clean_sentences < 1:
        raise ValueError(
            f"max_clean_sentences must be positive, not {max_clean_sentences}"
        )
    docs = docs.select("doc_id", "text").filter(
        F.octet_length("text") <= max_document_bytes
    )
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("toxic").alias("label")).join(docs, "doc_id", "left_semi")
    sample = stratified_sample(docs, labels, max_documents).collect()
    is_toxic = np.array([row.label == 1 for row in sample], bool)
    weights = (
        np.array([row.population for row in sample])
        / np.bincount(is_toxic)[is_toxic * 1]
    )
    weights *= len(sample) / max(weights.sum(), 1)
    texts = Texts.of(pa.array([row.text for row in sample], pa.string()))
    return fit(texts, is_toxic, weights, landmarks, seed, max_clean_sentences)


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that each whole text is toxic. Null text is scored as empty."""
    return map_texts(text, model.score, "double")
