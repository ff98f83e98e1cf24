"""Tests for the byte-level language classifier: gradients and accuracy on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chattertape.llm import jobs, language
from chattertape.llm.texts import Texts
from tests.llm.corpora import index_by_doc_id, make_docs_df, generate_text, write_corpus

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"aa": "ka ki to ro mu", "bb": "ak ik ot or um", "cc": "же ши на ро ву"}


def corpus(count):
    rng = random.Random(0)
    labels = rng.choices(list(SYLLABLES), [6, 2, 1], k=count)
    return [
        generate_text(rng, rng.randint(5, 300), SYLLABLES[label]) for label in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    texts, labels = corpus(100)
    return language.fit(Texts.of(pa.array(texts)), labels, steps=100, seed=0)


def test_gradients_match_finite_differences():
    texts, labels = corpus(20)
    model = language.fit(Texts.of(pa.array(texts)), labels, steps=0, seed=0)
    model = language.LanguageModel(
        model.languages, *(param.astype(float) for param in model[1:])
    )
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(language._WINDOW, 5))
    classes = np.array([0, 1, 0, 1, 1])

    def compute_loss():
        _, probabilities = model._classify(model._convolve(windows).max(axis=0))
        return -np.log(probabilities[np.arange(5), classes]).mean()

    for param, gradient in zip(model[1:], model.gradients(windows, classes)):
        prev_loss = compute_loss()
        param += 1e-7 * gradient
        assert (compute_loss() - prev_loss) / 1e-7 == pytest.approx(
            np.sum(gradient**2), rel=1e-3
        )


def test_language_id_classifies_held_out_documents_without_label_leakage(
    spark, tmp_path
):
    texts, labels = corpus(300)
    documents = [
        (doc_id, *row, None, None) for doc_id, row in enumerate(zip(texts, labels))
    ]
    data_dir = write_corpus(spark, tmp_path / "a", documents=documents)
    actual = index_by_doc_id(jobs.language_id(spark, data_dir))
    held_out = {doc_id for doc_id, row in actual.items() if row.held_out}
    assert 50 < len(held_out) < 100
    assert (
        np.mean([actual[doc_id].lang_pred == labels[doc_id] for doc_id in held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in actual.values())

    mislabeled = [
        (*row[:2], "xx", *row[3:]) if row[0] in held_out else row for row in documents
    ]
    rerun_df = jobs.language_id(
        spark, write_corpus(spark, tmp_path / "b", documents=mislabeled)
    )
    assert {row.doc_id: row.lang_pred for row in rerun_df.collect()} == {
        doc_id: row.lang_pred for doc_id, row in actual.items()
    }


def test_predict_does_not_truncate_long_text(model):
    rng = random.Random(1)
    text = f"{generate_text(rng, 10_000, SYLLABLES['aa'])} {generate_text(rng, 30_000, SYLLABLES['bb'])}"
    (prediction,) = model.predict(Texts.of(pa.array([text]))).to_pylist()
    assert prediction == {"lang_pred": "bb", "score": pytest.approx(0.75, abs=0.03)}


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts(spark, model):
    rng = random.Random(2)
    mixed_text = " ".join(
        generate_text(rng, 4000 // len(syllables.encode()), syllables)
        for syllables in SYLLABLES.values()
    )
    texts = {
        1: None,
        2: "",
        3: "12 + 3 😀",
        4: mixed_text,
        5: generate_text(rng, 30, SYLLABLES["cc"]),
    }
    assert list(
        index_by_doc_id(
            language.filter_by_language_score(make_docs_df(spark, texts), model)
        )
    ) == [5]
