"""Tests for license template matching against regular expressions and handwritten texts."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chattertape.llm import jobs
from chattertape.llm.license_templates import Template
from chattertape.llm.licenses import Automaton, scan_licenses
from chattertape.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_docs_df,
    lower_ascii,
    write_corpus,
)

# The copyright holder and year are fictional.
ISC = """Copyright (c) 2031 Example Works. Permission to use, copy, modify, and/or distribute this
 * software for any purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies. The software is provided
 * "as is" and Example Works and friends disclaim all warranties with regard to this software."""


@given(st.lists(st.text("abc", max_size=12), min_size=1, max_size=4))
def test_automaton_matches_equivalent_regex(texts):
    markup = "a <<optional>> b <<optional>> b <<end>> c <<end>> <<any:1-3>> <<either:a|b c|>> c"
    pattern = re.compile("a(bb?c)?.{1,3}(a|bc|)c")
    spaced_texts = Texts.of(pa.array([" ".join(text) for text in texts]))
    scans = (
        Automaton([Template("made-up", "text", markup)]).scan(spaced_texts).to_pylist()
    )
    for text, scan in zip(texts, scans):
        positions = range(len(text) + 1)
        expected = {
            a: b - a
            for a in positions
            for b in positions
            if pattern.fullmatch(text[a:b])
        }
        assert {
            match["start"]: match["length"] for match in scan["matches"]
        } == expected


@pytest.mark.parametrize(
    "markup",
    [
        "a <<optional>> b",
        "a <<end>>",
        "<<any:1-2>> a",
        "<<optional>> a <<end>>",
        "a <<b>>",
    ],
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError):
        Automaton([Template("made-up", "text", markup)])


def test_scan_licenses_requires_only_mandatory_text(spark):
    texts = {
        1: ISC,
        2: ISC.replace("and/or", "and").upper(),
        3: ISC.replace("any purpose", "any peaceful purpose"),
        4: "Licensed under CC BY-NC 4.0.",
        5: "I have never read the MIT license",
        6: "All rights",
        7: "reserved",
    }
    actual = index_by_doc_id(scan_licenses(make_docs_df(spark, texts, 1)))
    assert {doc_id: (row.labels, row.score) for doc_id, row in actual.items()} == {
        1: (["isc"], 1.0),
        2: (["isc"], 1.0),
        3: ([], 0.0),
        4: (["cc-by", "cc-by-nc"], 0.9),
        5: (["mit"], 0.5),
        6: ([], 0.0),
        7: ([], 0.0),
    }


def test_license_scan_job_counts_all_license_mentions(spark, tmp_path):
    labels_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    rng = random.Random(0)
    parts = [
        "GNU General\nPublic",
        *"Apache MIT License license_ CC by éby 2.0".split(),
    ]
    texts = [
        rng.choice(" -").join(rng.choices(parts, k=30)) for _ in range(100)
    ] + EDGE_CASE_TEXTS
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    actual = index_by_doc_id(
        jobs.license_scan(spark, write_corpus(spark, tmp_path, documents=documents))
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        labels_by_position = {
            start: label
            for name, label in labels_by_name.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        }
        row = actual[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(labels_by_position))
        assert row.first_word == min(labels_by_position, default=None)
        assert row.last_word == max(labels_by_position, default=None)
        assert row.base_labels == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row.labels.split(","))
