"""License detection: match texts against marked-up license templates.

Texts and templates are tokenized into alphanumeric words, ignoring punctuation and ASCII case.
Literal words in a template are required. The markup syntax is:

- ``<<optional>> ... <<end>>``: an optional region, which can be nested.
- ``<<either:one phrase|another|>>``: alternative phrases, one of which may be empty.
- ``<<any:1-12>>``: a wildcard for the given number of words, such as a copyright holder's name.

All templates are compiled into one NFA with a state per word and no epsilon transitions (Glushkov's
construction). Matching is vectorized over all start positions in a batch and needs no shuffle.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.llm.arrays import find, gather_ranges, lengths_to_offsets
from chattertape.llm.license_templates import TEMPLATES, Template
from chattertape.llm.texts import Texts, map_texts, split_words

# Confidence that a text is under the matched license, by kind of match.
CONFIDENCE = {"name": 0.5, "notice": 0.9, "text": 1.0}

_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_START_STATE = 0
_SCAN_SCHEMA = """struct<n_words: long,
    matches: array<struct<label: string, kind: string, start: long, length: long>>>"""


def _hash_words(phrase: str) -> list[int]:
    return split_words(
        Texts.of(pa.array([phrase])).lower(), _WORD_BYTE_MASK
    ).values.tolist()


class _TemplateCompiler:
    """Compiles markup into NFA states. ``frontier`` holds the states preceding the next word."""

    def __init__(self):
        self.expects: list[int | None] = [None]
        self.follows: list[list[int]] = [[]]

    def _append(self, frontier: set[int], words: Sequence[int | None]) -> set[int]:
        for word in words:
            for state in frontier:
                self.follows[state].append(len(self.expects))
            frontier = {len(self.expects)}
            self.expects.append(word)
            self.follows.append([])
        return frontier

    def add(self, markup: str) -> set[int]:
        """Add a template and return its accepting states."""
        frontier, optional_stack = {_START_STATE}, []
        for index, part in enumerate(re.split("<<(.*?)>>", markup, flags=re.DOTALL)):
            if index % 2 == 0:
                frontier = self._append(frontier, _hash_words(part))
            elif part == "optional":
                optional_stack.append(frontier)
            elif part == "end" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif part.startswith("either:"):
                phrases = part.removeprefix("either:").split("|")
                frontier = set().union(
                    *[self._append(frontier, _hash_words(phrase)) for phrase in phrases]
                )
            elif bounds := re.fullmatch(r"any:(\d+)-(\d+)", part):
                frontier = last_states = self._append(frontier, [None] * int(bounds[1]))
                for _ in range(int(bounds[1]), int(bounds[2])):
                    last_states = self._append(last_states, [None])
                    frontier = frontier | last_states
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack:
            raise ValueError("an optional region lacks its <<end>>")
        if _START_STATE in frontier or None in (
            self.expects[state] for state in self.follows[_START_STATE]
        ):
            raise ValueError(
                "a template must begin with wording and have some that is mandatory"
            )
        return frontier


class Automaton:
    """An NFA compiled from license templates."""

    def __init__(self, templates: Sequence[Template]):
        compiler = _TemplateCompiler()
        accepting_states = [compiler.add(template.markup) for template in templates]
        self._accepts = np.full(len(compiler.expects), -1)
        for template_idx, states in enumerate(accepting_states):
            self._accepts[list(states)] = template_idx
        self._expects = np.array([word or 0 for word in compiler.expects], np.uint64)
        self._takes_any = np.array([word is None for word in compiler.expects])
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._kinds = pa.array([template.kind for template in templates], pa.string())

        # Split the start state by first word, so one lookup finds all candidate start positions.
        start_transitions: dict[int, list[int]] = {}
        for state in compiler.follows[_START_STATE]:
            start_transitions.setdefault(compiler.expects[state], []).append(state)
        self._first_words = np.array(list(start_transitions), np.uint64)
        transitions = [*compiler.follows, *start_transitions.values()]
        self._degrees = np.array([len(states) for states in transitions])
        self._follows = np.array(
            [state for states in transitions for state in states], np.int64
        )

    def _run(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return (start, template, length) rows for the longest match per start and template."""
        first_word_idx = find(self._first_words, words)
        starts = np.flatnonzero(first_word_idx >= 0)
        states = first_word_idx[starts] + len(self._expects)
        all_matches = [np.zeros((0, 3), np.int64)]
        length = 0
        transition_offsets = lengths_to_offsets(self._degrees)
        while len(starts):
            starts = np.repeat(starts, self._degrees[states])
            states = gather_ranges(
                self._follows, transition_offsets[states], self._degrees[states]
            ).values
            is_match = self._expects[states] == words.take(starts + length, mode="clip")
            active_keys = np.unique(
                (starts * len(self._expects) + states)[
                    is_match | self._takes_any[states]
                ]
            )
            starts, states = np.divmod(active_keys, len(self._expects))
            in_bounds = (
                starts + length < offsets[np.searchsorted(offsets, starts, "right")]
            )
            starts = starts[in_bounds]
            states = states[in_bounds]
            length = length + 1
            matches = np.stack(
                [starts, self._accepts[states], np.full(len(starts), length)], 1
            )
            all_matches.append(matches[matches[:, 1] >= 0])
        longest_first = np.concatenate(all_matches[::-1])
        return longest_first[
            np.unique(longest_first[:, :2], axis=0, return_index=True)[1]
        ]

    def scan(self, texts: Texts) -> pa.Array:
        words = split_words(texts.lower(), _WORD_BYTE_MASK)
        starts, template_idx, lengths = self._run(words.values, words.offsets).T
        match_offsets = np.searchsorted(starts, words.offsets)
        starts = starts - np.repeat(words.offsets[:-1], np.diff(match_offsets))
        matches = pa.StructArray.from_arrays(
            [
                self._labels.take(template_idx),
                self._kinds.take(template_idx),
                starts,
                lengths,
            ],
            ["label", "kind", "start", "length"],
        )
        columns = [
            np.diff(words.offsets),
            pa.ListArray.from_arrays(match_offsets, matches),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of ``matches``."""
    return F.array_sort(F.array_distinct(matches["label"]))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``matches``, ``labels`` and ``score``.

    A match has the ``label`` and ``kind`` of its template, and its ``start`` and ``length`` in
    words. Matches may overlap. The score is their highest :data:`CONFIDENCE`, or 0 without a match.

    A null text is treated as empty. Rows are scanned independently, regardless of id, and other
    columns are ignored.
    """
    scans = docs.select(
        "doc_id",
        map_texts("text", Automaton(templates).scan, _SCAN_SCHEMA).alias("scan"),
    )
    kinds = F.col("matches")["kind"]
    scores = [
        F.when(F.array_contains(kinds, kind), score)
        for kind, score in CONFIDENCE.items()
    ]
    return scans.select("doc_id", "scan.*").withColumns(
        {
            "labels": distinct_labels(F.col("matches")),
            "score": F.greatest(F.lit(0.0), *scores),
        }
    )
