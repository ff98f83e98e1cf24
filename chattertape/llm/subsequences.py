"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Word similarity is based on shared three-letter subsequences, each discounted by the number of
letters it skips. Both word boundaries count as letters. Inserting a letter therefore lowers the
weights of a word's subsequences but removes few of them. A word that is split by spaces or embedded
in a longer word is first extracted from its sentence, and then compared like any other.
"""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chattertape.llm.arrays import (
    RaggedArray,
    gather_ranges,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from chattertape.llm.texts import NOT_SPACE, Texts, Words, split_words

# A subsequence's weight is multiplied by DECAY per skipped letter, and is 0 beyond MAX_SKIPPED.
DECAY = 0.8
MAX_SKIPPED = 3

# Leetspeak substitutions. Runs of three or more digits are treated as numbers, not leetspeak.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")

_ALPHABET_SIZE = 128
_SUBSEQUENCE_BATCH_SIZE = 1 << 13
_MAX_SENTENCE_WORDS = 64
_MAX_WORD_LETTERS = 64
_SPACE, _LINE_FEED = b" \n"


def _build_normalization_table() -> bytes:
    """Build a table mapping letters to codes above space, whitespace to space, and the rest to 0.

    Line feeds are preserved. A non-ASCII character is represented by its UTF-8 continuation bytes.
    """
    table = bytearray(0 if in_word else _SPACE for in_word in NOT_SPACE)
    table[_LINE_FEED] = _LINE_FEED
    table[0x80:0xC0] = range(_SPACE + 1, _SPACE + 65)
    for letter in string.ascii_lowercase.encode():
        table[letter] = letter
    return bytes(range(256)).lower().translate(_LEETSPEAK_TABLE).translate(table)


_NORMALIZATION_TABLE = _build_normalization_table()


class Sentences(NamedTuple):
    """Sentences as sets of ``words``: ``word[i]`` occurs in ``sentence[i]``, sorted by sentence.

    ``hashes`` identify the words across batches, and ``text`` maps sentences to their source texts.
    """

    words: RaggedArray
    hashes: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def _delete_bytes(texts: Texts, positions: np.ndarray) -> Texts:
    offsets = texts.offsets - np.searchsorted(positions, texts.offsets)
    return Texts(np.delete(texts.values, positions), offsets)


def _normalize_texts(texts: Texts) -> Texts:
    """Reduce texts to letters, spaces and sentence-ending line feeds; rejoin s p a c e d words."""
    data = texts.translate(_NORMALIZATION_TABLE).values.copy()
    digits = np.flatnonzero(texts.values - np.uint8(ord("0")) < 10)
    digit_triples = digits[:-2][digits[2:] - digits[:-2] == 2]
    data[digit_triples[:, None] + np.arange(3)] = 0
    ignored = np.flatnonzero(data == 0)
    terminators = ignored[
        np.isin(texts.values[ignored], list(b".!?")) & (ignored + 1 < len(data))
    ]
    data[terminators[data[terminators + 1] == _SPACE] + 1] = _LINE_FEED
    texts = _delete_bytes(Texts(data, texts.offsets), ignored)

    is_letter = np.concatenate([[False], texts.values > _SPACE, [False]])
    continues_word = is_letter[:-1] & is_letter[1:]
    continues_word[texts.offsets] = False
    singles = np.flatnonzero(
        is_letter[1:-1] & ~continues_word[:-1] & ~continues_word[1:]
    )
    text_ids = np.searchsorted(texts.offsets, singles, "right")
    spaced_triples = singles[:-2][
        (singles[2:] - singles[:-2] == 4) & (text_ids[2:] == text_ids[:-2])
    ]
    return _delete_bytes(texts, np.union1d(spaced_triples + 1, spaced_triples + 3))


def _split_long_words(texts: Texts) -> tuple[Texts, Words]:
    """Insert spaces into words over the length limit, and return the new texts and their words."""
    words = split_words(texts)
    n_splits = (words.ends - words.starts - 1) // _MAX_WORD_LETTERS
    if not n_splits.any():
        return texts, words
    positions = np.repeat(words.starts, n_splits) + _MAX_WORD_LETTERS * concat_ranges(
        np.ones_like(n_splits), n_splits
    )
    offsets = texts.offsets + np.searchsorted(positions, texts.offsets)
    texts = Texts(np.insert(texts.values, positions, _SPACE), offsets)
    return texts, split_words(texts)


def _tokenize_sentences(texts: Texts) -> Sentences:
    """Tokenize without deduplicating words, so each sentence's letters stay contiguous."""
    texts, words = _split_long_words(_normalize_texts(texts))
    breaks = np.union1d(
        words.from_bytes(np.flatnonzero(texts.values == _LINE_FEED)), words.offsets
    )
    word_ids = np.arange(len(words.values))
    is_start = (
        word_ids - np.repeat(breaks[:-1], np.diff(breaks))
    ) % _MAX_SENTENCE_WORDS == 0
    letters = RaggedArray(
        texts.values[texts.values > _SPACE],
        lengths_to_offsets(words.ends - words.starts),
    )
    text_ids = np.searchsorted(words.offsets, np.flatnonzero(is_start), "right") - 1
    return Sentences(letters, words.values, word_ids, np.cumsum(is_start) - 1, text_ids)


class ObfuscatedWords:
    """Matches words of three or more letters within a sentence, ignoring spaces.

    Each word has three obfuscation *variants*: split into whole tokens, split with an inserted
    letter, and embedded in a longer word. Looser matches, such as one that starts inside a word and
    crosses a space, give too many false positives. Words with the same first ``stem_length``
    letters share their variant ids.
    """

    def __init__(self, words: RaggedArray, stem_length: int):
        # A trie rooted at node 1. Node 0 is the dead state, and terminal nodes store a stem id.
        self._next = np.zeros((len(words.values) + 2, _ALPHABET_SIZE), np.int32)
        self._stem = np.full(len(self._next), -1)
        stem_ids = {}
        for start, stop in pairwise(words.offsets):
            node, word = 1, words.values[start:stop].tobytes()
            for free_node, letter in enumerate(word, start + 2):
                self._next[node, letter] = self._next[node, letter] or free_node
                node = self._next[node, letter]
            self._stem[node] = stem_ids.setdefault(word[:stem_length], len(stem_ids))
        self._telling = np.ones(3 * len(stem_ids), bool)

    def _spans(self, letters: np.ndarray) -> np.ndarray:
        """Return rows of stem id, start, stop and insertion count, with one column per match."""
        size = len(letters)
        letters = np.append(letters, np.zeros(4, np.int32))
        trigram_nodes = self._next[self._next[self._next[1]]].ravel()
        frontier = []
        matches = [np.zeros((4, 0), np.int64)]
        for middle, last in (1, 2), (1, 3), (2, 3):
            codes = (
                letters[:size] << 14
                | letters[middle:][:size] << 7
                | letters[last:][:size]
            )
            start = np.flatnonzero((trigram_nodes > 0).take(codes))
            n_inserted = np.full_like(start, last - 2)
            frontier.append(
                np.stack(
                    [trigram_nodes[codes[start]], start, start + last + 1, n_inserted]
                )
            )
        while (states := np.concatenate(frontier, axis=1)).size:
            node, start, stop, n_inserted = states
            matches.append(states[:, self._stem[node] >= 0])
            frontier = []
            for skip in 0, 1:
                next_node = self._next[node, letters[stop + skip]]
                next_states = np.stack(
                    [next_node, start, stop + skip + 1, n_inserted + skip]
                )
                frontier.append(
                    next_states[:, (next_node > 0) & (n_inserted + skip <= 1)]
                )
        spans = np.concatenate(matches, axis=1)
        spans[0] = self._stem[spans[0]]
        return spans

    def find(self, sentences: Sentences) -> np.ndarray:
        """Return rows of variant id, sentence id, start and length, with one column per match."""
        letters, offsets = sentences.words
        stem, start, stop, n_inserted = self._spans(letters)
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        embedded = first == last
        aligned = (offsets[first] == start) & (offsets[last + 1] == stop)
        variant = 3 * stem + np.where(embedded, 2, n_inserted)
        sentence = sentences.sentence[first]
        valid = np.where(
            embedded,
            ~aligned & (n_inserted == 0),
            aligned & (sentence == sentences.sentence[last]),
        )
        valid &= self._telling[variant]
        return np.stack([variant, sentence, start, stop - start])[:, valid]

    def excuse(self, clean_texts: Texts) -> None:
        """Disable the variants found in ``clean_texts``, since they produce false positives."""
        self._telling[self.find(_tokenize_sentences(clean_texts))[0]] = False


def split_sentences(
    texts: Texts, obfuscated_words: ObfuscatedWords | None = None
) -> Sentences:
    """Split texts into sentences at line ends, at ., ! or ? before a space, or after 64 words.

    A run of over 64 letters is split into several words, since all subsequences of a word are held
    in memory at once, at about 500 bytes per letter. Matches of ``obfuscated_words`` are added to
    their sentences as extra words.
    """
    tokenized = _tokenize_sentences(texts)
    (letters, offsets), hashes, sentence_ids = (
        tokenized.words,
        tokenized.hashes,
        tokenized.sentence,
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    if obfuscated_words:
        _, match_sentences, match_starts, match_lengths = obfuscated_words.find(
            tokenized
        )
        hashes = np.append(
            hashes,
            split_words(
                Texts(*gather_ranges(letters, match_starts, match_lengths))
            ).values,
        )
        sentence_ids = np.append(sentence_ids, match_sentences)
        starts = np.append(starts, match_starts)
        lengths = np.append(lengths, match_lengths)
    word_ids, unique_idx = factorize(hashes)
    pairs = np.sort(sentence_ids << 32 | word_ids)
    pairs = pairs[run_starts(pairs)]
    vocab = gather_ranges(letters, starts[unique_idx], lengths[unique_idx])
    return Sentences(
        vocab, hashes[unique_idx], pairs & 0xFFFFFFFF, pairs >> 32, tokenized.text
    )


def _subsequence_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the three indices and the skip count of every subsequence in ``length`` letters."""
    indices = np.concatenate(
        [
            np.arange(length - last)[:, None] + [0, middle, last]
            for last in range(2, MAX_SKIPPED + 3)
            for middle in range(1, last)
        ]
    )
    return indices.T, (indices[:, 2] - indices[:, 0] - 2).astype(np.int32)


def _iter_subsequences(
    words: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence codes and L2-normalized weights, batched by word length."""
    lengths = np.diff(words.offsets)
    order = np.argsort(lengths, kind="stable")
    decays = DECAY ** np.arange(MAX_SKIPPED + 1, dtype=np.float32)
    for bucket in np.split(order, run_starts(lengths[order]))[1:]:
        length = lengths[bucket[0]]
        (first, middle, last), skipped = _subsequence_patterns(length + 2)
        batch_size = _SUBSEQUENCE_BATCH_SIZE * 8 // len(skipped) + 1
        for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            letters = np.zeros((len(rows), length + 2), np.int32)
            letters[:, 1:-1] = words.values[
                words.offsets[rows, None] + np.arange(length)
            ]
            codes = (letters << 17).take(first, 1) | (letters << 10).take(middle, 1)
            codes |= (letters << 3).take(last, 1) | skipped
            codes.sort(axis=1)
            weights = decays.take(codes & 7)
            codes = codes >> 3
            is_first = np.ones(codes.shape, bool)
            is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
            totals = np.bincount(np.cumsum(is_first) - 1, weights.ravel())
            sq_norms = np.add.reduceat(
                totals**2, lengths_to_offsets(is_first.sum(axis=1))[:-1]
            )
            yield rows, codes, weights / np.sqrt(sq_norms, dtype=np.float32)[:, None]


class Landmarks:
    """Landmark words, indexed by subsequence so a word can be compared with all of them at once."""

    def __init__(self, words: RaggedArray):
        batches = list(_iter_subsequences(words))
        self._codes = np.unique(
            np.concatenate([[0], *(codes.ravel() for _, codes, _ in batches)])
        )
        self._weights = np.zeros((len(self._codes), len(words.offsets) - 1), np.float32)
        for rows, codes, weights in batches:
            np.add.at(
                self._weights,
                (np.searchsorted(self._codes, codes), rows[:, None]),
                weights,
            )

    def compare(self, words: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices and their normalized kernel values for every landmark."""
        code_to_row = np.zeros(_ALPHABET_SIZE**3, np.int32)
        code_to_row[self._codes] = np.arange(len(self._codes))
        for rows, codes, weights in _iter_subsequences(words):
            similarities = np.zeros((len(rows), 1, self._weights.shape[1]), np.float32)
            entries = code_to_row.take(codes)
            step = _SUBSEQUENCE_BATCH_SIZE // codes.shape[1] + 1
            for row in range(0, len(rows), step):
                for col in range(0, codes.shape[1], _SUBSEQUENCE_BATCH_SIZE):
                    block = np.s_[row : row + step, col : col + _SUBSEQUENCE_BATCH_SIZE]
                    landmark_weights = self._weights.take(entries[block], axis=0)
                    similarities[block[0]] += (
                        weights[block][:, None, :] @ landmark_weights
                    )
            yield rows, similarities[:, 0]

    def kernel(self, words: RaggedArray) -> np.ndarray:
        """Return the output of :meth:`compare` as a single matrix with one row per word."""
        matrix = np.empty((len(words.offsets) - 1, self._weights.shape[1]), np.float32)
        for rows, similarities in self.compare(words):
            matrix[rows] = similarities
        return matrix
