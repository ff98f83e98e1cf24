"""Language-model scoring with Katz backoff (Katz, 1987).

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total.
An unseen n-gram gets the probability of its lower-order n-gram times the context's backoff weight,
which normalizes the distribution. The leftover unigram mass is assigned to the unknown word.

Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end-of-text token.
Nothing is pruned. Counts are stored in a sharded table, and n-grams are routed to it for scoring:

- N-grams are sharded by their last word, so each shard also has the counts of all lower-order
  n-grams needed for backoff.
- On its own, that would skew the shards of frequent words. A bounded *head* of the most frequent
  n-grams is therefore shared with every task, and the shard key is the shortest suffix not in it.
- Contexts are stored in a second table. The most frequent are broadcast and the rest are joined.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattertape.llm.arrays import (
    combine_hashes,
    mix64,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from chattertape.llm.corpus import (
    ensure_unique_doc_ids,
    collect_approx_top_k,
    collect_most_frequent,
    shuffle_partitions,
    materialize,
)
from chattertape.llm.shards import (
    FAN_OUT,
    PACKED_SCHEMA,
    RECORDS_PER_BATCH,
    RoutedRecords,
    Batches,
    repartition_by_shard,
    pack_by_shard,
    coalesce_tables,
    pack,
    read_shards,
    send,
)
from chattertape.llm.texts import Texts, iter_document_slices, split_words
from chattertape.operators.joins import join_skewed_lookup

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5

# Maximum number of n-grams in the head, and of contexts to broadcast.
HEAD_SIZE = 1 << 19

_START = np.uint64(1 << 63)
_END = np.uint64(1 << 63 | 1)
_TOKENS_PER_SHARD = 1 << 19

# Log probabilities are summed in fixed point, so the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-32

_SUM_COLUMNS = ("n_tokens", "n_known", "unigram_units", "units")


def _extract_ngrams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per token (as columns, last word first) and the text index of each."""
    words = split_words(texts.lower())
    counts = np.diff(words.offsets) + 1
    offsets = lengths_to_offsets(counts + order - 1)
    padded = np.full(offsets[-1], _START)
    padded[concat_ranges(offsets[:-1] + order - 1, counts - 1)] = words.values | _START
    padded[offsets[1:] - 1] = _END
    positions = concat_ranges(offsets[:-1] + order - 1, counts)
    return np.stack(
        [padded[positions - lag] for lag in range(order)]
    ), offsets_to_segment_ids(lengths_to_offsets(counts))


def _suffix_hashes(words: np.ndarray) -> list[np.ndarray]:
    """Hash every suffix of each n-gram, from the empty suffix up to the full n-gram."""
    keys = [np.zeros(words.shape[1], np.uint64), *words[:1]]
    for prev_words in words[1:]:
        keys.append(combine_hashes(keys[-1], prev_words))
    return keys


def _sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(group_ids.max(initial=-1) + 1, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def _sum_ngram_counts(table: np.ndarray) -> np.ndarray:
    """Group records by n-gram and sum the counts in their last field."""
    group_ids, indices = factorize(_suffix_hashes(table[:-1])[-1])
    return np.vstack([table[:-1].take(indices, axis=1), _sum_by(group_ids, table[-1])])


class _ShardLayout(NamedTuple):
    """Sharding scheme: the n-gram keys in the ``head`` (unigrams first) and the shard count."""

    order: int
    head: pd.Index
    shards: int
    fan_out: int

    def send(
        self, docs: DataFrame, route_fn: Callable[..., RoutedRecords]
    ) -> DataFrame:
        return send(docs, partial(route_fn, self), self.shards, self.fan_out)

    def shard_of(self, words: np.ndarray, fallback_keys: np.ndarray) -> np.ndarray:
        """Assign shards by the shortest suffix not in the head, or else by ``fallback_keys``."""
        shard_keys = fallback_keys.copy()
        rows = np.arange(len(fallback_keys))
        for keys in _suffix_hashes(words)[1:]:
            in_head = self.head.get_indexer(keys[rows]) >= 0
            shard_keys[rows[~in_head]] = keys[rows[~in_head]]
            rows = rows[in_head]
        return mix64(shard_keys) % np.uint64(self.shards)

    def encode(self, table: np.ndarray) -> np.ndarray:
        """Dictionary-encode head words as their ranks, which pack into far fewer bytes."""
        ranks = self.head.get_indexer(table[:-1].ravel()).reshape(self.order, -1)
        return np.vstack(
            [np.where(ranks < 0, table[:-1], ranks.astype(np.uint64)), table[-1]]
        )

    def decode(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode a table into its word hashes and its last field (count or document id)."""
        words = table[:-1]
        is_encoded = table[:-1] < _START
        words[is_encoded] = self.head.to_numpy()[words[is_encoded]]
        return words, table[-1].view(np.int64)


def _frequent_ngrams(order: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield counts of the n-grams that recur in each slice, with its token count as length 0."""
    for _, texts in iter_document_slices(batches):
        for length, keys in enumerate(_suffix_hashes(_extract_ngrams(texts, order)[0])):
            keys, counts = np.unique(keys.view(np.int64), return_counts=True)
            columns = {
                "length": np.full(len(keys), length),
                "key": keys,
                "count": counts,
            }
            yield pa.record_batch(columns).filter(counts > length)


def _plan_layout(
    docs: DataFrame, order: int, head_size: int, fan_out: int
) -> _ShardLayout:
    counts = docs.mapInArrow(
        partial(_frequent_ngrams, order), "length long, key long, count long"
    )
    top = collect_most_frequent(counts, ["length", "key"], head_size + 1)
    lengths, keys, counts = (column.to_numpy() for column in top.columns)
    head = np.concatenate([keys[lengths == 1], keys[lengths > 1]]).view(np.uint64)
    num_shards = max(
        int(counts[lengths == 0].sum()) // _TOKENS_PER_SHARD,
        4 * shuffle_partitions(docs),
    )
    return _ShardLayout(order, pd.Index(head), num_shards, fan_out)


def _route_counts(layout: _ShardLayout, batches: Batches) -> RoutedRecords:
    for _, texts in iter_document_slices(batches):
        words, _ = _extract_ngrams(texts, layout.order)
        table = _sum_ngram_counts(
            np.vstack([words, np.ones(words.shape[1], np.uint64)])
        )
        yield layout.shard_of(
            table[:-1], _suffix_hashes(table[:-1])[-1]
        ), layout.encode(table)


def _merge_counts(layout: _ShardLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard, tables in read_shards(batches):
        merged = np.zeros((layout.order + 1, 0), np.uint64)
        for table in coalesce_tables(tables):
            merged = _sum_ngram_counts(np.concatenate([merged, table], axis=1))
        yield pack_by_shard(
            np.full(merged.shape[1], shard), merged.take(np.argsort(merged[0]), axis=1)
        )


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one length, with their shard-local counts in ``holds``.

    ``number`` maps each stored record to the n-gram that is its suffix, and ``place`` maps each
    n-gram to one such record. The local count is the global count unless the n-gram has a ``rank``
    in the head.
    """

    keys: np.ndarray
    holds: np.ndarray
    rank: np.ndarray
    number: np.ndarray
    place: np.ndarray

    def counts(self, head_counts: np.ndarray) -> np.ndarray:
        counts = self.holds.copy()
        counts[self.rank >= 0] = head_counts[self.rank[self.rank >= 0]]
        return counts


def _build_levels(
    layout: _ShardLayout, words: np.ndarray, counts: np.ndarray
) -> dict[int, _NgramLevel]:
    levels = {}
    for length, keys in enumerate(_suffix_hashes(words)[1:], 1):
        group_ids, indices = factorize(keys)
        rank = layout.head.get_indexer(keys[indices])
        levels[length] = _NgramLevel(
            keys[indices], _sum_by(group_ids, counts), rank, group_ids, indices
        )
    return levels


def _compute_count_stats(
    layout: _ShardLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial counts for head n-grams, and counts of counts for the rest.

    ``slot`` is the rank of a head n-gram, or the negated, capped count of any other n-gram.
    """
    for _, tables in read_shards(batches):
        for length, level in _build_levels(
            layout, *layout.decode(next(tables))
        ).items():
            capped = np.minimum(level.holds, MAX_DISCOUNTED + 2)
            slots = np.where(level.rank >= 0, level.rank, -capped)
            group_ids, indices = factorize(slots)
            columns = [
                np.full(len(indices), length),
                slots[indices],
                np.bincount(group_ids),
            ]
            columns.append(_sum_by(group_ids, level.holds))
            yield pa.record_batch(columns, ["length", "slot", "ngrams", "tokens"])


def good_turing(count_freqs: np.ndarray) -> np.ndarray:
    """Compute Katz discount factors, indexed by count, from the number of n-grams with each count.

    The last entry, 1, also applies to all higher counts. If the estimate would increase a count,
    the discount cutoff is lowered. If no cutoff works, as on tiny corpora, an absolute discount of
    0.5 is used instead.
    """
    factors = np.ones(MAX_DISCOUNTED + 2)
    for cutoff in range(MAX_DISCOUNTED, 1, -1):
        count = np.arange(1, cutoff + 1)
        if (
            count_freqs[1 : cutoff + 2].all()
            and (cutoff + 1) * count_freqs[cutoff + 1] < count_freqs[1]
        ):
            correction = (cutoff + 1) * count_freqs[cutoff + 1] / count_freqs[1]
            turing_ratio = (
                (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            )
            if ((turing_ratio > correction) & (turing_ratio < 1)).all():
                factors[count] = (turing_ratio - correction) / (1 - correction)
                return factors
    factors[1:-1] -= 0.5 / np.arange(1, MAX_DISCOUNTED + 1)
    return factors


class _CorpusStats(NamedTuple):
    """Corpus-wide statistics. ``factors`` has one row of discount factors per n-gram length."""

    head_counts: np.ndarray
    factors: np.ndarray
    tokens: int
    vocabulary: int
    freed: float

    @property
    def total(self) -> int:
        """The token count, plus one for the unknown word if discounting leaves no mass for it."""
        return self.tokens + (self.freed == 0)

    def factor(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.factors[length].take(counts, mode="clip")


def _estimate_corpus_stats(layout: _ShardLayout, counts: DataFrame) -> _CorpusStats:
    schema = "length long, slot long, ngrams long, tokens long"
    shard_stats = counts.mapInArrow(partial(_compute_count_stats, layout), schema)
    totals = shard_stats.groupBy("length", "slot").sum("ngrams", "tokens").toArrow()
    length, slot, ngrams, tokens = (column.to_numpy() for column in totals.columns)
    head_counts = np.zeros(len(layout.head), np.int64)
    head_counts[slot[slot >= 0]] = tokens[slot >= 0]
    count_freqs = np.zeros((layout.order + 1, MAX_DISCOUNTED + 3), np.int64)
    count = np.where(slot >= 0, np.minimum(tokens, MAX_DISCOUNTED + 2), -slot)
    np.add.at(count_freqs, (length, count), np.where(slot >= 0, 1, ngrams))
    factors = np.stack([good_turing(row) for row in count_freqs])
    leftover_mass = np.sum(
        (1 - factors[1]) * count_freqs[1, :-1] * np.arange(MAX_DISCOUNTED + 2)
    )
    sizes = int(tokens[length == 1].sum()), int(count_freqs[1].sum())
    return _CorpusStats(head_counts, factors, *sizes, float(leftover_mass))


def _partial_context_sums(
    layout: _ShardLayout, stats: _CorpusStats, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial sums per context: the total count, the mass freed by discounting,
    and the discounted counts of its observed continuations under the shorter ``parent`` context.
    """
    for _, tables in read_shards(batches):
        words, stored_counts = layout.decode(next(tables))
        levels = _build_levels(layout, words, stored_counts)
        contexts = _suffix_hashes(words[1:])
        for length in range(2, layout.order + 1):
            level = levels[length]
            lower_level = levels[length - 1]
            counts = level.counts(stats.head_counts)
            lower_counts = lower_level.counts(stats.head_counts)[
                lower_level.number[level.place]
            ]
            covered = (
                lower_counts
                * stats.factor(length - 1, lower_counts)
                * (level.holds / counts)
            )
            group_ids, indices = factorize(contexts[length - 1][level.place])
            yield pa.record_batch(
                {
                    "context": contexts[length - 1][level.place[indices]].view(
                        np.int64
                    ),
                    "parent": contexts[length - 2][level.place[indices]].view(np.int64),
                    "total": _sum_by(group_ids, level.holds),
                    "freed": _sum_by(
                        group_ids, level.holds * (1 - stats.factor(length, counts))
                    ),
                    "covered": _sum_by(group_ids, covered),
                }
            )


def _compute_backoff_weights(
    layout: _ShardLayout, stats: _CorpusStats, counts: DataFrame
) -> DataFrame:
    partial_sums = counts.mapInArrow(
        partial(_partial_context_sums, layout, stats),
        "context long, parent long, total long, freed double, covered double",
    )
    contexts = partial_sums.groupBy("context", "parent").agg(
        F.expr("sum(total) + if(sum(freed) = 0, 1, 0) AS total"),
        F.expr("if(sum(freed) = 0, 1, sum(freed)) AS freed"),
        F.sum("covered").alias("covered"),
    )
    with_parents = contexts.where("parent = 0").withColumn(
        "parent_total", F.lit(stats.total)
    )
    if layout.order > 2:
        parents = contexts.selectExpr("context AS parent", "total AS parent_total")
        with_parents = with_parents.union(
            join_skewed_lookup(contexts.where("parent <> 0"), parents, "parent")
        )
    backoff = "log10(freed / total / (1 - covered / parent_total)) AS log_backoff"
    return with_parents.selectExpr("context", "log10(total) AS log_total", backoff)


class KatzModel(NamedTuple):
    """Materialized n-gram ``counts`` and ``contexts``, plus the small state shared by all tasks."""

    layout: _ShardLayout
    estimates: _CorpusStats
    counts: DataFrame
    contexts: DataFrame
    common_contexts: pd.DataFrame


def train_katz(
    docs: DataFrame,
    folder: str,
    order: int = 2,
    to_score: DataFrame | None = None,
    head_size: int = HEAD_SIZE,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Count all n-grams of up to ``order`` tokens in ``docs``, and store the model in ``folder``.

    Shards are balanced for the corpus ``to_score``, which defaults to ``docs``. ``to_score``,
    ``head_size`` and ``fan_out`` affect only how the work is distributed. A null text yields just
    the end-of-text token. If ``docs`` is empty, every token is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError(f"the order must be positive, not {order}")
    docs = ensure_unique_doc_ids(docs)
    layout = _plan_layout(
        docs if to_score is None else ensure_unique_doc_ids(to_score),
        order,
        head_size,
        fan_out,
    )
    sharded = repartition_by_shard(layout.send(docs, _route_counts))
    counts = materialize(
        sharded.mapInArrow(partial(_merge_counts, layout), PACKED_SCHEMA), folder
    )
    stats = _estimate_corpus_stats(layout, counts)
    contexts = materialize(_compute_backoff_weights(layout, stats, counts), folder)
    common_contexts = collect_approx_top_k(
        contexts, F.pow(F.lit(10.0), "log_total"), head_size
    )
    return KatzModel(
        layout,
        stats,
        counts,
        contexts,
        common_contexts.to_pandas().set_index("context"),
    )


def _route_tokens(layout: _ShardLayout, batches: Batches) -> RoutedRecords:
    for doc_ids, texts in iter_document_slices(batches):
        words, text_idx = _extract_ngrams(texts, layout.order)
        token_doc_ids = doc_ids[text_idx].view(np.uint64)
        yield layout.shard_of(words, token_doc_ids), layout.encode(
            np.vstack([words, token_doc_ids])
        )


def _to_fixed_point(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / _FIXED_POINT_UNIT).astype(np.int64)


class _ShardScorer(NamedTuple):
    layout: _ShardLayout
    estimates: _CorpusStats
    common_contexts: pd.DataFrame
    levels: dict[int, _NgramLevel]

    def _counts(self, words: np.ndarray) -> np.ndarray:
        level = self.levels[len(words)]
        keys = _suffix_hashes(words)[-1]
        rank = self.layout.head.get_indexer(keys)
        row = pd.Index(level.keys).get_indexer(keys)
        counts = np.append(level.holds, 0)[row]
        counts[rank >= 0] = self.estimates.head_counts[rank[rank >= 0]]
        return counts

    def _log_probabilities(
        self, words: np.ndarray, doc_ids: np.ndarray, deferred: list
    ) -> np.ndarray:
        """Return the fixed-point log probability of each n-gram.

        Terms whose context was not broadcast are left out and added to ``deferred`` to join later.
        """
        stats = self.estimates
        counts = self._counts(words)
        seen = counts > 0
        discounted = counts * stats.factor(len(words), counts)
        if len(words) == 1:
            return _to_fixed_point(
                np.log10(np.where(seen, discounted, stats.freed or 1) / stats.total)
            )
        log_probs = np.empty(len(seen), np.int64)
        log_probs[seen] = _to_fixed_point(np.log10(discounted[seen]))
        log_probs[~seen] = self._log_probabilities(
            words[:-1, ~seen], doc_ids[~seen], deferred
        )
        log_total, log_backoff = self.common_contexts.to_numpy().T
        contexts = np.ascontiguousarray(_suffix_hashes(words[1:])[-1]).view(np.int64)
        row = self.common_contexts.index.get_indexer(contexts)
        found = row >= 0
        log_probs[found] += _to_fixed_point(
            np.where(seen[found], -log_total[row[found]], log_backoff[row[found]])
        )
        deferred.append(
            {
                "doc_id": doc_ids[~found],
                "context": contexts[~found],
                "seen": seen[~found],
            }
        )
        return log_probs

    def score(self, table: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Yield partial sums per document, followed by the deferred context lookups."""
        words, doc_ids = self.layout.decode(table)
        counts, deferred = self._counts(words[:1]), []
        smoothed = (counts + 0.5) / (
            self.estimates.tokens + 0.5 * (self.estimates.vocabulary + 1)
        )
        terms = [
            np.ones_like(counts),
            np.sign(counts),
            _to_fixed_point(np.log10(smoothed)),
        ]
        terms.append(self._log_probabilities(words, doc_ids, deferred))
        yield _sum_by_document({"doc_id": doc_ids, **dict(zip(_SUM_COLUMNS, terms))})
        yield from deferred


def _sum_by_document(*parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    group_ids, indices = factorize(columns["doc_id"])
    sums = {name: _sum_by(group_ids, columns[name]) for name in _SUM_COLUMNS}
    return {"doc_id": columns["doc_id"][indices], **sums}


def _score_shards(
    layout: _ShardLayout,
    stats: _CorpusStats,
    common_contexts: pd.DataFrame,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Score the tokens routed to each shard. A shard's counts must precede its tokens."""
    types = dict.fromkeys(["doc_id", *_SUM_COLUMNS, "context"], pa.int64()) | {
        "seen": pa.bool_()
    }

    def to_batch(part: dict[str, np.ndarray]) -> pa.RecordBatch:
        size = len(part["doc_id"])
        return pa.record_batch(
            {key: part.get(key, pa.nulls(size, types[key])) for key in types}
        )

    buffer = []
    for _, tables in read_shards(batches):
        levels = _build_levels(layout, *layout.decode(next(tables)))
        scorer = _ShardScorer(layout, stats, common_contexts, levels)
        for table in coalesce_tables(tables):
            sums, *deferred = scorer.score(table)
            yield from map(to_batch, deferred)
            buffer = [_sum_by_document(*buffer, sums)]
            if len(buffer[0]["doc_id"]) > RECORDS_PER_BATCH:
                yield to_batch(buffer.pop())
    yield from map(to_batch, buffer)


def score_texts(docs: DataFrame, model: KatzModel, folder: str) -> DataFrame:
    """Compute each document's ``score``, its base-10 log probability under the model.

    The result also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``perplexity``, and ``unigram_score``, a unigram baseline with add-0.5 smoothing.
    Partial sums are materialized in ``folder``.

    A null text yields just the end-of-text token. Other columns are ignored, and missing or
    duplicate ids are resolved by :func:`~chattertape.llm.corpus.ensure_unique_doc_ids`.
    """
    layout = model.layout
    shards = docs.sparkSession.range(layout.shards).toDF("shard")
    empty_records = F.lit(pack(np.zeros((layout.order + 1, 0), np.uint64)))
    empty_shards = shards.join(model.counts, "shard", "left_anti").withColumn(
        "records", empty_records
    )
    counts = model.counts.union(empty_shards).withColumn("turn", F.lit(0))
    tokens = layout.send(ensure_unique_doc_ids(docs), _route_tokens)
    partial_scores = repartition_by_shard(
        counts.union(tokens.withColumn("turn", F.lit(1))), "turn"
    ).mapInArrow(
        partial(_score_shards, layout, model.estimates, model.common_contexts),
        f"doc_id long, {' long, '.join(_SUM_COLUMNS)} long, context long, seen boolean",
    )
    partial_scores = materialize(partial_scores, folder)

    context_term = F.when(F.col("seen"), -F.col("log_total")).otherwise(
        F.col("log_backoff")
    )
    deferred = partial_scores.join(model.contexts, "context")
    deferred = deferred.select(
        "doc_id", F.rint(context_term / _FIXED_POINT_UNIT).cast("long").alias("units")
    )
    terms = partial_scores.where("context IS NULL").unionByName(
        deferred, allowMissingColumns=True
    )
    score = F.sum("units") * _FIXED_POINT_UNIT
    return terms.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (F.sum("unigram_units") * _FIXED_POINT_UNIT).alias("unigram_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.sum("n_tokens")).alias("perplexity"),
    )
