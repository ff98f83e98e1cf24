"""The Spark plan shared by byte-level and word-level substring deduplication.

A *window* is ``length`` consecutive symbols of one text. Its *anchor* is its minimizer, the k-gram
with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003), so equal windows have
equal anchors. A *segment* (see :class:`Stretches`) is a run of windows that share an anchor.
Grouping segments by anchor therefore sends all occurrences of a window to one task, where a
:class:`Matcher` compares the actual symbols:

1. Shuffle only each segment's key and position to find the anchors that recur.
2. Extract the segments with recurring anchors from their texts, group them by key and match them.
3. Join the duplicate spans back to their documents.

Two measures prevent skew from overloading a task. Nearby duplicates are matched before the shuffle,
so their text is never sent. An anchor that is still a hot key after that, such as a common line in
many different contexts, is replaced by the hashes of its individual windows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattertape.llm.arrays import (
    RaggedArray,
    combine_hashes,
    find,
    gather_ranges,
    merge_ranges,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    true_runs,
    window_hashes,
)
from chattertape.llm.corpus import (
    ensure_unique_doc_ids,
    collect_most_frequent,
    shuffle_partitions,
    materialize,
)
from chattertape.llm.texts import Texts, Words, iter_document_slices, iter_text_slices

# Windows per winnowing batch and segments per matching batch; both are sized to fit the CPU cache.
_WINNOW_BATCH_SIZE = 1 << 15
_MATCH_BATCH_SIZE = 512

# An anchor is hot if its distinct segments exceed both a minimum count and a minimum share of an
# average task's load. Only the hottest anchors are sent to every task; the rest match as usual.
_HOT_ANCHOR_MIN_COUNT = 256
_HOT_ANCHOR_MIN_SHARE = 0.05
_MAX_HOT_ANCHORS = 1 << 16

Batches = Iterable[pa.RecordBatch]


class Matcher(NamedTuple):
    """A strategy for finding windows that duplicate an earlier one.

    ``later_copies(pieces, doc_ids, length)`` returns a mask of the symbols in ``pieces`` at which a
    duplicate starts. Pieces that could contain the same window are passed in corpus order.
    """

    length: int
    symbols: Callable[[Texts], Texts | Words]
    later_copies: Callable[[RaggedArray, np.ndarray, int], np.ndarray]
    within_documents: bool


class Stretches(NamedTuple):
    """Segments: runs of ``count`` windows from ``first`` in ``text`` that share an ``anchor``."""

    key: np.ndarray
    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def take(self, rows: np.ndarray) -> "Stretches":
        return Stretches(*(column[rows] for column in self))


def _find_minimizers(
    values: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows where the leftmost minimizer changes, with its position and hash."""
    kgram_length = max(length // 4, 1)
    hashes = window_hashes(values, kgram_length)
    position_mask = np.uint64((1 << (_WINNOW_BATCH_SIZE + length).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered <= length - kgram_length:
        step = min(covered, length - kgram_length + 1 - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    starts = run_starts(minimizers)
    anchors = (minimizers[starts] & position_mask).astype(np.int64)
    return starts, anchors, hashes[anchors]


def winnow(symbols: RaggedArray | Texts | Words, length: int) -> Stretches:
    """Group the windows of every sequence into segments that share an anchor."""
    parts = []
    for offset in range(
        0, max(len(symbols.values) - length + 1, 1), _WINNOW_BATCH_SIZE
    ):
        values = symbols.values[offset : offset + _WINNOW_BATCH_SIZE + length - 1]
        starts, anchors, keys = _find_minimizers(values, length)
        parts.append((starts + offset, anchors + offset, keys))
    first, anchor, key = map(np.concatenate, zip(*parts))
    unique_idx = run_starts(anchor)
    first = first[unique_idx]
    anchor = anchor[unique_idx]
    key = key[unique_idx]
    text_idx = np.searchsorted(symbols.offsets, anchor, "right") - 1
    stop = np.append(first, len(symbols.values))[1:]
    first = np.maximum(first, symbols.offsets[text_idx])
    count = np.minimum(stop, symbols.offsets[text_idx + 1] - length + 1) - first
    return Stretches(key, text_idx, anchor, first, count).take(count > 0)


def _match_within_slice(
    matcher: Matcher, symbols: Texts | Words, doc_ids: np.ndarray
) -> tuple[Stretches, np.ndarray]:
    """Flag duplicates in one slice; return the segments with an unflagged window, and the mask."""
    segments = winnow(symbols, matcher.length)
    key_ids, _ = factorize(segments.key)
    rows = np.flatnonzero(np.bincount(key_ids)[key_ids] > 1)
    rows = rows[np.lexsort((doc_ids[segments.text[rows]], key_ids[rows]))]
    is_duplicate = np.zeros(len(symbols.values), bool)
    is_unresolved = np.ones(len(key_ids), bool)
    for start in range(0, len(rows), _MATCH_BATCH_SIZE):
        batch = segments.take(rows[start : start + _MATCH_BATCH_SIZE])
        pieces = gather_ranges(
            symbols.values, batch.first, batch.count + matcher.length - 1
        )
        match_mask = matcher.later_copies(pieces, doc_ids[batch.text], matcher.length)
        match_mask = match_mask[concat_ranges(pieces.offsets[:-1], batch.count)]
        is_duplicate[concat_ranges(batch.first, batch.count)] = match_mask
        fully_matched = np.logical_and.reduceat(
            match_mask, lengths_to_offsets(batch.count)[:-1]
        )
        is_unresolved[rows[start : start + _MATCH_BATCH_SIZE]] = ~fully_matched
    return segments.take(is_unresolved), is_duplicate


def _byte_spans(
    texts: Texts,
    symbols: Texts | Words,
    first: np.ndarray,
    stop: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, byte offset in that text and byte size of each run of windows."""
    text_idx = np.searchsorted(symbols.offsets, first, "right") - 1
    start, end = symbols.to_bytes(first, stop + length - 1)
    return text_idx, start - texts.offsets[text_idx], end - start


def _count_anchors(matcher: Matcher, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each slice's recurring anchor counts, plus its total segment count under a null key."""
    for doc_ids, texts in iter_document_slices(batches):
        segments, _ = _match_within_slice(matcher, matcher.symbols(texts), doc_ids)
        keys, counts = np.unique(segments.key.view(np.int64), return_counts=True)
        yield pa.record_batch({"key": keys[counts > 1], "count": counts[counts > 1]})
        yield pa.record_batch(
            {"key": pa.nulls(1, pa.int64()), "count": [len(segments.key)]}
        )


def _find_hot_anchors(docs: DataFrame, matcher: Matcher) -> np.ndarray:
    counts = docs.mapInArrow(partial(_count_anchors, matcher), "key long, count long")
    top_anchors = collect_most_frequent(counts, ["key"], _MAX_HOT_ANCHORS + 1)
    avg_task_load = top_anchors["count"].to_numpy().max(initial=0) / shuffle_partitions(
        docs
    )
    keys, segment_counts = (
        column.to_numpy() for column in top_anchors.drop_null().columns
    )
    return keys[
        segment_counts
        > max(_HOT_ANCHOR_MIN_COUNT, _HOT_ANCHOR_MIN_SHARE * avg_task_load)
    ].view(np.uint64)


def _locate_segments(
    matcher: Matcher, hot_anchors: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's key and position, plus known duplicate spans flagged as ``settled``."""
    length = matcher.length
    for doc_ids, texts in iter_document_slices(batches):
        symbols = matcher.symbols(texts)
        segments, is_duplicate = _match_within_slice(matcher, symbols, doc_ids)
        is_hot = find(hot_anchors, segments.key) >= 0
        regular = segments.take(~is_hot)
        hot = segments.take(is_hot)
        pieces = gather_ranges(symbols.values, hot.first, hot.count + length - 1)
        hashes = window_hashes(pieces.values, length)[
            concat_ranges(pieces.offsets[:-1], hot.count)
        ]
        window_starts = concat_ranges(hot.first, hot.count)
        if not matcher.within_documents:
            doc_window_keys = combine_hashes(
                hashes, np.repeat(hot.text, hot.count).view(np.uint64)
            )
            unique_idx = np.unique(doc_window_keys, return_index=True)[1]
            hashes = hashes[unique_idx]
            window_starts = window_starts[unique_idx]
        hashes = hashes[~is_duplicate[window_starts]]
        window_starts = window_starts[~is_duplicate[window_starts]]
        for keys, first, stop in (
            (regular.key, regular.first, regular.first + regular.count),
            (hashes, window_starts, window_starts + 1),
            (None, *true_runs(is_duplicate)),
        ):
            text_idx, start, size = _byte_spans(texts, symbols, first, stop, length)
            is_resolved = np.full(len(text_idx), keys is None)
            if keys is None:
                keys = combine_hashes(
                    doc_ids[text_idx].view(np.uint64), start.view(np.uint64)
                )
            columns = [keys.view(np.int64), doc_ids[text_idx], start, size, is_resolved]
            yield pa.record_batch(
                columns, ["key", "doc_id", "start", "size", "settled"]
            )


def _flatten_spans(
    batch: pa.RecordBatch, rows: slice
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten the ``spans`` lists into parent row indices and one array per struct field."""
    span_lists = batch["spans"][rows]
    row_idx = offsets_to_segment_ids(
        lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    )
    return row_idx, [field.to_numpy() for field in span_lists.flatten().flatten()]


def _extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            row_idx, (start, size, key) = _flatten_spans(batch, rows)
            data, byte_start = texts.values.tobytes(), texts.offsets[row_idx] + start
            pieces = [
                data[a:b]
                for a, b in zip(byte_start.tolist(), (byte_start + size).tolist())
            ]
            columns = [
                key,
                batch["doc_id"][rows].take(row_idx),
                start,
                pa.array(pieces, pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "doc_id", "start", "piece"])


def _match_segments(matcher: Matcher, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in segments sorted by key and position.

    A batch's last key may continue in the next batch, so its segments are carried over, keeping
    only the first occurrence of each.
    """
    carryover = None
    for batch in batches:
        for offset in range(0, len(batch), _MATCH_BATCH_SIZE):
            rows = batch.slice(offset, _MATCH_BATCH_SIZE)
            num_carried = 0 if carryover is None else len(carryover)
            rows = pa.concat_batches([carryover, rows]) if num_carried else rows
            keys, doc_ids, starts = (
                rows[name].to_numpy() for name in ("key", "doc_id", "start")
            )
            texts = Texts.of(rows["piece"])
            symbols = matcher.symbols(texts)
            match_mask = matcher.later_copies(
                RaggedArray(*symbols[:2]), doc_ids, matcher.length
            )
            row_idx, start, size = _byte_spans(
                texts, symbols, *true_runs(match_mask), matcher.length
            )
            spans = {
                "doc_id": doc_ids[row_idx],
                "start": starts[row_idx] + start,
                "size": size,
            }
            yield pa.record_batch(spans).filter(row_idx >= num_carried)
            last_key_rows = rows.filter(keys == keys[-1])
            piece_ids = last_key_rows["piece"].dictionary_encode().indices.to_numpy()
            carryover = last_key_rows.take(np.unique(piece_ids, return_index=True)[1])


def _expand_to_duplicate_windows(
    symbols: Texts | Words, first: np.ndarray, stop: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand spans to identical windows in the same text, of which only one was shuffled."""
    hashes = window_hashes(symbols.values, length)
    text_idx = offsets_to_segment_ids(symbols.offsets)
    doc_window_keys = combine_hashes(hashes, text_idx[: len(hashes)].view(np.uint64))
    duplicate_keys = np.unique(
        doc_window_keys[concat_ranges(first, stop - first - length + 1)]
    )
    first, stop = true_runs(
        (find(duplicate_keys, doc_window_keys) >= 0)
        & (text_idx[: len(doc_window_keys)] == text_idx[length - 1 :])
    )
    return text_idx[first], first, stop + length - 1


def _remove_spans(matcher: Matcher, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            symbols = matcher.symbols(texts)
            row_idx, (start, size) = _flatten_spans(batch, rows)
            byte_start = texts.offsets[row_idx] + start
            first = symbols.from_bytes(byte_start)
            stop = symbols.from_bytes(byte_start + size)
            if not matcher.within_documents:
                row_idx, first, stop = _expand_to_duplicate_windows(
                    symbols, first, stop, matcher.length
                )
            # Offset each text by its row index so that spans from adjacent texts are not merged.
            first, stop = merge_ranges(first + row_idx, stop + row_idx)
            list_offsets = np.searchsorted(
                first, symbols.offsets + np.arange(len(symbols.offsets))
            )
            row_idx = offsets_to_segment_ids(list_offsets)
            byte_start, byte_end = symbols.to_bytes(first - row_idx, stop - row_idx)
            run_lengths = np.diff(
                np.stack([byte_start, byte_end], 1).ravel(),
                prepend=0,
                append=len(texts.values),
            )
            keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            deduped = Texts(
                texts.values[keep_mask],
                texts.offsets - lengths_to_offsets(byte_end - byte_start)[list_offsets],
            )
            spans = [
                byte_start - texts.offsets[row_idx],
                byte_end - texts.offsets[row_idx],
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_symbols": np.diff(symbols.offsets),
                    "n_removed": np.diff(
                        lengths_to_offsets(stop - first)[list_offsets]
                    ),
                    "spans": pa.ListArray.from_arrays(
                        list_offsets,
                        pa.StructArray.from_arrays(spans, ["start", "end"]),
                    ),
                    "kept": deduped.to_arrow(),
                    **{name: batch[name][rows] for name in batch.schema.names[2:-1]},
                }
            )


def _group_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("spans"))


def remove_repeats(
    docs: DataFrame, matcher: Matcher, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Remove from each document the symbols covered by a duplicate of an earlier window.

    The output columns are ``doc_id``, ``n_symbols``, ``n_removed``, the maximal removed runs as
    ``spans`` of byte offsets, the ``kept`` bytes, and the ``passthrough_cols`` of ``docs``.
    """
    if matcher.length < 2:
        raise ValueError(
            f"a repeat must be at least 2 symbols long, not {matcher.length}"
        )
    docs = ensure_unique_doc_ids(docs, *passthrough_cols)
    texts = docs.select("doc_id", "text")
    locations = texts.mapInArrow(
        partial(_locate_segments, matcher, _find_hot_anchors(texts, matcher)),
        "key long, doc_id long, start long, size long, settled boolean",
    )
    key_window = Window.partitionBy("key")
    if matcher.within_documents:
        recurs = F.count("*").over(key_window) > 1
    else:
        recurs = F.min("doc_id").over(key_window) < F.max("doc_id").over(key_window)
    locations = materialize(
        locations.withColumn("recurs", recurs).filter("recurs OR settled")
    )

    candidate_spans = _group_spans_by_document(
        locations.filter("NOT settled"), "start", "size", "key"
    )
    pieces = docs.join(candidate_spans, "doc_id").mapInArrow(
        _extract_segments, "key long, doc_id long, start long, piece binary"
    )
    matched = (
        pieces.repartition("key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(
            partial(_match_segments, matcher), "doc_id long, start long, size long"
        )
    )
    spans = matched.union(locations.filter("settled").select(*matched.columns))
    base_schema = StructType.fromDDL(
        "doc_id long, n_symbols long, n_removed long,"
        " spans array<struct<start: long, end: long>>, kept binary"
    )
    return docs.join(
        _group_spans_by_document(spans, "start", "size"), "doc_id", "left"
    ).mapInArrow(
        partial(_remove_spans, matcher), StructType([*base_schema, *docs.schema[2:]])
    )
