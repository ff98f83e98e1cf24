"""Benchmark decontamination with SimHash, using only built-in Spark functions.

1. Compute a 64-bit SimHash (Charikar, 2002) for sliding word windows of several sizes. Each
   benchmark item is indexed by all of its windows of the largest size that fits.
2. Split each fingerprint into four blocks. Two fingerprints within Hamming distance ``r`` differ by
   at most ``r // 4`` bits in at least one block, so joining on the blocks and their bit-flipped
   variants finds every such pair (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
3. Use each match to align the item with the document, then verify the aligned passage of the same
   length by computing its weighted Jaccard similarity to the item.
4. Edits can push every window of a copy outside the radius. However, a passage's similarity is
   bounded by the weighted fraction of the item's shingles it contains, so also verify every passage
   whose upper bound reaches both the threshold and the best similarity found so far.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation. The
result is equivalent to verifying every item at every position, including positions where the item
extends past either end of the document.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattertape.llm.corpus import ensure_unique_doc_ids, filter_by_doc_ids, materialize

# Maps window size to stride, in words. The stride is 1 because the only matching window of an
# edited copy may start at any word.
STRIDES = dict.fromkeys([1, 3, 7, 15, 31], 1)

_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS

# Maximum index rows (four numbers each) to broadcast. Larger indexes use a sort-merge join.
MAX_BROADCAST_ROWS = 2_000_000


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _build_majority_exprs(
    sizes: Sequence[int],
) -> tuple[list[dict[str, str]], dict[int, str]]:
    """Build SQL expressions for the bitwise majority of the hash columns ``h0``, ``h1``, etc.

    Returns layers of named expressions in dependency order, and the fingerprint column name for
    each window size. All 64 bit positions are counted in parallel, with one column per binary digit
    of the counts. For ``2**k - 1`` hashes, the most significant digit is the majority bit.
    """
    layers: dict[int, dict[str, str]] = defaultdict(dict)
    depth: dict[str, int] = defaultdict(int)
    fingerprint_cols = {}

    def build_adder_tree(start: int, size: int) -> list[str]:
        half = size // 2
        digits, carry = [], f"h{start + half}"
        digit_pairs = (
            zip(build_adder_tree(start, half), build_adder_tree(start + half + 1, half))
            if half
            else ()
        )
        for position, (a, b) in enumerate(digit_pairs):
            digit = f"digit_{start}_{size}_{position}"
            carry_out = f"carry_{start}_{size}_{position}"
            depth[digit] = depth[carry_out] = 1 + max(depth[a], depth[b], depth[carry])
            layers[depth[digit]][digit] = f"{a} ^ {b} ^ {carry}"
            layers[depth[digit]][carry_out] = f"({a} & {b}) | ({carry} & ({a} | {b}))"
            digits, carry = [*digits, digit], carry_out
        if start == 0:
            fingerprint_cols[size] = carry
        return [*digits, carry]

    build_adder_tree(0, max(sizes))
    return [layers[level] for level in sorted(layers)], fingerprint_cols


def simhash_windows(df: DataFrame, strides: dict[int, int]) -> DataFrame:
    """Return the ``size``, ``start`` and SimHash ``fingerprint`` of each window over ``words``.

    ``strides`` maps window sizes of the form ``2**k - 1`` to strides that are powers of two.
    Columns other than ``words`` are preserved.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    last_start = f"greatest(size(hashes) - {min(strides)}, 0)"
    windows = (
        df.selectExpr(
            *passthrough_cols, "transform(words, word -> xxhash64(word)) AS hashes"
        )
        .selectExpr(
            "*", f"explode(sequence(0, {last_start}, {min(strides.values())})) AS start"
        )
        .selectExpr(
            *passthrough_cols,
            "start",
            "size(hashes) - start AS room",
            *(
                f"coalesce(get(hashes, start + {n}), 0L) AS h{n}"
                for n in range(max(strides))
            ),
        )
    )
    layers, fingerprint_cols = _build_majority_exprs(list(strides))
    for layer in layers:
        windows = windows.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in layer.items())
        )
    sizes = ", ".join(map(str, strides))
    when_clauses = " ".join(
        f"WHEN size = {size} AND start & {stride - 1} = 0 THEN {fingerprint_cols[size]}"
        for size, stride in strides.items()
    )
    return (
        windows.select(
            *passthrough_cols,
            "start",
            "room",
            *(fingerprint_cols[size] for size in strides),
        )
        .selectExpr("*", f"explode(array({sizes})) AS size")
        .filter("size <= room")
        .selectExpr(
            *passthrough_cols,
            "size",
            "start",
            f"CASE {when_clauses} END AS fingerprint",
        )
        .filter("fingerprint IS NOT NULL")
    )


def _with_block_keys(windows: DataFrame) -> DataFrame:
    block_value = (
        f"shiftright(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    join_key = F.expr(
        f"shiftleft(size * {_BLOCKS}L + block, {_BLOCK_BITS}) | ({block_value})"
    )
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
    return blocks.withColumn("key", join_key).drop("block", "size")


def _with_join_hint(
    index: DataFrame, row_count: int, max_broadcast_rows: int
) -> DataFrame:
    return index.hint("broadcast" if row_count <= max_broadcast_rows else "merge")


def join_within_hamming_distance(
    windows: DataFrame, indexed_windows: DataFrame, radius: int, max_broadcast_rows: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` values differ by at most ``radius`` bits.

    Each pair is returned once per matching block.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]
    index = (
        _with_block_keys(indexed_windows)
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("key", F.expr("key ^ flip"))
        .withColumnRenamed("fingerprint", "wanted")
        .drop("flip")
    )
    index = _with_join_hint(
        index, indexed_windows.count() * _BLOCKS * len(flip_masks), max_broadcast_rows
    )
    pairs = _with_block_keys(windows).join(index, "key")
    matches = pairs.filter(F.expr("bit_count(fingerprint ^ wanted)") <= radius)
    return matches.drop("key", "fingerprint", "wanted")


def _shingles(words_col: str, width: int) -> Column:
    """Return the distinct shingles of a word array. Fewer than ``width`` words form one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - width + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, width), " ")
    )
    return F.array_distinct(shingles)


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _keyed_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into each shingle's ``start``, ``key`` and ``weight``, keeping other columns."""
    words = [F.get("words", F.col("start") + n) for n in range(width)]
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return (
        df.withColumn("start", F.explode(starts))
        .withColumns(
            {"key": F.xxhash64(*words), "weight": F.length(F.concat_ws(" ", *words))}
        )
        .drop("words")
    )


def _similarity_bounds(
    tokenized_docs: DataFrame, items: DataFrame, width: int, max_broadcast_rows: int
) -> DataFrame:
    """Compute an upper ``bound`` on each item's similarity at positions ``first`` through ``last``.

    The bound is a normalized running sum of the item's shingle weights as they enter and leave a
    sliding window over the document. Positions with no matching shingles are omitted, as are items
    shorter than one shingle, which can only match an exact copy.
    """
    index = items.filter(F.size("words") >= width).select(
        "item",
        "words",
        F.size("words").alias("length"),
        _shingle_weight(F.col("shingles")).alias("total"),
    )
    index = materialize(_keyed_shingles(index, width).drop("start").distinct())
    index = _with_join_hint(index, index.count(), max_broadcast_rows)
    matches = _keyed_shingles(tokenized_docs, width).drop("weight").join(index, "key")
    weight_deltas = f"stack(2, start + {width} - length, weight, start + 1, -weight) AS (first, step)"
    window_spec = Window.partitionBy("doc_id", "item").orderBy("first")
    running_weight = F.sum("step").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        matches.selectExpr("doc_id", "item", "length", "total", weight_deltas)
        .withColumns(
            {
                "last": F.lead("first").over(window_spec) - 1,
                "bound": running_weight / F.col("total"),
            }
        )
        .filter("first <= last AND bound > 0")
        .drop("step", "total")
    )


def _verify_candidates(
    alignments: DataFrame, docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compute the ``similarity`` of the passage at each ``place``, tokenizing each document once."""
    candidates = alignments.selectExpr(
        "doc_id",
        "item",
        "greatest(place, 0) AS first_word",
        "length + least(place, 0) AS n_words",
    )
    candidates = materialize(candidates.distinct())
    spans = F.collect_list(F.struct("item", "first_word", "n_words")).alias("places")
    passage = F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias(
        "passage"
    )
    passages = (
        filter_by_doc_ids(docs, candidates, "left_semi")
        .join(candidates.groupBy("doc_id").agg(spans), "doc_id")
        .select("doc_id", _tokenize("text").alias("words"), "places")
        .select("doc_id", "words", F.inline("places"))
        .select("doc_id", "item", "first_word", passage)
    )
    pairs = passages.join(items, "item").withColumn(
        "found", _shingles("passage", width)
    )
    intersection = F.array_intersect("found", "shingles")
    union = F.array_union("found", "shingles")
    return pairs.select(
        "doc_id",
        "item",
        "item_id",
        F.col("first_word").cast("long"),
        F.size("passage").cast("long").alias("n_words"),
        (_shingle_weight(intersection) / _shingle_weight(union)).alias("similarity"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    radius: int = 7,
    shingle_width: int = 3,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the most similar passage for each matching document and benchmark item.

    Ties go to the earliest passage. The output columns are ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``similarity``. Shingles are weighted by character length, which downweights
    runs of short, common words. There are no false negatives for a positive ``min_similarity``;
    ``radius`` affects only performance.

    Documents and items whose text is null or has no words never match, and items that share an
    ``item_id`` are reported as one. Other columns are ignored, and missing or duplicate document
    IDs are resolved by :func:`~chattertape.llm.corpus.ensure_unique_doc_ids`.
    """
    if not 0 <= radius < 3 * _BLOCKS:
        raise ValueError(
            f"the radius must be from 0 to {3 * _BLOCKS - 1}, not {radius}"
        )
    docs = ensure_unique_doc_ids(docs)
    eligible_sizes = [F.when(F.size("words") >= size, size) for size in STRIDES]
    items = benchmark.select("item_id", _tokenize("text").alias("words")).distinct()
    items = items.filter("size(words) > 0").withColumns(
        {
            "item": F.xxhash64("item_id", "words"),
            "item_size": F.greatest(*eligible_sizes),
            "shingles": _shingles("words", shingle_width),
        }
    )
    items = materialize(items)
    sizes = sorted(items.agg(F.collect_set("item_size")).first()[0]) or [min(STRIDES)]
    strides = {size: STRIDES[size] for size in sizes}

    item_windows = items.select(
        "item", "item_size", F.size("words").alias("length"), "words"
    )
    item_windows = simhash_windows(item_windows, strides).filter("size = item_size")
    item_windows = materialize(
        item_windows.drop("item_size").withColumnRenamed("start", "offset")
    )
    tokenized_docs = docs.select("doc_id", _tokenize("text").alias("words"))
    matches = join_within_hamming_distance(
        simhash_windows(tokenized_docs, strides),
        item_windows,
        radius,
        max_broadcast_rows,
    )
    matches = matches.withColumn("place", F.expr("start - offset"))
    verified = materialize(_verify_candidates(matches, docs, items, shingle_width))

    best_scores = verified.groupBy("doc_id", "item").agg(
        F.max("similarity").alias("reached")
    )
    extra_candidates = (
        _similarity_bounds(tokenized_docs, items, shingle_width, max_broadcast_rows)
        .filter(F.col("bound") >= min_similarity)
        .join(best_scores, ["doc_id", "item"], "left")
        .filter("reached IS NULL OR bound >= reached")
        .withColumn("place", F.explode(F.sequence("first", "last")))
    )
    verified = verified.unionByName(
        _verify_candidates(extra_candidates, docs, items, shingle_width)
    )
    best_match = F.max(
        F.struct("similarity", -F.col("first_word"), "first_word", "n_words")
    )
    return (
        verified.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id", "item_id", "best.first_word", "best.n_words", "best.similarity"
        )
        .filter(F.col("similarity") >= min_similarity)
    )
