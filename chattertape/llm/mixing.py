"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled for every epoch, concatenated up to the source's target, and
split into blocks with a fixed word count. The training order is a sequence of slots. Slot ``i`` is
assigned the point ``i / phi mod 1``, which the cumulative weights map to a source, and a source's
k-th slot takes its k-th block. Golden-ratio points are so evenly distributed that any range of
slots contains each source's share to within a few blocks, whereas the error of random sampling
would grow with the square root of that share.

Only ids and sizes are shuffled, and no task ever holds an entire source.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattertape.llm.corpus import ensure_unique_doc_ids, materialize
from chattertape.llm.texts import WORD_PATTERN
from chattertape.operators.joins import join_null_safe

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


class MixturePlan(NamedTuple):
    """Per-source targets and the scheduled document pieces that meet them.

    ``targets`` has each source's ``source_size`` and ``target`` in words.
    ``pieces`` has a row for each part of a document in a block: ``slot``, the piece's ``offset``
    in that block, ``source``, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``.
    """

    targets: DataFrame
    pieces: DataFrame


def _with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows in each group.

    Rows are ordered by ``bucket`` and then by ``order_cols``. The sum is computed within each
    bucket and then across bucket totals, so a large group never lands in one window partition.
    """

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_cols = [*group_cols, "bucket"]
    totals = df.groupBy(*bucket_cols).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        *bucket_cols,
        exclusive_sum(F.col("total"), group_cols, ["bucket"]).alias("base"),
    )
    df = join_null_safe(
        df.withColumn("before", exclusive_sum(amount, bucket_cols, order_cols)),
        offsets,
        bucket_cols,
    )
    return df.withColumn("before", F.col("base") + F.col("before")).drop(
        "base", "bucket"
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words.

    Words are delimited by ASCII whitespace. A null text has size 0, and documents with a null
    source are treated as one source. Other columns are ignored, and missing or duplicate ids are
    resolved by :func:`~chattertape.llm.corpus.ensure_unique_doc_ids`.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(
        ensure_unique_doc_ids(docs, "source").select(
            "doc_id", "source", size.alias("size")
        )
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    sorted_sources = sources.orderBy("unnamed", "source").withColumn(
        "bucket", F.spark_partition_id()
    )
    ranked = _with_exclusive_prefix_sum(
        materialize(sorted_sources), [], ["unnamed", "source"], F.lit(1)
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("before") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's epoch limit."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = join_null_safe(sources, weights, ["source"], "left")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, previous_rate = 0.0, None
    # The rate never decreases, so every iteration but the last exhausts another source.
    while words_per_weight != previous_rate:
        previous_rate = words_per_weight
        exhausted = weight * previous_rate > size * max_epochs
        remaining_budget = (
            F.sum(size) * budget
            - F.sum(F.when(exhausted, size).otherwise(0)) * max_epochs
        )
        rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~exhausted, weight)))
        ).first()[0]
        words_per_weight = max(previous_rate, rate or 0.0)
    return sources.withColumn(
        "target", F.least(weight * previous_rate, size * float(max_epochs))
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return the lowest-discrepancy stride near ``num_slots / phi`` coprime to ``num_slots``.

    Rounding the golden-ratio points to this lattice gives every source exactly as many slots as it
    has blocks. The sum of the quotients in Euclid's algorithm bounds a stride's discrepancy.
    """

    def discrepancy_bound(stride: int) -> float:
        dividend, total = num_slots, 0
        while stride:
            dividend, stride, total = (
                stride,
                dividend % stride,
                total + dividend // stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(num_slots / _GOLDEN_RATIO)
    return min(range(max(ideal - 64, 1), ideal + 65), key=discrepancy_bound)


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``source`` and ``block`` to every ``slot``, given each source's ``blocks`` count."""
    sources = sources.select("source", "blocks")
    num_slots, num_sources = sources.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    sources = sources.withColumn(
        "bucket", F.pmod(F.xxhash64("source"), math.isqrt(num_sources) + 1)
    )
    source_ranges = _with_exclusive_prefix_sum(sources, [], ["source"], F.col("blocks"))

    # Bin points and source ranges into cells so that the range join runs as an equi-join.
    cell_size = max(min(math.isqrt(num_slots), num_slots // max(num_sources, 1)), 1)
    cells = F.expr(
        f"explode(sequence(before DIV {cell_size}, (before + blocks - 1) DIV {cell_size}))"
    )
    point = (
        F.col("slot").cast("decimal(19, 0)")
        * golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    )
    assigned_slots = (
        sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
        .withColumn("cell", F.expr(f"point DIV {cell_size}"))
        .join(source_ranges.withColumn("cell", cells), "cell")
        .filter("point BETWEEN before AND before + blocks - 1")
        .select(
            "slot",
            "source",
            F.expr(f"slot DIV {math.isqrt(num_slots) + 1}").alias("bucket"),
        )
    )
    ranked = _with_exclusive_prefix_sum(assigned_slots, ["source"], ["slot"], F.lit(1))
    return ranked.withColumnRenamed("before", "block")


def _split_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source once per epoch and split its first ``quota`` words into blocks."""
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(seed)), 1)
    doc_epochs = (
        join_null_safe(sizes.filter("size > 0"), sources, ["source"])
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
        .withColumns(
            {"draw": sort_key, "bucket": F.pmod(sort_key, F.ceil(F.sqrt("documents")))}
        )
    )
    doc_ranges = (
        _with_exclusive_prefix_sum(
            doc_epochs, ["source", "epoch"], ["draw", "doc_id"], F.col("size")
        )
        .withColumn("start", F.expr("epoch * source_size + before"))
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .filter("start < stop")
    )
    block_ids = F.expr(
        f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    return doc_ranges.withColumn("block", F.explode(block_ids)).select(
        "block",
        (piece_start - block_start).alias("offset"),
        "source",
        "doc_id",
        "epoch",
        (piece_start - F.col("start")).alias("first_word"),
        (F.least("stop", block_start + block_words) - piece_start).alias("n_words"),
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixturePlan:
    """Plan a weighted mixture of sources that totals ``budget`` times the corpus size.

    ``sizes`` is the output of :func:`compute_document_sizes`. No document is used more than
    ``max_epochs`` times. Each source contributes its target, rounded to a whole word, so its last
    block may be short and end mid-document. A source without a positive ``weight`` contributes
    nothing, and multiple weights for a source are summed. Slots are numbered consecutively from 0
    and depend only on the input rows and the ``seed``. A corpus with no words produces no pieces.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget cannot be negative, and epochs and blocks must be positive"
        )
    targets = _allocate_budget(sizes, weights, budget, max_epochs)
    sources = targets.withColumn("quota", F.floor(F.col("target") + 0.5)).filter(
        "quota > 0"
    )
    slots = _schedule_blocks(
        sources.withColumn("blocks", F.expr(f"(quota - 1) DIV {block_words} + 1"))
    )
    pieces = _split_into_blocks(sizes, sources, block_words, seed)
    pieces = join_null_safe(pieces, slots, ["source", "block"]).select(
        "slot", *pieces.columns[1:]
    )
    return MixturePlan(targets.select("source", "source_size", "target"), pieces)


def with_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each piece's ``text``: the full document, or a word range with trailing whitespace."""
    fields = [name for name in pieces.columns if name != "doc_id"]
    pieces_by_doc = pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("pieces")
    )
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0)
    joined = (
        ensure_unique_doc_ids(docs)
        .join(pieces_by_doc, "doc_id")
        .withColumn("words", words)
    )
    piece_words = F.slice(
        "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
    )
    is_full_doc = F.col("n_words") == F.size("words")
    text = F.when(is_full_doc, F.col("text")).otherwise(F.array_join(piece_words, ""))
    return joined.select("*", F.inline("pieces")).select(
        *pieces.columns, text.alias("text")
    )
