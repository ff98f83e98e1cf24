"""Exact n-gram Jaccard similarity self-join and near-duplicate clustering.

Shingles are sorted in a global order, with the most frequent last. Two similar sets must share some
of their first shingles in that order (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), which
allows the join to be partitioned:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets whose prefix has too few shared shingles to match any other set.
3. Assign each remaining prefix shingle to a *block*, keyed by the smallest ID of a document that
   contains it. Near-duplicates share most of their prefixes, so they are compared in a few blocks
   rather than once per shingle.
4. Split each block into *tiles* of bounded size and join each tile using a prefix tree.

A *link* is a pair of sets that meets the similarity threshold. Shingles are compared by 59 bits of
their hashes. In both :func:`near_duplicate_groups` and :func:`similar_pairs`, a text without words
has an empty set and matches nothing, not even another such text. Other columns are ignored, and
missing or duplicate IDs are resolved by :func:`~chattertape.llm.corpus.ensure_unique_doc_ids`.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattertape.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    gather_ranges,
    mix64,
    lengths_to_offsets,
)
from chattertape.llm.corpus import (
    ensure_unique_doc_ids,
    filter_by_doc_ids,
    collect_most_frequent,
    materialize,
)
from chattertape.llm.prefix_tree import PrefixTree
from chattertape.llm.texts import Texts, iter_document_slices, word_shingles
from chattertape.operators.graphs import connected_components
from chattertape.operators.joins import join_skewed_lookup
from chattertape.sources.folders import scratch_folder

# The global order comes from a fixed-size table mapping hash buckets to frequency levels, built from
# the most frequent shingles. The order affects only block sizes, not which links are found.
_FREQUENCY_TABLE_SIZE = 1 << 22
_MAX_FREQUENT = 1 << 18

# Extend each prefix by one shingle per _SLACK shingles; the required prefix overlap grows to match.
_SLACK = 20

# Target number of shingles per chunk of a block. Each set counts as its size plus a fixed overhead.
CHUNK_SHINGLES = 1 << 18
_SET_OVERHEAD = 512

Batches = Iterable[pa.RecordBatch]


def _sort_and_deduplicate(shingles: RaggedArray) -> RaggedArray:
    """Sort each sequence in place and return a copy with its duplicates removed."""
    values, offsets = shingles
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = np.ones(len(values) + 1, bool)
    keep_mask[1:-1] = values[1:] != values[:-1]
    keep_mask[offsets] = True
    return RaggedArray(
        values[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
    )


class _JoinConfig(NamedTuple):
    """Shingle width, similarity threshold, and the hash buckets and levels of frequent shingles."""

    width: int
    threshold: Fraction
    cells: np.ndarray
    levels: np.ndarray

    def sets(self, batches: Batches) -> Iterator[tuple[np.ndarray, RaggedArray]]:
        """Yield document IDs and their shingle sets, encoded as integers in ascending global order."""
        frequency_table = np.zeros(_FREQUENCY_TABLE_SIZE, np.uint8)
        np.maximum.at(frequency_table, self.cells, self.levels)
        for doc_ids, texts in iter_document_slices(batches):
            hashes, offsets = word_shingles(texts, self.width)
            levels = frequency_table.take(
                hashes.view(np.int64) & _FREQUENCY_TABLE_SIZE - 1
            ).astype(np.int64)
            yield doc_ids, _sort_and_deduplicate(
                RaggedArray(levels << 59 | (hashes >> 5).view(np.int64), offsets)
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefixes(self, sets: RaggedArray) -> dict[str, pa.Array | np.ndarray]:
        """Return each set's ``prefix`` and the prefix overlap ``needed`` for a match."""
        sizes = np.diff(sets.offsets)
        min_overlaps = self.least_overlap(sizes)
        lengths = np.minimum(sizes - min_overlaps + 1 + sizes // _SLACK, sizes)
        values, offsets = gather_ranges(sets.values, sets.offsets[:-1], lengths)
        prefixes = pa.ListArray.from_arrays(offsets, values)
        return {"prefix": prefixes, "needed": 1 + min_overlaps // _SLACK}


def _count_shingles(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_document_slices(batches):
        hashes = _sort_and_deduplicate(word_shingles(texts, width)).values.view(
            np.int64
        )
        shingles, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch(
            {"shingle": shingles[counts > 1], "count": counts[counts > 1]}
        )


def _build_join_config(docs: DataFrame, width: int, threshold: float) -> _JoinConfig:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    counts = docs.mapInArrow(
        partial(_count_shingles, width), "shingle long, count long"
    )
    frequent = collect_most_frequent(counts, ["shingle"], _MAX_FREQUENT)
    levels = np.minimum(np.log2(frequent["count"].to_numpy()) // 2 + 1, 15).astype(
        np.uint8
    )
    buckets = frequent["shingle"].to_numpy() & _FREQUENCY_TABLE_SIZE - 1
    return _JoinConfig(
        width, Fraction(threshold).limit_denominator(10**6), buckets, levels
    )


def _summarize_sets(config: _JoinConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and prefix of each shingle set."""
    for doc_ids, sets in config.sets(batches):
        sizes = np.diff(sets.offsets)
        digests = np.zeros((len(sizes), 2), np.uint64)
        hashes = sets.values.view(np.uint64)
        for half in range(2):
            hashes = mix64(hashes + GOLDEN_GAMMA)
            digests[sizes > 0, half] = np.add.reduceat(
                hashes, sets.offsets[:-1][sizes > 0]
            )
        digests = Texts(digests.view(np.uint8).ravel(), 16 * np.arange(len(sizes) + 1))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "digest": digests.to_arrow(),
                **config.prefixes(sets),
            }
        )


def _build_shingle_sets(
    config: _JoinConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sets in config.sets(batches):
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": np.diff(sets.offsets),
                "least_partner": config.least_overlap(np.diff(sets.offsets)),
                **config.prefixes(sets),
                "shingles": Texts(
                    sets.values.view(np.uint8), 8 * sets.offsets
                ).to_arrow(),
            }
        )


def _filter_candidates(summaries: DataFrame) -> DataFrame:
    """Return the IDs of representatives that share enough prefix shingles with other sets."""
    representatives = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix")
    )
    shingle_counts = (
        representatives.select("doc_id", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
    )
    unshared_penalties = shingle_counts.filter("sets = 1").select(
        "doc_id", F.lit(-1).alias("spare")
    )
    max_unshared = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.size("prefix") - F.col("needed")).alias("spare"),
    )
    slack_by_doc = (
        max_unshared.drop("digest").union(unshared_penalties).groupBy("doc_id")
    )
    return (
        slack_by_doc.agg(F.sum("spare").alias("spare"))
        .filter("spare >= 0")
        .select("doc_id")
    )


def _assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to blocks so that every similar pair shares at least one ``block``.

    Each prefix shingle is indexed under its set's size class and those of smaller potential
    matches. A key produces a block only if it is shared and at least one of its sets belongs to
    that size class.

    Each set skips the blocks it has the fewest prefix shingles in, as long as the skipped shingles
    total less than half of its required prefix overlap. A similar pair therefore cannot skip all of
    its shared shingles, and phrases shared by chance do not cause entire sets to be shuffled.
    """

    def get_size_class(size_col: str) -> Column:
        return F.floor(F.log(size_col) / max(-math.log(threshold), 0.1))

    size_classes = F.sequence(get_size_class("least_partner"), get_size_class("size"))
    postings = sets.withColumn("class", F.explode(size_classes)).withColumn(
        "shingle", F.explode("prefix")
    )
    postings = postings.select(
        "doc_id",
        "needed",
        (F.col("size") + _SET_OVERHEAD).alias("load"),
        F.xxhash64("shingle", "class").alias("key"),
        (F.col("class") == get_size_class("size")).alias("at_home"),
    )
    blocking_keys = postings.groupBy("key").agg(
        F.min("doc_id").alias("block"),
        (F.bool_or("at_home") & (F.count("*") > 1)).alias("useful"),
    )
    members = join_skewed_lookup(
        postings.drop("at_home"), blocking_keys.filter("useful"), "key"
    )
    overlap_counts = members.groupBy("block", "doc_id", "load", "needed").count()
    cumulative_overlap = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("count", "block")
    )
    assignments = overlap_counts.withColumn("missed", cumulative_overlap).filter(
        "2 * missed >= needed"
    )
    return assignments.select("block", "doc_id", "load")


def _iter_tiles(batches: Batches) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield the ``node`` IDs and shingle sets of each tile. Input rows must be sorted by tile."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, tile in groupby(rows, key=lambda row: row[:3]):
        nodes, packed = zip(*(row[3:] for row in tile))
        sizes = np.array([len(shingles) // 8 for shingles in packed])
        yield np.array(nodes), RaggedArray(
            np.frombuffer(b"".join(packed), np.int64), lengths_to_offsets(sizes)
        )


def _find_all_links(threshold: Fraction, batches: Batches) -> Iterator[pa.RecordBatch]:
    for nodes, sets in _iter_tiles(batches):
        for member, neighbors in PrefixTree(sets, threshold).links():
            endpoints = nodes[member], nodes[neighbors]
            yield pa.record_batch(
                {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}
            )


def _find_spanning_links(
    threshold: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Link each non-root node to the smallest node in its connected component within the tile."""
    for nodes, sets in _iter_tiles(batches):
        roots = nodes.copy()
        for member, neighbors in PrefixTree(sets, threshold).links():
            merged_roots = np.union1d(roots[neighbors], roots[member])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
        if (is_child := roots != nodes).any():
            yield pa.record_batch({"a": roots[is_child], "b": nodes[is_child]})


class _SimilarityJoin:
    """Materialize shingle sets and block assignments, and run similarity joins within blocks."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        chunk_shingles: int,
        folder: str,
    ):
        docs = ensure_unique_doc_ids(docs)
        config = _build_join_config(docs, width, threshold)
        self._threshold = config.threshold
        self._chunk = chunk_shingles
        summaries = docs.mapInArrow(
            partial(_summarize_sets, config),
            "doc_id long, n_shingles long, digest binary, prefix array<long>, needed long",
        )
        self._outlines = materialize(summaries, folder)
        candidate_ids = materialize(_filter_candidates(self._outlines), folder)
        sets = filter_by_doc_ids(docs, candidate_ids, "left_semi").mapInArrow(
            partial(_build_shingle_sets, config),
            "doc_id long, size long, least_partner long, prefix array<long>, needed long,"
            " shingles binary",
        )
        self._sets = materialize(sets, folder)
        members = materialize(_assign_blocks(self._sets, config.threshold), folder)
        chunk_counts = members.groupBy("block").agg(
            self._chunks(F.col("load")).alias("chunks"), F.count("*").alias("members")
        )
        chunk_counts = chunk_counts.filter("members > 1").drop("members")
        self.members = join_skewed_lookup(members, chunk_counts, "block").withColumn(
            "node", F.col("doc_id")
        )

    def _chunks(self, load: Column) -> Column:
        return F.ceil(F.sum(load) / self._chunk)

    def membership(self) -> DataFrame:
        """Map each document to the ``representative_id`` of its shingle set."""
        non_empty = self._outlines.filter("n_shingles > 0")
        representatives = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("first")
        )
        return join_skewed_lookup(
            self._outlines, representatives, "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("representative_id"),
        )

    def within_chunks(self) -> DataFrame:
        """Build one tile per chunk, replicating the document whose ID is the block ID to each."""
        assigned_chunk = F.array(F.pmod(F.xxhash64("block", "doc_id"), "chunks"))
        all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
        chunk_ids = F.when(F.col("doc_id") == F.col("block"), all_chunks).otherwise(
            assigned_chunk
        )
        return self.members.withColumn("low", F.explode(chunk_ids)).withColumn(
            "high", F.col("low")
        )

    def across_chunks(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a block, except where both are already ``linked``."""
        is_linked = F.col("linked")
        chunk_counts = members.groupBy("block").agg(
            self._chunks(F.when(is_linked, 0).otherwise(F.col("load"))).alias("loose"),
            self._chunks(F.when(is_linked, F.col("load")).otherwise(0)).alias("tied"),
        )
        member_hash = F.xxhash64("block", "doc_id")
        n_unlinked_chunks = F.col("loose")
        chunk_id = F.when(
            is_linked, n_unlinked_chunks + F.pmod(member_hash, "tied")
        ).otherwise(F.pmod(member_hash, n_unlinked_chunks))
        n_tiles = F.when(is_linked, n_unlinked_chunks).otherwise(
            n_unlinked_chunks + F.col("tied")
        )
        return (
            join_skewed_lookup(
                members, chunk_counts.filter(n_unlinked_chunks > 0), "block"
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
            .withColumns(
                {
                    "low": F.least(chunk_id, "other"),
                    "high": F.greatest(chunk_id, "other"),
                }
            )
        )

    def links(self, tiles: DataFrame, *, spanning: bool) -> DataFrame:
        """Return the distinct links (``a``, ``b``) between ``node`` IDs within each tile."""
        tile_cols = ["block", "low", "high"]
        tile_sets = tiles.join(self._sets, "doc_id").select(
            *tile_cols, "node", "shingles"
        )
        find_links = partial(
            _find_spanning_links if spanning else _find_all_links, self._threshold
        )
        partitioned = tile_sets.repartition(*tile_cols).sortWithinPartitions(*tile_cols)
        return partitioned.mapInArrow(find_links, "a long, b long").distinct()


def _with_component(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", id_col), id_col, "left")
    return joined.withColumn("component_id", F.coalesce("root", id_col)).drop("root")


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in its component) and ``representative_id`` (the smallest ID with an identical shingle set).

    Runtime is linear in the size of a near-duplicate cluster. Each chunk is first joined on its
    own. Only members outside a block's largest component are then compared across chunks, since
    additional links within a component cannot change the result.
    """
    with scratch_folder(docs.sparkSession) as folder:
        join = _SimilarityJoin(docs, width, threshold, chunk_shingles, folder)
        components = connected_components(
            join.links(join.within_chunks(), spanning=True), folder
        )
        split_block_members = materialize(join.members.filter("chunks > 1"), folder)
        if not split_block_members.isEmpty():
            split_block_members = _with_component(
                split_block_members, "doc_id", components
            )
            component_sizes = (
                split_block_members.groupBy("block", "component_id")
                .count()
                .groupBy("block")
            )
            largest = component_sizes.agg(
                F.max(F.struct("count", "component_id")).alias("largest")
            )
            split_block_members = join_skewed_lookup(
                split_block_members, largest, "block"
            ).selectExpr(
                "block",
                "doc_id",
                "load",
                "component_id AS node",
                "component_id = largest.component_id AS linked",
            )
            cross_chunk_links = join.links(
                join.across_chunks(materialize(split_block_members, folder)),
                spanning=True,
            )
            components = connected_components(
                cross_chunk_links.union(components.select("root", "node")), folder
            )
        grouped = _with_component(join.membership(), "representative_id", components)
        return materialize(
            grouped.select("doc_id", "n_shingles", "component_id", "representative_id")
        )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the mapping from documents to sets.

    The first DataFrame has the representative IDs ``a`` < ``b`` of each pair. It can grow
    quadratically with the size of a near-duplicate cluster, which :func:`near_duplicate_groups`
    avoids. The second has each document's ``doc_id``, ``n_shingles`` and ``representative_id``.
    """
    with scratch_folder(docs.sparkSession) as folder:
        join = _SimilarityJoin(docs, width, threshold, chunk_shingles, folder)
        tiles = join.across_chunks(join.members.withColumn("linked", F.lit(False)))
        return materialize(join.links(tiles, spanning=False)), materialize(
            join.membership()
        )


def with_link_counts(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of similar documents, to the results of :func:`similar_pairs`.

    The count includes every other document with an identical or similar set. Exact duplicates are
    aggregated into one row rather than expanded into pairs. A text without words has a count of 0.
    """
    join_key = "representative_id"
    doc_counts = membership.groupBy(join_key).count()
    edges = (
        pairs.select("a", "b").union(pairs.select("b", "a")).toDF(join_key, "partner")
    )
    neighbor_counts = join_skewed_lookup(
        edges, doc_counts.toDF("partner", "count"), "partner"
    ).drop("partner")
    totals = (
        neighbor_counts.union(doc_counts)
        .groupBy(join_key)
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return join_skewed_lookup(membership, totals, join_key)
