"""Predefined jobs that each apply one operator to the ``documents`` table in a data directory.

Each job reports per-document results, with a digest in place of any output text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.llm.corpus import read_table, materialize
from chattertape.llm.decontamination import find_contamination
from chattertape.llm.fingerprints import MinHash
from chattertape.llm.jaccard import (
    near_duplicate_groups,
    similar_pairs,
    with_link_counts,
)
from chattertape.llm.katz import score_texts, train_katz
from chattertape.llm.language import detect_language, train_language_model
from chattertape.llm.licenses import distinct_labels, scan_licenses
from chattertape.llm.mixing import cyclic_weights, compute_document_sizes, mix_sources
from chattertape.llm.substrings import remove_repeated_passages
from chattertape.llm.suffix_array import remove_repeated_bytes
from chattertape.llm.toxicity import predict_toxicity, train_toxicity_model
from chattertape.operators.joins import join_null_safe
from chattertape.sources.folders import scratch_folder

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based only on a hash of its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated 100-byte strings and report removals per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report removals per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's near-duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return with_link_counts(*similar_pairs(read_table(spark, data_dir, "documents")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's MinHash fingerprint for later comparison with other texts."""
    fingerprint = MinHash().fingerprint("text").alias("fingerprint")
    return read_table(spark, data_dir, "documents").select("doc_id", fingerprint)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and report license name matches as a baseline."""
    scans = scan_licenses(read_table(spark, data_dir, "documents"))
    name_matches = F.col("named")
    return scans.withColumn(
        "named", F.filter("matches", lambda m: m["kind"] == "name")
    ).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and first slot in a weighted source mix.

    The mix has a budget of 150% of the corpus and is capped at two epochs.
    """
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    mix = mix_sources(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )
    sample_stats = mix.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    report = join_null_safe(sizes, mix.targets, ["source"]).join(
        sample_stats, "doc_id", "left"
    )
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
    ]
    return report.fillna({"taken": 0}).select(columns)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on all but the ``held_out`` 25%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    language = detect_language(
        F.col("text"), train_language_model(docs.filter(~held_out))
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on all but the ``held_out`` 20%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = predict_toxicity("text", model).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz bigram model trained on all but the ``held_out`` 20%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    with scratch_folder(spark) as folder:
        model = train_katz(docs.filter(~held_out), folder, order=2, to_score=docs)
        scores = materialize(score_texts(docs, model, folder))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.estimates.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item and report the item and its position."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))
