"""Shared Spark helpers for corpus operators: input tables, document ids and materialization."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.joins import join_skewed_lookup
from chattertape.session import session_defaults
from chattertape.sources.folders import scratch_folder, stash, new_work_dir
from chattertape.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}

# Broadcast up to this many ids (16 MB) to avoid shuffling the document text.
MAX_BROADCAST_IDS = 2_000_000

_STEP_DEFAULTS = {
    # Tasks process a few megabytes of text at a time; larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffle files are never needed again once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` from a data directory."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back.

    ``path`` defaults to a new directory under ``spark.checkpoint.dir``, which is not deleted.
    """
    with session_defaults(df.sparkSession, _STEP_DEFAULTS):
        return stash(df, path or new_work_dir(df.sparkSession, "corpus"))


def collect_approx_top_k(
    materialized_df: DataFrame, size: Column, limit: int
) -> pa.Table:
    """Collect the approximate top ``limit`` rows by a positive ``size``, in descending order.

    No omitted row is more than 20% larger than a returned row. An exact top-k would send ``limit``
    rows from every partition to a single task. Instead, a log-scale histogram of ``size``
    determines which buckets fit entirely and what fraction of the next bucket to sample.
    """
    materialized_df = materialized_df.withColumn("size", size)
    bucket = F.floor(4 * F.log2("size"))
    remaining = limit
    for bucket_id, n_rows in sorted(
        materialized_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if n_rows > remaining:
            sample_key = F.xxhash64(*materialized_df.columns) / 2.0**64 + 0.5
            materialized_df = materialized_df.filter(
                (bucket > bucket_id)
                | (bucket == bucket_id) & (sample_key < remaining / n_rows)
            )
            break
        remaining -= n_rows
    return (
        materialized_df.toArrow()
        .sort_by([("size", "descending")])
        .drop_columns("size")[:limit]
    )


def collect_most_frequent(
    counts_df: DataFrame, keys: Sequence[str], limit: int
) -> pa.Table:
    """Sum ``count`` by ``keys`` and collect the approximate top ``limit`` totals."""
    totals_df = (
        counts_df.groupBy(*keys).agg(F.sum("count").alias("count")).filter("count > 0")
    )
    with scratch_folder(counts_df.sparkSession) as temp_dir:
        return collect_approx_top_k(
            materialize(totals_df, temp_dir), F.col("count"), limit
        )


def ensure_unique_doc_ids(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``extra_cols``, deduplicated by ``doc_id``.

    Operators that compare documents identify them by id, so rows with a null id are dropped and,
    among duplicates, the row whose text sorts last is kept. The ids are checked first to avoid
    shuffling the text when they are already unique.
    """
    value_cols = [docs_df[f"`{name}`"] for name in ("text", *extra_cols)]
    docs_df = docs_df.select(F.col("doc_id").cast("long"), *value_cols).filter(
        "doc_id IS NOT NULL"
    )
    if docs_df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs_df
    max_row = F.max_by(
        F.struct(*value_cols), F.struct("text", F.to_json(F.struct(*value_cols)))
    )
    return docs_df.groupBy("doc_id").agg(max_row.alias("row")).select("doc_id", "row.*")


def filter_by_doc_ids(
    docs_df: DataFrame,
    materialized_df: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Semi or anti join on ``doc_id``, counting ``materialized_df`` to pick the join strategy."""
    ids_df = materialized_df.select("doc_id")
    strategy = "broadcast" if ids_df.count() <= max_broadcast_ids else "merge"
    return docs_df.join(ids_df.hint(strategy), "doc_id", how)


def stratified_sample(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` documents for classifier training, balanced across labels.

    ``labels_df`` has ``doc_id`` and ``label``; rows where either is null are ignored. Each sampled
    row of ``docs_df`` is returned with its ``label`` and that label's row count, ``population``.
    The sample and its order depend only on the ids, and only sampled texts leave the scan stage.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    label_counts_df = labels_df.groupBy("label").agg(F.count("*").alias("population"))
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("population")
    sort_keys = [sample_key, "doc_id", "label"]
    sample_df = join_skewed_lookup(labels_df, label_counts_df, "label").filter(
        sample_key <= 2 * sample_size + 16
    )
    sample_df = F.broadcast(sample_df.orderBy(*sort_keys).limit(sample_size))
    return (
        docs_df.join(sample_df, "doc_id").orderBy(*sort_keys, "text").limit(sample_size)
    )
