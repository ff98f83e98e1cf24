"""From raw documents to a training mix: identify, deduplicate, decontaminate and schedule.

Every stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns, including any extra ones. From the second stage on, documents are
keyed by ``doc_id``: rows with a null ID are dropped, and duplicate IDs are resolved by keeping the
row whose text sorts last. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.llm.cli import add_job, run_command
from chattertape.llm.corpus import (
    ensure_unique_doc_ids,
    filter_by_doc_ids,
    read_table,
    materialize,
)
from chattertape.llm.decontamination import find_contamination
from chattertape.llm.jaccard import near_duplicate_groups
from chattertape.llm.jobs import SOURCE_WEIGHTS
from chattertape.llm.language import filter_by_language_score, train_language_model
from chattertape.llm.mixing import (
    cyclic_weights,
    compute_document_sizes,
    mix_sources,
    with_texts,
)
from chattertape.llm.substrings import remove_repeated_passages
from chattertape.sources.folders import new_work_dir


def _quote_columns(docs: DataFrame) -> list[str]:
    return [f"`{name}`" for name in docs.columns]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return ensure_unique_doc_ids(
        docs, *(name for name in docs.columns if name not in ("doc_id", "text"))
    )


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language probability is below 0.5.

    The model is trained on the documents' own ``lang`` column, which is unchanged even where null.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group.

    Matches need Jaccard similarity >= 0.8 on five-word shingles. Texts without words never match.
    """
    groups = near_duplicate_groups(docs, width=5, threshold=0.8)
    duplicates = groups.filter("doc_id <> component_id")
    return filter_by_doc_ids(_deduplicate_by_id(docs), duplicates, "left_anti").select(
        _quote_columns(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and drop documents this empties.

    ``n_chars`` is recomputed for modified texts. Other rows are unchanged, including null texts.
    """
    passthrough_cols = [F.col(name) for name in _quote_columns(docs.drop("text"))]
    packed_df = docs.select(
        "doc_id", "text", F.isnull("text"), F.struct(*passthrough_cols)
    )
    packed_df = packed_df.toDF("doc_id", "text", "was_null", "others")
    deduped_df = remove_repeated_passages(
        packed_df, min_words=50, carried=["was_null", "others"]
    )
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(~F.col("was_null"), F.col("text"))
    if "n_chars" in columns:
        updated_n_chars = F.when(F.col("n_removed") > 0, F.length("text"))
        columns["n_chars"] = updated_n_chars.otherwise(columns["n_chars"])
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select([column.alias(name) for name, column in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_by_doc_ids(
        _deduplicate_by_id(docs), materialize(matches), "left_anti"
    ).select(_quote_columns(docs))


def schedule_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix as document chunks, to be read in ``slot`` and ``offset`` order.

    The mix is 150% of the corpus size, weighted by source, and uses each document at most twice.
    Documents with a null source are treated as one source. Texts without words produce no chunks.
    """
    sizes = compute_document_sizes(docs)
    mix = mix_sources(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )
    return with_texts(mix.pieces, docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", schedule_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    work_dir = new_work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    run_command(add_job(ArgumentParser(description=__doc__.splitlines()[0]), run))
