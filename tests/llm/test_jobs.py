"""Test jobs and pipeline stages on empty and edge-case tables, and jobs against reference SQL."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chattertape.llm import jobs, sql
from chattertape.llm.corpus import (
    ensure_unique_doc_ids,
    filter_by_doc_ids,
    collect_most_frequent,
    read_table,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    apply_random_edits,
    generate_text,
    words_of,
    write_corpus,
)

PER_ROW_JOBS = [
    jobs.license_scan,
    jobs.language_id,
    jobs.toxicity_scores,
    jobs.document_fingerprints,
]
PER_ID_JOBS = [
    jobs.suffix_array_dedup,
    jobs.substring_dedup,
    jobs.ngram_jaccard_join,
    jobs.near_duplicate_links,
    jobs.source_mix,
    jobs.katz_scores,
]

# Synthetic rows with nulls in every column, a duplicate row and two texts with the same ID.
EDGE_CASE_DOCS = [
    *((doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "no id at all", "aa", "web", 12),
    (None, None, None, None, None),
    *[(-1, "the very same row", "aa", "web", 17)] * 2,
    (2**62, "one text", "bb", "web", 8),
    (2**62, "other text", "aa", None, 10),
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "count",
    "key",
    "score",
    "size",
    "label",
    "words",
    "n_removed",
    "cut",
    "a.b",
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("awkward"),
        documents=EDGE_CASE_DOCS,
        labels=[
            (None, 1, 1),
            (-1, None, 1),
            (-1, 0, 0),
            (3, 1, None),
            (4, 0, 0),
            (99, 0, 1),
        ],
        benchmark=[(None, "The very same row!"), (1, None)],
    )


@pytest.fixture(scope="module")
def no_documents_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("none"))


@pytest.mark.parametrize(
    "job", [*PER_ROW_JOBS, *PER_ID_JOBS, jobs.benchmark_contamination]
)
def test_jobs_handle_empty_and_edge_case_tables(
    spark, job, awkward_dir, no_documents_dir
):
    result_df = job(spark, awkward_dir)
    empty_df = job(spark, no_documents_dir)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    expected_ids = [row[0] for row in EDGE_CASE_DOCS]
    if job not in PER_ROW_JOBS:
        expected_ids = set(expected_ids) - {None} if job in PER_ID_JOBS else [-1]
    assert sorted(str(row.doc_id) for row in result_df.collect()) == sorted(
        map(str, expected_ids)
    )


def test_collect_most_frequent_returns_top_keys_within_limit(spark):
    counts = spark.range(5000).selectExpr(
        "id AS key", "if(id < 50, 1000 - id, 2) AS count"
    )
    keys = collect_most_frequent(counts, ["key"], 300)["key"].to_pylist()
    assert keys[:50] == list(range(50)) and 250 < len(keys) <= 300


@pytest.mark.parametrize("max_broadcast", [2, 3])
def test_id_filter_gives_same_result_with_and_without_broadcast(spark, max_broadcast):
    docs, ids = (spark.range(count).toDF("doc_id") for count in (5, 3))
    assert sorted(
        index_by_doc_id(filter_by_doc_ids(docs, ids, "left_anti", max_broadcast))
    ) == [3, 4]


def test_deduplication_keeps_max_text_per_id(spark, awkward_dir):
    actual = index_by_doc_id(
        ensure_unique_doc_ids(read_table(spark, awkward_dir, "documents"), "lang")
    )
    assert tuple(actual[2**62]) == (2**62, "other text", "aa")


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
        (jobs.ngram_jaccard_join, sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["passages", "groups"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query).fetchall()
    assert sorted(map(tuple, job(spark, sample_dir).collect())) == sorted(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_pass_extra_columns_through(spark, awkward_dir, name, stage):
    docs = read_table(spark, awkward_dir, "documents")
    docs = docs.select(
        *(F.lit(column).alias(column) for column in CONFLICTING_COLUMN_NAMES), "*"
    )
    result_df = stage(spark, docs, awkward_dir)
    rows = result_df.collect()
    assert 3 in {row.doc_id for row in rows}
    if name != "source_mix":
        assert result_df.dtypes == docs.dtypes
        assert {row[: len(CONFLICTING_COLUMN_NAMES)] for row in rows} == {
            tuple(CONFLICTING_COLUMN_NAMES)
        }


def test_pipeline_handles_empty_corpus(spark, no_documents_dir):
    assert corpus_pipeline.run(spark, no_documents_dir).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(20)}
    benchmark_item = generate_text(rng, 25)
    unique_text = generate_text(rng, 90, "du ga")
    dirty_texts = {
        20: "1234 5678 !!!",
        21: apply_random_edits(rng, texts[0], 1),
        22: f"{unique_text} {' '.join(texts[1].split()[:60])}",
        23: " ".join(texts[2].split()[:70]),
        24: f"{generate_text(rng, 50)} {benchmark_item}",
    }
    documents = [
        (*row, "aa", "web", len(row[1])) for row in (texts | dirty_texts).items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=documents, benchmark=[(1, benchmark_item)]
    )
    chunks = corpus_pipeline.run(spark, data_dir).orderBy("slot", "offset").collect()
    first_epoch = {}
    for chunk in (chunk for chunk in chunks if chunk.epoch == 0):
        first_epoch.setdefault(chunk.doc_id, []).extend(words_of(chunk.text))
    assert first_epoch == {
        doc_id: text.split() for doc_id, text in (texts | {22: unique_text}).items()
    }
    assert sum(chunk.n_words for chunk in chunks) == 1.5 * (20 * 200 + 90)
