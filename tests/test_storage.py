"""Test datasets, shared directories and readers."""

import gzip
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.session import session_defaults, create_small_df
from chattertape.sources import folders
from chattertape.sources.datasets import Dataset
from chattertape.sources.listings import (
    parse_captures,
    find_corrupt_files,
    scan_capture_files,
    scan_listings,
)
from chattertape.sources.manifests import (
    read_manifest,
    read_manifest_with_positions,
    write_manifest,
)
from tests.helpers import assert_same_rows, at, collect_sorted_rows, read_stored_files

ONE, TWO = date(2024, 1, 1), date(2024, 1, 2)
SCHEMA = schemas.fields(value=schemas.STRING, day=schemas.DATE)


@pytest.fixture
def days(spark, root):
    dataset = Dataset(root, SCHEMA, ["day"])
    dataset.rebuild(
        create_small_df(spark, [("old", ONE), ("old", TWO), ("old", None)], SCHEMA)
    )
    return dataset


def test_missing_dataset_reads_as_empty_unless_required(spark, root):
    dataset = Dataset(root, SCHEMA, ["day"])
    assert dataset.read(spark).isEmpty()
    with pytest.raises(FileNotFoundError):
        dataset.require(spark)
    dataset.ensure(spark)
    assert dataset.require(spark).dtypes == [("value", "string"), ("day", "date")]
    assert spark.read.parquet(root).schema == SCHEMA
    assert Dataset.open(spark, root) == dataset


def test_ensure_preserves_existing_rows(spark, days):
    days.ensure(spark)
    assert days.read(spark).count() == spark.read.parquet(days.path).count() == 3


def test_rebuild_drops_stale_partitions(spark, days):
    days.rebuild(create_small_df(spark, [("new", ONE)], SCHEMA))
    assert collect_sorted_rows(days.read(spark)) == [("new", ONE)]


def test_replace_partitions_preserves_other_partitions(spark, days):
    days.replace_partitions(create_small_df(spark, [("new", ONE)], SCHEMA))
    assert_same_rows(days.read(spark), [("new", ONE), ("old", TWO), ("old", None)])
    assert_same_rows(days.read_days(spark, [None, date(2030, 1, 1)]), [("old", None)])


def test_partition_replaced_with_no_rows_is_cleared_and_can_be_repopulated(spark, days):
    days.replace_exactly(
        create_small_df(spark, [("new", ONE)], SCHEMA), [(ONE,), (None,)]
    )
    assert_same_rows(days.read(spark), [("new", ONE), ("old", TWO)])
    days.replace_exactly(create_small_df(spark, [], SCHEMA), [(ONE,)])
    days.replace_exactly(create_small_df(spark, [("back", None)], SCHEMA), [(None,)])
    assert_same_rows(days.read(spark), [("back", None), ("old", TWO)])


def test_partition_values_cannot_cause_path_traversal(spark, tmp_path):
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "kept.txt").touch()
    dataset = Dataset(str(tmp_path / "table"), SCHEMA, ["value"])
    unsafe_rows = [("x/../../other", ONE), ("*: 100%", ONE)]
    dataset.rebuild(create_small_df(spark, unsafe_rows, SCHEMA))
    dataset.replace_exactly(create_small_df(spark, [], SCHEMA), [unsafe_rows[0][:1]])
    assert (
        collect_sorted_rows(dataset.read(spark))
        == collect_sorted_rows(dataset.read(spark, [unsafe_rows[1][:1]]))
        == unsafe_rows[1:]
    )
    assert (tmp_path / "other" / "kept.txt").exists()


def test_large_partition_is_written_by_multiple_tasks(spark, root):
    df = spark.range(40_000, numPartitions=8).select(
        F.sha1(F.col("id").cast("string")).alias("value"), F.lit(ONE).alias("day")
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        Dataset(root, SCHEMA, ["day"]).rebuild(df)
    assert len(read_stored_files(root)) >= 4


def test_write_preserves_session_config(spark, days):
    original_conf = spark.conf.getAll
    days.append(days.read(spark))
    assert spark.conf.getAll == original_conf


def test_scratch_dir_is_created_under_shared_root_and_cleaned_up(spark):
    with folders.scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(folders.shared_root(spark))
        assert folders.stash(spark.range(3), scratch_dir).count() == 3
    assert not folders.exists(spark, scratch_dir)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.master": "yarn"}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert folders.new_work_dir(cluster_session, "job").startswith(
        "hdfs:///shared/job-"
    )


def test_journal_is_recomputed_only_if_incomplete(spark, root):
    spark.range(9).write.parquet(f"{root}/attempt-that-was-cut-short")
    assert (
        folders.read_or_compute_journal(spark, root, lambda: spark.range(2)).count()
        == 2
    )
    assert (
        folders.read_or_compute_journal(spark, root, lambda: spark.range(5)).count()
        == 2
    )


def test_journal_path_rejects_path_traversal_in_run_id():
    with pytest.raises(ValueError, match="run id"):
        folders.journal_path("lake", "compaction", "x/../..")


def test_manifest_lines_are_trimmed_and_missing_manifest_reads_as_empty(spark, root):
    partition_dir = Path(root, "manifests", "ingest_date=2024-01-01", "ingest_hour=07")
    partition_dir.mkdir(parents=True)
    (partition_dir / "ids.txt").write_bytes(b"a\n\n\tb\r\n \n%abc")
    assert_same_rows(
        read_manifest(spark, root),
        [(ONE, "07", post_id) for post_id in ("a", "b", "%abc")],
    )
    assert read_manifest(spark, root, [(ONE, "08")]).isEmpty()


def make_hourly_ids_df(spark, ids):
    schema = schemas.fields(schemas.BATCH, id=schemas.STRING)
    return create_small_df(spark, [(ONE, "07", post_id) for post_id in ids], schema)


def test_manifest_round_trips_edge_case_ids(spark, root):
    edge_case_ids = [
        "",
        " a",
        "a",
        "a\nb",
        "a\rb",
        "%",
        "%41",
        "%+a",
        "%%25",
        "a+b\t",
        "é",
    ]
    ids_df = make_hourly_ids_df(spark, edge_case_ids)
    write_manifest(ids_df, root)
    assert_same_rows(read_manifest(spark, root), ids_df)


def test_large_manifest_is_sorted_across_files(spark, root):
    ids = [f"p{n}" for n in range(5000)]
    write_manifest(make_hourly_ids_df(spark, ids), root)
    files = read_stored_files(root)
    assert len(files) > 1
    assert b"".join(files.values()).decode().split() == sorted(ids)
    positions_df = read_manifest_with_positions(spark, root).select("position", "id")
    assert_same_rows(positions_df, enumerate(sorted(ids), 1))


def test_reads_json_listings_from_multiple_forums(spark, tmp_path):
    for forum in "ab":
        record = {
            "fetch_seq": 1,
            "fetched_at": "2024-03-09T10:00:00",
            "forum": forum,
            "unknown": 1,
        }
        (tmp_path / forum).write_text(json.dumps(record))
    listings_df = scan_listings(
        spark, [str(tmp_path / forum) for forum in "ab"], "json"
    )
    assert listings_df.drop("kinds").schema == schemas.LISTINGS
    assert collect_sorted_rows(listings_df, "forum", "fetched_at") == [
        (f, at("2024-03-09 10:00")) for f in "ab"
    ]


@pytest.mark.parametrize(
    "fault", [{"score": "7"}, {"fetched_at": "soon"}, {"fetch_seq": None}]
)
def test_json_listing_scan_fails_on_invalid_fetch_record(spark, tmp_path, fault):
    record = {"fetch_seq": 1, "fetched_at": "2024-03-09T10:00:00+01:00"}
    (tmp_path / "poll").write_text(json.dumps(record | fault))
    with pytest.raises(Exception, match="not a fetch"):
        scan_listings(spark, str(tmp_path), "json").collect()


def test_corrupt_capture_file_does_not_affect_other_files(spark, tmp_path):
    # Simulate corruption: a truncated line in one forum and an invalid gzip file in the other.
    contents = {
        "good": gzip.compress(b'{"id": "a"}\n{"id": "b"}\n{"id": "c'),
        "bad": b"not gzip",
    }
    for forum, content in contents.items():
        (tmp_path / f"polled_forum={forum}").mkdir()
        (tmp_path / f"polled_forum={forum}" / "poll.jsonl.gz").write_bytes(content)
    captures_df = parse_captures(scan_capture_files(spark, str(tmp_path)))
    expected = [("good", "a", None), ("good", "b", None), ("good", None, "malformed")]
    assert_same_rows(captures_df.select("polled_forum", "id", "reason"), expected)
    ((corrupt_path,),) = collect_sorted_rows(find_corrupt_files(spark, str(tmp_path)))
    assert "polled_forum=bad" in corrupt_path
