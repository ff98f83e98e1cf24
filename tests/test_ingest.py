"""Test ingest output, idempotency and recovery from interrupted runs."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from chattertape.plans.ingest import hourly
from chattertape.plans.ingest.extract import ExtractSettings, extract_records
from chattertape.plans.ingest.hourly import ingest
from chattertape.sources.landing import (
    hourly_lines_dataset,
    landing_path,
    read_landing,
    write_landing,
)
from chattertape.sources.manifests import read_manifest
from chattertape.sources.raw_table import raw_path, raw_table
from chattertape.sources.tables import scan_table
from tests import odd_rows
from tests.helpers import (
    listing_row,
    collect_sorted_rows,
    read_stored_files,
    table,
    write_tables,
)

FORUMS = ["stocks"]


def listing(spark, *fetches):
    rows = [
        listing_row(seq, f"2024-03-09 {time}", post_id)
        for seq, (time, post_id) in enumerate(fetches)
    ]
    return table(spark, "listings", rows)


def read_raw_ids(spark, root):
    return [
        post_id
        for (post_id,) in collect_sorted_rows(
            raw_table(raw_path(root)).read(spark), "id"
        )
    ]


def read_data_files(root):
    return {
        name: data
        for name, data in read_stored_files(root).items()
        if not name.startswith("ingest_runs")
    }


def test_dropped_posts_count_toward_cap(spark):
    rows = [
        listing_row(1, "2024-03-09 10:00", "pinned", stickied=True),
        listing_row(2, "2024-03-09 10:00", "quiet", score=-3, num_comments=4),
        listing_row(3, "2024-03-09 10:00", "kept", score=None, num_comments=2),
        listing_row(4, "2024-03-09 10:00", "late", score=99),
    ]
    settings = ExtractSettings(cap=3, min_engagement=2, site="https://a.example")
    records_df = extract_records(table(spark, "listings", rows), FORUMS, settings)
    assert collect_sorted_rows(records_df, "id", "ups", "permalink") == [
        ("kept", 0, "https://a.example/p/kept")
    ]


def test_rerun_writes_no_new_data(spark, root):
    listings_df = table(spark, "listings", odd_rows.LISTINGS)
    ingest(listings_df, FORUMS, root)
    files_before = read_data_files(root)
    rerun_report_df = ingest(listings_df, FORUMS, root)
    assert set(collect_sorted_rows(rerun_report_df, "status", "landed")) == {
        ("known", 0),
        ("failed", 0),
        ("empty", 0),
    }
    assert read_data_files(root) == files_before
    runs_df = spark.read.parquet(f"{root}/ingest_runs").groupBy("run").sum("landed")
    assert [landed > 0 for _, landed in collect_sorted_rows(runs_df)] == [True, False]


def test_failed_batch_writes_no_data_and_reports_failed_check(spark, root):
    rows = [
        listing_row(1, "2024-03-09 10:00", "a"),
        listing_row(2, "2024-03-09 10:00", "b", score=-1),
    ]
    report_df = ingest(
        table(spark, "listings", rows), FORUMS, root, ExtractSettings(min_engagement=-5)
    )
    columns = ("status", "extracted", "validated", "landed", "failed_checks")
    assert collect_sorted_rows(report_df, *columns) == [
        ("failed", 2, 0, 0, ["engagement_not_negative"])
    ]
    assert read_data_files(root) == {}


def test_landed_lines_are_compressed_json_with_nulls_and_unicode(spark, root):
    row = listing_row(1, "2024-03-09 07:00", "a", title=None, selftext="Maß 🚀\nmore")
    ingest(table(spark, "listings", [row]), FORUMS, root, steps=["land"])
    (name,) = read_data_files(root)
    assert name.startswith("landing/ingest_date=2024-03-09/ingest_hour=07/")
    assert name.endswith(".json.snappy")
    ((line,),) = collect_sorted_rows(
        hourly_lines_dataset(landing_path(root), "snappy").read(spark), "json_line"
    )
    assert "Maß 🚀" in line and json.loads(line)["title"] is None


def test_deduplicates_posts_per_hour_and_preserves_existing_files(spark, root):
    ingest(listing(spark, ("10:05", "p2")), FORUMS, root)
    files_before = read_stored_files(landing_path(root))
    ingest(
        listing(spark, ("10:40", "p2"), ("10:40", "p10"), ("11:05", "p2")), FORUMS, root
    )
    assert read_raw_ids(spark, root) == ["p10", "p2", "p2"]
    assert files_before.items() <= read_stored_files(landing_path(root)).items()
    manifest = read_stored_files(
        f"{root}/manifests/ingest_date=2024-03-09/ingest_hour=10"
    )
    assert b"".join(manifest.values()) == b"p10\np2\n"


def test_batch_scoped_load_keeps_only_latest_hour(spark, root):
    ingest(listing(spark, ("10:00", "a")), FORUMS, root, scope="batch")
    ingest(listing(spark, ("11:00", "b"), ("12:00", "c")), FORUMS, root, scope="batch")
    assert read_raw_ids(spark, root) == ["c"]
    assert read_landing(spark, root).count() == 3


def test_retry_after_manifest_failure_has_no_data_loss_or_duplicates(
    spark, root, monkeypatch
):
    def failing_write(*_):
        raise OSError("made-up failure")

    listings_df = listing(spark, ("10:00", "a"), ("10:00", "b"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(hourly, "write_manifest", failing_write)
        ingest(listings_df, FORUMS, root)
    ingest(listings_df, FORUMS, root)
    assert read_raw_ids(spark, root) == ["a", "b"]
    assert read_landing(spark, root).count() == 2
    assert collect_sorted_rows(read_manifest(spark, root)) == [
        (date(2024, 3, 9), "10", post_id) for post_id in "ab"
    ]


def test_restart_after_landing_does_not_reread_listing_text(spark, tmp_path, root):
    rows = [
        listing_row(seq, "2024-03-09 10:00", f"p{seq}", selftext="body")
        for seq in (1, 1, 2)
    ]
    listings_df = scan_table(
        spark, write_tables(tmp_path / "data", listings=rows), "listings"
    )
    ingest(listings_df, FORUMS, root, steps=["land"])
    fail_on_read = F.raise_error(F.concat(F.lit("made-up failure: "), "selftext")).cast(
        "string"
    )
    ingest(listings_df.withColumn("selftext", fail_on_read), FORUMS, root)
    raw_df = raw_table(raw_path(root)).read(spark)
    assert collect_sorted_rows(raw_df, "id", "selftext") == [
        ("p1", "body"),
        ("p2", "body"),
    ]
    assert collect_sorted_rows(read_manifest(spark, root), "id") == [("p1",), ("p2",)]


def test_landed_record_uses_text_from_selected_fetch(spark, root):
    rows = [
        listing_row(1, "2024-03-09 10:00", "a", title="unlisted", forum="other"),
        listing_row(1, "2024-03-09 10:00", "a", title="first"),
        listing_row(2, "2024-03-09 10:00", "a", title="second"),
        listing_row(None, "2024-03-09 10:00", "b", title="unnumbered"),
    ]
    ingest(table(spark, "listings", rows * 2), FORUMS, root, steps=["land"])
    landed = collect_sorted_rows(read_landing(spark, root), "id", "title")
    assert landed == [("a", "first"), ("b", "unnumbered")]


def test_load_deduplicates_landed_records(spark, root):
    listings_df = listing(spark, ("10:00", "a"))
    for _ in range(2):
        write_landing(extract_records(listings_df, FORUMS), root)
    ingest(listings_df, FORUMS, root)
    assert read_raw_ids(spark, root) == ["a"]


def test_rejects_invalid_settings(spark, root):
    with pytest.raises(ValueError):
        ExtractSettings(cap=0)
    with pytest.raises(ValueError):
        ingest(listing(spark), FORUMS, root, steps=["laod"])
