"""Test landing file jobs against a Python reference, plus export round trips and compaction."""

import gzip
import json
import math
from datetime import date

import pytest

from chattertape import schemas
from chattertape.plans.ingest import loads
from chattertape.plans.ingest.upkeep import compact_in_place
from chattertape.session import create_empty_df, create_small_df
from chattertape.sources.datasets import Dataset
from chattertape.sources.landing import hourly_lines_dataset, landing_path
from chattertape.sources.raw_table import raw_path, raw_table
from chattertape.streaming.loads import stream_load_landing
from tests import by_hand, odd_rows
from tests.helpers import (
    assert_same_rows,
    read_table,
    record_line,
    collect_sorted_rows,
    read_stored_files,
    table,
)

DAY = date(2024, 1, 1)


def iter_numbered_lines(data_dir):
    for file in read_table(data_dir, "landing_files"):
        for line_no, line in enumerate(
            by_hand.decompress_lines(file["file_bytes"]) or [], 1
        ):
            yield file["file_name"], line_no, file["ingest_date"], file[
                "ingest_hour"
            ], line


def test_read_landing_returns_all_valid_lines(spark, data_dir):
    parsed = [
        (metadata, by_hand.parse_record(line))
        for *metadata, line in iter_numbered_lines(data_dir)
    ]
    expected = [(*metadata, *record.values()) for metadata, record in parsed if record]
    assert_same_rows(loads.read_landing(spark, data_dir), expected)


def test_recompression_preserves_non_blank_lines(spark, data_dir):
    lines = [row[2:] for row in iter_numbered_lines(data_dir) if row[-1].strip()]
    expected = [
        (*partition, line.encode(errors="surrogateescape"))
        for *partition, line in lines
    ]
    recompressed_df = loads.recompress_landing(spark, data_dir)
    assert_same_rows(
        recompressed_df.withColumn(
            "json_line", recompressed_df.json_line.cast("binary")
        ),
        expected,
    )


def test_load_overwrites_date_partitions_of_accepted_files(spark, data_dir):
    loaded_rows = [
        row
        for file in read_table(data_dir, "landing_files")
        for row in by_hand.verdict(file)[1]
    ]
    loaded_dates = {row[-1] for row in loaded_rows}
    unchanged_rows = [
        row.values()
        for row in read_table(data_dir, "raw_posts")
        if row["ingest_date"] not in loaded_dates
    ]
    assert_same_rows(
        loads.load_landing_to_raw(spark, data_dir), loaded_rows + unchanged_rows
    )


def test_streaming_loader_logs_every_file(spark, data_dir):
    expected = []
    for file in read_table(data_dir, "landing_files"):
        status, rows, invalid_count = by_hand.verdict(file)
        expected.append(
            (file["file_name"], file["ingest_date"], status, len(rows), invalid_count)
        )
    assert_same_rows(stream_load_landing(spark, data_dir), expected)


def test_json_export_round_trips_raw_rows(spark, data_dir):
    exported_rows = []
    for day, post_id, line in collect_sorted_rows(
        loads.export_record_json(spark, data_dir)
    ):
        record = json.loads(line)
        assert list(record) == schemas.RAW_RECORD.names and record["id"] == post_id
        exported_rows.append((*record.values(), day))
    raw_rows = read_table(data_dir, "raw_posts")
    for row in raw_rows:
        if not math.isfinite(row["created_utc"] or 0):
            row["created_utc"] = None
    assert collect_sorted_rows(exported_rows) == collect_sorted_rows(
        row.values() for row in raw_rows
    )


def test_recovery_filters_by_hour_and_reports_skipped_input(spark, root):
    files_df = table(spark, "landing_files", odd_rows.LANDING_FILES)
    records_df, errors_df = loads.recover_valid_records(files_df, root, DAY, "07")
    assert set(collect_sorted_rows(records_df, "file_name")) == {
        ("good.jsonl",),
        ("bad_byte",),
    }
    unreadable = [(name, None) for name in ("cut_off", "huge_header", "zero_bytes")]
    assert collect_sorted_rows(errors_df, "file_name", "line_no") == [
        ("bad_byte", 1),
        *unreadable,
    ]
    _, errors_df = loads.recover_valid_records(files_df, root, date(2024, 3, 8))
    assert collect_sorted_rows(errors_df, "line_no", "json_line") == [(2, "not json")]


def test_load_is_idempotent_for_raw_table_and_gzip_copies(spark, root):
    def load():
        loads.load_files(table(spark, "landing_files", odd_rows.LANDING_FILES), root)
        decompressed = b"".join(
            map(
                gzip.decompress,
                read_stored_files(loads.load_copies_path(root)).values(),
            )
        )
        return collect_sorted_rows(raw_table(raw_path(root)).read(spark)), sorted(
            decompressed.split(b"\n")
        )

    first_result = load()
    assert first_result[0] and load() == first_result


@pytest.fixture
def landing(spark, root):
    # Synthetic landing files: a record duplicated by a retry, and an hour with only a truncated line.
    dataset = hourly_lines_dataset(landing_path(root), "snappy")
    first_batch = [
        (DAY, "07", record_line("a")),
        (DAY, "07", record_line("b")),
        (DAY, "09", '{"id": "cu'),
    ]
    for rows in (
        first_batch,
        [(DAY, "07", record_line("a")), (DAY, "08", record_line("a"))],
    ):
        dataset.append(create_small_df(spark, rows, schemas.LANDING_LINES))
    return dataset


COMPACTED_ROWS = [
    (DAY, hour, record_line(post_id))
    for hour, post_id in [("07", "a"), ("07", "b"), ("08", "a")]
]


def test_compaction_removes_duplicates_and_is_idempotent(spark, root, landing):
    compact_in_place(spark, root, [(DAY,)], "first")
    assert_same_rows(landing.read(spark), COMPACTED_ROWS)
    assert (
        len(read_stored_files(f"{landing.path}/ingest_date={DAY}/ingest_hour=07")) == 1
    )
    assert collect_sorted_rows(spark.read.parquet(f"{root}/quarantine")) == [
        (DAY, "09", '{"id": "cu', "first")
    ]
    rerun_df = compact_in_place(spark, root, [(DAY,)], "second")
    assert set(collect_sorted_rows(rerun_df, "copies")) == {(1,)}
    assert_same_rows(landing.read(spark), COMPACTED_ROWS)


def test_compaction_recovers_from_failure_after_deleting_source_files(
    spark, root, landing, monkeypatch
):
    def truncate_and_fail(dataset, *_):
        dataset.rebuild(create_empty_df(spark, dataset.schema))
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Dataset, "replace_exactly", truncate_and_fail)
        compact_in_place(spark, root, [(DAY,)], "run")
    compact_in_place(spark, root, [(DAY,)], "run")
    assert_same_rows(landing.read(spark), COMPACTED_ROWS)
