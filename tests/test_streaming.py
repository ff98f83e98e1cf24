"""Test the streaming jobs with late data, duplicate rows, restarts and replayed micro-batches."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chattertape.plans.ingest.extract import extract_records
from chattertape.schemas import INPUT_TABLES
from chattertape.sources.landing import read_landing
from chattertape.sources.raw_table import overwrite_day_partitions, raw_path, raw_table
from chattertape.sources.warehouse import Warehouse
from chattertape.streaming import alerts, ingest, listings, loads, mart, models, runtime
from tests import odd_rows
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    at,
    epoch,
    build_full_mart,
    listing_row,
    raw_row,
    read_table,
    record_line,
    collect_sorted_rows,
    landing_file_row,
    table,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes input rows and processes them in a new run of a streaming job.

    With ``crash``, the run fails after processing the micro-batch but before Spark commits it,
    and a second run then replays the same batch.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def failing_foreach_batch(stream, handler, *args):
        def process_and_fail(batch_df, batch):
            handler(batch_df, batch)
            raise OSError("made-up failure")

        return runtime.for_each_delivery(stream, process_and_fail, *args)

    def run_job(start_query, table_name, rows, crash=False):
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream = runtime.read_file_stream(
            spark, str(input_dir), INPUT_TABLES[table_name]
        )
        if crash:
            expected_failure = pytest.raises(StreamingQueryException, match="made-up")
            with monkeypatch.context() as patch, expected_failure:
                for module in (alerts, ingest, listings, loads, mart):
                    patch.setattr(module, "for_each_delivery", failing_foreach_batch)
                start_query(stream).awaitTermination()
        query = start_query(stream)
        query.awaitTermination()
        return query

    return run_job


def fetch(fetch_seq, day_and_time, post_id, **fields):
    return listing_row(fetch_seq, f"2024-03-{day_and_time}", post_id, **fields)


def test_dedup_emits_one_fetch_per_hour_and_id(spark, data_dir):
    fetches = {
        (
            row["fetched_at"].date(),
            f"{row['fetched_at']:%H}",
            row["id"],
            row["fetch_seq"],
        )
        for row in read_table(data_dir, "listings")
    }
    deduplicated_rows = collect_sorted_rows(listings.stream_dedup(spark, data_dir))
    assert set(deduplicated_rows) <= fetches
    assert_same_rows(
        [row[:3] for row in deduplicated_rows], {row[:3] for row in fetches}
    )


def test_dedup_restores_state_on_restart_and_evicts_expired_hours(spark, root, deliver):
    def start_query(stream):
        return listings.start_dedup(stream, root, "2 hours")

    deliver(start_query, "listings", [fetch(1, "09 10:05", "a")])
    deliver(
        start_query,
        "listings",
        [
            fetch(2, "09 10:40", "a"),
            fetch(3, "09 11:05", "a"),
            fetch(4, "09 20:00", "a"),
        ],
        crash=True,
    )
    query = deliver(
        start_query, "listings", [fetch(4, "09 20:00", "a"), fetch(5, "09 19:00", None)]
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    deliver(start_query, "listings", [fetch(1, "09 10:05", "a")])
    deduplicated_rows = collect_sorted_rows(
        listings.deduplicated_posts_dataset(root).read(spark),
        "ingest_hour",
        "fetch_seq",
    )
    assert deduplicated_rows == [("10", 1), ("11", 3), ("19", 5), ("20", 4)]


def test_trending_counts_each_post_once_per_window(spark, root, deliver):
    def start_query(stream):
        return listings.start_trending(
            stream, table(spark, "symbols", odd_rows.SYMBOLS), root
        )

    deliver(start_query, "listings", [fetch(1, "10 01:05", "a")])
    deliver(
        start_query,
        "listings",
        [fetch(2, "10 00:30", "a", score=9), fetch(3, "10 01:00", "b")],
        crash=True,
    )
    window_starts = [
        at("2024-03-09 19:00") + timedelta(hours=hours) for hours in range(7)
    ]
    expected = zip(window_starts, [1, 2, 2, 2, 2, 2, 2], [9, 9, 9, 9, 9, 9, 1])
    trending_df = listings.trending_symbols_dataset(root).read(spark)
    assert_same_rows(
        trending_df.select("window_start", "posts", "peak_engagement"), expected
    )


def test_late_fetch_is_counted_without_overwriting_latest_values(spark, root, deliver):
    def start_query(stream):
        return listings.start_post_tracker(stream, root)

    latest_fetch = fetch(2, "10 08:00", "a", title=None, score=3)
    deliver(start_query, "listings", [latest_fetch])
    deliver(
        start_query,
        "listings",
        [latest_fetch, fetch(1, "09 08:00", "a", score=9)],
        crash=True,
    )
    expected = [("a", at("2024-03-09 08:00"), at("2024-03-10 08:00"), 2, 9, 3, None)]
    assert collect_sorted_rows(listings.read_post_states(spark, root)) == expected


def test_mart_matches_full_rebuild_after_each_batch(spark, root, deliver):
    cumulative_rows = []
    for offset in (2, 0, 1):
        rows = odd_rows.RAW_POSTS[offset::3]
        cumulative_rows += rows
        deliver(
            lambda stream: mart.start_mart(stream, root),
            "raw_posts",
            rows,
            crash=offset == 1,
        )
        assert_same_rows(
            mart.read_current_mart(spark, root),
            build_full_mart(table(spark, "raw_posts", cumulative_rows)),
        )


def test_small_batch_does_not_read_selftext_from_unaffected_partitions(
    spark, root, deliver
):
    def start_query(stream):
        return mart.start_mart(stream, root)

    rows = [
        raw_row(f"p{n}", "ABC", f"2024-01-{n}", selftext="buy DEF")
        for n in range(10, 20)
    ]
    for row in rows:
        deliver(start_query, "raw_posts", [row])
    # Corrupt the selftext column in all other date partitions so that reading it would fail.
    for file in Path(root, "dev", "staging", "live_posts").rglob("part-*.parquet"):
        if "2024-01-12" not in str(file):
            footer = pq.read_metadata(file)
            column_chunk = footer.row_group(0).column(
                footer.schema.names.index("selftext")
            )
            content = bytearray(file.read_bytes())
            content[
                column_chunk.data_page_offset : column_chunk.data_page_offset + 8
            ] = (b"\xff" * 8)
            file.write_bytes(content)
            file.with_name(f".{file.name}.crc").unlink()
    updated_row = raw_row("p12", "GHI sell", "2024-01-25")
    deliver(start_query, "raw_posts", [updated_row])
    expected_df = build_full_mart(table(spark, "raw_posts", [*rows, updated_row]))
    assert_same_rows(mart.read_current_mart(spark, root), expected_df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Warehouse(root, raw_path(root)).table("live_posts").read(spark).collect()


def test_targets_sharing_a_root_each_process_the_full_stream(spark, root, deliver):
    rows = odd_rows.RAW_POSTS[:9]
    deliver(lambda stream: mart.start_mart(stream, root, "dev"), "raw_posts", rows)
    deliver(lambda stream: mart.start_mart(stream, root, "prod"), "raw_posts", [])
    for target in ("dev", "prod"):
        mart_df = mart.read_current_mart(spark, root, target)
        assert_same_rows(mart_df, build_full_mart(table(spark, "raw_posts", rows)))


def test_blocked_mart_alert_stays_open_until_corrected_record_arrives(
    spark, root, deliver
):
    def ingest_line(file_name, line, crash=False):
        row = {
            "file_name": file_name,
            "ingest_date": date(2024, 1, 1),
            "json_line": line,
        }
        deliver(
            lambda stream: alerts.start_record_pipeline(stream, root),
            "batch_lines",
            [row],
            crash,
        )
        tickers = collect_sorted_rows(
            Warehouse(root, raw_path(root)).table("mart").read(spark), "ticker"
        )
        return collect_sorted_rows(
            alerts.open_alerts(spark, root), "stage", "check_name"
        ), sum(tickers, ())

    build_alerts = [
        ("build", "created_date_not_null"),
        ("build", "created_ts_not_null"),
    ]
    validation_alerts = [("validate", "id_is_string")]
    assert ingest_line("1", record_line("a", "ABC"), crash=True) == ([], ("ABC",))
    assert ingest_line("2", record_line("b", "DEF", created=None)) == (
        build_alerts,
        ("ABC",),
    )
    assert ingest_line("3", record_line(7, "GHI")) == (
        build_alerts + validation_alerts,
        ("ABC",),
    )
    assert ingest_line("4", record_line("b", "DEF")) == (
        validation_alerts,
        ("ABC", "DEF"),
    )
    assert raw_table(raw_path(root)).read(spark).count() == 3


def test_refresh_handles_post_date_changes_and_out_of_order_hours(spark, root, deliver):
    def start_query(stream):
        return ingest.start_refresh(stream, ["stocks"], root)

    initial_rows = [
        fetch(9, "10 05:00", "a"),
        fetch(8, "10 05:00", "b", created_utc=epoch("2024-03-01")),
    ]
    late_rows = [
        fetch(1, "09 10:00", "a", title="DEF sell", created_utc=epoch("2024-03-12"))
    ]
    deliver(start_query, "listings", initial_rows)
    deliver(
        start_query, "listings", [*late_rows, fetch(2, "09 11:00", None)], crash=True
    )

    records_df = extract_records(
        table(spark, "listings", initial_rows + late_rows), ["stocks"]
    )
    warehouse = Warehouse(root, raw_path(root))
    assert_same_rows(read_landing(spark, root), records_df)
    assert_same_rows(warehouse.table("mart").read(spark), build_full_mart(records_df))
    assert warehouse.table("posts").read(spark).count() == 2
    assert warehouse.table("mentions").read(spark).count() == 4
    log_df = models.refresh_log_dataset(warehouse, ingest.REFRESH_JOB).read(spark)
    assert collect_sorted_rows(log_df, "status") == [("ok",)] * 20
    failures_df = ingest.refresh_failures(spark, root)
    assert collect_sorted_rows(failures_df) == [(date(2024, 3, 9), "11", "id_not_null")]


def test_blocked_refresh_stays_blocked_even_if_later_days_are_valid(
    spark, root, deliver
):
    def start_query(stream):
        return ingest.start_refresh(stream, ["stocks"], root)

    deliver(start_query, "listings", [fetch(1, "09 10:00", "a", created_utc=1e15)])
    deliver(start_query, "listings", [fetch(2, "10 10:00", "b")])
    assert not Path(Warehouse(root, raw_path(root)).table("mart").path).exists()


def test_each_file_is_appended_to_batch_built_table_exactly_once(spark, root, deliver):
    def start_query(stream):
        return loads.start_file_loader(stream, root)

    overwrite_day_partitions(
        table(spark, "raw_posts", [raw_row("z", "")]), raw_path(root)
    )
    deliver(start_query, "landing_files", [landing_file_row("1", record_line("a"))])
    duplicate_lines = "\n".join([record_line("b")] * 2)
    files = [
        landing_file_row("2", duplicate_lines),
        landing_file_row("3", record_line("c") + "\n[]"),
    ]
    deliver(start_query, "landing_files", files, crash=True)
    raw_df = raw_table(raw_path(root)).read(spark)
    assert collect_sorted_rows(raw_df, "id", "ingest_date") == [
        (post_id, date(2024, 1, 1)) for post_id in "abbz"
    ]
    log_df = loads.load_log(root).read(spark)
    assert collect_sorted_rows(log_df, "file_name", "records") == [
        ("1", 1),
        ("2", 2),
        ("3", 0),
    ]


def test_each_captured_line_is_stored_exactly_once(spark, root, deliver):
    for offset in (0, 1):
        lines = odd_rows.CAPTURE_LINES[offset::2]
        deliver(
            lambda stream: loads.start_capture_parser(stream, root),
            "capture_lines",
            lines,
            crash=offset == 1,
        )
    captures_df = loads.parsed_captures_dataset(root).read(spark)
    assert_same_rows(
        captures_df.select("line_id"), zip(range(len(odd_rows.CAPTURE_LINES)))
    )
    line_counts = collect_sorted_rows(
        loads.capture_health(spark, root), "accepted", "rejected", "blank"
    )
    assert sum(map(sum, line_counts)) == len(odd_rows.CAPTURE_LINES)
