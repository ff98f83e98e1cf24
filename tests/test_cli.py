"""End-to-end CLI tests, from listing ingestion to dashboard output."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chattertape.catalog import JOBS
from chattertape.cli import main
from chattertape.plans.ingest.hourly import ingest
from chattertape.plans.reports import sql
from chattertape.sources.raw_table import raw_path, raw_table
from chattertape.sources.tables import table_path
from chattertape.sources.warehouse import open_table
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    listing_row,
    record_line,
    collect_sorted_rows,
    run_sql,
    landing_file_row,
    read_stored_files,
    table,
    write_tables,
)


@pytest.fixture
def cli(spark):
    def run(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags], spark)

    return run


def test_jobs_lists_all_jobs_with_descriptions(cli, capsys):
    assert cli("jobs") == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(JOBS) and all(
        summary.endswith(".") for summary in listed.values()
    )


def test_dashboard_from_stored_tables_matches_reference_sql(
    cli, spark, sample_dir, root
):
    assert (
        cli(
            "transform",
            root=root,
            raw=table_path(sample_dir, "raw_posts"),
            target="prod",
        )
        == 0
    )
    prices_path = table_path(sample_dir, "coin_prices")
    assert (
        cli(
            "dashboard",
            root=root,
            target="prod",
            prices=prices_path,
            output=f"{root}/out",
        )
        == 0
    )
    for name in ("daily_mentions", "top_tickers", "sentiment_vs_price", "top_posts"):
        expected = run_sql(sample_dir, getattr(sql, name.upper()))
        assert_same_rows(spark.read.parquet(f"{root}/out/{name}"), expected)


def test_refresh_applies_options_and_exits_nonzero_on_failed_batch(
    cli, spark, tmp_path, root
):
    fetches = [(1, "10:00", "a"), (2, "10:00", "b"), (3, "11:00", None)]
    rows = [
        listing_row(seq, f"2024-03-09 {time}", post_id)
        for seq, time, post_id in fetches
    ]
    listings_path = table_path(write_tables(tmp_path, listings=rows), "listings")
    assert (
        cli("refresh", listings=listings_path, root=root, forums="STOCKS", cap=1) == 1
    )
    assert (
        cli("sql", "SELECT ticker, mentions FROM mart", root=root, output=f"{root}/out")
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{root}/out")) == [
        ("ABC", 1),
        ("RALLY", 1),
    ]


def test_missing_table_is_usage_error(cli, root, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli("transform", root=root)
    assert "there is no table at" in capsys.readouterr().err


def test_load_reads_raw_snappy_files_from_partition_directories(
    cli, spark, tmp_path, root
):
    partition_dir = Path(tmp_path, "files", "ingest_date=2024-01-01", "ingest_hour=07")
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.jsonl.snappy").write_bytes(
        landing_file_row("", record_line("a"))["file_bytes"]
    )
    assert cli("load", files=tmp_path / "files", root=root) == 0
    assert collect_sorted_rows(raw_table(raw_path(root)).read(spark), "id") == [("a",)]


def test_run_writes_output_and_refuses_to_overwrite(cli, spark, odd_dir, root):
    assert cli("run", "check_engagement_range", data_dir=odd_dir, output=root) == 0
    assert collect_sorted_rows(spark.read.parquet(root), "id") == [("up",)]
    with pytest.raises(Exception, match="already exists"):
        cli("run", "check_engagement_range", data_dir=odd_dir, output=root)


def test_captures_quarantines_errors_and_appends_on_rerun(cli, spark, tmp_path, root):
    partition_dir = Path(tmp_path, "files", "polled_forum=stocks")
    partition_dir.mkdir(parents=True)
    (partition_dir / "poll.jsonl").write_text('{"id": "a"}\n{"error": 429}\n')
    for _ in range(2):
        assert cli("captures", files=tmp_path / "files", root=root) == 1
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{root}/captures"), "folder", "id"
    )
    assert stored_rows == [("listing", "a")] * 2 + [("quarantine", None)] * 2


def test_recover_rebuilds_tables_from_landing_zone(cli, spark, root):
    listings_df = table(spark, "listings", [listing_row(1, "2024-03-09 10:00", "a")])
    ingest(listings_df, ["stocks"], root, steps=["land"])
    assert cli("recover", root=root) == 0
    assert collect_sorted_rows(open_table(spark, root, "mart"), "ticker") == [
        ("ABC",),
        ("RALLY",),
    ]


@pytest.mark.parametrize("command", ["ingest", "stream"])
def test_numeric_id_fails_hourly_batch_and_exits_nonzero(
    cli, tmp_path, root, capsys, command
):
    fetches = [(1, "10:00", "sound"), (2, "11:00", "beside"), (3, "11:00", 7)]
    lines = [
        json.dumps(
            {
                "fetch_seq": seq,
                "fetched_at": f"2024-03-09T{time}",
                "id": post_id,
                "forum": "a",
            }
        )
        for seq, time, post_id in fetches
    ]
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "1.json").write_text("\n".join(lines))
    assert (
        cli(command, listings=tmp_path / "polls", format="json", forums="a", root=root)
        == 1
    )
    stdout = capsys.readouterr().out
    assert "id_is_string" in stdout and "id_not_null" not in stdout
    for folder in ("landing", "manifests"):
        (file,) = read_stored_files(f"{root}/{folder}")
        assert "ingest_hour=10" in file
    assert cli("alerts", root=root) == 1


def test_stream_records_exits_nonzero_while_alert_is_open(cli, tmp_path, root):
    (tmp_path / "lines").mkdir()
    for exit_code, line in enumerate([record_line("a"), "not json"]):
        row = landing_file_row(str(exit_code), "") | {"json_line": line}
        pq.write_table(
            make_arrow_table("batch_lines", [row]),
            tmp_path / "lines" / f"{exit_code}.parquet",
        )
        assert cli("stream-records", lines=tmp_path / "lines", root=root) == exit_code


def test_ingest_captures_is_idempotent(cli, spark, tmp_path, root):
    partition_dir = Path(tmp_path, "files", "polled_forum=stocks")
    partition_dir.mkdir(parents=True)
    (partition_dir / "poll.jsonl").write_text(
        '{"id": "a"}\n{"error": 429}\n{"id": "b", "score": "7"}'
    )
    for _ in range(2):
        assert (
            cli("ingest-captures", files=tmp_path / "files", forums="Stocks", root=root)
            == 0
        )
    assert collect_sorted_rows(open_table(spark, root, "raw"), "id") == [("a",)]
