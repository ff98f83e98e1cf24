"""Test the warehouse transformation and check that incremental updates match a full rebuild."""

from datetime import date
from io import BytesIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chattertape.operators.mentions import ticker_mentions
from chattertape.operators.posts import build_staged_posts
from chattertape.plans.models import build, incremental, purge, upsert
from chattertape.plans.models.build import all_ok, transform
from chattertape.sources.published import PublishedTable
from chattertape.sources.raw_table import raw_path
from chattertape.sources.warehouse import Warehouse
from chattertape.streaming.models import refresh_models
from tests import odd_rows
from tests.helpers import (
    assert_same_rows,
    build_full_mart,
    raw_row,
    collect_sorted_rows,
    read_stored_files,
    table,
)

ONE, TWO = date(2024, 1, 1), date(2024, 1, 2)

EXAMPLE_RAW_POSTS = [
    raw_row("a", "GME bullish", selftext="$GME mooning", engagement=10),
    raw_row(
        "a", "GME bullish", selftext="$GME mooning", engagement=30, ingest_date=TWO
    ),
    raw_row("b", "gme bearish", selftext=None, engagement=5),
    raw_row("c", "AMC buy", "2024-01-01 23:59:59.5", selftext="panic", engagement=7),
    raw_row(
        "d", None, "2024-01-01 23:59:59.4", selftext="BRK.B buying", engagement=None
    ),
    raw_row("e", "Quarterly earnings", engagement=9),
    raw_row("f", "TSLA bearish", "2024-01-02 00:00", engagement=99),
    raw_row("f", "AMC holding", "2024-01-02 01:00", engagement=3),
]
EXPECTED_MART = [
    ("GME", ONE, 3, 1 / 3, 65),
    ("BRK", ONE, 1, 0.0, None),
    ("B", ONE, 1, 0.0, None),
    ("AMC", TWO, 2, 0.5, 10),
    ("BUY", TWO, 1, 1.0, 7),
    ("PANIC", TWO, 1, 1.0, 7),
]


def build_warehouse(spark, root, rows, target="dev"):
    warehouse = Warehouse(root, raw_path(root), target)
    warehouse.raw.rebuild(table(spark, "raw_posts", rows))
    return warehouse, transform(spark, warehouse)


def test_builds_expected_mart_and_rebuild_drops_stale_partitions(spark, root):
    warehouse, steps = build_warehouse(spark, root, EXAMPLE_RAW_POSTS, "prod")
    assert all_ok(steps) and [step.n_rows for step in steps] == [
        6,
        0,
        0,
        0,
        0,
        9,
        0,
        0,
        0,
        6,
    ]
    assert_same_rows(warehouse.table("mart").read(spark), EXPECTED_MART)

    build_warehouse(spark, root, EXAMPLE_RAW_POSTS[-1:], "prod")
    for name in ("posts", "mentions", "mart"):
        published_table = warehouse.table(name)
        assert collect_sorted_rows(
            published_table.read(spark), published_table.day
        ) == [(TWO,)]


def test_mentions_for_skewed_date_are_distributed_across_tasks(spark, root):
    num_posts = 60_000
    template_df = table(spark, "raw_posts", [raw_row("a", "ABC bullish")])
    raw_df = (
        spark.range(num_posts)
        .selectExpr("string(id) AS id")
        .crossJoin(template_df.drop("id"))
    )
    warehouse = Warehouse(root, raw_path(root))
    assert all_ok(build.publish_tables(build_staged_posts(raw_df), warehouse))
    mentions_df = warehouse.table("mentions").read(spark)
    rows_per_file = collect_sorted_rows(
        mentions_df.groupBy(F.input_file_name()).count(), "count"
    )
    assert max(rows_per_file)[0] < 0.6 * num_posts
    assert collect_sorted_rows(warehouse.table("mart").read(spark)) == [
        ("ABC", ONE, num_posts, 1.0, num_posts)
    ]


def test_failed_check_leaves_downstream_tables_unchanged(spark, root):
    build_warehouse(spark, root, EXAMPLE_RAW_POSTS)
    warehouse, steps = build_warehouse(spark, root, [raw_row("undated", "ABC", None)])
    assert [step.status for step in steps] == ["ok"] * 3 + ["failed"] * 2 + [
        "skipped"
    ] * 5
    assert collect_sorted_rows(warehouse.table("posts").read(spark), "post_id") == [
        ("undated",)
    ]
    assert_same_rows(warehouse.table("mart").read(spark), EXPECTED_MART)


def test_invalid_mentions_block_mart_build(spark, root, monkeypatch):
    def build_invalid_mentions(posts_df):
        invalid_columns = {
            "ticker": F.nullif(F.lower("ticker"), F.lit("b")),
            "sentiment_label": F.lit("?"),
        }
        return ticker_mentions(posts_df).withColumns(invalid_columns)

    monkeypatch.setattr(build, "ticker_mentions", build_invalid_mentions)
    _, steps = build_warehouse(spark, root, EXAMPLE_RAW_POSTS)
    assert steps[-4:] == [
        ("ticker_not_null", "failed", 1),
        ("ticker_format", "failed", 8),
        ("label_accepted", "failed", 9),
        ("mart", "skipped", None),
    ]


def test_rejects_missing_raw_table_or_invalid_target(spark, root):
    with pytest.raises(FileNotFoundError):
        transform(spark, Warehouse(root, f"{root}/missing"))
    with pytest.raises(ValueError):
        Warehouse(root, raw_path(root), "production")


def live_mart(spark, warehouse):
    return warehouse.table("live_mart").read(spark).drop("engaged")


def split_raw(spark, new_slice):
    history_rows = list(odd_rows.RAW_POSTS)
    del history_rows[new_slice]
    return table(spark, "raw_posts", history_rows), table(
        spark, "raw_posts", odd_rows.RAW_POSTS[new_slice]
    )


SPLITS = [slice(1, None, 2), slice(0, None, 2), slice(20, 21)]


@pytest.mark.parametrize("part", SPLITS)
def test_mart_refresh_is_idempotent_and_matches_full_rebuild(spark, root, part):
    history_df, new_df = split_raw(spark, part)
    warehouse = Warehouse(root, raw_path(root))
    incremental.build_live_mart(history_df, warehouse)
    for _ in range(2):
        incremental.refresh_live_mart(new_df, warehouse, "run")
    assert_same_rows(
        live_mart(spark, warehouse), build_full_mart(history_df.union(new_df))
    )


@pytest.mark.parametrize("part", SPLITS)
def test_restaging_affected_partitions_matches_full_rebuild(spark, root, part):
    history_df, new_df = split_raw(spark, part)
    history_df = history_df.filter("id IS NOT NULL AND created_utc BETWEEN 0 AND 2e9")
    warehouse = Warehouse(root, raw_path(root))
    warehouse.raw.append(history_df)
    assert all_ok(refresh_models(history_df, warehouse, "job", 0))
    refresh_models(new_df, warehouse, "job", 1)
    assert_same_rows(
        warehouse.table("posts").read(spark),
        build_staged_posts(history_df.union(new_df)),
    )


def test_refresh_rewrites_only_affected_partitions(spark, root):
    unchanged_row = raw_row("stays", "DEF", "2024-01-05")
    history_df = table(spark, "raw_posts", [raw_row("moves", "ABC"), unchanged_row])
    warehouse = Warehouse(root, raw_path(root))
    incremental.build_live_mart(history_df, warehouse)
    files_before = live_mart(spark, warehouse).inputFiles()
    new_df = table(
        spark, "raw_posts", [raw_row("moves", "ABC", "2024-01-02"), unchanged_row]
    )
    changes_df = incremental.refresh_live_mart(new_df, warehouse, "run")
    assert collect_sorted_rows(changes_df, "date", "change") == [
        (ONE, "delete"),
        (TWO, "insert"),
    ]
    assert collect_sorted_rows(live_mart(spark, warehouse), "date") == [
        (TWO,),
        (date(2024, 1, 5),),
    ]
    (unchanged_file,) = set(files_before) & set(
        live_mart(spark, warehouse).inputFiles()
    )
    assert "date=2024-01-05" in unchanged_file


def test_retracting_only_engagement_value_yields_null_not_zero(spark, root):
    rows = [raw_row("a", "ABC", engagement=5), raw_row("b", "ABC", engagement=None)]
    history_df = table(spark, "raw_posts", rows)
    new_df = table(
        spark, "raw_posts", [raw_row("a", "ABC", engagement=None, ingest_date=TWO)]
    )
    warehouse = Warehouse(root, raw_path(root))
    incremental.build_live_mart(history_df, warehouse)
    changes_df = incremental.refresh_live_mart(new_df, warehouse, "run")
    assert collect_sorted_rows(changes_df) == [("ABC", ONE, "update", 2, 0.0, None)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_upserts_are_order_independent_and_idempotent(spark, root, order):
    batches = [
        table(spark, "raw_posts", odd_rows.RAW_POSTS[start::2]) for start in order
    ]
    warehouse = Warehouse(root, raw_path(root))
    for batch_id, batch_df in enumerate(batches):
        upsert.upsert_posts(batch_df, warehouse, str(batch_id))
    assert upsert.upsert_posts(batches[0], warehouse, "again").isEmpty()
    actual_df = warehouse.table("latest_posts").read(spark)
    expected_df = upsert.latest_posts(table(spark, "raw_posts", odd_rows.RAW_POSTS))
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def inject_publish_failure(patch, table_name):
    original_publish = PublishedTable.publish

    def failing_publish(self, *args):
        if self.path.endswith(table_name):
            raise OSError("made-up failure")
        original_publish(self, *args)

    patch.setattr(PublishedTable, "publish", failing_publish)


def test_interrupted_upsert_leaves_table_unchanged_until_retried(
    spark, root, monkeypatch
):
    warehouse = Warehouse(root, raw_path(root))

    def read_latest_posts():
        return collect_sorted_rows(
            warehouse.table("latest_posts").read(spark), "post_id", "created_date"
        )

    initial_df = table(spark, "raw_posts", [raw_row("a", ""), raw_row("b", "")])
    upsert.upsert_posts(initial_df, warehouse, "1")
    updates_df = table(spark, "raw_posts", [raw_row("a", "", "2024-01-02")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "latest_posts")
        upsert.upsert_posts(updates_df, warehouse, "2")
    assert read_latest_posts() == [("a", ONE), ("b", ONE)]
    for _ in range(2):
        assert collect_sorted_rows(upsert.upsert_posts(updates_df, warehouse, "2")) == [
            ("a", "updated")
        ]
    assert read_latest_posts() == [("a", TWO), ("b", ONE)]


def test_retrying_partially_published_refresh_does_not_double_count(
    spark, root, monkeypatch
):
    history_df, new_df = split_raw(spark, SPLITS[0])
    warehouse = Warehouse(root, raw_path(root))
    incremental.build_live_mart(history_df, warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "live_posts")
        incremental.refresh_live_mart(new_df, warehouse, "run")
    with pytest.raises(RuntimeError, match="must be repeated"):
        incremental.refresh_live_mart(new_df, warehouse, "next")
    incremental.refresh_live_mart(new_df, warehouse, "run")
    assert_same_rows(
        live_mart(spark, warehouse), build_full_mart(history_df.union(new_df))
    )


def dump_stored_rows(root):
    files = read_stored_files(root).values()
    return str([pq.read_table(BytesIO(content)).to_pylist() for content in files])


def test_resumed_purge_excludes_removed_post_from_all_output_files(
    spark, root, tmp_path, monkeypatch
):
    removed = [
        raw_row("x", "QZXJV"),
        raw_row("x", "", selftext="[withdrawn]", ingest_date=TWO),
    ]
    restored = [raw_row("y", "[withdrawn]"), raw_row("y", "Restored", ingest_date=TWO)]
    warehouse, _ = build_warehouse(spark, root, EXAMPLE_RAW_POSTS + removed + restored)
    files_before = read_stored_files(root)
    output_root = str(tmp_path / "clean")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "mentions")
        purge.purge(spark, warehouse, output_root, "[withdrawn]")
    counts_df = purge.purge(spark, warehouse, output_root, "[withdrawn]")
    purged_partitions = collect_sorted_rows(
        counts_df.filter("rows_before > rows_after"), "dataset", "date"
    )
    assert purged_partitions == [("posts", ONE), ("raw", ONE), ("raw", TWO)]
    assert_same_rows(
        Warehouse(output_root, raw_path(output_root)).table("mart").read(spark),
        EXPECTED_MART,
    )
    assert read_stored_files(root) == files_before
    assert "QZXJV" in dump_stored_rows(root) and "QZXJV" not in dump_stored_rows(
        output_root
    )
    for existing_root in (root, output_root):
        with pytest.raises(FileExistsError):
            purge.purge(spark, warehouse, existing_root)
