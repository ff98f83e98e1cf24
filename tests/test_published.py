"""Test that published tables expose only complete snapshots, with a stable name and schema."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.session import create_small_df
from chattertape.sources.published import PublishedTable
from chattertape.sources.raw_table import ensure_raw_table, raw_path
from chattertape.sources.warehouse import open_table
from tests.helpers import assert_same_rows, collect_sorted_rows, read_stored_files

ONE, TWO = date(2024, 1, 1), date(2024, 1, 2)
SCHEMA = schemas.fields(value=schemas.STRING, day=schemas.DATE)
OLD_ROWS = [("old", ONE), ("old", TWO), ("old", None)]


@pytest.fixture
def stored(spark, root):
    table = PublishedTable(root, SCHEMA, "day")
    table.replace(create_small_df(spark, OLD_ROWS, SCHEMA))
    return table


@pytest.mark.parametrize("days", [None, [ONE]])
def test_mid_write_failure_preserves_existing_rows(spark, stored, days):
    failing_expr = F.when(F.col("id") < 999, "new").otherwise(
        F.raise_error("made-up failure")
    )
    df = spark.range(1000, numPartitions=4).select(
        failing_expr.alias("value"), F.lit(ONE).alias("day")
    )
    with pytest.raises(Exception, match="made-up"):
        stored.replace(df, days, arranged=True)
    assert_same_rows(stored.read(spark), OLD_ROWS)


def test_reader_keeps_its_snapshot_after_next_publish(spark, stored):
    snapshot_df = stored.read(spark)
    stored.replace(create_small_df(spark, [("new", ONE)], SCHEMA))
    assert_same_rows(snapshot_df, OLD_ROWS)
    assert collect_sorted_rows(stored.read(spark)) == [("new", ONE)]


def test_partitions_are_overwritten_cleared_and_repopulated_using_two_slots_each(
    spark, stored
):
    expected = OLD_ROWS
    for iteration, (days, populated_days) in enumerate(
        [
            ([ONE, None], [ONE]),
            ([TWO], [TWO]),
            ([ONE], [ONE]),
            ([None], [None]),
            ([], []),
        ]
    ):
        rows = [(str(iteration), day) for day in populated_days]
        stored.replace(create_small_df(spark, rows, SCHEMA), days)
        expected = [row for row in expected if row[1] not in days] + rows
        assert_same_rows(stored.read(spark), expected)
        assert stored.last_days(spark) == set(days)
    stored.replace(stored.read(spark).filter(F.col("day") == TWO))
    assert collect_sorted_rows(stored.read(spark)) == [("1", TWO)]
    assert len(read_stored_files(stored.path)) <= 6


def test_publish_rejects_stale_draft_after_concurrent_write(spark, stored):
    draft = stored.draft(create_small_df(spark, [], SCHEMA), [ONE])
    stored.replace(create_small_df(spark, [], SCHEMA), [TWO])
    with pytest.raises(FileExistsError):
        stored.publish(spark, draft)


def test_empty_tables_can_be_opened_by_name_in_new_session(spark, root):
    ensure_raw_table(spark, raw_path(root))
    PublishedTable(f"{root}/prod/marts/own", SCHEMA, "day").replace(
        create_small_df(spark, [], SCHEMA)
    )
    new_session = spark.newSession()
    assert open_table(new_session, root, "raw").schema == schemas.RAW_POSTS
    assert open_table(new_session, root, "own", "prod").schema == SCHEMA
    with pytest.raises(FileNotFoundError):
        open_table(new_session, root, "own", "dev")
