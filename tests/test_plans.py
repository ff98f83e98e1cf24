"""Test physical plan properties that matter at scale but do not show in results on small data."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from chattertape.catalog import JOBS
from chattertape.operators.listings import (
    limit_per_source,
    select_sources,
    with_ingest_partition,
)
from chattertape.plans.reports import lifecycle
from chattertape.session import session_defaults
from chattertape.sources.json_lines import parse_records
from chattertape.sources.tables import scan_table
from tests.helpers import build_full_mart


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def test_mart_uses_two_shuffles_and_labels_before_explode(spark, sample_dir):
    plan = get_query_plan(build_full_mart(scan_table(spark, sample_dir, "raw_posts")))
    assert plan.count("Exchange") == 2 and plan.count("FileScan") == 1
    assert "partial_max" in plan and "partial_count" in plan
    assert plan.index("Generate") < plan.index("bullish")
    assert "Python" not in plan


def test_source_limit_and_dedup_apply_group_limits_before_shuffle(spark, sample_dir):
    plan = get_query_plan(JOBS["extract_posts"](spark, sample_dir))
    assert re.findall(r"WindowGroupLimit .* (\d+), Partial", plan) == ["1", "50", "50"]
    shuffle_keys = re.findall(r"Exchange hashpartitioning(.*)", plan)
    assert len(shuffle_keys) == 3 and not any("selftext" in key for key in shuffle_keys)


@pytest.mark.parametrize(
    "name",
    [
        "with_engagement",
        "drop_stickied",
        "filter_engagement",
        "permalink_url",
        "shape_records",
    ],
)
def test_row_level_transforms_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_query_plan(JOBS[name](spark, sample_dir))


def make_skewed_listings(spark, fetch_seq):
    """Create synthetic fetches with the same timestamp, a third of which share one post ID."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {fetch_seq}, id) AS fetch_seq",
        "timestamp_seconds(0) AS fetched_at",
        "if(id % 3 = 0, 'hot', string(id)) AS id",
        "if(id % 3 = 0, 'hot', string(id % 999)) AS forum",
    )


def measure_shuffle_skew(df):
    """Run the query and return the largest shuffle partition's size over the largest shuffle's."""
    df.collect()
    partition_sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            partition_sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return max(map(max, partition_sizes)) / max(map(sum, partition_sizes))


def test_duplicate_fetches_are_distributed_across_tasks_and_counted_once(spark):
    limited_df = limit_per_source(
        with_ingest_partition(make_skewed_listings(spark, fetch_seq="0")), 50
    )
    assert limited_df.count() == 20_001
    assert measure_shuffle_skew(limited_df) < 0.2


def test_fetches_with_same_post_and_timestamp_are_distributed_across_tasks(spark, root):
    listings_df = make_skewed_listings(spark, fetch_seq="id").selectExpr(
        "*", "fetch_seq AS score", "0L AS num_comments", "'' AS selftext"
    )
    listings_df = listings_df.withColumn(
        "title", F.expr("string(fetch_seq DIV 9000 % 2)")
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        sliced_df = lifecycle.get_sliced_fetches(
            listings_df, F.col("score"), root
        ).filter("id = 'hot'")
    assert sliced_df.select("slice").distinct().count() >= 3
    assert [
        row.gain
        for row in lifecycle.compute_engagement_deltas(listings_df, root).collect()
    ] == [3] * 9999
    versions_df = (
        lifecycle.build_text_history(listings_df, root)
        .filter("id = 'hot'")
        .orderBy("version")
    )
    expected = [("0", 3000), ("1", 3000), ("0", 3000), ("1", 1000)]
    assert [(row.title, row.fetches) for row in versions_df.collect()] == expected


def test_filtering_parsed_records_does_not_reparse_json(spark, sample_dir):
    records_df = parse_records(scan_table(spark, sample_dir, "batch_lines"))
    assert (
        get_query_plan(records_df.filter("valid AND id IS NOT NULL")).count("parseJson")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_posts",
        "arrival_delays",
        "approx_engagement_quantiles",
        "ingest_funnel",
        "cap_coverage",
        "engagement_velocity",
        "listing_spells",
        "check_unique",
        "forum_fetch_gaps",
        "reconcile_raw_table",
    ],
)
def test_unused_selftext_column_is_pruned(spark, sample_dir, name):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert "ReadSchema" in plan and not re.search(r"ReadSchema: .*selftext", plan)


@pytest.mark.parametrize(
    "name",
    [
        "company_name_mentions",
        "mentions_with_last_close",
        "forum_fetch_gaps",
        "rolling_ticker_sentiment",
        "lexicon_confusion",
        "learn_sentiment_words",
        "symbol_comentions",
        "volume_anomalies",
    ],
)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_query_plan(JOBS[name](spark, sample_dir))
    )


def test_filters_are_pushed_down_to_parquet_scan(spark, sample_dir):
    assert "LessThan(engagement,0)" in get_query_plan(
        JOBS["check_engagement_range"](spark, sample_dir)
    )


def test_skew_join_splits_hot_forum_when_forum_list_is_too_large_to_broadcast(spark):
    df = spark.range(30_000, numPartitions=8)
    listings_df = df.selectExpr(
        "sha1(string(id)) AS id", "if(id % 3 = 0, 'F0', 'f' || id) AS forum"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with session_defaults(spark, skew_join_conf):
        selected_df = select_sources(listings_df, df.selectExpr("'f' || id AS forum"))
        assert len(selected_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(selected_df)
