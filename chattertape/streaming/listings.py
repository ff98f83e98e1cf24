"""Stateful streaming queries over listings: deduplication, trending symbols and post tracking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from chattertape import schemas
from chattertape.functions.records import engagement
from chattertape.functions.times import epoch_hour, ingest_partition, utc_date
from chattertape.operators.listings import drop_stickied, with_engagement
from chattertape.operators.mentions import match_listed_symbols
from chattertape.schemas import DATE, LONG, STRING, TIMESTAMP
from chattertape.sources.datasets import Dataset, collect_days
from chattertape.sources.folders import scratch_folder, stash, new_work_dir
from chattertape.sources.merging import merge_by_day
from chattertape.sources.published import PublishedTable
from chattertape.sources.tables import scan_table
from chattertape.streaming.replay import Replay
from chattertape.streaming.runtime import (
    append_idempotently,
    partition_by_delivery,
    for_each_delivery,
    aggregate_with_new_key_flag,
)

_PASSED = schemas.fields(schemas.BATCH, id=STRING, fetch_seq=LONG)
_WINDOWS = schemas.fields(
    window_start=TIMESTAMP, symbol=STRING, posts=LONG, peak_engagement=LONG, day=DATE
)
_POST_STATES = schemas.fields(
    id=STRING,
    first_seen=TIMESTAMP,
    hours=ArrayType(LONG),
    peak_engagement=LONG,
    last=schemas.fields(
        fetched_at=TIMESTAMP, fetch_seq=LONG, engagement=LONG, title=STRING
    ),
    first_day=DATE,
)


def deduplicate_hourly(listings: DataFrame, watermark_delay: str) -> DataFrame:
    """Return a stream of the first fetch per post and UTC hour, treating null ids as one key.

    State for an hour is evicted once it falls ``watermark_delay`` behind the latest fetch. Rows
    that arrive for that hour afterwards are dropped.
    """
    group_keys = [F.window("fetched_at", "1 hour"), "id"]
    first_fetch_seq = F.min("fetch_seq").alias("fetch_seq")
    hourly_posts = aggregate_with_new_key_flag(
        listings.withWatermark("fetched_at", watermark_delay),
        group_keys,
        first_fetch_seq,
    )
    return (
        hourly_posts.filter("is_new")
        .withColumns(ingest_partition("window.start"))
        .select(_PASSED.names)
    )


def deduplicated_posts_dataset(root: str) -> Dataset:
    return Dataset(f"{root}/passed", _PASSED)


def start_dedup(
    listings: DataFrame,
    root: str,
    watermark_delay: str = "1 day",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each post to :func:`deduplicated_posts_dataset` once per hour.

    This is the streaming equivalent of the manifest.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(deduplicated_posts_dataset(root), batch_df, batch_id)

    return for_each_delivery(
        deduplicate_hourly(listings, watermark_delay),
        process_batch,
        root,
        "dedup",
        every,
    )


def trending_symbols_dataset(root: str) -> Dataset:
    return Dataset(f"{root}/trending", _WINDOWS, ["day"])


def start_trending(
    listings: DataFrame,
    symbols: DataFrame,
    root: str,
    watermark_delay: str = "1 day",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes windowed post counts per symbol to :func:`trending_symbols_dataset`.

    Windows are six hours long and slide hourly. The state store tracks the posts in each window
    until it falls ``watermark_delay`` behind the latest fetch. Each micro-batch appends its count
    deltas and re-aggregates the affected days, so counts are exact and include open windows.
    """
    spark = listings.sparkSession
    deltas_dataset = Dataset(f"{root}/trending_additions", _WINDOWS, ["day"])
    fetches = drop_stickied(listings.filter(F.col("id").isNotNull()))
    mentions = match_listed_symbols(
        fetches.withWatermark("fetched_at", watermark_delay), symbols
    )
    group_keys = [F.window("fetched_at", "6 hours", "1 hour"), "symbol", "id"]
    peak_engagement = F.max("peak_engagement").alias("peak_engagement")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            F.col("window.start").alias("window_start"), "symbol"
        )
        deltas = grouped.agg(F.count_if("is_new").alias("posts"), peak_engagement)
        deltas = deltas.withColumn("day", utc_date("window_start"))
        append_idempotently(deltas_dataset, deltas, batch_id, arranged=True)
        stored_deltas = partition_by_delivery(deltas_dataset).read(spark)
        affected_days = collect_days(
            stored_deltas.filter(F.col("delivery") == batch_id), "day"
        )
        grouped_deltas = deltas_dataset.read_days(spark, affected_days).groupBy(
            "day", "window_start", "symbol"
        )
        trending_symbols_dataset(root).replace_partitions(
            grouped_deltas.agg(F.sum("posts").alias("posts"), peak_engagement)
        )

    windowed_posts = aggregate_with_new_key_flag(
        mentions, group_keys, F.max(engagement()).alias("peak_engagement")
    )
    return for_each_delivery(windowed_posts, process_batch, root, "trending", every)


def _post_states_table(root: str) -> PublishedTable:
    return PublishedTable(f"{root}/post_states", _POST_STATES, "first_day")


def _aggregate_post_states(partial_states: DataFrame, hours: Column) -> DataFrame:
    """Aggregate rows into one state per post. Row order and duplicates do not affect the result."""
    states = partial_states.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        hours.alias("hours"),
        F.max("peak_engagement").alias("peak_engagement"),
        F.max("last").alias("last"),
    )
    return states.withColumn("first_day", utc_date("first_seen"))


def _build_post_states(fetches: DataFrame) -> DataFrame:
    partial_states = with_engagement(fetches.filter(F.col("id").isNotNull())).select(
        "id",
        F.col("fetched_at").alias("first_seen"),
        F.col("engagement").alias("peak_engagement"),
        F.struct("fetched_at", "fetch_seq", "engagement", "title").alias("last"),
    )
    # The set's size is bounded by the number of elapsed hours, regardless of fetch frequency.
    return _aggregate_post_states(
        partial_states, F.collect_set(epoch_hour("first_seen"))
    )


def _merge_states(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    hours = F.array_distinct(F.flatten(F.collect_list("hours")))
    return _aggregate_post_states(existing.unionByName(incoming), hours)


def start_post_tracker(
    listings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the state of each fetched post on every micro-batch.

    Post state never expires, so it is persisted in a table instead of Spark's state store.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_folder(batch_df.sparkSession) as temp_dir:
            incoming = stash(_build_post_states(batch_df), temp_dir)
            merge_by_day(_post_states_table(root), incoming, "id", _merge_states)

    return for_each_delivery(listings, process_batch, root, "tracker", every)


def read_post_states(spark: SparkSession, root: str) -> DataFrame:
    """Return the current state of every tracked post."""
    return (
        _post_states_table(root)
        .read(spark)
        .select(
            "id",
            "first_seen",
            F.col("last.fetched_at").alias("last_seen"),
            F.size("hours").cast("long").alias("hours_seen"),
            "peak_engagement",
            F.col("last.engagement").alias("last_engagement"),
            F.col("last.title").alias("last_title"),
        )
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listings as a stream and return one fetch per post and hour."""
    root = new_work_dir(spark, "stream_dedup")
    fetches = scan_table(spark, data_dir, "listings").select(
        "fetch_seq", "fetched_at", "id"
    )
    replay = Replay(fetches, root)
    watermark_delay = replay.lateness("fetched_at")
    replay.feed(lambda listings: start_dedup(listings, root, watermark_delay))
    return deduplicated_posts_dataset(root).read(spark)


def stream_trending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts mentioning each listed symbol in six-hour windows that slide hourly."""
    root = new_work_dir(spark, "stream_trending_symbols")
    symbols = scan_table(spark, data_dir, "symbols")
    replay = Replay(scan_table(spark, data_dir, "listings"), root)
    watermark_delay = replay.lateness("fetched_at")
    replay.feed(
        lambda listings: start_trending(listings, symbols, root, watermark_delay)
    )
    return trending_symbols_dataset(root).read(spark).drop("day")


def stream_post_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listings as a stream and return the final state of every post."""
    root = new_work_dir(spark, "stream_post_tracker")
    replay = Replay(scan_table(spark, data_dir, "listings"), root)
    replay.feed(lambda listings: start_post_tracker(listings, root))
    return read_post_states(spark, root)
