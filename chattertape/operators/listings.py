"""Transformations that turn polled listings into hourly batches of post records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions.records import engagement, permalink_url, zero_if_null
from chattertape.functions.times import epoch_seconds, ingest_partition
from chattertape.operators.dedup import dedup_first
from chattertape.operators.joins import join_skewed_lookup
from chattertape.operators.ranking import MAP_SIDE_LIMIT
from chattertape.operators.sequences import sequence_slice, with_row_number
from chattertape.schemas import BATCH_KEY
from chattertape.session import create_small_df

Forums = DataFrame | Sequence[str]

# Maximum number of tasks that duplicates of one row can be spread across.
_SALT_BUCKETS = 1024


def union_sources(*listings: DataFrame) -> DataFrame:
    """Union the listings of several sources, keeping duplicates. Missing columns become null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), listings
    )


def with_ingest_partition(listing: DataFrame) -> DataFrame:
    """Add ``ingest_date`` and ``ingest_hour``, derived from each row's fetch time in UTC."""
    return listing.withColumns(ingest_partition("fetched_at"))


def select_sources(listing: DataFrame, forums: Forums) -> DataFrame:
    """Filter to the configured forums, given as names or as a DataFrame, ignoring case."""
    if not isinstance(forums, DataFrame):
        names = [(name,) for name in forums]
        forums = create_small_df(
            listing.sparkSession, names, schemas.INPUT_TABLES["forums"]
        )
    configured = forums.select(F.lower("forum").alias("_source"))
    listing = listing.withColumn("_source", F.lower("forum"))
    return join_skewed_lookup(listing, configured, "_source", "left_semi").drop(
        "_source"
    )


def _poll_key() -> list[Column | str]:
    # Sorting is fastest with a high-cardinality leading key, so the forum goes before the date.
    return [F.lower("forum"), *BATCH_KEY]


def with_place(listing: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based rank of each fetch in its forum's listing for that hour."""
    return with_row_number(
        listing, _poll_key(), ["fetch_seq"], sequence_slice("fetch_seq")
    )


def _first_fetches(listing: DataFrame, limit: int, *salt_cols: str) -> DataFrame:
    window = Window.partitionBy(*_poll_key(), *salt_cols).orderBy("fetch_seq")
    is_first_copy = F.rank().over(window) == F.row_number().over(window)
    ranked = listing.withColumns(
        {"_place": F.dense_rank().over(window), "_first": is_first_copy}
    )
    return ranked.filter((F.col("_place") <= limit) & F.col("_first")).drop(
        "_place", "_first", *salt_cols
    )


def limit_per_source(listing: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` distinct fetches per forum and hourly batch.

    Up to ``MAP_SIDE_LIMIT``, rows beyond the limit are dropped before any shuffle. Duplicates tie
    and all pass that filter, so they are first deduplicated in buckets salted by input partition.
    """
    if limit <= MAP_SIDE_LIMIT:
        salted = listing.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
        return _first_fetches(_first_fetches(salted, limit, "_lane"), limit)
    fetches = dedup_first(listing, ["fetch_seq"], ["fetched_at"])
    return with_place(fetches).filter(F.col("position") <= limit).drop("position")


def with_engagement(listing: DataFrame) -> DataFrame:
    return listing.withColumn("engagement", engagement())


def filter_engagement(listing: DataFrame, min_engagement: int) -> DataFrame:
    return listing.filter(F.col("engagement") >= min_engagement)


def is_pinned() -> Column:
    """Return whether a post is pinned, treating a null flag as false."""
    return F.col("stickied").eqNullSafe(True)


def drop_stickied(listing: DataFrame) -> DataFrame:
    return listing.filter(~is_pinned())


def shape_records(
    listing: DataFrame, site: str, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Project rows onto the landing schema, filling missing values with defaults.

    Also retains ``extra_cols`` and, for listings delivered as JSON, the ``kinds`` column used by
    the data quality checks.
    """
    json_kind_cols = ["kinds"] if "kinds" in listing.columns else []
    return listing.withColumns(
        {
            "selftext": F.coalesce("selftext", F.lit("")),
            "ups": zero_if_null("score"),
            "num_comments": zero_if_null("num_comments"),
            "permalink": permalink_url("permalink", site),
            "created_utc": F.coalesce("created_utc", epoch_seconds("fetched_at")),
        }
    ).select(*schemas.LANDING.names, *json_kind_cols, *extra_cols)


def exclude_landed(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Drop records whose id already landed in the same hour. A post can land again next hour."""
    keys = [*BATCH_KEY, "id"]
    return records.join(landed.select(*keys), keys, "left_anti")


def merge_ids(existing: DataFrame, landed: DataFrame) -> DataFrame:
    """Return both inputs' distinct ids per hour; ``added`` flags those not in ``existing``."""
    keys = [*BATCH_KEY, "id"]
    combined = existing.select(*keys, F.lit(False).alias("added")).unionByName(
        landed.select(*keys, F.lit(True).alias("added"))
    )
    return combined.groupBy(*keys).agg(F.every("added").alias("added"))


def latest_hour_per_day(records: DataFrame) -> DataFrame:
    """Return the records in the latest batch of each ingest date."""
    latest_batches = records.groupBy("ingest_date").agg(
        F.max("ingest_hour").alias("ingest_hour")
    )
    return records.join(latest_batches, list(BATCH_KEY), "left_semi")
