"""Post lifecycle reports: edit history, engagement growth and time in the ranked listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.records import engagement
from chattertape.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_start,
)
from chattertape.operators.dedup import dedup_first
from chattertape.operators.joins import join_skewed_lookup
from chattertape.operators.listings import with_ingest_partition, with_place
from chattertape.operators.posts import fill_text
from chattertape.operators.sequences import (
    collapse_runs,
    streak_id,
    with_previous,
    with_range_slice,
)
from chattertape.sources.folders import new_work_dir
from chattertape.sources.tables import scan_table

FETCH_ORDER = ("fetched_at", "fetch_seq")


def get_sliced_fetches(
    listing: DataFrame, value_col: Column, work_dir: str
) -> DataFrame:
    """Deduplicate fetches with a non-null post id and add their range partition as ``slice``."""
    fetches = (
        listing.filter(F.col("id").isNotNull())
        .select("id", *FETCH_ORDER, value_col)
        .distinct()
    )
    return with_range_slice(fetches, ["id", *FETCH_ORDER], work_dir)


def build_text_history(listing: DataFrame, work_dir: str) -> DataFrame:
    """Return every version of each post's text with its validity interval (SCD Type 2).

    Reverting to an earlier text creates a new version. Null text is treated as empty. Changes are
    detected by comparing hashes, and each text is joined back once.
    """
    text_cols = ["title", "selftext"]
    listing = fill_text(listing.filter(F.col("id").isNotNull()))
    digest = F.unhex(F.sha2(F.to_json(F.array(*text_cols)), 256)).alias("digest")
    fetches = get_sliced_fetches(listing, digest, work_dir)
    versions = collapse_runs(fetches, ["id"], FETCH_ORDER, F.col("slice"), ["digest"])
    texts = dedup_first(
        listing.select(digest, "fetch_seq", *text_cols), ["digest"], ["fetch_seq"]
    )
    return join_skewed_lookup(versions, texts, "digest").select(
        "id",
        F.col("run").cast("int").alias("version"),
        *text_cols,
        F.col("start").alias("valid_from"),
        F.col("end").alias("valid_to"),
        F.col("rows").alias("fetches"),
    )


def compute_engagement_deltas(listing: DataFrame, work_dir: str) -> DataFrame:
    """Compute the engagement change since the previous fetch, omitting each post's first fetch."""
    fetches = get_sliced_fetches(listing, engagement().alias("engagement"), work_dir)
    lag_cols = ["fetched_at", "engagement"]
    lagged = with_previous(fetches, ["id"], FETCH_ORDER, F.col("slice"), lag_cols)
    gain = F.col("engagement") - F.col("previous.engagement")
    elapsed_micros = F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")
    gain_per_hour = F.try_divide(
        gain * float(MICROS_PER_SECOND * SECONDS_PER_HOUR), elapsed_micros
    )
    return lagged.filter(F.col("previous").isNotNull()).select(
        "fetch_seq",
        "id",
        "fetched_at",
        "engagement",
        gain.alias("gain"),
        gain_per_hour.alias("gain_per_hour"),
    )


def find_listing_streaks(listing: DataFrame) -> DataFrame:
    """Return each streak of consecutive hours in which a post was listed, with its best rank."""
    fetches = listing.select("id", "forum", *FETCH_ORDER).distinct()
    ranked = with_place(with_ingest_partition(fetches)).withColumn(
        "hour", epoch_hour("fetched_at")
    )
    hourly_stats = (
        ranked.filter(F.col("id").isNotNull())
        .groupBy("id", "hour")
        .agg(F.count("*").alias("fetches"), F.min("position").alias("place"))
    )
    by_streak = hourly_stats.withColumn("spell", streak_id(["id"], "hour")).groupBy(
        "id", "spell"
    )
    return by_streak.agg(
        hour_start(F.min("hour")).alias("first_hour"),
        hour_start(F.max("hour")).alias("last_hour"),
        F.count("*").alias("hours"),
        F.sum("fetches").alias("fetches"),
        F.min("place").alias("best_place"),
    ).drop("spell")


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's full text history; staged posts keep only the latest version."""
    listing = scan_table(spark, data_dir, "listings")
    return build_text_history(listing, new_work_dir(spark, "post_edit_history"))


def engagement_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's engagement growth rate between consecutive fetches."""
    listing = scan_table(spark, data_dir, "listings")
    return compute_engagement_deltas(
        listing, new_work_dir(spark, "engagement_velocity")
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and best rank of each post's streaks in the ranked listings."""
    return find_listing_streaks(scan_table(spark, data_dir, "listings"))
