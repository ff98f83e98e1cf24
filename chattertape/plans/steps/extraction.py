"""Extraction steps as standalone jobs. Row-level steps run on the full listings table."""

from pyspark.sql import DataFrame, SparkSession

from chattertape.functions import records
from chattertape.operators import dedup, listings
from chattertape.plans.ingest.extract import DEFAULT_SETTINGS, extract_posts
from chattertape.schemas import BATCH_KEY
from chattertape.sources.manifests import clean_ids
from chattertape.sources.tables import scan_table


def ingest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the batch partition columns (UTC date and hour) to every listing row."""
    return listings.with_ingest_partition(scan_table(spark, data_dir, "listings"))


def select_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter listing rows to the configured forums."""
    forums = scan_table(spark, data_dir, "forums")
    return listings.select_sources(ingest_partition(spark, data_dir), forums)


def limit_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each forum's fetches to the hourly cap."""
    return listings.limit_per_source(
        select_sources(spark, data_dir), DEFAULT_SETTINGS.cap
    )


def with_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add engagement (votes plus comments) to every listing row."""
    return listings.with_engagement(scan_table(spark, data_dir, "listings"))


def drop_stickied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out stickied (pinned) listing rows."""
    return listings.drop_stickied(scan_table(spark, data_dir, "listings"))


def filter_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows that meet the minimum engagement threshold."""
    listing = with_engagement(spark, data_dir)
    return listings.filter_engagement(listing, DEFAULT_SETTINGS.min_engagement)


def permalink_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's permalink path and the full URL built from it."""
    url = records.permalink_url("permalink", DEFAULT_SETTINGS.site).alias("url")
    return scan_table(spark, data_dir, "listings").select(
        "fetch_seq", "id", "permalink", url
    )


def shape_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every listing row to the output record schema."""
    listing = listings.with_ingest_partition(with_engagement(spark, data_dir))
    return listings.shape_records(listing, DEFAULT_SETTINGS.site)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first fetch per batch and id, after applying the cap and filters."""
    unpinned = listings.drop_stickied(
        listings.with_engagement(limit_per_source(spark, data_dir))
    )
    filtered = listings.filter_engagement(unpinned, DEFAULT_SETTINGS.min_engagement)
    return dedup.dedup_first(filtered, [*BATCH_KEY, "id"], ["fetch_seq"])


def exclude_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records missing from their hourly manifest, even if the batch fails validation."""
    manifest_ids = clean_ids(scan_table(spark, data_dir, "manifest_lines")).distinct()
    return listings.exclude_landed(extract_posts(spark, data_dir), manifest_ids)
