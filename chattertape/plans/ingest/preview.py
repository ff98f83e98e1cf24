"""Dry-run jobs that preview an ingest without writing any data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators import quality
from chattertape.operators.listings import (
    Forums,
    drop_stickied,
    filter_engagement,
    select_sources,
    with_ingest_partition,
    with_engagement,
    with_place,
)
from chattertape.plans.ingest.extract import extract_posts
from chattertape.plans.ingest.hourly import batch_checks, compute_batch_stats
from chattertape.schemas import BATCH_KEY
from chattertape.sources.manifests import clean_ids
from chattertape.sources.tables import scan_table


def coverage_by_cap(
    listing: DataFrame,
    forums: Forums,
    caps: Sequence[int] = (10, 25, 50, 100, 200),
    min_engagement: int = 0,
) -> DataFrame:
    """Count the distinct posts within each cap in at least one hour, per configured forum.

    ``coverage`` is that count as a fraction of the posts that would be extracted with no cap.
    """
    projected = listing.drop("title", "selftext", "permalink", "created_utc").distinct()
    ranked = with_place(select_sources(with_ingest_partition(projected), forums))
    filtered = filter_engagement(with_engagement(drop_stickied(ranked)), min_engagement)
    posts = filtered.filter(F.col("id").isNotNull()).groupBy(
        F.lower("forum").alias("forum"), "id"
    )
    cap_counts = [
        F.struct(
            F.lit(cap).alias("cap"), F.count_if(F.col("best") <= cap).alias("posts")
        )
        for cap in caps
    ]
    counts = (
        posts.agg(F.min("position").alias("best"))
        .groupBy("forum")
        .agg(F.array(*cap_counts).alias("within"), F.count("*").alias("uncapped"))
        .select("forum", F.inline("within"), "uncapped")
    )
    return counts.withColumn("coverage", F.col("posts") / F.col("uncapped")).drop(
        "uncapped"
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that an ingest would extract, validate and newly land."""
    known_ids = clean_ids(scan_table(spark, data_dir, "manifest_lines"))
    batch_stats = compute_batch_stats(extract_posts(spark, data_dir), known_ids)
    stages = ["extracted", "validated", "landed"]
    totals = batch_stats.agg(*(F.sum(stage).alias(stage) for stage in stages)).fillna(0)
    return totals.unpivot([], stages, "stage", "n_rows")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks on each hourly batch to show why it would be rejected."""
    records = extract_posts(spark, data_dir)
    report = quality.validate(records, batch_checks(records), BATCH_KEY)
    batch_passed = F.col("all_passed").alias("batch_passed")
    return report.select(*BATCH_KEY, "check_name", "failures", "passed", batch_passed)


def cap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forum's post coverage at several cap values, to help tune the cap."""
    listing = scan_table(spark, data_dir, "listings")
    return coverage_by_cap(listing, scan_table(spark, data_dir, "forums"))
