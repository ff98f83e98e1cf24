"""Extract hourly batches of post records from polled listings."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.dedup import dedup_first
from chattertape.operators.listings import (
    Forums,
    drop_stickied,
    filter_engagement,
    is_pinned,
    limit_per_source,
    select_sources,
    shape_records,
    union_sources,
    with_ingest_partition,
    with_engagement,
)
from chattertape.schemas import BATCH, BATCH_KEY
from chattertape.session import create_small_df
from chattertape.sources.datasets import collect_partitions
from chattertape.sources.listings import captures_to_listing
from chattertape.sources.tables import scan_table


@dataclass(frozen=True)
class ExtractSettings:
    """Extraction settings: hourly post cap per forum, minimum engagement and permalink base URL."""

    cap: int = 50
    min_engagement: int = 0
    site: str = "https://forum.example"

    def __post_init__(self) -> None:
        if self.cap < 1:
            raise ValueError(f"cap must be at least 1, not {self.cap}")


DEFAULT_SETTINGS = ExtractSettings()

# The fetched row count, followed by each drop reason in the order it is applied.
FUNNEL_STAGES = (
    "fetched",
    "repeated",
    "unlisted",
    "over_cap",
    "pinned",
    "low_engagement",
    "duplicate_id",
)

# Join key that links a record back to its source row in the listing.
LINEAGE_KEY = ("id", *BATCH_KEY, "fetch")


def _apply_forum_cap(
    fetches: DataFrame, forums: Forums, settings: ExtractSettings
) -> DataFrame:
    """Cap rows per forum before filtering, so pinned and low-engagement posts count toward it."""
    return with_engagement(
        limit_per_source(select_sources(fetches, forums), settings.cap)
    )


def _filter_posts(fetches: DataFrame, settings: ExtractSettings) -> DataFrame:
    return filter_engagement(drop_stickied(fetches), settings.min_engagement)


def _filter_and_deduplicate(capped: DataFrame, settings: ExtractSettings) -> DataFrame:
    filtered = _filter_posts(capped, settings)
    dedup_key = ["id", *BATCH_KEY]
    if "kinds" in capped.columns:
        # Don't deduplicate missing or non-string ids: each must count as a validation failure.
        dedup_key.append(F.when(F.col("id").isNull(), F.col("fetch_seq")))
    return dedup_first(filtered, dedup_key, ["fetch_seq"])


def extract_records(
    listing: DataFrame, forums: Forums, settings: ExtractSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract one record per id and UTC hour, keeping the first version fetched."""
    capped = _apply_forum_cap(with_ingest_partition(listing), forums, settings)
    return shape_records(_filter_and_deduplicate(capped, settings), settings.site)


def _fetch_key() -> Column:
    """Build the fetch key as a struct so that its fields are compared null-safely."""
    return F.struct("fetch_seq", "forum").alias("fetch")


def extract_records_with_lineage(
    listing: DataFrame, forums: Forums, settings: ExtractSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like :func:`extract_records`, but add a ``fetch`` column identifying the source row.

    Row selection ignores text columns, so selecting only ``LINEAGE_KEY`` avoids shuffling them.
    """
    capped = _apply_forum_cap(with_ingest_partition(listing), forums, settings)
    return shape_records(
        _filter_and_deduplicate(capped, settings), settings.site, [_fetch_key()]
    )


def restore_records(
    lineage: DataFrame, listing: DataFrame, settings: ExtractSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild full records from stored :func:`extract_records_with_lineage` rows with an id."""
    hours = create_small_df(
        listing.sparkSession, collect_partitions(lineage, BATCH_KEY), BATCH
    )
    fetches = with_engagement(with_ingest_partition(listing)).join(
        hours, list(BATCH_KEY), "left_semi"
    )
    filtered = _filter_posts(fetches, settings).withColumn("fetch", _fetch_key())
    # Deduplicate on the join key so that both steps share one shuffle.
    deduplicated = dedup_first(filtered, LINEAGE_KEY, ["fetched_at"])
    return shape_records(
        deduplicated.join(lineage, list(LINEAGE_KEY), "left_semi"), settings.site
    )


def extract_captures(
    lines: DataFrame, forums: Forums, settings: ExtractSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like :func:`extract_records`, but for raw responses, filtered and capped by polled forum.

    A post with a type mismatch outside id, forum and title counts toward the cap but is dropped.
    """
    listing = with_ingest_partition(captures_to_listing(lines)).withColumnRenamed(
        "forum", "own_forum"
    )
    capped = _apply_forum_cap(
        listing.withColumnRenamed("polled_forum", "forum"), forums, settings
    )
    capped = capped.filter("usable").withColumn("forum", F.col("own_forum"))
    return shape_records(_filter_and_deduplicate(capped, settings), settings.site)


def count_funnel_stages(
    listing: DataFrame, forums: Forums, settings: ExtractSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows fetched, dropped at each stage and extracted, per day and forum."""
    # No stage uses the dropped columns, and fetch_seq is enough to distinguish fetches.
    projected = listing.drop("title", "selftext", "permalink", "created_utc")
    fetches = with_ingest_partition(projected.groupBy(projected.columns).count())
    capped = _apply_forum_cap(fetches, forums, settings)

    # Count the rows remaining per group after each stage, aliased to that stage's drop reason.
    group_cols = ["ingest_date", F.lower("forum").alias("forum")]
    n_rows = F.count("*")
    passes_filters = ~is_pinned() & (F.col("engagement") >= settings.min_engagement)
    remaining = union_sources(
        fetches.groupBy(group_cols).agg(
            F.sum("count").alias("fetched"), n_rows.alias("repeated")
        ),
        capped.groupBy(group_cols).agg(
            n_rows.alias("over_cap"),
            F.count_if(~is_pinned()).alias("pinned"),
            F.count_if(passes_filters).alias("low_engagement"),
        ),
        _filter_and_deduplicate(capped, settings)
        .groupBy(group_cols)
        .agg(n_rows.alias("duplicate_id")),
    )
    sum_exprs = [F.sum(name).alias(name) for name in remaining.columns[2:]]
    remaining = remaining.groupBy("ingest_date", "forum").agg(*sum_exprs).fillna(0)
    # The forum filter keeps all of a forum's rows or none, and the cap always keeps at least one.
    listed_count = F.when(F.col("over_cap") > 0, F.col("repeated")).otherwise(0)
    remaining = remaining.withColumn("unlisted", listed_count)

    drop_counts = [
        f"{before} - {after} AS {after}" for before, after in pairwise(FUNNEL_STAGES)
    ]
    return remaining.selectExpr(
        "ingest_date",
        "forum",
        FUNNEL_STAGES[0],
        *drop_counts,
        f"{FUNNEL_STAGES[-1]} AS extracted",
    )


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly batches of capped, filtered, normalized and deduplicated post records."""
    listing = scan_table(spark, data_dir, "listings")
    return extract_records(listing, scan_table(spark, data_dir, "forums"))


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extraction funnel for each forum, to help diagnose low-volume days."""
    listing = scan_table(spark, data_dir, "listings")
    return count_funnel_stages(listing, scan_table(spark, data_dir, "forums"))
