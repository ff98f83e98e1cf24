"""Streaming hourly ingest, optionally followed by a model refresh.

Each hour is capped and validated within a single micro-batch, so all of its rows must arrive
together. Hours may arrive in any order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattertape.functions.times import epoch_hour
from chattertape.operators.listings import Forums
from chattertape.plans.ingest.extract import DEFAULT_SETTINGS, ExtractSettings
from chattertape.plans.ingest.hourly import (
    RECORD_SUMMARY,
    ingest,
    read_landed_records,
    get_failed_hours,
)
from chattertape.plans.inputs import create_temp_ingest_root
from chattertape.schemas import BATCH_KEY, LISTINGS, TEXT_LINES
from chattertape.sources.datasets import collect_partitions
from chattertape.sources.landing import read_landing
from chattertape.sources.listings import parse_listings
from chattertape.sources.raw_table import raw_path
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse
from chattertape.streaming.models import read_failed_checks, refresh_models
from chattertape.streaming.replay import Replay
from chattertape.streaming.runtime import for_each_delivery, read_file_stream

REFRESH_JOB = "refresh"


def read_listings_stream(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a stream of listings from the Parquet or JSON files arriving under ``path``."""
    if file_format == "json":
        return parse_listings(read_file_stream(spark, path, TEXT_LINES, "text"))
    return read_file_stream(spark, path, LISTINGS, file_format)


def start_ingest(
    listings: DataFrame,
    forums: Forums,
    root: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Validate, land and load each micro-batch. Failed hours are reported but are not fatal."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest(batch_df, forums, root, settings)

    return for_each_delivery(listings, process_batch, root, "ingest", every)


def start_refresh(
    listings: DataFrame,
    forums: Forums,
    root: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    target: str = "dev",
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each micro-batch, then refresh and validate the staged posts, mentions and mart.

    Only the creation date partitions affected by the batch's own hours are rebuilt. Rows that
    another job adds to the raw table are picked up once a transformation has run after that job.
    """
    warehouse = Warehouse(root, raw_path(root), target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_results = ingest(batch_df, forums, root, settings)
        hours = collect_partitions(
            hourly_results.filter(F.col("validated") > 0), BATCH_KEY
        )
        records = read_landed_records(batch_df.sparkSession, root, hours)
        refresh_models(records, warehouse, REFRESH_JOB, batch_id)

    return for_each_delivery(
        listings, process_batch, root, f"{target}-{REFRESH_JOB}", every
    )


def refresh_failures(spark: SparkSession, root: str, target: str = "dev") -> DataFrame:
    """Return each ``check_name`` that blocks an hour from landing or the mart from publishing.

    Checks that block the mart have a null batch key.
    """
    hourly_failures = get_failed_hours(spark, root)
    hourly_failures = hourly_failures.select(
        *BATCH_KEY, F.explode("failed_checks").alias("check_name")
    )
    model_failures = read_failed_checks(
        spark, Warehouse(root, raw_path(root), target), REFRESH_JOB
    )
    return hourly_failures.unionByName(
        model_failures.select("check_name"), allowMissingColumns=True
    )


def _replay_hourly_listings(
    spark: SparkSession, data_dir: str, root: str, start: Callable
) -> None:
    forums = scan_table(spark, data_dir, "forums")
    replay = Replay(
        scan_table(spark, data_dir, "listings"), root, epoch_hour("fetched_at")
    )
    replay.feed(lambda listings: start(listings, forums, root))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listings through the streaming ingest and return the landed records."""
    root = create_temp_ingest_root(spark, data_dir, "stream_ingest")
    _replay_hourly_listings(spark, data_dir, root, start_ingest)
    return read_landing(spark, root).select(*BATCH_KEY, *RECORD_SUMMARY)


def stream_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listings through the streaming ingest and model refresh, and return the mart."""
    root = create_temp_ingest_root(spark, data_dir, "stream_hourly_refresh")
    _replay_hourly_listings(spark, data_dir, root, start_refresh)
    return Warehouse(root, raw_path(root)).table("mart").read(spark)
