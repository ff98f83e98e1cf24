"""Run the hourly ingestion and transformation pipelines in sequence."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.listings import Forums
from chattertape.plans.ingest.extract import DEFAULT_SETTINGS, ExtractSettings
from chattertape.plans.ingest.hourly import ingest
from chattertape.plans.inputs import copy_raw_table, create_temp_ingest_root
from chattertape.plans.models.build import StepResult, transform
from chattertape.sources.raw_table import raw_path
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The hourly ingest report, transformation step results and warehouse of a refresh."""

    batches: DataFrame
    steps: list[StepResult]
    warehouse: Warehouse


def refresh(
    listing: DataFrame,
    forums: Forums,
    root: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    target: str = "dev",
) -> RefreshResult:
    """Ingest a listing, then rebuild and validate the models if the load succeeds."""
    warehouse = Warehouse(root, raw_path(root), target)
    batches = ingest(listing, forums, root, settings)
    totals = (
        batches.agg(F.sum("extracted"), F.sum("validated"), F.sum("landed"))
        .fillna(0)
        .first()
    )
    log.info("rows extracted: %d, validated: %d, landed: %d", *totals)
    return RefreshResult(batches, transform(listing.sparkSession, warehouse), warehouse)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new listings into the raw table and return the mart (empty if a check blocks it)."""
    root = create_temp_ingest_root(spark, data_dir, "hourly_refresh")
    copy_raw_table(spark, data_dir, root)
    listing = scan_table(spark, data_dir, "listings")
    result = refresh(listing, scan_table(spark, data_dir, "forums"), root)
    return result.warehouse.table("mart").read(spark)
