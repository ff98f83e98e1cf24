"""Input helpers for the built-in jobs. The input tables themselves are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.listings import with_ingest_partition
from chattertape.operators.posts import build_staged_posts
from chattertape.schemas import BATCH_KEY
from chattertape.sources.folders import new_work_dir
from chattertape.sources.manifests import clean_ids, write_manifest
from chattertape.sources.raw_table import overwrite_day_partitions, raw_path
from chattertape.sources.tables import scan_table, table_path
from chattertape.sources.warehouse import Warehouse


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged posts for a data directory without materializing them."""
    return build_staged_posts(scan_table(spark, data_dir, "raw_posts"))


def scan_posts_and_symbols(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return scan_posts(spark, data_dir), scan_table(spark, data_dir, "symbols")


def split_latest_day(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those before the latest ingest date and those on it."""
    (latest_date,) = raw.agg(F.max("ingest_date").cast("string")).first()
    is_latest = F.col("ingest_date") == F.lit(latest_date).cast("date")
    return raw.filter(~is_latest), raw.filter(is_latest)


def create_temp_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """Create an empty warehouse in a new working directory, backed by the input raw table."""
    return Warehouse(new_work_dir(spark, label), table_path(data_dir, "raw_posts"))


def create_temp_ingest_root(spark: SparkSession, data_dir: str, label: str) -> str:
    """Create an ingest root seeded with the ``manifest_lines`` for the hours in ``listings``."""
    root = new_work_dir(spark, label)
    hours = (
        with_ingest_partition(scan_table(spark, data_dir, "listings"))
        .select(*BATCH_KEY)
        .distinct()
    )
    known_ids = clean_ids(scan_table(spark, data_dir, "manifest_lines")).distinct()
    write_manifest(known_ids.join(hours, list(BATCH_KEY), "left_semi"), root)
    return root


def copy_raw_table(spark: SparkSession, data_dir: str, root: str) -> None:
    """Seed the raw table under ``root`` from the ``raw_posts`` input table."""
    overwrite_day_partitions(scan_table(spark, data_dir, "raw_posts"), raw_path(root))
