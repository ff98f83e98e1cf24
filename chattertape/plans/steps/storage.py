"""Steps that expose the output of each storage reader and writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.operators import listings as listing_operators
from chattertape.sources import json_lines, listings, manifests, raw_table, tables
from chattertape.sources.folders import new_work_dir


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table by name with its declared schema."""
    return tables.scan_table(spark, data_dir, "raw_posts")


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polled listings of all forums with their declared schema."""
    return listings.scan_listings(spark, tables.table_path(data_dir, "listings"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union posts from both collectors; each row has either a ``fetch_seq`` or a ``line_id``."""
    captures_df = listings.parse_captures(
        tables.scan_table(spark, data_dir, "capture_lines")
    )
    accepted_df = captures_df.filter(F.col("outcome") == "accepted").select(
        schemas.CAPTURED_POSTS.names
    )
    return listing_operators.union_sources(scan_listings(spark, data_dir), accepted_df)


def load_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid landed lines into the eight raw record fields, which exclude the permalink."""
    lines_df = tables.scan_table(spark, data_dir, "batch_lines")
    valid_df = (
        json_lines.parse_records(lines_df).filter("valid").select(lines_df.columns)
    )
    return json_lines.load_json(valid_df)


def ensure_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a raw table, ensure it again, and return its row count per day."""
    path = raw_table.raw_path(new_work_dir(spark, "ensure_raw_table"))
    raw_table.ensure_raw_table(spark, path).append(scan_table(spark, data_dir))
    stored_df = raw_table.ensure_raw_table(spark, path).read(spark)
    return stored_df.groupBy("ingest_date").agg(F.count("*").alias("n_rows"))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ids from manifest files that contain extra whitespace and blank lines."""
    root = new_work_dir(spark, "read_manifest")
    manifests.manifest_dataset(root).append(
        tables.scan_table(spark, data_dir, "manifest_lines")
    )
    return manifests.read_manifest(spark, root).distinct()


def _rewrite_manifests(spark: SparkSession, data_dir: str, prefix: str) -> str:
    root = new_work_dir(spark, prefix)
    ids_df = manifests.clean_ids(tables.scan_table(spark, data_dir, "manifest_lines"))
    manifests.write_manifest(ids_df.distinct(), root)
    return root


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the manifests and return their lines."""
    root = _rewrite_manifests(spark, data_dir, "write_manifest")
    return manifests.manifest_dataset(root).read(spark)


def sort_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's position in its rewritten hourly manifest (``p10`` sorts before ``p2``)."""
    root = _rewrite_manifests(spark, data_dir, "sort_manifest")
    return manifests.read_manifest_with_positions(spark, root)
