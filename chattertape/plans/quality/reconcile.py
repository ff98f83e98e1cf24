"""Reconcile manifests, landed files and the raw table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattertape.operators.joins import count_rows_by_side
from chattertape.schemas import BATCH_KEY
from chattertape.sources.json_lines import parse_ids
from chattertape.sources.manifests import clean_ids
from chattertape.sources.tables import scan_table


def find_manifest_mismatches(
    manifest_lines: DataFrame, landed_lines: DataFrame
) -> DataFrame:
    """Return the ids in each hour that are ``unlisted``, ``not_landed`` or ``landed_twice``."""
    landed_ids = clean_ids(parse_ids(landed_lines), "id")
    id_counts = count_rows_by_side(
        [*BATCH_KEY, "id"], listed=clean_ids(manifest_lines), copies=landed_ids
    )
    mismatch_type = (
        F.when(F.col("listed") == 0, "unlisted")
        .when(F.col("copies") == 0, "not_landed")
        .when(F.col("copies") > 1, "landed_twice")
    )
    return id_counts.select(
        *BATCH_KEY, "id", mismatch_type.alias("problem"), "copies"
    ).dropna(subset="problem")


def compute_load_coverage(landed_lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Count ids per ingest date that were matched, only landed, only loaded or never loaded."""
    id_counts = count_rows_by_side(
        ["ingest_date", "id"], landed=parse_ids(landed_lines), loaded=raw
    )
    # Rows with a null id are not counted, but their date still appears in the report.
    is_landed = F.col("id").isNotNull() & (F.col("landed") > 0)
    is_loaded = F.col("id").isNotNull() & (F.col("loaded") > 0)
    id_counts = id_counts.withColumn(
        "ever_loaded", F.some(is_loaded).over(Window.partitionBy("id"))
    )
    return id_counts.groupBy("ingest_date").agg(
        F.count_if(is_landed & is_loaded).alias("matched"),
        F.count_if(is_landed & ~is_loaded).alias("only_landed"),
        F.count_if(is_loaded & ~is_landed).alias("only_loaded"),
        F.count_if(is_landed & ~F.col("ever_loaded")).alias("never_loaded"),
    )


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between manifests and landed files after interrupted or retried runs."""
    manifests = scan_table(spark, data_dir, "manifest_lines")
    return find_manifest_mismatches(
        manifests, scan_table(spark, data_dir, "batch_lines")
    )


def reconcile_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed posts missing from the raw table, and vice versa, per ingest date."""
    lines = scan_table(spark, data_dir, "batch_lines")
    return compute_load_coverage(lines, scan_table(spark, data_dir, "raw_posts"))
