"""Standalone data quality jobs that report the violations of each check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions.sentiment import LABELS
from chattertape.functions.text import TICKER_PATTERN
from chattertape.operators import quality
from chattertape.operators.joins import join_skewed_lookup
from chattertape.operators.listings import with_ingest_partition
from chattertape.schemas import BATCH_KEY, DOUBLE, STRING
from chattertape.sources.datasets import route_rows
from chattertape.sources.folders import record_run, new_work_dir
from chattertape.sources.json_lines import parse_json_lines
from chattertape.sources.tables import scan_table

_TEXT_FIELDS = schemas.fields(id=STRING, forum=STRING, title=STRING)


def _string_checks() -> list[quality.Check]:
    return [quality.has_json_kind(field, "string") for field in _TEXT_FIELDS.names]


def file_checks() -> list[quality.Check]:
    """Return the six batch checks for raw JSON records, where an id may have any JSON type."""
    return [
        quality.not_null("kinds.id").named("id_not_null"),
        quality.unique("id"),
        quality.between("engagement", 0).named("engagement_not_negative"),
        *_string_checks(),
    ]


def validate_and_route_files(lines: DataFrame, root: str) -> DataFrame:
    """Validate each record file and write its lines unchanged to ``released`` or ``held``.

    A file passes or fails as a whole. Lines that are not JSON objects skip validation but are
    routed with their file. Returns the stored report, with one row per file and check.
    """
    parsed = parse_json_lines(lines, schemas.fields(_TEXT_FIELDS, engagement=DOUBLE))
    checks = [check.only_where(F.col("shape") == "object") for check in file_checks()]
    report = quality.validate(parsed, checks, ["file_name"]).select(
        "file_name",
        "check_name",
        "failures",
        "passed",
        F.col("all_passed").alias("batch_passed"),
    )
    report = record_run(report, f"{root}/gate_runs")
    failed_files = (
        report.filter(~F.col("batch_passed"))
        .select("file_name", "batch_passed")
        .distinct()
    )
    flagged_lines = join_skewed_lookup(lines, failed_files, "file_name", "left").fillna(
        {"batch_passed": True}
    )
    route_rows(
        flagged_lines,
        f"{root}/batches",
        released=F.col("batch_passed"),
        held=~F.col("batch_passed"),
    )
    return report


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six ingest checks on each landed file, which passes or fails as a whole."""
    lines = scan_table(spark, data_dir, "batch_lines")
    return validate_and_route_files(lines, new_work_dir(spark, "validate_batches"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing rows with a null id or creation time, once per null column."""
    listing = scan_table(spark, data_dir, "listings")
    violations = quality.find_violations(
        listing, quality.not_null("id"), quality.not_null("created_utc")
    )
    return violations.select("fetch_seq", "fetched_at", "forum", "column_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids per hour of listings; ``fetches`` = 1 indicates a redelivery."""
    listing = with_ingest_partition(scan_table(spark, data_dir, "listings"))
    fetch_count = F.count_distinct("fetch_seq").alias("fetches")
    return quality.find_duplicate_values(listing, "id", BATCH_KEY, [fetch_count])


def check_engagement_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose stored engagement is negative."""
    raw = scan_table(spark, data_dir, "raw_posts")
    violations = quality.find_violations(raw, quality.between("engagement", 0))
    return violations.select("id", "ingest_date", "ups", "num_comments", "engagement")


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed records whose id, forum or title has a non-string JSON type."""
    parsed = parse_json_lines(scan_table(spark, data_dir, "batch_lines"), _TEXT_FIELDS)
    violations = quality.find_violations(parsed, *_string_checks())
    field = F.col("column_name")
    json_type = F.coalesce(
        *(F.when(field == name, F.col("kinds")[name]) for name in _TEXT_FIELDS.names)
    )
    violations = violations.select(
        "line_id", field.alias("field_name"), "file_name", json_type.alias("found_type")
    )
    return violations.replace("integer", "number", "found_type")


def check_ticker_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reader-labelled tickers that do not consist of one to five uppercase letters."""
    tickers = scan_table(spark, data_dir, "post_labels").select(
        "label_id", "post_id", F.posexplode("tickers").alias("index", "ticker")
    )
    violations = quality.find_violations(
        tickers, quality.matches("ticker", TICKER_PATTERN)
    )
    return violations.select(
        "label_id", (F.col("index") + 1).alias("position"), "post_id", "ticker"
    )


def check_accepted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readers' sentiment labels outside the accepted set, with a count per invalid value."""
    labels = scan_table(spark, data_dir, "post_labels")
    violations = quality.find_violations(labels, quality.accepted("sentiment", LABELS))
    occurrences = violations.groupBy("sentiment").agg(F.count("*").alias("occurrences"))
    return join_skewed_lookup(violations, occurrences, "sentiment").select(
        "label_id", "post_id", "sentiment", "occurrences"
    )
