"""Jobs that process raw responses saved by a collector. Malformed lines never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions.times import utc_date
from chattertape.sources.datasets import Dataset, route_rows
from chattertape.sources.folders import new_work_dir
from chattertape.sources.json_lines import parse_json_lines
from chattertape.sources.listings import parse_captures
from chattertape.sources.tables import scan_table

# HTTP status codes: 403/404 for a closed or missing forum, 429 for a rate-limited collector.
SKIPPED_STATUSES = (403, 404)
THROTTLED_STATUS = 429


def split_captures(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines as a typed listing, quarantine rejected lines, and return both."""
    outcome = F.col("outcome")
    listing, quarantine = route_rows(
        parse_captures(lines),
        f"{root}/captures",
        listing=outcome == "accepted",
        quarantine=outcome == "rejected",
    )
    return (
        listing.select(*schemas.CAPTURED_POSTS.names),
        quarantine.select(*schemas.REJECTED_CAPTURES.names),
    )


def count_responses(lines: DataFrame) -> DataFrame:
    """Count post responses and each type of error per polled forum and UTC date."""
    responses = parse_json_lines(lines, schemas.fields(error=schemas.LONG))
    response_type = (
        F.when(F.col("shape") != "object", "unreadable")
        .when(F.col("kinds.error").isNull(), "posts")
        .when(F.col("error").isin(*SKIPPED_STATUSES), "skipped")
        .when(F.col("error") == THROTTLED_STATUS, "throttled")
        .otherwise("other_errors")
    )
    count_exprs = [
        F.count_if(F.col("answer") == name).alias(name)
        for name in ("posts", "skipped", "throttled", "other_errors", "unreadable")
    ]
    responses = responses.filter(F.col("shape") != "blank").withColumn(
        "answer", response_type
    )
    return responses.groupBy("polled_forum", utc_date("fetched_at").alias("date")).agg(
        *count_exprs
    )


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured posts from all forums to a single typed listing and return it."""
    captures = parse_captures(scan_table(spark, data_dir, "capture_lines"))
    listing = Dataset(
        f"{new_work_dir(spark, 'scan_captures')}/listing", schemas.CAPTURED_POSTS
    )
    listing.append(captures.filter(F.col("outcome") == "accepted"))
    return listing.read(spark)


def quarantine_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected capture lines and return them with their rejection reasons."""
    lines = scan_table(spark, data_dir, "capture_lines")
    _, quarantine = split_captures(lines, new_work_dir(spark, "quarantine_captures"))
    return quarantine


def source_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which forums are closed, missing, rate-limited or unreadable on each day."""
    return count_responses(scan_table(spark, data_dir, "capture_lines"))
