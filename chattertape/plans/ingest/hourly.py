"""Hourly ingest pipeline: extract, validate, land, load, and update the manifests.

A run can process any number of hours, so backfills and single-hour runs use the same job. It
writes ``landing``, ``raw_posts``, ``manifests`` and the ``ingest_runs`` reports under its root.

A run can be retried safely after failing at any point. Manifests are written last, so until then
the records still count as new: a retry lands any that have no files yet and repeats the load.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chattertape.operators import quality
from chattertape.operators.dedup import dedup_latest
from chattertape.operators.listings import (
    Forums,
    exclude_landed,
    latest_hour_per_day,
    merge_ids,
    with_ingest_partition,
)
from chattertape.plans.ingest.extract import (
    DEFAULT_SETTINGS,
    LINEAGE_KEY,
    ExtractSettings,
    extract_captures,
    restore_records,
    extract_records_with_lineage,
)
from chattertape.plans.inputs import create_temp_ingest_root
from chattertape.plans.quality.checks import file_checks
from chattertape.schemas import BATCH, BATCH_KEY, STRING, fields
from chattertape.session import create_small_df
from chattertape.sources.datasets import Dataset, collect_partitions
from chattertape.sources.folders import record_run, scratch_folder, stash, new_work_dir
from chattertape.sources.landing import read_landing, write_landing
from chattertape.sources.listings import BATCH_CHECKED_FIELDS
from chattertape.sources.manifests import read_manifest, write_manifest
from chattertape.sources.raw_table import ensure_raw_table, raw_path, raw_table
from chattertape.sources.tables import scan_table

log = logging.getLogger(__name__)

WRITE_STEPS = ("land", "load", "manifest")

# Columns used to summarize a loaded record.
RECORD_SUMMARY = ("id", "forum", "title", "ups", "num_comments", "engagement")

# Loads of up to this many days skip the shuffle by date and write one file per task and day.
_FEW_DAYS = 8


def batch_checks(records: DataFrame) -> list[quality.Check]:
    """Return the data quality checks that a batch must pass before any of it is written.

    Records parsed from JSON are validated against their original JSON types in ``kinds``.
    """
    if "kinds" in records.columns:
        return file_checks()
    return [
        quality.not_null("id"),
        quality.unique("id"),
        quality.between("engagement", 0).named("engagement_not_negative"),
        *(quality.has_type(column, "string") for column in BATCH_CHECKED_FIELDS),
    ]


def compute_batch_stats(
    records: DataFrame,
    known_ids: DataFrame,
    checks: Sequence[quality.Check] | None = None,
) -> DataFrame:
    """Count extracted, validated and new records (not in ``known_ids``) per non-empty hour."""
    join_key = ["id", *BATCH_KEY]
    checks = checks or batch_checks(records)
    known_ids = (
        known_ids.select(*join_key).distinct().withColumn("is_known", F.lit(True))
    )
    flagged = records.join(known_ids, join_key, "left")
    batches = quality.summarize_checks(
        flagged, checks, BATCH_KEY, new=F.col("is_known").isNull()
    )
    all_passed = F.col("all_passed")
    failed_checks = [F.when(F.col(check.name) > 0, check.name) for check in checks]
    return batches.select(
        *BATCH_KEY,
        F.col("n_rows").alias("extracted"),
        F.when(all_passed, F.col("n_rows")).otherwise(0).alias("validated"),
        F.when(all_passed, F.col("new")).otherwise(0).alias("landed"),
        F.array_compact(F.array(*failed_checks)).alias("failed_checks"),
        *(check.name for check in checks),
    )


def _build_batch_report(hours: DataFrame, batch_stats: DataFrame) -> DataFrame:
    batches = hours.join(batch_stats, list(BATCH_KEY), "left").fillna(0)
    status = (
        F.when(F.col("extracted") == 0, "empty")
        .when(F.col("validated") == 0, "failed")
        .when(F.col("landed") == 0, "known")
        .otherwise("landed")
    )
    return batches.withColumn("status", status)


def get_failed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Return the hours whose latest run failed, with their ``failed_checks``."""
    schema = fields(BATCH, failed_checks=ArrayType(STRING), run=STRING)
    runs_by_hour = (
        Dataset(f"{root}/ingest_runs", schema, ["run"]).read(spark).groupBy(*BATCH_KEY)
    )
    latest_runs = runs_by_hour.agg(
        F.max_by("failed_checks", "run").alias("failed_checks")
    )
    return latest_runs.filter(F.size("failed_checks") > 0)


def read_landed_records(
    spark: SparkSession, root: str, partitions: Iterable[tuple]
) -> DataFrame:
    """Read ``(date,)`` or ``(date, hour)`` landing partitions, deduplicated by hour and id."""
    landed = read_landing(spark, root, partitions).drop("permalink")
    return dedup_latest(landed, ["id", *BATCH_KEY], ["created_utc", "engagement"])


def ingest(
    listing: DataFrame,
    forums: Forums,
    root: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    *,
    scope: Literal["day", "batch"] = "day",
    steps: Collection[str] = WRITE_STEPS,
) -> DataFrame:
    """Ingest a listing and return the stored report, with one row per UTC hour in the listing.

    The report counts the records ``extracted``, ``validated`` and ``landed``, and each check's
    failures. Nothing is written for an hour whose ``status`` is ``failed``, ``empty`` or ``known``;
    the other hours are still processed.

    With ``scope="day"``, a raw day partition is overwritten with all records landed for that day.
    With ``"batch"``, it is overwritten with only the latest batch, discarding earlier hours.
    ``steps`` selects which write steps to run, for example when another job handles the load.

    Records are selected, validated and compared with existing ones without their text columns.
    These are read from the listing only for hours that have records to write.
    """
    restore = partial(restore_records, listing=listing, settings=settings)
    return _run_ingest(
        listing,
        extract_records_with_lineage(listing, forums, settings),
        root,
        scope,
        steps,
        restore,
    )


def ingest_responses(
    lines: DataFrame,
    forums: Forums,
    root: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like :func:`ingest`, but for raw collector responses. A failed type check fails its hour."""
    return _run_ingest(
        lines, extract_captures(lines, forums, settings), root, "day", WRITE_STEPS
    )


def _run_ingest(
    fetched: DataFrame,
    extracted: DataFrame,
    root: str,
    scope: str,
    steps: Collection[str],
    restore: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    if scope not in ("day", "batch") or not set(steps) <= set(WRITE_STEPS):
        raise ValueError(f"unknown scope or steps: {scope!r}, {steps!r}")
    spark = fetched.sparkSession
    raw = ensure_raw_table(spark, raw_path(root))
    polled_hours = collect_partitions(with_ingest_partition(fetched), BATCH_KEY)
    known_ids = read_manifest(spark, root, polled_hours)
    checks = batch_checks(extracted)
    if restore:
        extracted, checks = quality.evaluate_row_checks(extracted, checks, LINEAGE_KEY)
    with scratch_folder(spark) as scratch_dir:

        def get_full_records(df: DataFrame) -> DataFrame:
            return (
                restore(stash(df.select(*LINEAGE_KEY), scratch_dir)) if restore else df
            )

        records = stash(extracted, scratch_dir)
        batch_stats = compute_batch_stats(records, known_ids, checks)
        report = _build_batch_report(
            create_small_df(spark, polled_hours, BATCH), batch_stats
        )
        report = record_run(report, f"{root}/ingest_runs")

        outcomes = collect_partitions(report, [*BATCH_KEY, "status", "failed_checks"])
        for day, hour, _, failed_checks in sorted(outcomes):
            if failed_checks:
                log.warning(
                    "hour %s of %s is refused for %s",
                    hour,
                    day,
                    ", ".join(failed_checks),
                )
        hours = [(day, hour) for day, hour, status, _ in outcomes if status == "landed"]
        if not hours:
            return report

        batches_to_write = report.filter(F.col("status") == "landed")
        valid_records = records.join(batches_to_write, list(BATCH_KEY), "left_semi")
        new_records = exclude_landed(valid_records, known_ids)
        if "land" in steps:
            write_landing(
                get_full_records(
                    exclude_landed(new_records, read_landing(spark, root, hours))
                ),
                root,
            )
        if "load" in steps and scope == "day":
            days = {(day,) for day, _ in hours}
            landed_records = read_landed_records(spark, root, days)
            raw.replace_partitions(landed_records, arranged=len(days) <= _FEW_DAYS)
        elif "load" in steps:
            raw.replace_partitions(get_full_records(latest_hour_per_day(new_records)))
        if "manifest" in steps:
            write_manifest(
                merge_ids(read_manifest(spark, root, hours), valid_records), root
            )
    return report


def _ingest_tables(
    spark: SparkSession, data_dir: str, root: str, steps: Collection[str] = WRITE_STEPS
) -> DataFrame:
    listing = scan_table(spark, data_dir, "listings")
    return ingest(listing, scan_table(spark, data_dir, "forums"), root, steps=steps)


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all listings and report each hour with its raw day partition's final row count."""
    root = create_temp_ingest_root(spark, data_dir, "ingest_listings")
    report = _ingest_tables(spark, data_dir, root)
    raw = raw_table(raw_path(root)).read(spark)
    daily_counts = raw.groupBy("ingest_date").agg(F.count("*").alias("day_rows"))
    report = report.join(daily_counts, "ingest_date", "left").fillna({"day_rows": 0})
    return report.select(*BATCH_KEY, "extracted", "landed", "status", "day_rows")


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured responses and report type check failures and landed counts per hour."""
    root = new_work_dir(spark, "ingest_captures")
    lines = scan_table(spark, data_dir, "capture_lines")
    report = ingest_responses(lines, scan_table(spark, data_dir, "forums"), root)
    check_names = [
        "id_not_null",
        *(f"{name}_is_string" for name in BATCH_CHECKED_FIELDS),
    ]
    landed_counts = (
        read_landing(spark, root).groupBy(*BATCH_KEY).agg(F.count("*").alias("landed"))
    )
    report = report.select(*BATCH_KEY, "extracted", *check_names)
    return report.join(landed_counts, list(BATCH_KEY), "left").fillna({"landed": 0})


def land_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each hour's new records without loading them, and read the files back."""
    root = create_temp_ingest_root(spark, data_dir, "land_new_records")
    _ingest_tables(spark, data_dir, root, steps=("land", "manifest"))
    return read_landing(spark, root)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from two interrupted ingest runs and return the resulting raw table.

    The first run stops after landing and the second after loading. The runs share no state other
    than the stored files.
    """
    root = create_temp_ingest_root(spark, data_dir, "ingest_restart")
    for n_steps in (1, 2, len(WRITE_STEPS)):
        _ingest_tables(spark, data_dir, root, steps=WRITE_STEPS[:n_steps])
    return raw_table(raw_path(root)).read(spark).select("ingest_date", *RECORD_SUMMARY)
