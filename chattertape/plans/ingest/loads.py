"""Load and export jobs that move records between landing files and the raw table.

Loads are all-or-nothing per file: a file that cannot be decompressed or has any invalid line is
skipped entirely. Only :func:`recover_valid_records` extracts valid lines from a corrupt file.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions.records import to_json_record
from chattertape.operators.joins import join_skewed_lookup
from chattertape.operators.listings import latest_hour_per_day
from chattertape.plans.inputs import copy_raw_table
from chattertape.schemas import BATCH_KEY
from chattertape.sources.datasets import Dataset, collect_partitions, route_rows
from chattertape.sources.folders import record_run, scratch_folder, stash, new_work_dir
from chattertape.sources.json_lines import drop_blank_lines, parse_records
from chattertape.sources.landing import (
    hourly_lines_dataset,
    hourly_records_dataset,
    text_options,
    decompress_files,
)
from chattertape.sources.raw_table import overwrite_day_partitions, raw_path, raw_table
from chattertape.sources.tables import scan_table


def load_copies_path(root: str) -> str:
    return f"{root}/load_copies"


def recover_valid_records(
    files: DataFrame, root: str, day: date | None = None, hour: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split raw Snappy files into valid records and errors, then write and return both.

    There is one error row per invalid line, and one with a null ``line_no`` per unreadable file.
    """
    lines = parse_records(decompress_files(files, day, hour), schemas.LANDED_RECORD)
    lines = lines.withColumn("json_line", F.when(F.col("invalid"), F.col("json_line")))
    records, errors = route_rows(
        lines.drop("shape", "kinds"),
        f"{root}/salvage",
        records=F.col("valid"),
        problems=F.col("invalid") | F.col("line_no").isNull(),
    )
    location_cols = ["file_name", "line_no", *BATCH_KEY]
    records = records.select(*location_cols, *schemas.LANDED_RECORD.names)
    return records, errors.select(*location_cols, "json_line")


def validate_load_files(lines: DataFrame) -> DataFrame:
    """Return each decompressed file's load ``status`` and the number of ``records`` it adds."""
    file_stats = (
        parse_records(lines)
        .groupBy("file_name", *BATCH_KEY)
        .agg(
            F.every(F.col("line_no").isNotNull()).alias("readable"),
            F.count_if("valid").alias("valid"),
            F.count_if("invalid").alias("invalid"),
        )
    )
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("invalid") > 0, "rejected")
        .otherwise("loaded")
    )
    return file_stats.select(
        "file_name",
        *BATCH_KEY,
        status.alias("status"),
        F.when(status == "loaded", F.col("valid")).otherwise(0).alias("records"),
        F.when(F.col("readable"), F.col("invalid")).alias("invalid_lines"),
    )


def filter_accepted_lines(lines: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the non-blank lines of files not rejected by :func:`validate_load_files`."""
    rejected_files = file_statuses.filter(F.col("status") != "loaded").select(
        "file_name"
    )
    return drop_blank_lines(lines).join(rejected_files, "file_name", "left_anti")


def copy_to_gzip(lines: DataFrame, root: str) -> DataFrame:
    """Overwrite the gzip load copies for the input hours and read all copies back, byte for byte.

    Readers strip a byte-order mark at the start of a file, so a blank line is written before any
    line that starts with one.
    """
    line = F.col("json_line")
    bom_safe_line = F.when(
        line.startswith("\ufeff"), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    copies = hourly_lines_dataset(load_copies_path(root), "gzip")
    copies.replace_partitions(
        drop_blank_lines(lines).withColumn("json_line", bom_safe_line)
    )
    return drop_blank_lines(copies.read(lines.sparkSession))


def load_files(files: DataFrame, root: str) -> DataFrame:
    """Overwrite raw day partitions from raw Snappy files and return each file's load status."""
    with scratch_folder(files.sparkSession) as scratch_dir:
        lines = stash(decompress_files(files), scratch_dir)
        file_statuses = record_run(validate_load_files(lines), f"{root}/load_runs")
        copy_to_gzip(filter_accepted_lines(lines, file_statuses), root)
    hours = collect_partitions(file_statuses.filter(F.col("records") > 0), BATCH_KEY)
    copies = hourly_records_dataset(load_copies_path(root), schemas.RAW_RECORD, "gzip")
    overwrite_day_partitions(copies.read(files.sparkSession, hours), raw_path(root))
    return file_statuses


def _compute_overwrite_losses(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the ids that each day partition would lose if overwritten with ``incoming``."""
    combined = raw.select("ingest_date", "id").unionByName(
        incoming.select(*BATCH_KEY, "id"), allowMissingColumns=True
    )
    id_stats = combined.groupBy("ingest_date", "id").agg(
        F.count_if(F.col("ingest_hour").isNull()).alias("rows_before"),
        F.max("ingest_hour").alias("loaded_hour"),
    )
    lost_id_count = F.count_if(F.col("id").isNotNull() & F.col("loaded_hour").isNull())
    return id_stats.groupBy("ingest_date").agg(
        F.max("loaded_hour").alias("loaded_hour"),
        F.sum("rows_before").alias("rows_before"),
        F.when(F.count("loaded_hour") > 0, lost_id_count)
        .otherwise(0)
        .alias("ids_lost"),
    )


def load_latest_hours(lines: DataFrame, root: str) -> DataFrame:
    """Overwrite each raw day partition with its latest accepted hour and report the data loss."""
    spark = lines.sparkSession
    table = raw_table(raw_path(root))
    with scratch_folder(spark) as scratch_dir:
        parsed = stash(parse_records(lines).drop("json_line", "kinds"), scratch_dir)
        rejected_files = parsed.filter("invalid").select("file_name").distinct()
        accepted = join_skewed_lookup(
            parsed.filter("valid"), rejected_files, "file_name", "left_anti"
        )
        incoming = latest_hour_per_day(accepted)
        losses = record_run(
            _compute_overwrite_losses(table.read(spark), incoming),
            f"{root}/load_losses",
        )
        overwrite_day_partitions(incoming, table.path)
    counts_after = (
        table.read(spark).groupBy("ingest_date").agg(F.count("*").alias("rows_after"))
    )
    return losses.join(counts_after, "ingest_date").select(
        "ingest_date", "loaded_hour", "rows_before", "rows_after", "ids_lost"
    )


def export_raw(raw: DataFrame, root: str) -> Dataset:
    """Write the raw table as gzip JSON lines, partitioned by ingest date."""
    schema = schemas.fields(ingest_date=schemas.DATE, json_line=schemas.STRING)
    export = Dataset(
        f"{root}/export", schema, ["ingest_date"], "text", text_options("gzip")
    )
    rebalanced = raw.hint("rebalance", "ingest_date")
    lines = rebalanced.withColumn("json_line", to_json_record(schemas.RAW_RECORD))
    export.replace_partitions(lines, arranged=True)
    return export


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid lines in the raw Snappy landing files as typed records."""
    files = scan_table(spark, data_dir, "landing_files")
    records, _ = recover_valid_records(files, new_work_dir(spark, "read_landing"))
    return records


def recompress_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landing files as gzip, record the unreadable ones, and read the copies back."""
    root = new_work_dir(spark, "recompress_landing")
    with scratch_folder(spark) as scratch_dir:
        lines = stash(
            decompress_files(scan_table(spark, data_dir, "landing_files")), scratch_dir
        )
        unreadable_files = lines.filter(F.col("line_no").isNull()).select(
            "file_name", *BATCH_KEY
        )
        unreadable_files.write.parquet(f"{root}/unreadable_files")
        return copy_to_gzip(lines, root)


def load_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, overwriting their day partitions, and return the raw table."""
    root = new_work_dir(spark, "load_landing_to_raw")
    copy_raw_table(spark, data_dir, root)
    load_files(scan_table(spark, data_dir, "landing_files"), root)
    return raw_table(raw_path(root)).read(spark)


def load_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost per day when each hourly batch overwrites its whole day partition."""
    root = new_work_dir(spark, "load_latest_batch")
    copy_raw_table(spark, data_dir, root)
    return load_latest_hours(scan_table(spark, data_dir, "batch_lines"), root)


def export_record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as JSON lines that round-trip losslessly, and read them back."""
    raw = scan_table(spark, data_dir, "raw_posts")
    lines = export_raw(raw, new_work_dir(spark, "export_record_json")).read(spark)
    post_id = F.from_json("json_line", "id string")["id"]
    return lines.select("ingest_date", post_id.alias("id"), "json_line")
