"""Exactly-once streaming loads of landed files and captured lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattertape import schemas
from chattertape.functions.times import epoch_seconds, epoch_hour, hour_start
from chattertape.plans.ingest.loads import filter_accepted_lines, validate_load_files
from chattertape.schemas import DATE, LONG, STRING, TIMESTAMP
from chattertape.sources.datasets import Dataset
from chattertape.sources.folders import (
    journal_path,
    scratch_folder,
    stash,
    new_work_dir,
)
from chattertape.sources.json_lines import load_json
from chattertape.sources.landing import decompress_files
from chattertape.sources.listings import parse_captures
from chattertape.sources.raw_table import ensure_raw_table, raw_path
from chattertape.sources.tables import scan_table
from chattertape.streaming.replay import Replay
from chattertape.streaming.runtime import (
    append_idempotently,
    partition_by_delivery,
    for_each_delivery,
)

_LOAD_LOG = schemas.fields(
    file_name=STRING, ingest_date=DATE, status=STRING, records=LONG, invalid_lines=LONG
)

# Parse outcome of a captured line -> output folder.
_CAPTURE_FOLDERS = {"accepted": "listing", "rejected": "quarantine", "blank": "blank"}
_HEALTH = schemas.fields(hour_start=TIMESTAMP, **dict.fromkeys(_CAPTURE_FOLDERS, LONG))


def load_log(root: str) -> Dataset:
    """Return the load log dataset, which has one row per processed file."""
    return Dataset(f"{root}/load_log", _LOAD_LOG)


def start_file_loader(
    files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append the records of each valid raw Snappy file to the raw table, and log every file."""
    log = load_log(root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_folder(spark) as temp_dir:
            lines = stash(decompress_files(batch_df), temp_dir)
            append_idempotently(log, validate_load_files(lines), batch_id)
            records = load_json(
                filter_accepted_lines(
                    lines, partition_by_delivery(log).read(spark, [(batch_id,)])
                )
            )
            raw = ensure_raw_table(spark, raw_path(root))
            raw.append_journaled(records, journal_path(root, "loader", batch_id))

    return for_each_delivery(files, process_batch, root, "loader", every)


def parsed_captures_dataset(root: str) -> Dataset:
    """Return the parsed line dataset, partitioned as ``listing``, ``quarantine`` and ``blank``."""
    schema = schemas.fields(schemas.CLASSIFIED_CAPTURES, folder=STRING)
    return Dataset(f"{root}/captures", schema, ["folder"])


def _capture_health_dataset(root: str) -> Dataset:
    return Dataset(f"{root}/capture_health", _HEALTH)


def start_capture_parser(
    lines: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Parse each captured line once, route it to its folder, and count the outcomes per hour."""
    captures = parsed_captures_dataset(root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_captures(batch_df).withColumn("folder", F.col("outcome"))
        append_idempotently(
            captures,
            parsed.replace(_CAPTURE_FOLDERS, subset="folder"),
            batch_id,
            arranged=True,
        )
        partitions = [(folder, batch_id) for folder in _CAPTURE_FOLDERS.values()]
        written_df = partition_by_delivery(captures).read(
            batch_df.sparkSession, partitions
        )
        by_hour = written_df.groupBy(
            hour_start(epoch_hour("fetched_at")).alias("hour_start")
        )
        counts = [
            F.count_if(F.col("outcome") == name).alias(name)
            for name in _CAPTURE_FOLDERS
        ]
        append_idempotently(
            _capture_health_dataset(root), by_hour.agg(*counts), batch_id
        )

    return for_each_delivery(lines, process_batch, root, "captures", every)


def capture_health(spark: SparkSession, root: str) -> DataFrame:
    """Sum accepted, rejected and blank lines per hour over all batches, including late data."""
    by_hour = _capture_health_dataset(root).read(spark).groupBy("hour_start")
    return by_hour.agg(*(F.sum(name).alias(name) for name in _CAPTURE_FOLDERS))


def stream_load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files through the loader in write order and return the load log."""
    root = new_work_dir(spark, "stream_load_landing")
    replay = Replay(
        scan_table(spark, data_dir, "landing_files"), root, epoch_seconds("written_at")
    )
    replay.feed(lambda files: start_file_loader(files, root))
    return load_log(root).read(spark)


def stream_parse_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured lines through the parser and return the hourly health counts."""
    root = new_work_dir(spark, "stream_parse_captures")
    replay = Replay(
        scan_table(spark, data_dir, "capture_lines"), root, F.col("line_id")
    )
    replay.feed(lambda lines: start_capture_parser(lines, root))
    return capture_health(spark, root)
