"""Streaming pipeline from record files to the mart, with alerts for failed checks.

A file is rejected at ``validate`` if it fails a batch check, or otherwise at ``load`` if it has an
invalid line. These alerts are permanent. A ``build`` alert means the mart is blocked from
publishing, and is resolved once later records fix the failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattertape import schemas
from chattertape.operators import quality
from chattertape.operators.joins import join_skewed_lookup
from chattertape.plans.quality.checks import file_checks
from chattertape.schemas import DOUBLE, LONG, RAW_RECORD, STRING
from chattertape.sources.datasets import Dataset
from chattertape.sources.folders import journal_path, new_work_dir
from chattertape.sources.json_lines import (
    is_invalid,
    load_json,
    drop_blank_lines,
    parse_json_lines,
)
from chattertape.sources.raw_table import ensure_raw_table, raw_path
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse
from chattertape.streaming.models import read_failed_checks, refresh_models
from chattertape.streaming.replay import Replay
from chattertape.streaming.runtime import (
    append_idempotently,
    partition_by_delivery,
    for_each_delivery,
)

_JOB = "records"
_ALERTS = schemas.fields(
    stage=STRING, file_name=STRING, check_name=STRING, failures=LONG
)

# Parse engagement as a double: the range check covers any number, though only integers can load.
_AS_DELIVERED = schemas.fields(
    **{field.name: field.dataType for field in RAW_RECORD} | {"engagement": DOUBLE}
)


def _file_alerts_dataset(warehouse: Warehouse) -> Dataset:
    return Dataset(f"{warehouse.root}/{warehouse.target}/file_alerts", _ALERTS)


def build_file_alerts(lines: DataFrame) -> DataFrame:
    """Return one alert per file and check that rejects it, in a single pass over ``lines``."""
    checks = [check.only_where(F.col("shape") == "object") for check in file_checks()]
    parsed = parse_json_lines(lines, _AS_DELIVERED)
    summary = quality.summarize_checks(
        parsed, checks, ["file_name"], line_valid=is_invalid()
    )
    check_names = [*(check.name for check in checks), "line_valid"]
    counts = summary.unpivot(
        ["file_name", "all_passed"], check_names, "check_name", "failures"
    )
    alerts = counts.filter("failures > 0 AND all_passed = (check_name = 'line_valid')")
    stage = F.when(F.col("all_passed"), "load").otherwise("validate")
    return alerts.withColumn("stage", stage).select(_ALERTS.names)


def start_record_pipeline(
    lines: DataFrame, root: str, target: str = "dev", every: str | None = None
) -> StreamingQuery:
    """Validate and load each micro-batch of complete files, then refresh and validate the models.

    This appends to the raw table, which all targets share, so run it for only one target per root.
    """
    warehouse = Warehouse(root, raw_path(root), target)
    alerts = _file_alerts_dataset(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        append_idempotently(alerts, build_file_alerts(batch_df), batch_id)
        rejected_files = (
            partition_by_delivery(alerts).read(spark, [(batch_id,)]).select("file_name")
        )
        records = load_json(
            drop_blank_lines(
                join_skewed_lookup(batch_df, rejected_files, "file_name", "left_anti")
            )
        )
        raw = ensure_raw_table(spark, warehouse.raw_path)
        raw.append_journaled(records, journal_path(root, _JOB, batch_id))
        refresh_models(records, warehouse, _JOB, batch_id)

    return for_each_delivery(lines, process_batch, root, _JOB, every)


def open_alerts(spark: SparkSession, root: str, target: str = "dev") -> DataFrame:
    """Return the failed checks of all rejected files, plus those currently blocking the mart."""
    warehouse = Warehouse(root, raw_path(root), target)
    build_alerts = read_failed_checks(spark, warehouse, _JOB).withColumn(
        "stage", F.lit("build")
    )
    return (
        _file_alerts_dataset(warehouse)
        .read(spark)
        .unionByName(build_alerts, allowMissingColumns=True)
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the record files and return the open alerts, plus a summary row with their count."""
    root = new_work_dir(spark, "stream_failure_alerts")
    replay = Replay(
        scan_table(spark, data_dir, "batch_lines"), root, F.hash("file_name")
    )
    replay.feed(lambda lines: start_record_pipeline(lines, root))
    alerts = open_alerts(spark, root)
    return alerts.union(alerts.selectExpr("'run'", "NULL", "'no_alerts'", "count(*)"))
