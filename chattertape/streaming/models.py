"""Incremental model refresh after each micro-batch, at a cost that scales with the batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.posts import clean_posts
from chattertape.plans.models.build import STEP_SCHEMA, StepResult, publish_tables
from chattertape.plans.models.upsert import latest_posts, upsert_posts
from chattertape.session import create_small_df
from chattertape.sources.datasets import Dataset
from chattertape.sources.warehouse import Warehouse
from chattertape.streaming.runtime import append_idempotently, partition_by_delivery


def refresh_log_dataset(warehouse: Warehouse, job: str) -> Dataset:
    """Return the dataset that logs the refresh step results for each of a job's micro-batches."""
    return Dataset(f"{warehouse.root}/{warehouse.target}/{job}_runs", STEP_SCHEMA)


def refresh_models(
    new_records: DataFrame, warehouse: Warehouse, job: str, batch_id: int
) -> list[StepResult]:
    """Refresh the posts, mentions and mart with records just added to the raw table.

    The records are upserted into ``latest_posts``, and only the affected creation date partitions
    are rebuilt from it. A full refresh from the raw table runs only if the current mart was not
    published by this job's last micro-batch: on the first run, after a failed check, or after
    another job has rebuilt it.
    """
    spark = new_records.sparkSession
    latest_table = warehouse.table("latest_posts")
    run_id = f"{job}-{batch_id}"
    last_run_ids = {
        table.edition(spark).run_id for table in (latest_table, warehouse.table("mart"))
    }
    if last_run_ids <= {f"{job}-{batch_id - 1}", run_id}:
        upsert_posts(new_records, warehouse, run_id)
        days = latest_table.last_days(spark)
    else:
        latest_table.replace(latest_posts(warehouse.raw.read(spark)), run_id=run_id)
        days = None
    steps = publish_tables(
        clean_posts(latest_table.read(spark, days)), warehouse, days, run_id=run_id
    )
    steps_df = create_small_df(spark, steps, STEP_SCHEMA).coalesce(1)
    append_idempotently(refresh_log_dataset(warehouse, job), steps_df, batch_id)
    return steps


def read_failed_checks(
    spark: SparkSession, warehouse: Warehouse, job: str
) -> DataFrame:
    """Return ``check_name`` and ``failures`` for each failed check in a job's latest refresh."""
    steps = partition_by_delivery(refresh_log_dataset(warehouse, job)).read(spark)
    latest = steps.filter(F.col("delivery") == steps.agg(F.max("delivery")).scalar())
    return latest.filter("status = 'failed'").selectExpr(
        "step AS check_name", "n_rows AS failures"
    )
