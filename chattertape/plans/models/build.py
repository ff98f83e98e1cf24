"""Build the staged posts, mentions and mart tables in order, with data quality checks between."""

import logging
import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions.sentiment import LABELS
from chattertape.functions.text import TICKER_PATTERN
from chattertape.functions.times import epoch_to_timestamp
from chattertape.operators import quality
from chattertape.operators.mentions import mention_mart, ticker_mentions
from chattertape.operators.posts import build_staged_posts
from chattertape.plans.inputs import create_temp_warehouse
from chattertape.session import create_small_df
from chattertape.sources.datasets import route_rows
from chattertape.sources.folders import new_work_dir
from chattertape.sources.json_lines import parse_records
from chattertape.sources.published import Days
from chattertape.sources.raw_table import overwrite_day_partitions, raw_path
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEP_SCHEMA = schemas.fields(
    step=schemas.STRING, status=schemas.STRING, n_rows=schemas.LONG
)

# Approximate upper limit on posts per task during ticker extraction.
POSTS_PER_TASK = 50_000


class StepResult(NamedTuple):
    """Result of a table build or check, with status ``ok``, ``failed`` or ``skipped``.

    ``n_rows`` is the row count for a table and the failure count for a check.
    """

    step: str
    status: str
    n_rows: int | None


def all_ok(steps: Collection[StepResult]) -> bool:
    return all(step.status == "ok" for step in steps)


def post_checks() -> list[quality.Check]:
    return [
        quality.not_null("post_id"),
        quality.unique("post_id"),
        quality.not_null("created_ts"),
        quality.not_null("created_date"),
    ]


def mention_checks() -> list[quality.Check]:
    return [
        quality.not_null("ticker"),
        quality.matches("ticker", TICKER_PATTERN),
        quality.accepted("sentiment_label", LABELS).named("label_accepted"),
    ]


def _repartition_posts(posts: DataFrame, count: int) -> DataFrame:
    """Range-partition large inputs by date and post ID, splitting skewed dates across tasks.

    New posts are concentrated in the last few days, whose files alone would give low parallelism.
    """
    if count <= POSTS_PER_TASK:
        return posts
    cores = posts.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * math.ceil(count / (cores * POSTS_PER_TASK))
    return posts.repartitionByRange(num_partitions, "created_date", "post_id")


def publish_tables(
    posts: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
    *,
    blocking: bool = True,
    run_id: str | None = None,
) -> list[StepResult]:
    """Publish and validate the posts, mentions and mart tables, in full or only for ``days``.

    Each table is replaced only once its write completes. It is published even if its own checks
    fail, so that failures can be investigated. If ``blocking`` is set, a failed check leaves
    downstream tables unchanged. Row counts and checks are computed during the write; only the
    uniqueness check needs an extra scan, of a single column.
    """
    spark, df = posts.sparkSession, posts
    steps: list[StepResult] = []
    for name, build, checks in (
        ("posts", lambda staged: staged, post_checks()),
        ("mentions", ticker_mentions, mention_checks()),
        ("mart", mention_mart, []),
    ):
        if blocking and not all_ok(steps):
            skipped = [name, *(check.name for check in checks)]
            steps += [StepResult(step, "skipped", None) for step in skipped]
            continue
        table = warehouse.table(name)
        # Posts are already partitioned by day, so the much larger mentions table needs no shuffle.
        write_options = {"arranged": name == "mentions", "run_id": run_id}
        counts = table.replace(
            build(df), days, **write_options, **quality.build_check_aggregates(checks)
        )
        df = table.read(spark, days)
        if name == "posts":
            df = _repartition_posts(df, counts["n_rows"])
        steps.append(StepResult(name, "ok", counts["n_rows"]))
        for check in checks:
            failures = counts.get(check.name)
            if failures is None:
                failures = quality.find_duplicate_values(df, check.column).count()
            steps.append(
                StepResult(check.name, "failed" if failures else "ok", failures)
            )
            if failures:
                log.warning(
                    "%s: %s fails for %d rows", table.path, check.name, failures
                )
    return steps


def transform(
    spark: SparkSession, warehouse: Warehouse, *, blocking: bool = True
) -> list[StepResult]:
    """Rebuild and validate the three tables from the raw table. The rebuild is idempotent."""
    return publish_tables(
        build_staged_posts(warehouse.raw.require(spark)), warehouse, blocking=blocking
    )


def recover(
    lines: DataFrame, root: str, target: str = "dev"
) -> tuple[Warehouse, list[StepResult]]:
    """Restore the raw table's day partitions from landed JSON lines, then rebuild the models.

    Malformed lines and posts that would fail the quality checks are quarantined.
    """
    has_timestamp = epoch_to_timestamp(F.col("created_utc")).isNotNull()
    parsed = parse_records(lines).withColumn(
        "valid", F.col("valid") & F.col("id").isNotNull() & has_timestamp
    )
    records, _ = route_rows(
        parsed.withColumn(
            "json_line", F.when(~F.col("valid"), F.col("json_line"))
        ).drop("kinds"),
        f"{root}/recovery",
        records=F.col("valid"),
        quarantine=F.col("shape") != "blank",
    )
    overwrite_day_partitions(records, raw_path(root))
    warehouse = Warehouse(root, raw_path(root), target)
    return warehouse, transform(lines.sparkSession, warehouse)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation and report the results of its three table builds and seven checks."""
    warehouse = create_temp_warehouse(spark, data_dir, "build_models")
    return create_small_df(spark, transform(spark, warehouse), STEP_SCHEMA)


def check_staged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage newly landed records and report the four checks that can block downstream tables."""
    root = new_work_dir(spark, "check_staged_posts")
    records = parse_records(scan_table(spark, data_dir, "batch_lines")).filter("valid")
    overwrite_day_partitions(records, raw_path(root))
    steps = {
        step.step: step for step in transform(spark, Warehouse(root, raw_path(root)))
    }
    check_results = [steps[check.name] for check in post_checks()]
    return create_small_df(spark, check_results, STEP_SCHEMA).select(
        F.col("step").alias("check_name"),
        F.lit(steps["posts"].n_rows).cast("long").alias("posts"),
        F.col("n_rows").alias("failures"),
        (F.col("status") == "ok").alias("passed"),
        F.lit(not all_ok(check_results)).alias("blocked"),
    )


def rebuild_from_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from landed JSON lines to recover from the loss of the raw table."""
    lines = scan_table(spark, data_dir, "batch_lines")
    warehouse, _ = recover(lines, new_work_dir(spark, "rebuild_from_batches"))
    return warehouse.table("mart").read(spark)
