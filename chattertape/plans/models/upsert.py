"""Upsert new raw rows into the latest-posts table without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.times import epoch_to_date
from chattertape.operators.joins import join_null_safe
from chattertape.operators.posts import VERSION_ORDER, latest_versions
from chattertape.plans.inputs import create_temp_warehouse
from chattertape.sources.datasets import collect_days
from chattertape.sources.folders import scratch_folder, stash
from chattertape.sources.json_lines import parse_records
from chattertape.sources.merging import find_days_with_keys
from chattertape.sources.published import PublishedTable
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse


def latest_posts(raw: DataFrame) -> DataFrame:
    return latest_versions(raw).withColumn(
        "created_date", epoch_to_date(F.col("created_utc"))
    )


def compute_version_changes(
    table: PublishedTable, raw: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the post versions that ``raw`` adds (``sign`` 1) and supersedes (``sign`` -1).

    The affected partitions are found by scanning ids only, so post bodies are read from just those
    partitions. Ties keep the stored version. The result is materialized in ``scratch_dir``.
    """
    incoming = stash(latest_posts(raw), scratch_dir)
    days = collect_days(find_days_with_keys(table, incoming, "post_id"), table.day)
    existing = table.read(raw.sparkSession, days)
    existing = join_null_safe(
        existing, incoming.select("post_id"), ["post_id"], "left_semi"
    )
    version = F.struct(*VERSION_ORDER, table.day)
    posts = join_null_safe(
        incoming.select("post_id", version.alias("after")),
        existing.select("post_id", version.alias("before")),
        ["post_id"],
        "left",
    )
    changes = posts.filter("before IS NULL OR after > before").selectExpr(
        "post_id", "stack(2, after, 1, before, -1) AS (version, sign)"
    )
    return stash(
        changes.filter("version IS NOT NULL").select("post_id", "version.*", "sign"),
        scratch_dir,
    )


def apply_version_changes(
    table: PublishedTable, changes: DataFrame, run_id: str
) -> None:
    """Apply :func:`compute_version_changes` output, rewriting each affected partition once."""
    days = collect_days(changes, table.day)
    existing = table.read(changes.sparkSession, days)
    unchanged = join_null_safe(
        existing, changes.select("post_id"), ["post_id"], "left_anti"
    )
    table.replace(
        unchanged.unionByName(changes.filter("sign > 0").drop("sign")),
        days,
        run_id=run_id,
    )


def upsert_posts(raw: DataFrame, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Upsert raw rows into ``latest_posts`` and return the inserted or updated posts.

    The table stores each post's latest raw row unmodified, so later rows can be compared with it.
    The upsert is atomic. Retrying with the same ``run_id`` skips the write and returns the report.
    """
    spark = raw.sparkSession
    table = warehouse.table("latest_posts")
    if table.edition(spark).run_id != run_id:
        with scratch_folder(spark) as scratch_dir:
            apply_version_changes(
                table, compute_version_changes(table, raw, scratch_dir), run_id
            )
    row_hash = F.sha2(F.to_json(F.struct(*VERSION_ORDER)), 256)
    before, after = (df.select("post_id", row_hash) for df in table.last_change(spark))
    posts = join_null_safe(
        after.toDF("post_id", "after"),
        before.toDF("post_id", "before"),
        ["post_id"],
        "left",
    )
    return posts.filter("NOT before <=> after").selectExpr(
        "post_id", "if(before IS NULL, 'inserted', 'updated') AS action"
    )


def upsert_staged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records and return the latest posts with the action applied to each."""
    warehouse = create_temp_warehouse(spark, data_dir, "upsert_staged_posts")
    table = warehouse.table("latest_posts")
    table.replace(latest_posts(scan_table(spark, data_dir, "raw_posts")))
    records = parse_records(scan_table(spark, data_dir, "batch_lines")).filter("valid")
    changes = upsert_posts(records, warehouse, "landed")
    posts = join_null_safe(table.read(spark), changes, ["post_id"], "left")
    return posts.drop("created_date").fillna({"action": "unchanged"})
