"""Purge every version of taken-down posts from all stored datasets.

A root retains superseded partitions, journals and load copies, any of which may contain a removed
post. The purge therefore writes to a new root and leaves the old one untouched for its owner to
decommission. An interrupted run loses no data and can be completed by repeating the same call.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.operators.joins import count_rows_by_side
from chattertape.operators.mentions import mention_mart
from chattertape.plans.inputs import copy_raw_table
from chattertape.plans.models.build import transform
from chattertape.sources.folders import (
    exists,
    record_run,
    scratch_folder,
    stash,
    new_work_dir,
)
from chattertape.sources.json_lines import parse_ids
from chattertape.sources.landing import hourly_lines_dataset, landing_path
from chattertape.sources.manifests import read_manifest, write_manifest
from chattertape.sources.raw_table import ensure_raw_table, raw_path
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse

TAKEDOWN_MARKER = "[taken down]"


def _scan_row_dates(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the ``dataset`` and ``date`` of every stored row and landed line."""
    datasets = {
        "landing": hourly_lines_dataset(landing_path(warehouse.root), "snappy"),
        "raw": warehouse.raw,
    }
    datasets |= {name: warehouse.table(name) for name in ("posts", "mentions", "mart")}
    date_dfs = [
        t.read(spark).select(F.lit(name), t.partition_by[0])
        for name, t in datasets.items()
    ]
    return reduce(DataFrame.union, date_dfs).toDF("dataset", "date")


def purge(
    spark: SparkSession,
    source: Warehouse,
    clean_root: str,
    marker: str = TAKEDOWN_MARKER,
) -> DataFrame:
    """Copy a warehouse root, excluding posts whose staged title or body equals ``marker``.

    All other rows and lines are copied unchanged, including malformed ones. The manifests retain
    every id so that purged posts are not ingested again. Returns ``rows_before`` and
    ``rows_after`` for each dataset and date that had rows.
    """
    if exists(spark, f"{clean_root}/*") and not exists(
        spark, f"{clean_root}/removed_posts"
    ):
        raise FileExistsError(f"{clean_root} is in use")
    if exists(spark, f"{clean_root}/purge_runs/*/_SUCCESS"):
        raise FileExistsError(f"{clean_root} holds a finished purge")
    destination = Warehouse(clean_root, raw_path(clean_root), source.target)
    posts = source.table("posts").require(spark)
    marked_posts = posts.filter(
        (F.col("title") == marker) | (F.col("selftext") == marker)
    )
    removed_ids = stash(marked_posts.select("post_id"), f"{clean_root}/removed_posts")

    def exclude_removed_posts(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(removed_ids.toDF(join_key), join_key, "left_anti")

    lines = parse_ids(
        hourly_lines_dataset(landing_path(source.root), "snappy").read(spark)
    )
    landing = hourly_lines_dataset(landing_path(clean_root), "snappy")
    landing.replace_partitions(exclude_removed_posts(lines, "id"))
    write_manifest(read_manifest(spark, source.root).distinct(), clean_root)
    raw = exclude_removed_posts(source.raw.read(spark), "id")
    ensure_raw_table(spark, destination.raw_path).replace_partitions(raw)
    destination.materialize("posts", exclude_removed_posts(posts, "post_id"))
    mentions = exclude_removed_posts(source.table("mentions").read(spark), "post_id")
    destination.materialize(
        "mart", mention_mart(destination.materialize("mentions", mentions))
    )

    before = _scan_row_dates(spark, source)
    after = _scan_row_dates(spark, destination)
    counts = count_rows_by_side(
        ["dataset", "date"], rows_before=before, rows_after=after
    )
    return record_run(counts, f"{clean_root}/purge_runs")


def purge_removed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge taken-down posts and report the five datasets' daily row counts before and after."""
    with scratch_folder(spark) as root:
        lines = scan_table(spark, data_dir, "batch_lines")
        hourly_lines_dataset(landing_path(root), "snappy").append(lines)
        copy_raw_table(spark, data_dir, root)
        warehouse = Warehouse(root, raw_path(root))
        transform(spark, warehouse, blocking=False)
        return purge(spark, warehouse, new_work_dir(spark, "purge_removed_posts"))
