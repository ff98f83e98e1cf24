"""Maintain the mart incrementally by applying deltas to its stored aggregates.

Late-arriving and edited posts affect nearly every recent day, so recomputing those partitions
would cost about as much as a full rebuild. Instead, only changed posts are processed: the latest
version is added to the stored totals and the superseded version is subtracted. The ``live_posts``
table holds the post versions that the totals currently reflect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattertape.functions.records import zero_if_null
from chattertape.operators.joins import join_null_safe
from chattertape.operators.mentions import explode_tickers, score_sum, with_sentiment
from chattertape.plans.inputs import create_temp_warehouse, split_latest_day
from chattertape.plans.models.upsert import (
    apply_version_changes,
    latest_posts,
    compute_version_changes,
)
from chattertape.sources.datasets import collect_days
from chattertape.sources.folders import scratch_folder, stash
from chattertape.sources.tables import scan_table
from chattertape.sources.warehouse import Warehouse

_MEASURES = ("mentions", "avg_sentiment", "total_engagement")
_SUM_COLUMNS = ("count", "scores", "engagement", "engaged")


def _aggregate_deltas(versions: DataFrame) -> DataFrame:
    """Aggregate raw post versions, weighted by ``sign``, into deltas per ticker and date."""
    sign = F.col("sign")
    engagement = F.col("engagement")
    posts = with_sentiment(versions).withColumnRenamed("created_date", "date")
    by_ticker_date = explode_tickers(posts).groupBy("ticker", "date")
    return by_ticker_date.agg(
        F.sum(sign).alias("count"),
        F.sum(sign * F.col("sentiment_score")).alias("scores"),
        F.sum(sign * zero_if_null(engagement)).alias("engagement"),
        F.sum(sign * engagement.isNotNull().cast("int")).alias("engaged"),
    )


def _sums_from_mart(mart: DataFrame) -> DataFrame:
    """Reconstruct the additive sums from stored mart rows."""
    return mart.select(
        "ticker",
        "date",
        F.col("mentions").alias("count"),
        score_sum().alias("scores"),
        zero_if_null("total_engagement").alias("engagement"),
        "engaged",
    )


def _with_measures(sums: DataFrame) -> DataFrame:
    """Derive the mart's measures from the sums, dropping rows with no remaining mentions."""
    return sums.filter(F.col("count") > 0).withColumns(
        {
            "mentions": F.col("count"),
            "avg_sentiment": F.try_divide("scores", "count"),
            "total_engagement": F.when(F.col("engaged") > 0, F.col("engagement")),
        }
    )


def build_live_mart(raw: DataFrame, warehouse: Warehouse) -> None:
    """Fully rebuild the ``live_posts`` and ``live_mart`` tables from ``raw``."""
    live_posts = warehouse.table("live_posts")
    live_posts.replace(latest_posts(raw))
    inserts = live_posts.read(raw.sparkSession).withColumn("sign", F.lit(1))
    warehouse.table("live_mart").replace(_with_measures(_aggregate_deltas(inserts)))


def refresh_live_mart(
    new_rows: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Apply new raw rows to the live mart and return the changed mart rows.

    ``change`` is ``insert``, ``update`` or ``delete``. Only dates with changed totals are
    rewritten. Both tables are published under ``run_id``, the mart first. Retry an interrupted
    refresh with the same ``run_id`` to complete it without double counting.
    """
    spark = new_rows.sparkSession
    mart = warehouse.table("live_mart")
    live_posts = warehouse.table("live_posts")
    mart_run_id = mart.edition(spark).run_id
    posts_run_id = live_posts.edition(spark).run_id
    if mart_run_id not in (posts_run_id, run_id):
        raise RuntimeError(
            f"the refresh {mart_run_id!r} was cut short and must be repeated first"
        )
    if posts_run_id != run_id:
        with scratch_folder(spark) as scratch_dir:
            version_changes = compute_version_changes(live_posts, new_rows, scratch_dir)
            if mart_run_id != run_id:
                nonzero_deltas = _aggregate_deltas(version_changes).filter(
                    " OR ".join(f"{name} != 0" for name in _SUM_COLUMNS)
                )
                deltas = stash(nonzero_deltas, scratch_dir)
                days = collect_days(deltas, "date")
                grouped = (
                    _sums_from_mart(mart.read(spark, days))
                    .unionByName(deltas)
                    .groupBy("ticker", "date")
                )
                sums = grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
                mart.replace(_with_measures(sums), days, run_id=run_id)
            apply_version_changes(live_posts, version_changes, run_id)

    join_keys = ["ticker", "date"]
    before, after = (
        df.select(*join_keys, F.struct(*_MEASURES)) for df in mart.last_change(spark)
    )
    joined = join_null_safe(
        before.toDF(*join_keys, "old"), after.toDF(*join_keys, "now"), join_keys, "full"
    )
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END"
    return joined.filter("NOT old <=> now").selectExpr(
        *join_keys, f"{change_type} AS change", "now.*"
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest ingest day to a mart built from earlier days and return the changed rows."""
    history, latest_batch = split_latest_day(scan_table(spark, data_dir, "raw_posts"))
    warehouse = create_temp_warehouse(spark, data_dir, "incremental_mart_refresh")
    build_live_mart(history, warehouse)
    return refresh_live_mart(latest_batch, warehouse, "newest")
